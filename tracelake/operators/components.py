"""Connected components of a graph given as a table of edges.

Alternates two steps until the edges stop changing: every node links its larger neighbours to its
smallest one, then every node links its smaller neighbours to the smallest of them. The result is one
star per component around its smallest member. Each round is a few aggregations and joins; nodes with
very many edges are pre-aggregated before the shuffle, and only a count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose first two columns hold an edge's ends.

    ``component`` is the smallest node reachable, in either direction. Edges with a null end are ignored;
    a node that only links to itself is its own component.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = edges.columns[:2]
    given = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    pairs = given.select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).distinct()
    pairs = pairs.checkpoint(eager=True)
    before = None
    while (now := _state(pairs)) != before:
        before = now
        pairs = _small_star(_large_star(pairs.where("big != small")).unionByName(pairs.where("big = small"))) \
            .checkpoint(eager=True)
    return pairs.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("component"))


def _state(pairs: DataFrame) -> tuple:
    """Row count and order-free checksum of the edges."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("big").alias("u"), F.col("small").alias("v")).unionByName(
        pairs.select(F.col("small").alias("u"), F.col("big").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(least, "u")
                .select(F.col("v").alias("big"), F.col("m").alias("small")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Also gives every smallest node an edge to itself, so that it stays in the result."""
    least = pairs.groupBy("big").agg(F.min("small").alias("m"))
    moved = pairs.join(least, "big").select(F.col("small").alias("big"), F.col("m").alias("small"))
    return moved.unionByName(least.select("big", F.col("m").alias("small"))).distinct()
