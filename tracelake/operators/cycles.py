"""Order in directed graphs: depths, groups of nodes on common cycles, and the graph without them.

All functions take an edge table (src, dst) and work in rounds of joins and aggregations; only counts come back to the
driver. Rounds that need no decision are planned together, which saves most of the cost of a job per round.

* ``peel`` takes off nodes whose successors are all done. A node goes in the round that is its depth, the length of the
  longest path from it. What stays are the nodes that lead into a cycle.
* ``strong_groups`` finds the nodes that reach each other. Each node learns the smallest label among the nodes that lead
  to it and among those it leads to. Where both are the same node, it is on a cycle with that node. Any other group lies
  within nodes that share both labels, so all other edges are dropped, and the rest goes on with new labels.
* ``condense`` replaces each group by one node, which leaves a graph without cycles.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.operators.loops import materialize

ROUNDS = 12  # rounds planned together


def _continued(edges: DataFrame, at: str, other: str) -> DataFrame:
    """Edges whose end ``at`` is the end ``other`` of some edge too."""
    return edges.join(edges.select(F.col(other).alias(at)).distinct(), at, "left_semi").select("src", "dst")


def peel(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, depth) of all nodes that lead into no cycle, and the edges among the other nodes.

    ``depth`` is the number of edges of the longest path from the node, 0 if it has none. Edges need not be distinct; an
    edge from a node to itself is a cycle. Null ends are ignored.
    """
    left = materialize(edges.select("src", "dst").where("src is not null and dst is not null").distinct())
    ends = left.select(F.col("dst").alias("node")).distinct().join(left.select(F.col("src").alias("node")), "node", "left_anti")
    found, depth, before = ends.withColumn("depth", F.lit(0)), 0, left.count()
    while before:
        # after k rounds a node has the length of its longest walk, or k if that is longer; a node without edges has 0
        walks = left.groupBy(F.col("src").alias("node")).agg(F.lit(1).alias("length"))
        for _ in range(ROUNDS - 1):
            walks = (left.join(walks.hint("shuffle_hash"), F.col("dst") == F.col("node"), "left").groupBy(F.col("src").alias("node"))
                         .agg((F.max(F.coalesce("length", F.lit(0))) + 1).alias("length")))
        walks = materialize(walks)
        going = walks.where(F.col("length") == ROUNDS).select("node")
        ahead = materialize(left.join(going, F.col("src") == F.col("node"), "left_semi")
                                .join(going, F.col("dst") == F.col("node"), "left_semi"))
        # nodes whose longest path has exactly this length have no edge left either
        ended = walks.join(ahead.select(F.col("src").alias("node")), "node", "left_anti")
        found = found.unionByName(ended.withColumn("depth", F.col("length") + depth).select("node", "depth"))
        left, depth, now = ahead, depth + ROUNDS, ahead.count()
        if now == before:
            break
        before = now
    return found, left


def strong_groups(edges: DataFrame) -> DataFrame:
    """(node, component) of every node on a cycle of two nodes or more; ``component`` is the smallest node of its group."""
    plain = edges.select("src", "dst").where("src <> dst").distinct()
    names = materialize(plain.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
                             .withColumn("id", F.monotonically_increasing_id()))
    ends = [names.select(F.col("name").alias(e), F.col("id").alias(f"{e}_id")) for e in ("src", "dst")]
    left = materialize(plain.join(ends[0], "src").join(ends[1], "dst").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")))
    chance, found = random.Random(1), []
    while True:
        for _ in range(2):
            left = _continued(_continued(left, "dst", "src"), "src", "dst")
        left = materialize(left)
        if left.isEmpty():
            break
        labels = _labels(left, chance.getrandbits(40))
        found.append(materialize(labels.where("above = below").select("node", F.col("above").alias("label"), F.lit(len(found)).alias("phase"))))
        open_ = labels.where("above <> below")
        one, two = (open_.select(F.col("node").alias(e), F.struct("above", "below").alias(f"{e}_labels")) for e in ("src", "dst"))
        left = materialize(left.join(one, "src").join(two, "dst").where("src_labels = dst_labels").select("src", "dst"))
    if not found:
        return plain.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(0)
    nodes = found[0]
    for f in found[1:]:
        nodes = nodes.unionByName(f)
    named = nodes.join(names.withColumnRenamed("id", "node"), "node").select("name", "label", "phase")
    groups = named.groupBy("label", "phase").agg(F.min("name").alias("component"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return materialize(named.join(groups, ["label", "phase"]).select(F.col("name").alias("node"), "component"))


def _labels(edges: DataFrame, mask: int) -> DataFrame:
    """(node, above, below): the smallest label among the nodes that lead to a node, and among those it leads to.

    A node's label is its number with the bits of ``mask`` flipped; its own label counts on both sides.
    """
    label = F.col("node").bitwiseXOR(F.lit(mask))
    state = materialize(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().select(
        "node", label.alias("above"), label.alias("below")))
    # who hears from whom: along an edge what lies above, against it what lies below, from itself both
    hears = materialize(edges.select(F.col("src").alias("at"), F.col("dst").alias("to"), F.lit(True).alias("down"), F.lit(False).alias("up"))
                             .unionByName(edges.select(F.col("dst").alias("at"), F.col("src").alias("to"), F.lit(False).alias("down"), F.lit(True).alias("up")))
                             .unionByName(state.select(F.col("node").alias("at"), F.col("node").alias("to"), F.lit(True).alias("down"), F.lit(True).alias("up"))))
    before = None
    while True:
        for _ in range(ROUNDS // 2):
            state = (hears.join(state.hint("shuffle_hash"), F.col("at") == F.col("node")).groupBy(F.col("to").alias("node"))
                          .agg(F.min(F.when(F.col("down"), F.col("above"))).alias("above"), F.min(F.when(F.col("up"), F.col("below"))).alias("below")))
        state = materialize(state)
        now = state.agg(F.sum(F.col("above").cast("decimal(38,0)") + F.col("below"))).first()[0]
        if now == before:  # labels only fall, so an equal sum means equal labels
            return state
        before = now


def condense(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct edges (src, dst) between groups; a node outside ``groups(node, component)`` stands for itself."""
    one, two = (groups.select(F.col("node").alias(e), F.col("component").alias(f"{e}_group")) for e in ("src", "dst"))
    return (edges.select("src", "dst").join(one, "src", "left").join(two, "dst", "left")
                 .select(F.coalesce("src_group", "src").alias("src"), F.coalesce("dst_group", "dst").alias("dst"))
                 .where("src <> dst").distinct())
