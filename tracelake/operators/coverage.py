"""Coverage of declared dependencies against knowledge-derived ones.

Pairs are (procedure, table) with both names normalised. One full outer join
on the pair gives the side of every pair; all counts come from that frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.names import norm
from tracelake.functions.stats import top_k


def pairs_declared(deps: DataFrame) -> DataFrame:
    """Distinct (procedure, table) pairs the catalog declares."""
    return (deps.select(norm("process").alias("process_name"), norm("table_name").alias("table_name"))
                .where(F.col("process_name").isNotNull() & F.col("table_name").isNotNull())
                .distinct())


def pairs_inferred(knowledge: DataFrame) -> DataFrame:
    """Distinct (procedure, table) pairs of knowledge: every table read or written."""
    return (knowledge.select(norm("process_name").alias("process_name"),
                             F.explode(F.array_union("inputs", "outputs")).alias("table_name"))
                     .where(F.col("process_name").isNotNull())
                     .distinct())


def coverage_pairs(declared: DataFrame, inferred: DataFrame) -> DataFrame:
    """Union of both pair sets with side 'both', 'declared' or 'inferred'."""
    d = declared.withColumn("_d", F.lit(True))
    i = inferred.withColumn("_i", F.lit(True))
    j = d.join(i, ["process_name", "table_name"], "full_outer")
    side = (F.when(F.col("_d") & F.col("_i"), F.lit("both"))
             .when(F.col("_d"), F.lit("declared")).otherwise(F.lit("inferred")))
    return j.select("process_name", "table_name", side.alias("side"))


def coverage_summary(pairs: DataFrame) -> DataFrame:
    """Counts per side, universe, and the uplift of knowledge over declarations."""
    agg = pairs.agg(F.count_if(F.col("side") == "declared").alias("only_declared"),
                    F.count_if(F.col("side") == "both").alias("both"),
                    F.count_if(F.col("side") == "inferred").alias("only_inferred"),
                    F.count(F.lit(1)).alias("universe"))
    declared = F.col("only_declared") + F.col("both")
    return agg.select(
        declared.alias("declared"), (F.col("both") + F.col("only_inferred")).alias("inferred"),
        "only_declared", "both", "only_inferred", "universe",
        F.when(declared == 0, F.lit(0.0))
         .otherwise(F.col("only_inferred") * F.lit(100.0) / declared).alias("uplift_pct"))


def novelty_class(table_name) -> "F.Column":
    t = F.col(table_name) if isinstance(table_name, str) else table_name
    return (F.when(t.startswith("#") | t.contains("tmp"), F.lit("temporal"))
             .when(t.contains("stg") | t.contains("raw"), F.lit("staging"))
             .otherwise(F.lit("otro")))


def coverage_novelty(pairs: DataFrame, examples: int = 10) -> DataFrame:
    """Inferred-only pairs by class (counts) plus the first ``examples`` pairs as examples."""
    only = pairs.where(F.col("side") == "inferred").withColumn("finding", novelty_class("table_name"))
    counts = only.groupBy("finding").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("count").alias("kind"), "finding", "n", F.lit(None).cast("string").alias("example"))
    head = top_k(only, [F.col("process_name").asc(), F.col("table_name").asc()], examples)
    ex = head.select(F.lit("example").alias("kind"), "finding", F.col("rank").cast("bigint").alias("n"),
                     F.concat("process_name", F.lit(" -> "), "table_name").alias("example"))
    return counts.unionByName(ex)
