"""The analysis network (tables and procedures) and its measures: degree, centrality, components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.names import norm
from tracelake.functions.stats import histogram, one_row_join, rank_first
from tracelake.operators.components import connected_components


def dependency_edges(roles: DataFrame, knowledge: DataFrame) -> DataFrame:
    """Inputs feed generators ('usa'), generators produce outputs ('genera'), user procedures
    point to the tables they only read ('usa'); 'genera' wins on a repeated pair."""
    k = knowledge.select("object_id", norm("process_name").alias("_p"), "inputs")
    r = roles.select("table_name", "object_id", "role").join(k, "object_id")
    gen = r.where(F.col("role") == "generador")
    feeds = gen.select(F.explode("inputs").alias("src"), F.col("_p").alias("dst"), F.lit(1).alias("_g"))
    makes = gen.select(F.col("_p").alias("src"), F.col("table_name").alias("dst"), F.lit(2).alias("_g"))
    uses = r.where(F.col("role") == "usuario").select(F.col("_p").alias("src"),
                                                      F.col("table_name").alias("dst"), F.lit(1).alias("_g"))
    best = feeds.unionByName(makes).unionByName(uses).groupBy("src", "dst").agg(F.max("_g").alias("_g"))
    return best.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        "src", "dst", F.when(F.col("_g") == 2, F.lit("genera")).otherwise(F.lit("usa")).alias("relation"))


def network_nodes(edges: DataFrame, tables: DataFrame) -> DataFrame:
    """All edge endpoints plus every classified table; node_kind 'tabla' for tables, else 'sp'."""
    t = tables.select(F.col("table_name").alias("name"), F.lit(True).alias("_t"))
    ends = (edges.select(F.col("src").alias("name")).unionByName(edges.select(F.col("dst").alias("name")))
                 .withColumn("_t", F.lit(False)))
    return (t.unionByName(ends).groupBy("name").agg(F.max("_t").alias("_t"))
             .select("name", F.when(F.col("_t"), F.lit("tabla")).otherwise(F.lit("sp")).alias("node_kind")))


def node_degree(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """In-, out- and total degree of every node (map-side partial counts per endpoint)."""
    outs = edges.groupBy(F.col("src").alias("name")).agg(F.count(F.lit(1)).alias("out_degree"))
    ins = edges.groupBy(F.col("dst").alias("name")).agg(F.count(F.lit(1)).alias("in_degree"))
    j = nodes.join(ins, "name", "left").join(outs, "name", "left")
    i = F.coalesce(F.col("in_degree"), F.lit(0)).cast("bigint")
    o = F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint")
    return j.select("name", "node_kind", i.alias("in_degree"), o.alias("out_degree"), (i + o).alias("degree"))


def degree_centrality(degree: DataFrame, k: int = 10) -> DataFrame:
    """degree / (n - 1) (0 when n = 1), with rank 1..k for the most central nodes."""
    n = degree.agg(F.count(F.lit(1)).alias("_n"))
    c = one_row_join(degree.select("name", "degree"), n).select(
        "name", F.when(F.col("_n") <= 1, F.lit(0.0))
                 .otherwise(F.col("degree") / (F.col("_n") - 1)).alias("centrality"))
    return rank_first(c, [F.col("centrality").desc(), F.col("name").asc()], k, keys=["name"]) \
        .select("name", "centrality", "rank")


def degree_histogram(degree: DataFrame, bins: int = 30) -> DataFrame:
    mean = degree.agg(F.avg(F.col("degree").cast("double")).alias("mean"))
    return one_row_join(histogram(degree, "degree", bins), mean).select("bin", "bin_lo", "bin_hi", "n", "mean")


def components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Weakly connected components: name, component (smallest member name); a node without edges is its own."""
    found = connected_components(edges.select("src", "dst"))
    return (nodes.select("name").join(found, F.col("name") == F.col("node"), "left")
                 .select("name", F.coalesce("component", "name").alias("component")))


def component_sizes(comps: DataFrame, tables: DataFrame) -> DataFrame:
    t = tables.select(F.col("table_name").alias("name"), F.lit(1).alias("_t"))
    return (comps.join(t, "name", "left").groupBy("component")
                 .agg(F.count(F.lit(1)).alias("n"), F.count("_t").alias("n_tables")))


def metric_summary(named_metrics: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per (metric, frame, column): n, mean, min, max over non-null values."""
    out = None
    for metric, df, col in named_metrics:
        x = F.col(col).cast("double")
        row = df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.min(x).alias("min"),
                     F.max(x).alias("max")).select(F.lit(metric).alias("metric"), "n", "mean", "min", "max")
        out = row if out is None else out.unionByName(row)
    return out
