"""Text reports as one long table: (section, rank, key, metric, value, line).

Every section is a small aggregate or top-k frame turned into rows and
unioned; ``line`` is the rendered text line of the report. The frames share
the estate's derived DataFrames, so common inputs are planned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import classify as cls
from tracelake.operators import code as code_ops
from tracelake.operators import coverage as cov
from tracelake.operators import network as net
from tracelake.operators import structure as st
from tracelake.operators.loops import union_all
from tracelake.plans.estate import Estate

REPORT_SCHEMA = "section string, rank int, key string, metric string, value double, line string"


def section(df: DataFrame, name: str, key_col: str | None, metrics: Sequence[str],
            rank_col: str | None = None) -> DataFrame:
    """Rows (section, rank, key, metric, value, line) for each metric of each row of ``df``."""
    key = F.col(key_col).cast("string") if key_col else F.lit("")
    rank = F.col(rank_col).cast("int") if rank_col else F.lit(None).cast("int")
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in metrics])
    rows = df.select(rank.alias("rank"), key.alias("key"), F.explode(arr).alias("m"))
    line = F.concat_ws("", F.when(F.col("rank").isNotNull(), F.concat(F.col("rank").cast("string"), F.lit(". "))),
                       F.when(F.col("key") != "", F.concat(F.col("key"), F.lit(" "))),
                       F.col("m.metric"), F.lit(" = "),
                       F.format_number(F.coalesce(F.col("m.value"), F.lit(0.0)), 2))
    return rows.select(F.lit(name).alias("section"), "rank", "key", F.col("m.metric").alias("metric"),
                       F.col("m.value").alias("value"), line.alias("line"))


def global_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts by class, top generated tables, external loaders and used origin tables."""
    e = Estate(spark, base)
    stats = cls.system_stats(e.table_class, e.process_class, F.current_timestamp())
    return union_all([
        section(stats, "counts", None, ["total_tables", "total_processes", "generated_tables",
                                        "origin_tables", "generators", "users"]),
        section(cls.top_generated_tables(e.table_counts), "top_generated", "table_name",
                ["n_generators", "n_users", "n_external", "n_creators"], "rank"),
        section(cls.external_processes(e.process_class), "external_loaders", "process_name",
                ["inputs_count", "outputs_count"], "rank"),
        section(cls.top_origin_tables(e.table_counts), "used_origins", "table_name", ["n_users"], "rank"),
    ])


def health_report(spark: SparkSession, base: str) -> DataFrame:
    """Usage, complexity, network degree, components, prefixes, domains and risk findings."""
    e = Estate(spark, base)
    central = net.degree_centrality(e.node_degree).where(F.col("rank").isNotNull())
    comps = net.component_sizes(net.components(e.dependency_edges, e.network_nodes), e.table_counts)
    top_comps = comps.orderBy(F.col("n").desc(), F.col("component")).limit(10)
    prefixes = cls.prefix_counts(e.table_counts).where(F.col("rank").isNotNull())
    return union_all([
        section(cls.top_used_tables(e.table_counts), "most_used_tables", "table_name", ["n_users"], "rank"),
        section(cls.top_complex_processes(e.process_class), "complex_processes", "process_name",
                ["inputs_count", "outputs_count"], "rank"),
        section(central, "central_nodes", "name", ["centrality"], "rank"),
        section(top_comps, "components", "component", ["n", "n_tables"]),
        section(prefixes, "prefixes", "prefix", ["n"], "rank"),
        section(cls.domain_counts(e.table_counts), "domains", "domain", ["n"]),
        section(cls.risk_flags(e.table_counts, e.process_class).withColumn(
            "key", F.concat("kind", F.lit(":"), "name")), "risks", "key", ["metric"]),
    ])


def code_report(spark: SparkSession, base: str) -> DataFrame:
    """Totals, risks, CRUD profile, longest bodies, outliers and frequent terms."""
    e = Estate(spark, base)
    e.keep("code_metrics")  # a small row for each text, which is long to search
    m = e.code_metrics
    return union_all([
        section(code_ops.code_totals(m), "totals", None, ["n_objects", "total_lines", "avg_lines", "pct_dynamic"]),
        section(code_ops.code_risks(m), "risks", "risk", ["n"]),
        section(code_ops.crud_profile(m), "crud", "operation", ["n"]),
        section(code_ops.god_objects(m), "longest", "object_name", ["n_lines", "control_points"], "rank"),
        section(code_ops.complexity_outliers(m), "outliers", None, ["threshold", "n_above", "mean_control"]),
        section(code_ops.term_frequency(e.procedure_code).where(F.col("rank") <= 20), "terms", "term",
                ["n"], "rank"),
    ])


def structure_report(spark: SparkSession, base: str) -> DataFrame:
    """Width and nullability profile, type distribution, type shares, widest tables."""
    e = Estate(spark, base)
    p = e.table_profile
    prof = p.agg(F.count(F.lit(1)).alias("n_tables"), F.avg("n_columns").alias("avg_columns"),
                 F.avg("pct_nullable").alias("avg_pct_nullable"))
    return union_all([
        section(prof, "profile", None, ["n_tables", "avg_columns", "avg_pct_nullable"]),
        section(st.type_counts_topn(st.type_counts(e.catalog_columns)), "types", "data_type", ["n"], "rank"),
        section(st.type_shares(e.catalog_columns).withColumn("text_alert", F.col("text_alert").cast("int")),
                "shares", None, ["n_columns", "pct_text", "pct_date", "text_alert"]),
        section(st.wide_tables(p, k=5), "widest", "table_name", ["n_columns"], "rank"),
    ])


def coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Coverage counts, uplift and classes of newly found dependencies."""
    e = Estate(spark, base)
    pairs = e.coverage_pairs
    novelty = cov.coverage_novelty(pairs)
    return union_all([
        section(cov.coverage_summary(pairs), "summary", None,
                ["declared", "inferred", "only_declared", "both", "only_inferred", "universe", "uplift_pct"]),
        section(novelty.where(F.col("kind") == "count"), "novelty", "finding", ["n"]),
        section(novelty.where(F.col("kind") == "example").withColumnRenamed("n", "_rank")
                       .withColumn("n", F.lit(1)), "examples", "example", ["n"], "_rank"),
    ])
