"""Procedure and table classification from current knowledge, with rankings and counts.

All per-table figures come from one exploded ``roles`` frame (table, procedure,
role, flags), aggregated once per table; the nested table x procedure loop of
a naive implementation becomes one explode and one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.names import DOMAIN_DEFAULT, DOMAIN_RULES, file_safe, first_match, shorten_label
from tracelake.functions.stats import histogram, one_row_join, rank_first, top_k

GENERATOR = "generador"
USER = "usuario"
GENERATED = "generada"
ORIGIN = "origen"


def process_class(current: DataFrame) -> DataFrame:
    """Generator (writes some table) or user, with read/write counts and flags."""
    return current.select(
        "object_id", "process_name",
        F.when(F.size("outputs") > 0, F.lit(GENERATOR)).otherwise(F.lit(USER)).alias("process_type"),
        F.size("inputs").cast("int").alias("inputs_count"),
        F.size("outputs").cast("int").alias("outputs_count"),
        "external_sources", "creates_tables", "reviewed")


def generators_by_table(current: DataFrame) -> DataFrame:
    """One row per (written table, writer) with the writer's inputs and flags."""
    return current.select(F.explode("outputs").alias("table_name"), "object_id", "process_name",
                          "inputs", "external_sources", "creates_tables")


def table_process_roles(current: DataFrame, with_flags: bool = False) -> DataFrame:
    """Role of each procedure for each table it touches: generator if it writes it, else user."""
    roles = current.select(
        F.explode(F.array_union("outputs", "inputs")).alias("table_name"), "object_id",
        "outputs", "external_sources", "creates_tables")
    roles = roles.withColumn("role", F.when(F.array_contains("outputs", F.col("table_name")),
                                            F.lit(GENERATOR)).otherwise(F.lit(USER)))
    if with_flags:
        return roles.select("table_name", "object_id", "role", "external_sources", "creates_tables")
    return roles.select("table_name", "object_id", "role")


def table_counts(roles_with_flags: DataFrame) -> DataFrame:
    """Per table: generators, users, external generators, creating generators, and the class."""
    gen = F.col("role") == GENERATOR
    agg = roles_with_flags.groupBy("table_name").agg(
        F.count_if(gen).alias("n_generators"),
        F.count_if(F.col("role") == USER).alias("n_users"),
        F.count_if(gen & F.col("external_sources")).alias("n_external"),
        F.count_if(gen & F.col("creates_tables")).alias("n_creators"))
    return agg.withColumn("table_type", F.when(F.col("n_generators") > 0, F.lit(GENERATED))
                                          .otherwise(F.lit(ORIGIN)))


def table_class(counts: DataFrame, table_ids: DataFrame) -> DataFrame:
    """Table class with its master id; ``table_ids`` maps table_name -> table_id."""
    return (counts.join(table_ids.select("table_name", "table_id"), "table_name", "left")
                  .select("table_name", "table_id", "table_type", "n_generators", "n_users",
                          "n_external", "n_creators"))


def system_stats(tables: DataFrame, processes: DataFrame, generated_at) -> DataFrame:
    """One row of global counts; ``generated_at`` is the run's stamp (a column or a value)."""
    t = tables.agg(F.count(F.lit(1)).alias("total_tables"),
                   F.count_if(F.col("table_type") == GENERATED).alias("generated_tables"),
                   F.count_if(F.col("table_type") == ORIGIN).alias("origin_tables"))
    p = processes.agg(F.count(F.lit(1)).alias("total_processes"),
                      F.count_if(F.col("process_type") == GENERATOR).alias("generators"),
                      F.count_if(F.col("process_type") == USER).alias("users"))
    stamp = generated_at if not isinstance(generated_at, str) else F.lit(generated_at)
    if not hasattr(stamp, "cast"):
        stamp = F.lit(generated_at)
    return one_row_join(t, p).select("total_tables", "total_processes", "generated_tables",
                                     "origin_tables", "generators", "users",
                                     stamp.cast("timestamp").alias("generated_at"))


def class_counts(tables: DataFrame, processes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Value counts of table type, procedure type, creates flag and graph node type."""
    parts = [
        tables.select(F.lit("table_type").alias("dimension"), F.col("table_type").alias("value")),
        processes.select(F.lit("process_type").alias("dimension"), F.col("process_type").alias("value")),
        processes.select(F.lit("creates_tables").alias("dimension"),
                         F.when(F.col("creates_tables"), F.lit("true"))
                          .when(~F.col("creates_tables"), F.lit("false")).alias("value")),
        nodes.select(F.lit("node_type").alias("dimension"),
                     F.coalesce(F.col("node_type"), F.lit("unknown")).alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))


def process_complexity(processes: DataFrame, roles: DataFrame) -> DataFrame:
    """Procedures that play a role for at least one table, with class and counts."""
    active = roles.select("object_id").distinct()
    return (processes.join(active, "object_id", "left_semi")
                     .select("object_id", "process_name", "process_type", "inputs_count",
                             "outputs_count", "creates_tables"))


def risk_flags(tables: DataFrame, processes: DataFrame, max_users: int = 20,
               max_inputs: int = 8) -> DataFrame:
    """Hot tables (users > max_users) and complex procedures (inputs > max_inputs)."""
    hot = tables.where(F.col("n_users") > max_users).select(
        F.lit("hot_table").alias("kind"), F.col("table_name").alias("ref"),
        F.col("table_name").alias("name"), F.col("n_users").cast("bigint").alias("metric"))
    cplx = processes.where(F.col("inputs_count") > max_inputs).select(
        F.lit("complex_process").alias("kind"), F.col("object_id").cast("string").alias("ref"),
        F.col("process_name").alias("name"), F.col("inputs_count").cast("bigint").alias("metric"))
    return hot.unionByName(cplx)


def top_used_tables(tables: DataFrame, k: int = 10) -> DataFrame:
    return top_k(tables, [F.col("n_users").desc(), F.col("table_name").asc()], k) \
        .select("rank", "table_name", "n_users")


def top_generated_tables(tables: DataFrame, k: int = 10) -> DataFrame:
    return top_k(tables.where(F.col("n_generators") > 0),
                 [F.col("n_generators").desc(), F.col("table_name").asc()], k) \
        .select("rank", "table_name", "n_generators", "n_users", "n_external", "n_creators")


def top_complex_processes(processes: DataFrame, k: int = 10) -> DataFrame:
    return top_k(processes, [F.col("inputs_count").desc(), F.col("process_name").asc(),
                             F.col("object_id").asc()], k) \
        .select("rank", "object_id", "process_name", "inputs_count", "outputs_count")


def top_origin_tables(tables: DataFrame, k: int = 15) -> DataFrame:
    origins = tables.where((F.col("table_type") == ORIGIN) & (F.col("n_users") > 0))
    return top_k(origins, [F.col("n_users").desc(), F.col("table_name").asc()], k) \
        .select("rank", "table_name", "n_users")


def external_processes(processes: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` external loaders by object_id, with the total number of them."""
    ext = processes.where(F.col("external_sources"))
    total = ext.agg(F.count(F.lit(1)).alias("n_total"))
    head = top_k(ext, [F.col("object_id").asc()], k)
    return one_row_join(head, total).select("rank", "object_id", "process_name", "inputs_count",
                                            "outputs_count", "n_total")


def users_histogram(tables: DataFrame, bins: int = 20) -> DataFrame:
    return histogram(tables, "n_users", bins)


def prefix_counts(tables: DataFrame, k: int = 10) -> DataFrame:
    """Prefixes (text before the first '_') of table names that contain '_'."""
    named = tables.where(F.col("table_name").contains("_"))
    counts = (named.select(F.substring_index("table_name", "_", 1).alias("prefix"))
                   .groupBy("prefix").agg(F.count(F.lit(1)).alias("n")))
    return rank_first(counts, [F.col("n").desc(), F.col("prefix").asc()], k, keys=["prefix"]) \
        .select("prefix", "n", "rank")


def domain_counts(tables: DataFrame, rules=DOMAIN_RULES, default: str = DOMAIN_DEFAULT) -> DataFrame:
    """Business domain by keyword rules (first match wins) and tables per domain."""
    return (tables.select(first_match(F.lower("table_name"), rules, default).alias("domain"))
                  .groupBy("domain").agg(F.count(F.lit(1)).alias("n")))


def label_shorten(tables: DataFrame, max_chars: int = 30) -> DataFrame:
    return tables.select(F.col("table_name").alias("name"),
                         shorten_label("table_name", max_chars).alias("label"),
                         file_safe("table_name").alias("file_name"))
