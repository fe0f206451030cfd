"""Structure audit of the column dictionary: width, nullability, types and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.names import table_category
from tracelake.functions.stats import histogram, one_row_join, top_k


def table_profile(columns: DataFrame) -> DataFrame:
    """Per table: width, nullable columns, distinct types, nullable share and name category."""
    agg = columns.groupBy("object_id").agg(
        F.first("table_name").alias("table_name"),
        F.count(F.lit(1)).alias("n_columns"),
        F.count_if("is_nullable").alias("n_nullable"),
        F.count_distinct("data_type").alias("n_types"))
    return agg.select("object_id", "table_name", "n_columns", "n_nullable", "n_types",
                      (F.col("n_nullable") * F.lit(100.0) / F.col("n_columns")).alias("pct_nullable"),
                      table_category("table_name").alias("category"))


def type_counts(columns: DataFrame) -> DataFrame:
    """Columns per data type (exact type name)."""
    return columns.groupBy("data_type").agg(F.count(F.lit(1)).alias("n"))


def type_counts_topn(counts: DataFrame, k: int = 10, other: str = "OTROS") -> DataFrame:
    """The ``k`` most used types plus one row summing all others (only when there are others)."""
    head = top_k(counts, [F.col("n").desc(), F.col("data_type").asc()], k)
    rest = (counts.join(F.broadcast(head.select("data_type")), "data_type", "left_anti")
                  .agg(F.count(F.lit(1)).alias("_m"), F.sum("n").alias("n"))
                  .where(F.col("_m") > 0)
                  .select(F.lit(k + 1).cast("int").alias("rank"), F.lit(other).alias("data_type"),
                          F.col("n").cast("bigint").alias("n")))
    return head.select("rank", "data_type", "n").unionByName(rest)


def type_shares(columns: DataFrame, text_marker: str = "char", date_marker: str = "date",
                alert_pct: float = 70.0) -> DataFrame:
    """Share of text-typed and date-typed columns; alert when text exceeds ``alert_pct``."""
    agg = columns.agg(F.count(F.lit(1)).alias("n_columns"),
                      F.count_if(F.col("data_type").contains(text_marker)).alias("_t"),
                      F.count_if(F.col("data_type").contains(date_marker)).alias("_d"))
    pct_t = F.coalesce(F.try_divide(F.col("_t") * F.lit(100.0), F.col("n_columns")), F.lit(0.0))
    pct_d = F.coalesce(F.try_divide(F.col("_d") * F.lit(100.0), F.col("n_columns")), F.lit(0.0))
    return agg.select("n_columns", pct_t.alias("pct_text"), pct_d.alias("pct_date"),
                      (pct_t > alert_pct).alias("text_alert"))


def wide_tables(profile: DataFrame, k: int = 20, min_columns: int = 50) -> DataFrame:
    """The ``k`` widest tables, with the count of all tables above ``min_columns``."""
    head = top_k(profile, [F.col("n_columns").desc(), F.col("table_name").asc(),
                           F.col("object_id").asc()], k)
    n_over = profile.agg(F.count_if(F.col("n_columns") > min_columns).alias("n_over_50"))
    return one_row_join(head, n_over).select(
        "rank", "object_id", "table_name", "n_columns",
        (F.col("n_columns") > min_columns).alias("over_50"), "n_over_50")


def width_histogram(profile: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(profile, "n_columns", bins)


def widest_table(profile: DataFrame) -> DataFrame:
    """The single widest table (ties: smallest name)."""
    return top_k(profile, [F.col("n_columns").desc(), F.col("table_name").asc()], 1) \
        .select("table_name", "n_columns")
