"""Small statistical building blocks: equal-width histograms, ranked top-k, quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a global (one-row) aggregate to every row of ``df``.

    A global aggregate has exactly one row, so broadcasting it is bounded by
    construction; the join runs map-side on ``df``.
    """
    return (df.withColumn("_one", F.lit(1))
              .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
              .drop("_one"))


def histogram(df: DataFrame, x: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max] of ``x``; the last bin is closed.

    Output: bin, bin_lo, bin_hi, n with one row per bin 0..bins-1, empty bins
    included. When min = max every value lands in bin 0 and the width is 0.
    """
    values = df.select(F.col(x).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = one_row_join(values, bounds).select(
        F.when(F.col("w") > 0,
               F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")), F.lit(bins - 1)))
         .otherwise(F.lit(0)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    grid = one_row_join(spark.range(bins).select(F.col("id").cast("int").alias("bin")), bounds)
    return (grid.join(counts, "bin", "left")
                .select("bin",
                        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
                        (F.col("lo") + F.col("bin") * F.col("w") + F.col("w")).alias("bin_hi"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based rank (TakeOrderedAndProject, then k rows ranked)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_first(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank",
               keys: Sequence[str] | None = None) -> DataFrame:
    """All rows of ``df``; the first ``k`` in ``order`` carry rank 1..k, the others null.

    ``keys`` identify a row (non-null columns); the k ranked rows are joined
    back on them by broadcast, a side bounded by k.
    """
    keys = list(keys or df.columns)
    head = top_k(df, order, k, "_r").select(*keys, "_r")
    return (df.join(F.broadcast(head), keys, "left")
              .withColumn(rank_col, F.col("_r").cast("int")).drop("_r"))
