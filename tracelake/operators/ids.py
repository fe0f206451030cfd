"""Dense sequential ids over sorted names without a single-partition window.

Names are range-partitioned and sorted within partitions; each row's position
inside its partition comes from ``monotonically_increasing_id`` (partition
index in the upper bits, row index in the lower 33 bits). The sorted frame is
checkpointed once, so the range bounds (chosen by sampling) are fixed before
the per-partition counts are taken; offsets are a cumulative sum over one row
per partition, a table bounded by the partition count, hence broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.session import checkpoint_dir

_ROW_BITS = 33


def assign_sequential_ids(names: DataFrame, name_col: str, id_col: str = "seq",
                          partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``name_col`` 1..n in code-point order.

    Output: ``name_col`` and ``id_col`` (bigint). Spark orders strings by
    their UTF-8 bytes, which is code-point order.
    """
    spark = names.sparkSession
    checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    mid = F.monotonically_increasing_id()
    ranged = (distinct.repartitionByRange(partitions, name_col)
                      .sortWithinPartitions(name_col)
                      .select(name_col,
                              F.shiftright(mid, _ROW_BITS).alias("_pid"),
                              mid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_pos"))
                      .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .select(name_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1)
                          .cast("bigint").alias(id_col)))


def format_id(seq_col: str, prefix: str, digits: int = 5):
    """'<prefix>' + number zero-padded to at least ``digits`` digits (longer numbers kept whole)."""
    return F.format_string(f"{prefix}%0{digits}d", F.col(seq_col))
