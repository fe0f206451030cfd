"""Exact deduplication: group texts by a 128-bit content hash, compare bytes inside the groups.

Everything is DataFrame work. The text itself is a grouping key beside its hash, so Spark's hash
aggregation compares the bytes of texts that share a hash, and copies collapse before the shuffle:
a group of copies that holds a third of all rows reaches the network as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def content_hash(text: Column) -> Column:
    """128 bits of the text's UTF-8 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Output: id, keep_id (largest id among equal texts), group_size, kept (this id stays),
    text_sha256. A null text counts as empty. Rows with a null id belong to their group but are
    kept only if the whole group has none (keep_id is then null). An id that occurs in several rows
    of the largest id is marked kept in each of them; ``keep_one`` picks a single row. Other columns
    of ``docs`` are ignored. Texts that only share ``hash_of`` fall into different groups.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    groups = (rows.groupBy(hash_of(F.col("text")).alias("h"), F.col("text"))
                  .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                  .select(F.col("h").alias("gh"), digest.alias("gs"), "keep_id", "group_size"))
    members = rows.select("doc_id", hash_of(F.col("text")).alias("h"), digest.alias("text_sha256"))
    return (members.join(groups, (F.col("h") == F.col("gh")) & (F.col("text_sha256") == F.col("gs")))
                   .select("doc_id", "keep_id", "group_size",
                           F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one per distinct text, the one with the largest id.

    All columns are returned unchanged. Of repeated rows with the same id, one stays. Spark limits
    each group to one row before the shuffle too, so large groups of copies don't meet in one task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rank = _free_name("rank", docs)
    same = Window.partitionBy(content_hash(text), text).orderBy(F.col(id_col).desc_nulls_last())
    return docs.withColumn(rank, F.row_number().over(same)).where(F.col(rank) == 1).drop(rank)


def _free_name(base: str, df: DataFrame) -> str:
    taken = {c.lower() for c in df.columns}
    while base in taken:
        base = "_" + base
    return base
