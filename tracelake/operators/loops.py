"""Driver-side iteration helpers for graph operators.

Each round is one or two Spark jobs over DataFrames; the only data that comes
back to the driver is a handful of numbers per round. Round results are
persisted (memory, spilling to disk) and every ``CHECKPOINT_EVERY`` rounds
written with a reliable ``checkpoint()`` to the shared folder named by
``spark.checkpoint.dir``. That bounds the plan, which would otherwise grow
with the number of rounds, and bounds what a lost executor costs: its
cached blocks are recomputed from at most ``CHECKPOINT_EVERY`` rounds of
lineage, starting from stored rows.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tracelake.session import checkpoint_dir

CHECKPOINT_EVERY = 1


def materialize(df: DataFrame, reliable: bool = True) -> DataFrame:
    """Persist ``df``; with ``reliable`` also checkpoint it eagerly and return the checkpointed frame.

    The frame is persisted before the checkpoint so that the checkpoint job
    reads the cached blocks instead of computing the plan a second time.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if not reliable:
        return kept
    checkpoint_dir(df.sparkSession)
    out = kept.checkpoint(eager=True)
    kept.unpersist(blocking=False)
    return out


def placed(df: DataFrame, *keys: str) -> DataFrame:
    """Keep ``df`` in the cache dealt out by ``keys``, so that rounds that join it on them don't send its rows again.

    A checkpoint forgets how its rows are dealt out, the cache doesn't. Call ``unpersist`` when the rounds are over.
    """
    kept = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys).persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()  # only a cache that is filled tells the planner how it is dealt out
    return kept


def store_packed(df: DataFrame) -> DataFrame:
    """Write ``df`` as compressed columns to the shared checkpoint folder and return the stored rows.

    For wide rows full of repeated names, which a checkpoint would write at their full length.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def round_frame(df: DataFrame, round_no: int) -> DataFrame:
    """Keep the result of loop round ``round_no``: persisted, reliably checkpointed every few rounds."""
    return materialize(df, reliable=round_no % CHECKPOINT_EVERY == 0)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
