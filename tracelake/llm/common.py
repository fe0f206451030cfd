"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.session import checkpoint_dir


def portions(texts: pa.Array, most: int = 2 << 20) -> list[tuple[int, int]]:
    """(start, length) of runs of texts with about ``most`` bytes each; a longer text may stand in any of them."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    number = (np.cumsum(sizes) - sizes) // most
    starts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    return [(a, b - a) for a, b in zip(starts, starts[1:])]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the stored rows, free of lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fold(id_col: str = "doc_id") -> Column:
    """0, 1 or 2 from the id alone; rows of fold 1 are held out of every training set. Null for a null id."""
    return F.crc32(F.col(id_col).cast("string")) % 3


def held_out(id_col: str = "doc_id") -> Column:
    return F.coalesce(fold(id_col) == 1, F.lit(False))


def map_batches(df: DataFrame, schema: str, work: Callable[..., dict[str, list]],
                setup: Callable[[], object] | None = None, by: str = "text",
                most: int = 8 << 20) -> DataFrame:
    """Apply ``work`` to the columns of each Arrow batch of ``df``, in portions of about ``most``
    bytes of the text column ``by``.

    ``work`` takes {column: Arrow array} and returns {column: list or array of values} for ``schema``.
    With ``setup``, what it returns once per task is passed to ``work`` as second argument.
    """
    arrow = df.sparkSession.createDataFrame([], schema).schema
    names = [f.name for f in arrow.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        target = to_arrow_schema(arrow)
        state = (setup(),) if setup else ()
        for batch in batches:
            for start, length in portions(batch.column(by), most) if by in batch.schema.names else [(0, len(batch))]:
                part = batch.slice(start, length)
                out = work(dict(zip(part.schema.names, part.columns)), *state)
                yield pa.RecordBatch.from_arrays([pa.array(out[n], type=target.field(n).type) for n in names], schema=target)

    return df.mapInArrow(run, schema)
