"""Compare a Spark DataFrame with the rows of a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

EXTRACT_TABLES = ["sys_types", "sys_objects", "sys_columns", "sys_dependencies", "sys_modules",
                  "proc_knowledge", "extract_replies"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every extract table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXTRACT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, show: int = 5) -> str:
    extra = list((spark_rows - duck_rows).elements())[:show]
    missing = list((duck_rows - spark_rows).elements())[:show]
    return (f"spark {sum(spark_rows.values())} rows, sql {sum(duck_rows.values())} rows; "
            f"only in spark {extra}; only in sql {missing}")
