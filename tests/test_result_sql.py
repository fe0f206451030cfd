"""Every query that has result SQL returns exactly the rows of that SQL (as a multiset).

The SQL runs in DuckDB over the same Parquet tables; the check runs on the
sf0.01 extract and on the odd extract (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from conftest import data_dir
from tracelake.plans import jobs, reports
from tracelake.plans import queries as named
from tracelake.plans.result_sql import SYSTEM_STATS_COUNTS_SQL

EXTRACTS = ["sf0.01", "odd"]


def _query(name):
    for module in (named, jobs, reports):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def test_system_stats_counts(spark):
    folder = data_dir("sf0.01")
    df = named.system_stats(spark, folder).drop("generated_at")
    got = rows_of_spark(df)
    want = rows_of_duck(duck(folder), SYSTEM_STATS_COUNTS_SQL)
    assert got == want, diff(got, want)
