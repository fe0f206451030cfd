"""Extraction rounds of chosen sizes over a made-up extract: what each takes, what it saves, how a run goes on."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tracelake.plans import jobs
from tracelake.sources.catalog import SYS_OBJECTS

RSCHEMA = "reply_id bigint, object_id bigint, process_name string, received_at timestamp, reply string"
KSCHEMA = ("object_id bigint, process_name string, inputs array<string>, outputs array<string>, "
           "external_sources boolean, creates_tables boolean, reviewed boolean, updated_at timestamp")
VALID = '{"inputs": ["od_a"], "outputs": ["od_b"]}'


def t(day):
    return dt.datetime(2025, 3, day)


@pytest.fixture(scope="module")
def extract(spark, run_dir):
    """Made-up procedures 1 to 6: 1 is reviewed, 2 to 4 have valid replies, 5 a broken one, 6 none."""
    base = os.path.join(run_dir, "rounds-extract")
    defaults = {"bigint": 0, "string": "P ", "timestamp": t(1), "boolean": False, "int": 0}
    rows = [tuple({"object_id": i, "name": f"sp_{9 - i}"}.get(f.name, defaults[f.dataType.simpleString()]) for f in SYS_OBJECTS.fields)
            for i in range(1, 7)]
    spark.createDataFrame(rows, SYS_OBJECTS).write.parquet(f"{base}/sys_objects.parquet")
    known = [(1, "sp_8", ["od_x"], [], False, False, True, t(1)), (2, "sp_7", ["od_y"], [], False, False, False, t(1))]
    spark.createDataFrame(known, KSCHEMA).write.parquet(f"{base}/proc_knowledge.parquet")
    replies = [(i, i, "sp", t(i), VALID) for i in (2, 3, 4)] + [(12, 2, "sp", t(2), VALID), (13, 3, "sp", t(9), "{"), (5, 5, "sp", t(5), "")]
    spark.createDataFrame(replies, RSCHEMA).write.parquet(f"{base}/extract_replies.parquet")
    return base


def rows_of(df):
    return {(r["round"], r.object_id, r.outcome, r.reply_id) for r in df.collect()}


def test_a_stopped_run_goes_on_without_loss(spark, extract, run_dir):
    out = os.path.join(run_dir, "rounds-b")
    jobs.extraction_rounds(spark, extract, out, sizes=(4,))
    got = rows_of(jobs.extraction_rounds(spark, extract, out, sizes=(None,), resume=True))
    assert got == {(1, 6, "no_reply", None), (1, 5, "failed", None), (1, 2, "done", 12)}
    again = rows_of(jobs.extraction_rounds(spark, extract, out, sizes=(4,)))
    assert {(o, s) for _, o, s, _ in again} == {(6, "no_reply"), (5, "failed"), (4, "done"), (3, "done")}
