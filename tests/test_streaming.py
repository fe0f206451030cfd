"""Streaming reply upsert: a restart over more files ends in the same table as one run over all of them."""

from __future__ import annotations

import datetime as dt
import os

from tracelake.streaming.replies import failed_replies, final_knowledge, start_reply_stream

RSCHEMA = "reply_id bigint, object_id bigint, process_name string, received_at timestamp, reply string"
KSCHEMA = ("object_id bigint, process_name string, inputs array<string>, outputs array<string>, "
           "external_sources boolean, creates_tables boolean, reviewed boolean, updated_at timestamp")


def t(day):
    return dt.datetime(2025, 2, day)


# made-up extractor replies: a late one, a repeated delivery, a broken one and a new procedure
FIRST = [(1, 10, "sp_a", t(5), '{"inputs": ["od_x"], "outputs": ["od_t"]}'),
         (2, 20, "sp_b", t(6), '{"inputs": ["od_y"], "outputs": []}')]
SECOND = [(3, 10, "sp_a", t(3), '{"inputs": ["od_late"], "outputs": ["od_t"]}'),
          (2, 20, "sp_b", t(6), '{"inputs": ["od_y"], "outputs": []}'),
          (4, 30, " sp_c ", t(7), '```json\n{"inputs": [], "outputs": ["od_c"]}\n```'),
          (5, 20, "sp_b", t(9), '{"inputs": [')]


def run(spark, folder, root, initial, batches, **options):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RSCHEMA).write.parquet(os.path.join(folder, f"part{i}.parquet"))
        start_reply_stream(spark, os.path.join(folder, "*.parquet"), root, initial, **options).awaitTermination()
    return {r.object_id: tuple(r) for r in final_knowledge(spark, root).collect()}


def test_restart_matches_single_run(spark, run_dir):
    initial = spark.createDataFrame([(10, "sp_a", ["od_old"], ["od_t"], False, False, True, t(1)),
                                     (20, "sp_b", ["od_keep"], [], False, False, True, t(8))], KSCHEMA)
    base = os.path.join(run_dir, "stream")
    split = run(spark, os.path.join(base, "in-split"), os.path.join(base, "state-split"), initial, [FIRST, SECOND])
    whole = run(spark, os.path.join(base, "in-whole"), os.path.join(base, "state-whole"), initial,
                [FIRST + SECOND])
    assert split == whole
    assert split[10][2] == ["od_x"] and split[10][7] == t(5)
    assert split[20][2] == ["od_keep"]
    assert split[30][1] == "sp_c" and split[30][3] == ["od_c"] and split[30][6]


def test_names_and_errors_do_not_depend_on_batches(spark, run_dir):
    """A row that replies add carries the name of the winning reply, and all errors stay readable."""
    initial = spark.createDataFrame([], KSCHEMA)
    batches = [[(1, 10, "sp_new", t(9), '{"outputs": ["od_t"]}'), (2, 10, "sp_x", t(9), "")],
               [(3, 10, "sp_old", t(3), '{"outputs": ["od_u"]}'), (4, 11, "sp_y", t(4), "no json")]]
    base = os.path.join(run_dir, "names")
    split = run(spark, os.path.join(base, "a"), os.path.join(base, "b"), initial, batches)
    turned = run(spark, os.path.join(base, "c"), os.path.join(base, "d"), initial, batches[::-1])
    whole = run(spark, os.path.join(base, "e"), os.path.join(base, "f"), initial, [batches[0] + batches[1]])
    assert split == turned == whole and split[10][1] == "sp_new"
    assert {r.reply_id for r in failed_replies(spark, os.path.join(base, "b")).collect()} == {2, 4}


def test_batches_add_to_the_log_until_they_are_merged(spark, run_dir):
    """A batch leaves the snapshot alone; merging it at any point gives the same table."""
    initial = spark.createDataFrame([(10, "sp_a", ["od_old"], ["od_t"], False, False, True, t(1))], KSCHEMA)
    base = os.path.join(run_dir, "log")
    logged = run(spark, os.path.join(base, "a"), os.path.join(base, "b"), initial, [FIRST, SECOND])
    merged = run(spark, os.path.join(base, "c"), os.path.join(base, "d"), initial, [FIRST, SECOND], merge_every=1)
    assert logged == merged and logged[10][2] == ["od_x"]
    assert len(os.listdir(os.path.join(base, "b", "knowledge"))) == 1
    assert len(os.listdir(os.path.join(base, "d", "knowledge"))) == 3
