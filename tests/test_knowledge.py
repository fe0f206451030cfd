"""Knowledge operators on small made-up rows: current rows, reply parsing, upserts, refresh idempotence."""

from __future__ import annotations

import datetime as dt

from tracelake.operators import knowledge as kn

RSCHEMA = "reply_id bigint, object_id bigint, process_name string, received_at timestamp, reply string"
KSCHEMA = ("object_id bigint, process_name string, inputs array<string>, outputs array<string>, "
           "external_sources boolean, creates_tables boolean, reviewed boolean, updated_at timestamp")


def t(day):
    return dt.datetime(2025, 1, day)


def test_current_takes_latest_row_and_cleans_lists(spark):
    raw = spark.createDataFrame([
        (1, "sp_a", [" OD_X ", "od_x", "", None, "#tmp_1"], ["od_y"], False, False, True, t(1)),
        (1, "sp_a", ["od_z"], None, True, False, True, t(3)),
        (2, "sp_b", None, ["Od_W "], False, True, False, t(2)),
        (2, "sp_b", None, ["Od_W "], False, True, False, t(2)),
    ], KSCHEMA)
    rows = {r.object_id: r for r in kn.knowledge_current(raw).collect()}
    assert rows[1].inputs == ["od_z"] and rows[1].outputs == [] and rows[1].external_sources
    assert rows[2].inputs == [] and rows[2].outputs == ["od_w"]
    older = kn.knowledge_current(raw.where("updated_at < '2025-01-02'")).collect()[0]
    assert older.inputs == ["#tmp_1", "od_x"]


def test_reply_parse_error_classes(spark):
    # made-up extractor replies covering fences, prose, cut-off text, empty text and odd keys
    fence = "```"
    replies = [
        (1, 10, "sp_a", t(1), '{"inputs": ["OD_A", " od_b "], "outputs": ["od_c"], '
                             '"external_sources": true, "creates_tables": false}'),
        (2, 11, "sp_b", t(1), f'Here it is:\n{fence}json\n{{"inputs": [], "outputs": ["od_d"]}}\n{fence}\nbye'),
        (3, 12, "sp_c", t(1), f'{fence}\n{{"inputs": ["od_e"], "outputs": [], "extra": 1}}\n{fence}'),
        (4, 13, "sp_d", t(1), '{"inputs": ["od_f"], "outp'),
        (5, 14, "sp_e", t(1), "   \n "),
        (6, 15, "sp_f", t(1), None),
        (7, 16, "sp_g", t(1), "no json at all"),
        (7, 16, "sp_g", t(1), "no json at all"),
        (8, 17, "sp_h", t(1), '{"inputs": ["od_a"]} extra }'),
        (9, 18, "sp_i", t(1), '{"inputs": []} {"outputs": []}'),
        (10, 19, "sp_j", t(1), '{"inputs": []}] }'),
        (11, 20, "sp_k", t(1), '{"inputs": []}, {"outputs": []}'),
        (12, 21, "sp_l", t(1), '{"inputs": []}, "x": {"outputs": []}'),
    ]
    got = {r.reply_id: r for r in kn.reply_parse(spark.createDataFrame(replies, RSCHEMA)).collect()}
    assert len(got) == 12
    assert got[1].error is None and got[1].inputs == ["od_a", "od_b"] and got[1].external_sources
    assert got[2].error is None and got[2].outputs == ["od_d"] and not got[2].creates_tables
    assert got[3].error is None and got[3].inputs == ["od_e"]
    assert got[4].error == "malformed" and got[4].inputs == []
    assert got[5].error == "empty" and got[6].error == "empty"
    assert all(got[i].error == "malformed" for i in range(7, 13))


def test_upsert_replaces_adds_and_is_idempotent(spark):
    current = spark.createDataFrame([
        (10, "sp_a", ["od_old"], ["od_t"], False, False, True, t(5)),
        (20, "sp_b", ["od_keep"], [], False, False, True, t(1)),
    ], KSCHEMA)
    replies = spark.createDataFrame([
        (1, 10, "sp_a", t(2), '{"inputs": ["od_new"], "outputs": ["od_t"]}'),
        (2, 10, "sp_a", t(3), '{"inputs": ["od_newer"], "outputs": ["od_t"]}'),
        (3, 30, " sp_c ", t(4), '{"inputs": [], "outputs": ["od_c"], "creates_tables": true}'),
        (4, 20, "sp_b", t(9), '{"inputs": ['),
    ], RSCHEMA)
    parsed = kn.reply_parse(replies)
    once = kn.knowledge_upsert(current, parsed)
    rows = {r.object_id: r for r in once.collect()}
    assert rows[10].inputs == ["od_newer"] and rows[10].updated_at == t(3) and rows[10].process_name == "sp_a"
    assert rows[20].inputs == ["od_keep"]
    assert rows[30].process_name == "sp_c" and rows[30].creates_tables and rows[30].reviewed
    twice = kn.knowledge_upsert(once, parsed)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_request_table_cuts_code(spark):
    pending = spark.createDataFrame([(1, "sp_a", "x" * 12005), (2, "sp_b", None), (3, "sp_c", "ñ" * 10)],
                                    "object_id bigint, process_name string, body string")
    rows = {r.object_id: r for r in kn.request_table(pending).collect()}
    assert len(rows[1].code) == 12000 and rows[1].truncated
    assert rows[2].code == "" and not rows[2].truncated
    assert rows[3].code == "ñ" * 10 and "sp_c" in rows[3].request and rows[3].code in rows[3].request
