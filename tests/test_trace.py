"""Upstream trees of a small made-up estate."""

from __future__ import annotations

from tracelake.operators import trace
from tracelake.operators.loops import placed

KSCHEMA = "object_id bigint, inputs array<string>, external_sources boolean, creates_tables boolean"


def test_paths_run_from_the_root_to_the_node(spark):
    formers = spark.createDataFrame([("t", 1, "sp_1"), ("a", 2, "sp_2"), ("a", 3, "sp_3")],
                                    "table_name string, object_id bigint, process_name string")
    knowledge = spark.createDataFrame([(1, ["a", "b"], False, False), (2, ["c", "t"], True, False)], KSCHEMA)
    levels = trace.upstream_levels(["t"], formers, knowledge)
    assert {(r.table_name, r.level, tuple(r.path)) for r in levels.collect()} == {
        ("t", 0, ("T:t",)),
        ("a", 1, ("T:t", "SP:sp_1", "T:a")),
        ("b", 1, ("T:t", "SP:sp_1", "T:b")),
        ("c", 2, ("T:t", "SP:sp_1", "T:a", "SP:sp_2", "T:c"))}
    nodes = {(r.node_kind, r.name): r.path for r in trace.upstream_trace(levels, formers, knowledge).collect()}
    assert set(nodes) == {("TABLA_ORIGEN", "b"), ("TABLA_ORIGEN", "c"), ("SP_FORMADOR", "sp_1"),
                          ("SP_FORMADOR", "sp_2"), ("SP_SIN_METADATA", "sp_3")}
    assert nodes["SP_SIN_METADATA", "sp_3"] == ["T:t", "SP:sp_1", "T:a", "SP:sp_3"]


def test_levels_without_paths_are_the_same(spark):
    formers = spark.createDataFrame([("t", 1, "sp_1"), ("a", 2, "sp_2"), ("b", 2, "sp_2")],
                                    "table_name string, object_id bigint, process_name string")
    knowledge = spark.createDataFrame([(1, ["a", "b"], False, False), (2, ["c", "t", "b"], True, False)], KSCHEMA)
    levels = trace.upstream_levels(["t", "none"], formers, knowledge, with_path=False)
    assert levels.columns == ["root", "table_name", "level"]
    assert sorted(map(tuple, levels.collect())) == [("none", "none", 0), ("t", "a", 1), ("t", "b", 1), ("t", "c", 2), ("t", "t", 0)]


def test_placed_rows_are_not_sent_again(spark):
    """Only the other side of a join is dealt out."""
    rows = placed(spark.range(1000).selectExpr("cast(id % 100 as string) as name", "id"), "name")
    other = spark.range(50).selectExpr("cast(id as string) as name")
    joined = rows.join(other.hint("shuffle_hash"), "name")
    assert joined.count() == 500
    plan = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert "Exchange" not in plan
    rows.unpersist()
