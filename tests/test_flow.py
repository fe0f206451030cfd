"""Data flow, run order and nested reads and writes against plain searches, with cycles."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tracelake.operators import knowledge as kn, masters

STAMP = dt.datetime(2024, 1, 1)


def knowledge(spark, writers):
    """writers: list of (inputs, outputs) in any order of ids."""
    rows = [(i, f"p{i}", sorted(set(ins)), sorted(set(outs))) for i, (ins, outs) in writers.items()]
    return spark.createDataFrame(rows, "object_id bigint, process_name string, inputs array<string>, outputs array<string>")


def reach(edges, nodes):
    """For each node, all nodes that one or more edges lead to."""
    out = {n: {b for a, b in edges if a == n} for n in nodes}
    for k in nodes:
        for n in nodes:
            if k in out[n]:
                out[n] |= out[k]
    return out


def random_flow(seed, procs=9, tables=9):
    chance = random.Random(seed)
    edges = set()
    for i in range(procs):
        edges |= {(f"t{chance.randrange(tables)}", f"sp_{i}", "LEE") for _ in range(chance.randrange(3))}
        edges |= {(f"sp_{i}", f"t{chance.randrange(tables)}", "ESCRIBE") for _ in range(chance.randrange(3))}
    return sorted(edges | {("sp_0", "t0", "USA"), ("sp_1", "u", "USA")} - {("sp_0", "t0", "ESCRIBE")})


def test_lookup_and_context_of_procedures(spark):
    master = spark.createDataFrame([("SP_00001", "a", "x", True), ("SP_00002", "b", "y", True)],
                                   "process_id string, process_name string, body string, has_code boolean")
    got = masters.process_lookup(master, ["SP_00001", " sp_00001", "SP_1", "", None, "SP_00002", "SP_00002"])
    assert sorted((r.asked, r.process_name) for r in got.collect()) == [(" sp_00001", "a"), ("SP_00001", "a"), ("SP_00002", "b")]
    objects = spark.createDataFrame([(1, "p", "P "), (2, "p", "P "), (3, "q", "P"), (4, "t", "U ")], "object_id bigint, name string, type string")
    code = spark.createDataFrame([(1, "é" * 5), (2, "é" * 6)], "object_id bigint, body string")
    got = {r.object_id: tuple(r)[1:] for r in kn.process_context(objects, code, max_chars=5).collect()}
    assert got == {1: ("p", True, False, "é" * 5), 2: ("p", True, True, "é" * 5), 3: ("q", False, False, "-- No hay código disponible")}
