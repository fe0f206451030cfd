"""Lineage closure and summary on hand-built knowledge, checked against a brute-force walk."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tracelake.operators import classify as cls
from tracelake.operators import lineage as lin

KSCHEMA = ("object_id bigint, process_name string, inputs array<string>, outputs array<string>, "
           "external_sources boolean, creates_tables boolean, reviewed boolean, updated_at timestamp")
STAMP = dt.datetime(2024, 1, 1)


def knowledge(spark, writers):
    """writers: list of (inputs, outputs); procedure i is named p<i>."""
    rows = [(i + 1, f"p{i + 1}", sorted(set(ins)), sorted(set(outs)), False, False, True, STAMP)
            for i, (ins, outs) in enumerate(writers)]
    return spark.createDataFrame(rows, KSCHEMA)


# --- brute force ----------------------------------------------------------------------

def graph(writers):
    edges = {(t, i) for ins, outs in writers for t in outs for i in ins if i != t}
    nodes = {n for ins, outs in writers for n in list(ins) + list(outs)}
    adj = {n: sorted({d for s, d in edges if s == n}) for n in nodes}
    return nodes, adj


def bfs(adj, root):
    dist, frontier, k = {}, [root], 0
    while frontier:
        k += 1
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = k
                    nxt.append(v)
        frontier = nxt
    return dist


def longest_simple(adj, root, node):
    best = None

    def walk(u, seen, length):
        nonlocal best
        for v in adj[u]:
            if v == node:
                best = max(best or 0, length + 1)
            if v not in seen:
                walk(v, seen | {v}, length + 1)
    walk(root, {root}, 0)
    return best


def brute_closure(writers):
    nodes, adj = graph(writers)
    reach = {n: bfs(adj, n) for n in nodes}
    on_cycle = {n for n in nodes if n in reach[n]}
    rows = {}
    for r in nodes:
        for n, d in reach[r].items():
            tainted = any((c == r or c in reach[r]) and (c == n or n in reach[c]) for c in on_cycle)
            rows[(r, n)] = (d, None if tainted else longest_simple(adj, r, n))
    return rows, on_cycle, reach


def brute_summary(writers):
    rows, on_cycle, reach = brute_closure(writers)
    nodes, adj = graph(writers)
    gens = {n: sum(1 for _, outs in writers if n in set(outs)) for n in nodes}
    out = {}
    for t in nodes:
        closure = reach[t]
        cyc = sorted(n for n in closure if n in on_cycle)
        depths = [rows[(t, n)][1] for n in closure]
        max_depth = None if cyc else max([d for d in depths if d is not None], default=0)
        origins = sorted(n for n in closure if gens[n] == 0)
        out[t] = (gens[t] == 0, gens[t], len(origins), tuple(origins), max_depth, bool(cyc), tuple(cyc))
    return out


CASES = {
    "golden": [(["stage_crm_clientes"], ["od_clientes"]),
               (["stage_pos_sales"], ["od_ventas", "od_clientes"])],
    "chain": [(["a"], ["b"]), (["b"], ["c"]), (["c"], ["d"])],
    "diamond": [(["a"], ["b"]), (["a"], ["c"]), (["b", "c"], ["d"]), (["a"], ["d"])],
    "self_read": [(["a", "b"], ["b"]), (["b"], ["c"])],
    "two_cycle": [(["a"], ["b"]), (["b"], ["a"]), (["x"], ["a"])],
    "cycle_off_chain": [(["s"], ["t"]), (["t"], ["u"]), (["u", "v"], ["v2"]), (["v2"], ["v"]),
                        (["v"], ["w"]), (["w"], ["u2"]), (["u2"], ["v"])],
    "no_inputs": [([], ["a"]), (["a"], ["b"]), ([], ["c"])],
    "wide": [([f"o{i}" for i in range(12)], ["hub"])] + [(["hub"], [f"d{i}"]) for i in range(6)],
}


# 0 forces the distributed join loops; the default searches root by root inside tasks
BOUNDS = [0, 1_000_000]


@pytest.mark.parametrize("bound", BOUNDS)
@pytest.mark.parametrize("case", sorted(CASES))
def test_closure_matches_brute_force(spark, case, bound):
    writers = CASES[case]
    closure, _, _ = lin.lineage_closure(knowledge(spark, writers), bound)
    got = {(r.root, r.node): (r.min_depth, r.max_depth) for r in closure.collect()}
    want, _, _ = brute_closure(writers)
    assert got == want


def random_writers(seed):
    """Procedures over few tables, so that some groups of tables depend on each other."""
    chance = random.Random(seed)
    return [([f"t{chance.randrange(16)}" for _ in range(chance.randrange(3))], [f"t{chance.randrange(12)}"]) for _ in range(14)]


@pytest.mark.parametrize("case", [*sorted(CASES), 1, 2, 3])
def test_summary_matches_brute_force(spark, case):
    writers = CASES.get(case) or random_writers(case)
    summary = lin.Lineage(knowledge(spark, writers)).summary
    got = {r.table_name: (r.is_origin, r.n_generators, r.n_origins, tuple(r.origins), r.max_depth,
                          r.has_cycle, tuple(r.cycle_nodes)) for r in summary.collect()}
    assert got == brute_summary(writers)


@pytest.mark.parametrize("case", ["self_read", "cycle_off_chain", "no_inputs", 1, 2])
def test_depths_and_chosen_tables_need_no_whole_summary(spark, case):
    writers = CASES.get(case) or random_writers(case)
    lineage, want = lin.Lineage(knowledge(spark, writers)), brute_summary(writers)
    assert {r.table_name: (r.is_origin, r.max_depth, r.has_cycle) for r in lineage.depths.collect()} == {
        t: (w[0], w[4], w[5]) for t, w in want.items()}
    chosen = sorted(want)[::2]
    got = {r.table_name: (r.is_origin, r.n_origins, tuple(r.origins), r.max_depth, r.has_cycle)
           for r in lineage.summary_of([*chosen, chosen[0].upper(), "absent"]).collect()}
    assert got == {t: (want[t][0], *want[t][2:6]) for t in chosen}
    assert "summary" not in vars(lineage)


def test_golden_case(spark):
    summary = lin.Lineage(knowledge(spark, CASES["golden"])).summary
    rows = {r.table_name: r for r in summary.collect()}
    assert rows["od_clientes"].origins == ["stage_crm_clientes", "stage_pos_sales"]
    assert rows["od_clientes"].max_depth == 1 and rows["od_clientes"].n_generators == 2
    assert rows["od_ventas"].origins == ["stage_pos_sales"] and rows["od_ventas"].max_depth == 1


def test_contribution_depth_is_one_more_than_deepest_input(spark):
    k = knowledge(spark, CASES["diamond"])
    lineage = lin.Lineage(k)
    contrib = lin.process_contribution(cls.generators_by_table(k), lineage.summary)
    got = {(r.table_name, r.process_name): r.contribution_depth for r in contrib.collect()}
    assert got == {("b", "p1"): 1, ("c", "p2"): 1, ("d", "p3"): 2, ("d", "p4"): 1}
    depth = {r.table_name: r.max_depth for r in lineage.summary.collect()}
    assert depth["d"] == max(v for (t, _), v in got.items() if t == "d")


@pytest.mark.parametrize("bound", BOUNDS)
def test_closure_is_transitive(spark, bound):
    writers = CASES["cycle_off_chain"]
    closure, _, _ = lin.lineage_closure(knowledge(spark, writers), bound)
    pairs = {(r.root, r.node) for r in closure.collect()}
    for a, b in pairs:
        for c, d in pairs:
            if b == c:
                assert (a, d) in pairs


def test_impact_is_reverse_closure(spark):
    writers = CASES["diamond"]
    k = knowledge(spark, writers)
    impact = lin.impact_closure(lin.table_graph(k), ["a", " B ", "absent"])
    got = {(r.name, r.affected): r.min_depth for r in impact.collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 1, ("a", "d"): 1, ("b", "d"): 1}


@pytest.mark.parametrize("bound", BOUNDS)
def test_empty_knowledge(spark, bound):
    closure, _, _ = lin.lineage_closure(knowledge(spark, []), bound)
    assert closure.count() == 0


def test_procedure_impact_lists_readers_downstream(spark):
    writers = CASES["diamond"]
    k = knowledge(spark, writers)
    names = ["a", "absent"]
    impact = lin.impact_closure(lin.table_graph(k), names)
    got = {(r.name, r.process_name): r.min_depth for r in lin.procedure_impact(k, impact, names).collect()}
    # a is read by p1, p2, p4 (distance 0); b, c, d are downstream at 1; p3 reads b and c
    assert got == {("a", "p1"): 0, ("a", "p2"): 0, ("a", "p4"): 0, ("a", "p3"): 1}


def test_summary_of_more_origins_than_one_block_and_of_two_groups(spark):
    many = [f"o{i:04}" for i in range(2 * lin.BLOCK + 70)]
    writers = [(many, ["a"]), (["a", "o0003", "y1", "x1"], ["b"]), (many[600:610] + ["x2"], ["x1"]), (["x1"], ["x2"]), (["y2"], ["y1"]), (["y1"], ["y2"])]
    rows = {r.table_name: r for r in lin.Lineage(knowledge(spark, writers)).summary.collect()}
    assert rows["a"].origins == rows["b"].origins == many and rows["b"].n_origins == len(many)
    assert rows["x2"].origins == many[600:610] and rows["y1"].origins == [] and rows["o0003"].origins == []
    assert rows["b"].cycle_nodes == ["x1", "x2", "y1", "y2"] and rows["y1"].cycle_nodes == ["y1", "y2"] and rows["a"].cycle_nodes == []


def test_origins_are_counted_without_their_names(spark):
    top = lin.top_origin_fanin(lin.Lineage(knowledge(spark, [(["a", "b"], ["t"]), (["a", "t", "u"], ["u", "v"]), (["v"], ["u"])])).summary)
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    assert "cycle_nodes" not in plan and "origin_blocks" not in plan
    assert [tuple(r) for r in top.collect()] == [(1, "t", 2, 1), (2, "u", 2, None), (3, "v", 2, None)]
