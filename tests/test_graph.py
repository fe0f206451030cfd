"""Graph, path and network operators on small hand-built graphs, checked against brute force."""

from __future__ import annotations

import pytest

from tracelake.operators import graph as g
from tracelake.operators import network as net
from tracelake.plans.estate import Estate

# A made-up read/write graph: tables t*, procedures sp_*; sp_b both reads and declares t2,
# which gives the two-node cycle t2 -> sp_b -> t2.
EDGES = [
    ("t1", "sp_a", "LEE"), ("sp_a", "t2", "ESCRIBE"), ("t2", "sp_b", "LEE"), ("sp_b", "t3", "ESCRIBE"),
    ("sp_b", "t2", "USA"), ("t3", "sp_c", "LEE"), ("t1", "sp_c", "LEE"), ("sp_c", "t4", "ESCRIBE"),
    ("t5", "sp_d", "LEE"), ("sp_d", "t4", "ESCRIBE"), ("sp_e", "t6", "USA"),
]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "src string, dst string, relation string")


def adjacency():
    adj = {}
    for s, d, _ in EDGES:
        adj.setdefault(s, []).append(d)
        adj.setdefault(d, [])
    return adj


def all_simple_paths(adj, source, max_edges):
    out = []

    def walk(path):
        if len(path) - 1 >= max_edges:
            return
        for v in adj[path[-1]]:
            if v not in path:
                out.append(path + [v])
                walk(path + [v])
    walk([source])
    return out


def test_neighbors(edges):
    rows = {(r.name, r.direction, r.neighbor, r.relation, r.is_root, r.is_leaf)
            for r in g.neighbors(edges, [" T2 ", "sp_e", "absent"]).collect()}
    assert rows == {("t2", "in", "sp_a", "ESCRIBE", False, False), ("t2", "in", "sp_b", "USA", False, False),
                    ("t2", "out", "sp_b", "LEE", False, False), ("sp_e", "out", "t6", "USA", True, False)}


def test_incident_edges_is_a_bag(spark):
    loop = spark.createDataFrame([("x", "x", "USA"), ("y", "x", "LEE")], "src string, dst string, relation string")
    rows = sorted(tuple(r) for r in g.incident_edges(loop, "x").collect())
    assert rows == [("in", "x", "x", "USA"), ("in", "y", "x", "LEE"), ("out", "x", "x", "USA")]


def test_ego_subgraph_is_induced(edges):
    rows = {tuple(r) for r in g.ego_subgraph(edges, "sp_b").collect()}
    v = {"sp_b", "t2", "t3"}
    assert rows == {e for e in EDGES if e[0] in v and e[1] in v}
    assert g.ego_subgraph(edges, "absent").count() == 0


def test_roots_and_leaves(edges):
    nodes = g.graph_nodes(edges)
    roots = {r.name for r in g.graph_roots(edges, nodes).collect()}
    leaves = {r.name for r in g.graph_leaves(edges, nodes).collect()}
    dsts = {d for _, d, _ in EDGES}
    srcs = {s for s, _, _ in EDGES}
    assert roots == set(adjacency()) - dsts
    assert leaves == set(adjacency()) - srcs


def test_components_match_union_find(edges, spark):
    nodes = spark.createDataFrame([(n,) for n in list(adjacency()) + ["lonely"]], "name string")
    got = {r.name: r.component for r in net.components(edges, nodes).collect()}
    parent = {n: n for n in list(adjacency()) + ["lonely"]}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for s, d, _ in EDGES:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in groups.values() for n in members}
    assert got == want


def test_a_kept_graph_is_built_once(spark):
    e = Estate(spark, "no folder is read")
    e.graph_edges = spark.range(3).selectExpr("java_method('java.util.UUID', 'randomUUID') as src", "'t' as dst", "'USA' as relation")
    e.keep("graph_edges")
    assert sorted(e.graph_edges.collect()) == sorted(e.graph_edges.collect())
