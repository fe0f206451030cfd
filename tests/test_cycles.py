"""Depths and groups of mutually reachable nodes against plain searches on random graphs."""

from __future__ import annotations

import random

import pytest

from tracelake.operators import cycles


def reach(edges):
    """For each node, all nodes that one or more edges lead to."""
    nodes = {n for e in edges for n in e}
    out = {n: {b for a, b in edges if a == n} for n in nodes}
    for k in nodes:
        for n in nodes:
            if k in out[n]:
                out[n] |= out[k]
    return out


def longest(edges, reached):
    """Longest path from each node that leads into no cycle."""
    def depth(n):
        return max((1 + depth(b) for a, b in edges if a == n), default=0)
    return {n: depth(n) for n in reached if not any(m in reached[m] for m in reached[n] | {n})}


def graph(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


@pytest.mark.parametrize("nodes, edges, seed", [(12, 14, 1), (25, 30, 2), (25, 60, 3), (40, 44, 4)])
def test_random_graphs(spark, nodes, edges, seed):
    chance = random.Random(seed)
    pairs = [(f"n{chance.randrange(nodes)}", f"n{chance.randrange(nodes)}") for _ in range(edges)]
    reached = reach(set(pairs))
    depths, rest = cycles.peel(graph(spark, pairs + pairs[:3]))
    assert {r.node: r.depth for r in depths.collect()} == longest(set(pairs), reached)
    cyclic = {n for n in reached if any(m in reached[m] for m in reached[n] | {n})}
    assert {tuple(r) for r in rest.collect()} == {(a, b) for a, b in pairs if a in cyclic and b in cyclic}
    groups = {r.node: r.component for r in cycles.strong_groups(graph(spark, pairs + pairs[:3])).collect()}
    same = {n: {m for m in reached[n] if n in reached[m]} | {n} for n in reached}
    assert groups == {n: min(g) for n, g in same.items() if len(g) > 1}


def test_chain_longer_than_the_rounds_planned_together(spark):
    names = [f"c{i:02}" for i in range(20)]
    depths, rest = cycles.peel(graph(spark, list(zip(names, names[1:]))))
    assert {r.node: r.depth for r in depths.collect()} == {n: 19 - i for i, n in enumerate(names)}
    assert rest.isEmpty()


def test_condensed_graph(spark):
    edges = graph(spark, [("a", "b"), ("b", "a"), ("b", "c"), ("a", "c"), ("c", "d"), ("d", "d")])
    groups = cycles.strong_groups(edges)
    assert {tuple(r) for r in groups.collect()} == {("a", "a"), ("b", "a")}
    assert sorted(tuple(r) for r in cycles.condense(edges, groups).collect()) == [("a", "c"), ("c", "d")]


def test_no_edges(spark):
    depths, rest = cycles.peel(graph(spark, []))
    assert depths.count() == 0 and rest.count() == 0
    assert cycles.strong_groups(graph(spark, [(None, "a"), ("a", "a")])).count() == 0
