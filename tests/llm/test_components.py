"""Connected components against union-find."""

import random

import pytest

from shoplake.llm.components import connected_components
from shoplake.llm.scratch import Scratch


def union_find(edges):
    parent = {n: n for edge in edges for n in edge}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in parent}


def graph(kind):
    draw = random.Random(3)
    if kind == "path":
        order = draw.sample(range(200), 200)
        return [*zip(order, order[1:])]
    if kind == "star":
        return [(i, 500) for i in range(300)]
    return [(draw.randrange(400), draw.randrange(400)) for _ in range(320)]


@pytest.mark.parametrize("kind", ["path", "star", "random"])
def test_matches_union_find(spark, kind):
    edges, scratch = graph(kind), Scratch(spark, "components")
    table = scratch.store("edges", spark.createDataFrame(edges, "a long, b long"))
    got = connected_components(scratch, "c", table).collect()
    assert {r.node: r.component for r in got} == union_find(edges) and len(got) == len(union_find(edges))


def test_no_edges(spark):
    scratch = Scratch(spark, "components")
    table = scratch.store("edges", spark.createDataFrame([], "a long, b long"))
    assert connected_components(scratch, "c", table).collect() == []
