"""Connected components against a plain union-find on made-up graphs."""

import random

import pytest

from unitledger.operators.components import connected_components
from unitledger.session import new_work_dir


def union_find_labels(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


@pytest.mark.parametrize("task_edges", [0, 1_000_000])
def test_components_match_union_find(spark, task_edges):
    rng = random.Random(11)
    # made-up graph: a hub joined to 300 nodes, a long chain, random small pieces, repeated and reversed edges
    edges = [(0, i) for i in range(1000, 1300)]
    edges += [(i, i + 1) for i in range(2000, 2400)]
    edges += [(rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(700)]
    edges += [(b, a) for a, b in edges[:50]] + edges[:30]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "a long, b long").repartition(6)
    found = connected_components(df, new_work_dir(spark, "test-cc"), task_edges=task_edges)
    assert {r.node: r.component for r in found.collect()} == union_find_labels(edges)


def test_finished_parts_leave_the_graph(spark):
    # made-up graph: 300 small stars and a chain, which stay as large as they were if stars are only rewired
    edges = [(10 * i, 10 * i + j) for i in range(1, 301) for j in range(1, 4)] + [(i, i + 1) for i in range(9000, 9100)]
    work = new_work_dir(spark, "test-cc")
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), work, task_edges=50)
    assert {r.node: r.component for r in found.collect()} == union_find_labels(edges)
    assert spark.read.parquet(f"{work}/edges-*").count() < 3 * len(edges)


def test_components_of_string_nodes(spark):
    edges = [("e:2", "k:x"), ("e:1", "k:x"), ("a:1:1", "k:y"), ("e:3", "k:y")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df, new_work_dir(spark, "test-cc")).collect()}
    assert got == union_find_labels(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), new_work_dir(spark, "test-cc")).count() == 0
