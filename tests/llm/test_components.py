"""Connected components against a union-find in plain Python."""

import random

from daybook.llm.components import _large_star, _small_star, connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def components(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len({row.node for row in found}) == len(found)
    return {row.node: row.component for row in found}


def test_random_graph_path_and_star(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges = [(a, b) for a, b in edges if a != b]
    edges += [(1000 + i, 1001 + i) for i in range(40)]  # a long path
    edges += [(2500, 2000 + i) for i in range(100)]  # a star whose centre is its largest vertex
    edges += edges[:20] + [(b, a) for a, b in edges[:20]]
    assert components(spark, edges) == union_find(edges)


def test_no_edges_self_loops_and_nulls(spark):
    assert components(spark, []) == {}
    assert components(spark, [(3, 3), (None, 4), (5, None), (-7, 2)]) == {-7: -7, 2: -7}


def test_steps_broadcast_no_table(spark, capsys):
    edges = spark.createDataFrame([(2, 1), (3, 2)], "src long, dst long")
    for step in (_large_star, _small_star):
        step(edges).explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
