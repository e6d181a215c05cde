"""The range join against all pairs."""

import random

import numpy as np
import pytest

from daybook.llm import embedding_join
from tests.llm.test_components import union_find


def rows_with_odd_ones(rng):
    rows = []
    for label in (0, 1, 2, None):
        for _ in range(60):
            rows.append((label, rng.normal(size=8)))
        center = rng.normal(size=8)
        for _ in range(40):
            rows.append((label, center + rng.normal(size=8) * 0.25))
        rows += [(label, rows[-1][1] * 2), rows[-1], rows[-1]]
    rows = [(label, [float(np.float32(x)) for x in vector]) for label, vector in rows]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None] + [0.0] * 6, [float("inf")] + [1.0] * 7, [1.0, 2.0], [1.0, 2.0]]
    rows += [(1, vector) for vector in odd]
    return [(i, vector, label) for i, (label, vector) in enumerate(rows, start=3)]


@pytest.mark.parametrize("block, rows_per_pivot", [(2048, 8192), (16, 20)])
def test_matches_all_pairs(spark, monkeypatch, block, rows_per_pivot):
    monkeypatch.setattr(embedding_join, "BLOCK", block)
    monkeypatch.setattr(embedding_join, "ROWS_PER_PIVOT", rows_per_pivot)
    rows = rows_with_odd_ones(np.random.default_rng(4))
    random.Random(1).shuffle(rows)
    links = []
    for i, (a, x, la) in enumerate(rows):
        for b, y, lb in rows[:i]:
            if la is None or la != lb or not x or not y or len(x) != len(y) or None in x or None in y:
                continue
            x_, y_ = np.array(x), np.array(y)
            if np.isfinite(x_).all() and np.isfinite(y_).all() and x_.any() and y_.any():
                if x_ @ y_ / np.linalg.norm(x_) / np.linalg.norm(y_) >= 0.93:
                    links.append((a, b))
    assert len(links) > 300
    root = union_find(links)
    expected = sorted((a, sum(a in link for link in links), root.get(a, a)) for a, _, _ in rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, embedding_join.embedding_links(table).collect())) == expected


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_join.embedding_links(table).count() == 0
