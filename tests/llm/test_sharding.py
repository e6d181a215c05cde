from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.llm.sharding import assign_shards, domain, permute


@pytest.mark.parametrize("n_rows", [1, 2, 3, 7, 24, 1009, 5000])
def test_permutation_reaches_every_number_once(spark, n_rows):
    left, right = domain(n_rows)
    assert left * right >= n_rows
    found = [row[0] for row in spark.range(n_rows).select(permute(F.col("id"), n_rows, seed=3)).collect()]
    assert sorted(found) == list(range(n_rows))
    if n_rows > 1000:
        assert sum(a == b for a, b in enumerate(found)) < 20


def test_walks_past_spare_numbers(spark, monkeypatch):
    """With a domain much larger than the table, many numbers have to walk on."""
    monkeypatch.setattr("daybook.llm.sharding.domain", lambda n_rows: (23, 29))
    found = [row[0] for row in spark.range(100).select(permute(F.col("id"), 100)).collect()]
    assert sorted(found) == list(range(100))


def test_shards_are_even_gapless_and_independent_of_partitions(spark):
    rows = [(i, f"text {i}", 0) for i in range(500)] + [(7, "other", 0), (7, "text 7", 0), (None, None, 0)]
    table = spark.createDataFrame(rows, "id long, text string, shard int")
    first = assign_shards(table, "id", 24).collect()
    again = assign_shards(table.orderBy(F.desc("text")).repartition(5), "id", 24).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    slots = defaultdict(list)
    for row in first:
        slots[row.shard].append(row.slot)
    assert len(first) == 503 and set(slots) == set(range(24))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(row.row_number for row in first) == list(range(503))


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "id long, text string"), "id", 3).count() == 0
