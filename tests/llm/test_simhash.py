"""Fingerprints against Spark's own hash, and groups against all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from daybook.llm.simhash import BITS, close_fingerprints, drop_near_duplicates, fingerprint, index_masks, near_duplicates
from tests.llm.test_components import union_find

ODD = [None, "", "  \t\n ", "One", "one two", "ONE Two three", "É é İ x", "a b c d", "x " * 5000]


def test_fingerprint_counts_bits_of_spark_hashes(spark):
    texts = [*ODD, "the cat sat on the mat the cat sat on the mat again", "the cat  sat on\nthe mat"]
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "")
        for space in "\t\n\x0b\x0c\r":
            words = words.replace(space, " ")
        words = [w for w in words.split(" ") if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [row[0] % 2**64 for row in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
        expected = sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text and text.encode(), 3) % 2**64 == expected


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_masks_cover_every_close_pair_and_only_close_pairs_link(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(BITS) for _ in range(60)}
    for value in list(prints):
        for _ in range(6):
            prints.add(value ^ sum(1 << b for b in rng.sample(range(BITS), rng.randint(1, 5))))
    signed = [v - 2**64 if v >> 63 else v for v in prints]
    expected = {
        frozenset((a, b)) for a in signed for b in signed if 0 < ((a ^ b) % 2**BITS).bit_count() <= max_bits
    }
    found = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits).collect()
    assert {frozenset(row) for row in found} == expected
    assert len(index_masks(2)) == 70


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(150)] for _ in range(12)]
    texts = list(ODD)
    for words_of in base:
        texts.append(" ".join(words_of))
        for _ in range(5):
            copy = list(words_of)
            copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    texts += texts[12:15]
    rows = list(enumerate(texts, start=5)) + [(5, texts[20]), (None, texts[21])]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = near_duplicates(table).collect()
    assert len(found) == len(rows)
    prints = [fingerprint(t and t.encode(), 3) % 2**64 for _, t in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a + 1) if (prints[a] ^ prints[b]).bit_count() <= 2]
    root = union_find(links)
    expected = sorted(
        (str(key), min(rows[j][0] for j in root if root[j] == root[i] and rows[j][0] is not None))
        for i, (key, _) in enumerate(rows)
    )
    assert sorted((str(row.doc_id), row.component_id) for row in found) == expected


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_table_is_broadcast(spark):
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    documents = spark.range(100).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    for found in (close_fingerprints(prints, 2), drop_near_duplicates(documents)):
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
