"""Language-model scores against plain counting, and against texts the model hasn't seen."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from daybook.llm import language_model
from daybook.llm.language_model import COUNTED, LEVELS, Chunk, mixture_weights, score_texts


def tokens_of(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        folded = folded.replace(space, " ")
    return [word for word in folded.split(" ") if word] + [None]


@pytest.fixture
def corpus():
    """Texts in which every word has a favourite follower."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ"]
    follower = dict(zip(words, rng.sample(words, len(words)), strict=True))
    rows = []
    for key in range(300):
        text = [rng.choice(words)]
        for _ in range(rng.randint(1, 80)):
            text.append(follower[text[-1]] if rng.random() < 0.7 else rng.choice(words))
        rows.append((key, rng.choice([" ", "\n", "  "]).join(text).title()))
    return rows + [(1000, None), (1001, ""), (1002, "unknown words only"), (7, rows[7][1]), (None, "w1 w2"), (1010, "w1 w2 " * 20_000)]


@pytest.mark.parametrize("chunk_bytes", [16 << 20, 700])
def test_counts_base_and_model(spark, monkeypatch, corpus, chunk_bytes):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", chunk_bytes)
    table = spark.createDataFrame([(k, t, 0) for k, t in corpus], "doc_id long, text string, score int").repartition(3).checkpoint()
    trains = F.coalesce(F.col("doc_id") % 10 != 0, F.lit(False))
    found = score_texts(table, trains).collect()
    assert len(found) == len(corpus)

    counts = Counter(token for key, text in corpus if key is not None and key % 10 for token in tokens_of(text))
    total, distinct = sum(counts.values()), len(counts)

    def base(text):
        return sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens_of(text))

    expected = sorted(
        (str(key), len(tokens_of(text)), sum(counts[t] > 0 for t in tokens_of(text)), total, round(base(text), 6)) for key, text in corpus
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    unseen = [r for r in found if r.doc_id is not None and r.doc_id % 10 == 0 and r.doc_id < 300]
    assert sum(r.score for r in unseen) > 0.6 * sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in found)


def test_packed_counts_hold_every_word_and_pair():
    chunk = Chunk([b"a b A b", None, b"c"])
    rows = list(chunk.packed(16))
    assert len(chunk.words) == 4 and len(chunk.pairs) == 7  # a, b, c, end; end-a, a-b, b-a, b-end, end-end, end-c and c-end
    assert sum(int.from_bytes(row[4][i : i + 4], "little") for row in rows for i in range(0, len(row[4]), 4)) == 2 * 8


def test_totals_beyond_32_bits():
    chunk = Chunk([b"a b a"])
    rows = pd.DataFrame(
        [(number << 2 | COUNTED, *row) for number in (0, 1) for row in chunk.packed(16)], columns=["chunk", "kind", "bucket", "low", "high", "counts"]
    )
    rows["counts"] = [np.full(len(counts) // 4, 3_000_000_000, np.uint32).tobytes() for counts in rows.counts]
    replies = pd.concat([language_model._add_up(own) for _, own in rows.groupby(["kind", "bucket"])])
    words, pairs = language_model._read(replies[replies.chunk == COUNTED], "total", chunk)
    assert set(words) == set(pairs) == {6_000_000_000}
    assert replies.tokens.sum() == 6_000_000_000 * len(chunk.words)


def test_weights_recover_a_known_mixture():
    cells = pd.DataFrame({"level": [5, 5], "pair": [40, -400], "word": [0, 0], "n": [7000, 3000]})
    weights = mixture_weights(cells)
    assert weights.shape == (LEVELS, 3)
    assert abs(weights[5][0] - 0.7) < 0.01 and abs(weights.sum(axis=1) - 1).max() < 1e-9


def test_no_training_texts_and_empty_table(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in score_texts(table, F.lit(False)).collect()} == {
        (1, 3, 0, 0, 0.0),
        (2, 1, 0, 0, 0.0),
    }
    assert score_texts(table.limit(0), F.lit(True)).count() == 0
    assert COUNTED != 0
