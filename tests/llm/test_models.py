"""Trained models on documents and addresses that they have not seen."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm.additive import BINS, PAIR_BINS, bin_edges, fit_additive
from daybook.llm.quality import document_quality, fit_quality, score_quality
from daybook.llm.toxicity import document_toxicity, fit_toxicity, hashed_terms, score_toxicity
from daybook.llm.url_filter import _rates, judge_urls, page_verdicts


@pytest.mark.parametrize("job, label", [(document_quality, "quality"), (document_toxicity, "toxic")])
def test_held_out_documents_are_ranked_by_label(spark, sf001, job, label):
    scored = job(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert scored.count() == documents.count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col(label).alias("label")).where("label in (0, 1)")
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "label").collect()
    ones, zeros = ([row.score for row in rows if row.label == value] for value in (1, 0))
    assert len(ones) > 5 and len(zeros) > 5
    right_order = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))
    assert right_order > 0.8


def test_odd_texts_and_single_label(spark):
    texts = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "word " * 50_000, "x"), (3, "a", "x")], "doc_id long, text string, score string")
    labelled = spark.createDataFrame([(bytearray(b"good text"), 1), (bytearray(b"other"), 1)], "text binary, label int")
    for fit, score in ((fit_quality, score_quality), (fit_toxicity, score_toxicity)):
        for training in (labelled, labelled.limit(0)):
            found = score(texts, fit(training)).collect()
            assert len(found) == 4 and all(0 <= row.score <= 1 for row in found)
        assert score(texts.limit(0), fit(labelled)).count() == 0


def test_addresses_follow_the_longest_rule_and_the_trees(spark, sf001):
    urls = [
        ("https://a.EXAMPLE.net/en/x?y", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("ftp://example.com/de/1#z", "example.com", "/de/1", "example.com/de/", "block"),
        ("x://notexample.com/de/", "notexample.com", "/de/", None, None),
        ("https://wiki.org/fr/a", "wiki.org", "/fr/a", "org/fr/", "allow"),
        ("no address", "", "", None, None),
        (None, "", "", None, None),
    ]
    table = spark.createDataFrame([(i, row[0], "old") for i, row in enumerate(urls)], "page_id long, url string, host string")
    found = {row.page_id: row for row in judge_urls(table).collect()}
    assert len(found) == len(urls)
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert judge_urls(table.limit(0)).count() == 0
    pages = page_verdicts(spark, sf001)
    assert pages.count() == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert pages.where("verdict is null").count() == 0


@pytest.mark.parametrize("share", [0.5, 0.03, 0.97])
def test_two_binary_features_interact(share):
    rng = np.random.default_rng(5)
    features = np.column_stack([rng.random(6000) < share, rng.random(6000) < 0.5, rng.random(6000)]).astype(float)
    labels = (features[:, 0] != features[:, 1]).astype(float)
    model = fit_additive(features, labels)
    scores = model.score(np.array([[a, b, 0.5] for a in (0, 1) for b in (0, 1)], float))
    assert scores[[1, 2]].min() > 0.8 and scores[[0, 3]].max() < 0.2


def test_additive_score_is_a_sum_of_table_cells():
    rng = np.random.default_rng(6)
    features = np.column_stack([rng.normal(size=500), rng.integers(0, 3, 500)]).astype(float)
    model = fit_additive(features, (features.sum(axis=1) > 1).astype(float))
    for row in features[:50]:
        fine, coarse = ([sum(edge <= x for edge in own) for x, own in zip(row, edges, strict=True)] for edges in (model.edges, model.pair_edges))
        margin = model.base + sum(table[at] for table, at in zip(model.tables, fine, strict=True))
        margin += sum(table[coarse[i], coarse[j]] for (i, j), table in model.pairs.items())
        assert model.score(row[None])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_bins_never_exceed_their_number():
    rng = np.random.default_rng(7)
    for values in (rng.normal(size=999), rng.integers(0, 40, 999), np.zeros(9), rng.integers(0, 2, 999) * rng.random(999)):
        for n_bins in (BINS, PAIR_BINS):
            assert np.searchsorted(bin_edges(values, n_bins), values, side="right").max() < n_bins


def made_up_remarks(n=3000):
    """Made-up texts: "grumpf" is toxic only next to "martians", which clean texts mention more often."""
    rng = random.Random(8)
    neutral = [f"word{i}" for i in range(60)]
    for _ in range(n):
        insult, mention = rng.random() < 0.3, rng.random() < 0.4
        words = rng.sample(neutral, 12) + ["grumpf"] * insult + ["martians"] * mention
        rng.shuffle(words)
        yield " ".join(words).encode(), int(insult and mention)
    yield from ((b"martians " + neutral[i % 60].encode(), 0) for i in range(1500))


def test_pairs_of_terms_count_for_toxicity(spark):
    machine = fit_toxicity(spark.createDataFrame(list(made_up_remarks()), "text binary, label int"))
    texts = ["grumpf martians word1", "grumpf word1", "martians word1", "word1 word2"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    scores = [row.score for row in score_toxicity(table, machine).orderBy("doc_id").collect()]
    assert scores[0] > 0.8 and max(scores[1:]) < 0.4
    for text, score in zip(texts, scores, strict=True):  # the sum over all single terms and pairs, one by one
        slots = [machine.slot[term] for term in hashed_terms(text.encode())]
        margin = machine.bias + sum(machine.weights[i] for i in slots)
        margin += sum(machine.factors[i] @ machine.factors[j] for i, j in itertools.combinations(slots, 2))
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_addresses_of_one_ending_get_different_scores(spark):
    """Made-up addresses: the rules block one folder and allow another, under each of two endings."""
    rules = {"com/ads/": "block", "com/docs/": "allow", "org/docs/": "allow", "org/ads/": "block"}
    urls = [f"https://site{i}.{ending}/{folder}/page{i % 7}" for i in range(150) for ending in ("com", "org") for folder in ("ads", "docs")]
    unruled = [f"https://site{i}.net/{folder}/page{i % 7}" for i in range(40) for folder in ("ads", "docs")]
    table = spark.createDataFrame([(url,) for url in urls + unruled], "url string")
    found = {row.url: row for row in judge_urls(table, rules).collect()}
    for url in unruled:
        assert found[url].rule is None and found[url].verdict == ("block" if "/ads/" in url else "allow")


def test_rates_leave_out_the_own_fold(spark):
    rows = [("com", 0, 1.0), ("com", 1, 0.0), ("com", 1, 0.0), ("org", 2, 1.0)]
    found = {(row.suffix, row.fold): row.suffix_rate for row in _rates(spark.createDataFrame(rows, "suffix string, fold int, blocked double"), "suffix").collect()}
    assert found == {("com", 0): 1 / 4, ("com", 1): 2 / 3, ("com", None): 2 / 5, ("org", 2): 1 / 2, ("org", None): 2 / 3}
