"""Toxic texts by a factorization machine over hashed terms.

Besides a weight for every term the machine learns a short vector for it; the
products of those vectors weigh pairs of terms, such as an insult next to the
mention of a group, that single weights miss.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import crc_fold, labelled_rows, read_table, stored

# Most labelled documents that the machine is fitted on.
MAX_TRAINING_ROWS = 20_000
HASH_BITS = 20
STEM = 4
N_FACTORS = 4
# A term is used if it occurs in so many training documents and its chi-squared with the label is this high.
MIN_DOCUMENTS, MIN_STRENGTH = 5, 40.0
# Lower-cases A-Z and turns all other ASCII characters but digits and letters into spaces.
_FOLD = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def hashed_terms(text: bytes | None) -> np.ndarray:
    """The distinct hashed words of a whole text and their stems; none for a null text.

    A stem is a word's first four bytes with a star, so that inflected and compound
    forms of a word share a term.
    """
    words = set((text or b"").translate(_FOLD).split())
    words |= {word[:STEM] + b"*" for word in words}
    return np.unique(np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words)) >> (32 - HASH_BITS))


@dataclass
class FactorizationMachine:
    """Weights of the chosen terms; ``slot`` maps a hashed term to its row, the last row being zero."""

    slot: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability of label 1 for each text."""
        margins = np.empty(len(texts))
        for i, text in enumerate(texts):
            rows = self.slot[hashed_terms(text)]
            rows = rows[rows < len(self.weights) - 1]
            vectors = self.factors[rows]
            pairs = (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
            margins[i] = self.bias + self.weights[rows].sum() + pairs
        return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))


def _telling_terms(found: DataFrame) -> list[int]:
    """The hashed terms that are clearly more frequent in the rows with label 1.

    Terms that speak for label 0 are left out: a toxic remark in an otherwise harmless text stays toxic.
    """
    share = found.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    terms = found.select("label", F.explode("terms").alias("term")).groupBy("term")
    counts = terms.agg(F.count("*").alias("n"), (F.sum("label") - F.count("*") * share).alias("excess"))
    strength = F.col("excess") ** 2 / (F.col("n") * share * (1 - share))
    clear = counts.where((F.col("n") >= MIN_DOCUMENTS) & (F.col("excess") > 0) & (strength >= MIN_STRENGTH))
    return sorted(row.term for row in clear.collect())


def _literal(terms: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(terms)), "array<int>")


def chosen_terms(found: DataFrame) -> tuple[list[int], list[int]]:
    """Terms that speak for label 1 by themselves, and others that do so where one of the first stands."""
    telling = _telling_terms(found)
    partners = _telling_terms(found.where(F.arrays_overlap("terms", _literal(telling)))) if telling else []
    return telling, sorted(set(partners) - set(telling))


def fit_machine(
    terms: list[np.ndarray], labels: np.ndarray, telling: list[int], partners: list[int], steps: int = 250, decay: float = 2e-4
) -> FactorizationMachine:
    """Fit weights and vectors by Adam on the logistic loss over all rows at once.

    Telling terms have a weight and a vector, their partners only a vector: they count in pairs alone.
    Without terms the machine gives the smoothed share of label 1 everywhere.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = np.log(share / (1 - share))
    chosen = [*telling, *partners]
    none = len(chosen)
    slot = np.full(1 << HASH_BITS, none, np.int32)
    slot[chosen] = np.arange(none)
    weighted = np.arange(none + 1) < len(telling)
    # The slots of all rows, one after the other; the empty slot ends each row, so that none is empty.
    column = np.concatenate([np.append(slot[found], none) for found in terms]) if terms else np.zeros(0, np.int64)
    sizes = np.array([len(found) + 1 for found in terms], np.int64)
    row, first = np.repeat(np.arange(len(terms)), sizes), np.cumsum(sizes) - sizes
    rng = np.random.default_rng(11)
    state = [np.array([bias]), np.zeros(none + 1), rng.normal(0, 0.02, (none + 1, N_FACTORS))]
    state[2][-1] = 0
    mean, spread = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    for step in range(1, steps + 1 if none else 1):
        bias_, weights, factors = state
        sums = np.add.reduceat(factors[column], first)
        single = np.add.reduceat((weights - (factors**2).sum(axis=1) / 2)[column], first)
        margin = bias_[0] + single + (sums**2).sum(axis=1) / 2
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels) / len(labels)
        by_term = np.bincount(column, error[row], none + 1)
        together = np.stack([np.bincount(column, (error * own)[row], none + 1) for own in sums.T], axis=1)
        slopes = [
            np.array([error.sum()]),
            (by_term + decay * weights) * weighted,
            together - by_term[:, None] * factors + decay * factors,
        ]
        slopes[2][-1] = 0
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.999 * spread[i] + 0.001 * slope**2
            state[i] = state[i] - 0.05 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(slot, float(state[0][0]), state[1], state[2])


def fit_toxicity(labelled: DataFrame) -> FactorizationMachine:
    """Fit the machine to ``text`` (bytes) and ``label`` rows; only their telling terms come to the driver.

    Without both labels it gives the smoothed share of label 1 everywhere.
    """

    @F.pandas_udf("array<int>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([hashed_terms(text).astype(np.int32) for text in texts])

    found = stored(labelled.select(terms("text").alias("terms"), "label"))
    telling, partners = chosen_terms(found)
    own = F.array_sort(F.array_intersect("terms", _literal([*telling, *partners])))
    # The order of the rows must not change the sums.
    rows = sorted((row.label, row.terms) for row in found.select("label", own.alias("terms")).collect())
    held = [np.array(terms, np.int64) for _, terms in rows]
    return fit_machine(held, np.array([label for label, _ in rows], float), telling, partners)


def score_toxicity(
    documents: DataFrame, machine: FactorizationMachine, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add the machine's probability that a text is toxic, for null and empty texts too; an existing column of that name is replaced."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(machine.score(texts))

    return documents.withColumn(score, scores(F.col(text).cast("binary")))


def train_toxicity(spark: SparkSession, documents: DataFrame, folder: str) -> FactorizationMachine:
    """Fit the machine to the labelled documents of a folder, a fifth of the keys being held out."""
    labels = read_table(spark, folder, "labels").where(crc_fold(F.col("doc_id"), 5) != 0)
    return fit_toxicity(labelled_rows(documents, labels, "doc_id", "text", "toxic", MAX_TRAINING_ROWS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the keys is held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, train_toxicity(spark, documents, folder))
    return scored.select(
        "doc_id",
        (crc_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
