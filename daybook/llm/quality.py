"""Text quality from surface features, judged by an additive model with pairwise interactions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.additive import AdditiveModel, fit_additive
from daybook.llm.common import crc_fold, labelled_rows, read_table

# Most labelled documents that the model is fitted on.
MAX_TRAINING_ROWS = 20_000
_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LOWER = (_CODES >= 97) & (_CODES <= 122)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SPACE = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
_SENTENCE = np.isin(_CODES, list(b".,;:?'\"-"))
_SYMBOL = (_CODES < 128) & ~(_UPPER | _LOWER | _DIGIT | _SPACE | _SENTENCE)


def text_features(text: bytes | None) -> list[float]:
    """Surface features of a whole text; all zero for a null text or one without words.

    In order: bytes (log), upper-case, digit, symbol, sentence-mark and white-space
    shares, mean word length, share of distinct words, share of the most frequent word,
    share of words equal to the one before, share of the most frequent symbol, share of
    repeated lines, mean line length (log) and share of words without a letter.
    """
    words = (text or b"").split()
    if not words:
        return [0.0] * 14
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n_words = len(text), len(words)
    letters = max(int(counts[_UPPER | _LOWER].sum()), 1)
    often = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        float(np.log1p(size)),
        counts[_UPPER].sum() / letters,
        counts[_DIGIT].sum() / size,
        counts[_SYMBOL].sum() / size,
        counts[_SENTENCE].sum() / size,
        counts[_SPACE].sum() / size,
        (size - counts[_SPACE].sum()) / n_words,
        len(often) / n_words,
        max(often.values()) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        counts[_SYMBOL].max() / size,
        1 - len(set(lines)) / len(lines),
        float(np.log1p(size / len(lines))),
        sum(n for word, n in often.items() if not word.isalpha() and word.isascii() and not any(c > 64 for c in word)) / n_words,
    ]


def fit_quality(labelled: DataFrame) -> AdditiveModel:
    """Fit the model to ``text`` (bytes) and ``label`` rows; their features must fit into the driver's memory."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text) for text in texts])

    rows = labelled.select(features("text").alias("features"), "label").toPandas()
    rows = rows.iloc[np.lexsort([*np.array(rows.features.to_list()).reshape(-1, 14).T, rows.label])]  # fixed order of sums
    return fit_additive(np.array(rows.features.to_list(), float).reshape(-1, 14), rows.label.to_numpy(float))


def score_quality(documents: DataFrame, model: AdditiveModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the model's probability that a text is good, for null and empty texts too; an existing column of that name is replaced."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        rows = np.array([text_features(text) for text in texts], float).reshape(-1, 14)
        return pd.Series(model.score(rows))

    return documents.withColumn(score, scores(F.col(text).cast("binary")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the keys is held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = crc_fold(F.col("doc_id"), 3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = fit_quality(labelled_rows(documents, labels, "doc_id", "text", "quality", MAX_TRAINING_ROWS))
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
