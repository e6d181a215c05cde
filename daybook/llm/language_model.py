"""Word bigram language model with deleted interpolation, trained and applied on the same corpus.

The probability of a word mixes its share after the word before it, its share of all
words and an equal share for every word. How much each counts depends on how often the
word before was seen; these weights are learned by expectation-maximisation on documents whose
own counts are taken off first.

Counts are too many to send to every task. Documents are therefore taken in chunks. Each chunk
sends its distinct words and pairs, packed and split by hash, to where they are added up over the
corpus, and gets the totals back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import crc_fold, read_table, stored

CHUNK_BYTES = 8 << 20
END = b" "  # no word holds a space; the first word of a text follows an end
SCORED, COUNTED, TUNING = 0, 1, 2  # what a document is used for; tuning documents are counted as well
LEVELS = 48  # context frequencies by powers of two, the first for contexts never seen
STEP = 4  # cells for each doubling of a probability when the weights are learned


class Chunk:
    """Words and pairs of some texts; ``words`` and ``pairs`` hold their distinct hashes in order."""

    def __init__(self, texts: list[bytes | None]) -> None:
        tokens: list[bytes] = []
        self.ends = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            tokens += (text or b"").lower().split()
            tokens.append(END)
            self.ends[i] = len(tokens)
        codes, distinct = pd.factorize(np.fromiter(tokens, object, len(tokens)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
        self.words, place = np.unique(hashes, return_inverse=True)
        self.word = place[codes]
        self.before = np.concatenate([self.word[self.ends[0] - 1 :][:1], self.word[:-1]])
        mixed = (hashes[codes] ^ np.uint64(0x9E3779B97F4A7C15)) + self.words[self.before] * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.pairs, self.pair = np.unique(mixed, return_inverse=True)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of the tokens' values for each text."""
        return np.add.reduceat(values, np.concatenate([[0], self.ends[:-1]]))

    def packed(self, n_buckets: int) -> Iterator[tuple[int, int, bytes, bytes, bytes]]:
        """Kind, bucket, hashes without the bucket's bits (as two arrays) and counts."""
        bits = np.uint64(n_buckets.bit_length() - 1)
        for kind, (hashes, places) in enumerate(((self.words, self.word), (self.pairs, self.pair))):
            counts = np.bincount(places, minlength=len(hashes)).astype(np.uint32)
            bucket = (hashes >> (np.uint64(64) - bits)).astype(np.int64)
            rest = (hashes << bits) >> np.uint64(16)
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            for own in np.split(np.arange(len(hashes)), cuts):
                low, high = rest[own].astype(np.uint32), (rest[own] >> np.uint64(32)).astype(np.uint16)
                yield kind, int(bucket[own[0]]), low.tobytes(), high.tobytes(), counts[own].tobytes()


def _numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one partition with the number of their ``chunk``, one chunk after the other for each use."""
    filled, number = {}, {}
    for batch in batches:
        chunks = np.empty(len(batch), np.int64)
        for i, (text, use, partition) in enumerate(zip(batch._text, batch._use, batch._partition, strict=True)):
            if filled.get(use, CHUNK_BYTES) >= CHUNK_BYTES:
                filled[use], number[use] = 0, number.get(use, -1) + 1
            filled[use] += len(text or b"") + 64
            chunks[i] = (partition << 24 | number[use]) << 2 | use
        yield batch.assign(_chunk=chunks)


def _send(n_buckets: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Packed counts of every chunk of a partition."""
    columns = ["chunk", "kind", "bucket", "low", "high", "counts"]

    def rows(chunk: int, texts: list[bytes | None]) -> pd.DataFrame:
        return pd.DataFrame([(chunk, *row) for row in Chunk(texts).packed(n_buckets)], columns=columns)

    waiting: dict[int, tuple[int, list[bytes | None]]] = {}
    for batch in _numbered(batches):
        for chunk, texts in batch.groupby("_chunk", sort=False)["_text"]:
            use = chunk & 3
            if use in waiting and waiting[use][0] != chunk:
                yield rows(*waiting.pop(use))
            waiting.setdefault(use, (chunk, []))[1].extend(texts)
    for left in waiting.values():
        yield rows(*left)


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Totals of one bucket for every chunk that asked, in the order in which it asked."""
    low, high, counts = (np.frombuffer(b"".join(rows[name]), kind) for name, kind in (("low", "u4"), ("high", "u2"), ("counts", "u4")))
    _, place = np.unique(high.astype(np.uint64) << np.uint64(32) | low, return_inverse=True)
    sizes = rows.counts.map(len).to_numpy() // 4
    use = np.repeat(rows.chunk.to_numpy() & 3, sizes)
    total, tuning = (np.bincount(place, counts * wanted).astype(np.int64) for wanted in (use != SCORED, use == TUNING))
    ends = np.cumsum(sizes)
    own = [place[end - size : end] for end, size in zip(ends, sizes, strict=True)]
    found = rows[["chunk", "kind", "bucket"]].assign(
        total=[total[at].tobytes() for at in own],
        tuning=[tuning[at].tobytes() if chunk & 3 == TUNING else b"" for at, chunk in zip(own, rows.chunk, strict=True)],
    )
    first = np.arange(len(rows)) == 0  # the bucket's own sums stand in one of its rows
    for name, value in (("tokens", total.sum()), ("tuned", tuning.sum()), ("words", (total > 0).sum()), ("untuned", (total > tuning).sum())):
        found[name] = np.where(first & (rows.kind == 0), int(value), 0)
    return found


def _read(replies: pd.DataFrame, column: str, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Totals of a chunk's words and pairs."""
    replies = replies.sort_values(["kind", "bucket"])
    words, pairs = (np.frombuffer(b"".join(replies[column][replies.kind == kind]), np.int64).astype(float) for kind in (0, 1))
    if (len(words), len(pairs)) != (len(chunk.words), len(chunk.pairs)):
        raise ValueError("the documents were not read in the same order twice; store them before they are scored")
    return words, pairs


def _shares(chunk: Chunk, words: np.ndarray, pairs: np.ndarray, n_tokens: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Level of each token's context, and the token's three probabilities."""
    context, pair = words[chunk.before], pairs[chunk.pair]
    level = np.minimum(np.frexp(context)[1], LEVELS - 1)
    parts = pair / np.maximum(context, 1), words[chunk.word] / max(n_tokens, 1), np.full(len(pair), 1 / (n_words + 1))
    return level, np.stack(parts, axis=1)


def _cells(n_tokens: int, n_words: int, documents: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
    """How often each level and each pair of rounded probability ratios occurs in a tuning chunk."""
    if documents.empty:
        return pd.DataFrame({"level": [], "pair": [], "word": [], "n": []}).astype("int64")
    chunk = Chunk(documents._text.to_list())
    (words, pairs), (own_words, own_pairs) = _read(replies, "total", chunk), _read(replies, "tuning", chunk)
    level, parts = _shares(chunk, words - own_words, pairs - own_pairs, n_tokens, n_words)
    with np.errstate(divide="ignore"):
        ratio = np.round(np.maximum(np.log2(parts[:, :2] / parts[:, 2:]), -100) * STEP).astype(int)
    table = pd.DataFrame({"level": level, "pair": ratio[:, 0], "word": ratio[:, 1]})
    return table.groupby(["level", "pair", "word"]).size().rename("n").reset_index()


def mixture_weights(cells: pd.DataFrame, steps: int = 100) -> np.ndarray:
    """Weights of pair, word and equal share for each level, by expectation-maximisation.

    Each weight starts with one made-up observation, so that none becomes zero
    where few were made; without a known context the pair has no weight.
    """
    weights = np.full((LEVELS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    prior = (weights > 0).astype(float)
    for level, own in cells.groupby("level"):
        shares = np.stack([2.0 ** (own.pair / STEP), 2.0 ** (own.word / STEP), np.ones(len(own))], axis=1)
        for _ in range(steps):
            belief = shares * weights[level]
            belief *= (own.n / belief.sum(axis=1)).to_numpy()[:, None]
            weights[level] = belief.sum(axis=0) + prior[level]
            weights[level] *= prior[level] / weights[level][prior[level] > 0].sum()
    return weights


def _score(n_tokens: int, n_words: int, weights: np.ndarray, documents: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
    names = ["_key", "n_tokens", "n_known", "base_score", "score"]
    if documents.empty:
        return pd.DataFrame(columns=names)
    chunk = Chunk(documents._text.to_list())
    words, pairs = _read(replies, "total", chunk)
    level, parts = _shares(chunk, words, pairs, n_tokens, n_words)
    base = np.log10((words + 0.1) / (n_tokens + 0.1 * (n_words + 1)))
    columns = (
        documents._key,
        np.diff(chunk.ends, prepend=0),
        chunk.sums((words > 0)[chunk.word].astype(np.int64)),
        chunk.sums(base[chunk.word]),
        chunk.sums(np.log10((parts * weights[level]).sum(axis=1))),
    )
    return pd.DataFrame(dict(zip(names, columns, strict=True)))


def score_texts(documents: DataFrame, trains: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts that ``trains`` marks.

    Words end at ASCII white space, A-Z are lower-cased, and every text has one end
    more. Returns ``key``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (word frequencies with 0.1 added to each) and
    ``score``, one row per input row. Null texts count as empty; repeated rows and null keys are
    scored like any other. A tenth of the training texts, picked by a hash of the key, tunes the weights. Without
    training texts all words are equally likely. ``documents`` is read more than once and must come in the same order
    each time, as stored tables do; otherwise the job stops with an error.
    """
    tunes = F.pmod(F.xxhash64(F.col(key), F.lit("tuning")), F.lit(10)) == 0
    use = F.when(~F.coalesce(trains, F.lit(False)), SCORED).when(tunes, TUNING).otherwise(COUNTED)
    body = F.col(text).cast("binary")
    rows = documents.select(
        F.col(key).alias("_key"), body.alias("_text"), use.cast("long").alias("_use"), F.spark_partition_id().cast("long").alias("_partition")
    )
    size = rows.agg(F.sum(F.length("_text"))).first()[0] or 0
    n_buckets = 1 << max(4, (size // CHUNK_BYTES).bit_length())
    sent = rows.mapInPandas(partial(_send, n_buckets), "chunk long, kind int, bucket int, low binary, high binary, counts binary")
    replies = stored(
        sent.groupBy("kind", "bucket").applyInPandas(
            _add_up,
            "chunk long, kind int, bucket int, total binary, tuning binary, tokens long, tuned long, words long, untuned long",
        )
    )
    sums = replies.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("tokens", "tuned", "words", "untuned"))).first()

    kind = dict(documents.dtypes)[key]
    numbered = rows.mapInPandas(_numbered, f"_key {kind}, _text binary, _use long, _partition long, _chunk long")
    answers = replies.select("chunk", "kind", "bucket", "total", "tuning")
    tuning = numbered.where(F.col("_use") == TUNING).groupBy("_chunk").cogroup(
        answers.where(F.col("chunk").bitwiseAND(F.lit(3)) == TUNING).groupBy("chunk")
    )
    cells = tuning.applyInPandas(partial(_cells, sums.tokens - sums.tuned, sums.untuned), "level long, pair long, word long, n long")
    weights = mixture_weights(cells.groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    if not sums.tokens:
        weights[:] = 0, 0, 1
    scored = numbered.groupBy("_chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        partial(_score, sums.tokens, sums.words, weights), f"_key {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("_key").alias(key), "n_tokens", "n_known", F.lit(sums.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the keys is held out from training."""
    held_out = crc_fold(F.col("doc_id"), 10) == 0
    scored = score_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
