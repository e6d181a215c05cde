"""Sampled, reproducible subword encoding with an existing SentencePiece vocabulary, and its lossless inverse.

All ways to cut a word into pieces form a lattice. A forward pass adds up the
probability of every way to reach each position; a backward pass then draws one
way from the word's end, each with exactly its share. The draws depend on the
row's key and the position in the text alone, not on batches or partitions.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import read_table

SPACE = "▁"  # stands for a space in the vocabulary
LONG = 512  # characters; longer words are cut, so that the work and memory for one stay bounded
WORD = re.compile(f"{SPACE}{{0,{LONG}}}[^{SPACE}\n]{{1,{LONG}}}|{SPACE}{{1,{LONG}}}|\n")  # no sampled piece reaches across the ends of these
MODEL_FILE = "piece_bpe_32k.model"
# A task forgets the lattices it has built when they have this many edges, and takes so many characters at a time.
KNOWN_EDGES, BLOCK_CHARS = 5_000_000, 1_000_000
BASE = 0x9E3779B97F4A7C15  # of the polynomial hashes that find pieces inside words
TOP = np.uint64(44)  # a shift that leaves the top 20 bits of a hash


def _escaped(character: str) -> str:
    """A character as one lone surrogate for each of its UTF-8 bytes."""
    return character.encode("utf-8", "surrogateescape").decode("ascii", "surrogateescape")


def _codes(words: list[str]) -> np.ndarray:
    """The characters of all words in a row, as numbers above zero."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)


def _uniform(seeds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Numbers from 0 up to 1 that depend on a seed and a place each, by the SplitMix64 mixing function."""
    x = seeds + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)) / 2.0**52


@dataclass(frozen=True)
class PieceModel:
    """Ids and log-probabilities of the pieces, and the bytes that every id stands for."""

    ids: dict[str, int]
    weights: list[float]
    spelled: list[bytes]

    @property
    def longest(self) -> int:
        return max(map(len, self.ids))

    def prepared(self, text: bytes) -> str:
        """The text in the vocabulary's terms: every character of it is a piece."""
        if not text:
            return ""
        folded = text.decode("utf-8", "surrogateescape").replace(SPACE, _escaped(SPACE)).replace(" ", SPACE)
        for character in [found for found in set(folded) if found not in self.ids]:
            folded = folded.replace(character, _escaped(character))
        return SPACE + folded

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a list of ids; the space that encoding puts in front is taken off."""
        return b"".join([self.spelled[i] for i in ids.tolist()])[1:]


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece file, which must have a piece for every byte.

    Unigram files give log-probabilities. BPE files give merge ranks instead; there a
    piece's probability is taken to fall as 1 / (rank + 1), as word frequencies do.
    """
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=path)
    every = range(file.get_piece_size())
    names, scores = [file.id_to_piece(i) for i in every], [file.get_score(i) for i in every]
    ranked = all(float(score).is_integer() for score in scores)
    special = {i for i in every if file.is_control(i) or file.is_unknown(i) or file.is_unused(i)}
    in_bytes = {i: bytes([int(names[i][1:-1], 16)]) for i in every if file.is_byte(i)}
    if len(in_bytes) < 256:
        raise ValueError(f"{path} has no piece for every byte, so it cannot encode all texts")
    ids = {names[i]: i for i in every if i not in special and i not in in_bytes}
    crossing = [name for name in ids if SPACE in name.lstrip(SPACE) or ("\n" in name and name != "\n")]
    if crossing:
        raise ValueError(f"{path} has pieces that reach across words, such as {crossing[0]!r}")
    for i, byte in in_bytes.items():
        ids.setdefault(byte.decode("ascii", "surrogateescape"), i)
    spelled = [in_bytes.get(i, b"" if i in special else names[i].replace(SPACE, " ").encode()) for i in every]
    return PieceModel(ids, [-math.log1p(-score) if ranked else score for score in scores], spelled)


class Lattices:
    """The lattices of all words met so far, as flat arrays over their edges.

    Every position of every word is a node. ``until`` holds, for each edge into a node, the
    node's number plus the share of it and the edges before it.
    """

    def __init__(self, model: PieceModel) -> None:
        self.longest = model.longest
        self.powers = np.array([pow(BASE, i, 1 << 64) for i in range(self.longest + 1)], np.uint64)
        self.pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}  # by length: hashes in order, ids and weights
        # By length: the top bits of the hashes of all ends of pieces. What isn't the end of one ends no longer piece either.
        self.ends = [np.zeros(1 << 20, bool) for _ in range(self.longest + 1)]
        for length in {len(piece) for piece in model.ids}:
            own = [piece for piece in model.ids if len(piece) == length]
            codes = _codes(own).reshape(-1, length)
            hashes = np.zeros(len(own), np.uint64)
            for back in range(1, length + 1):
                hashes += codes[:, length - back] * self.powers[back - 1]
                self.ends[back][hashes >> TOP] = True
            order = np.argsort(hashes)
            ids = np.array([model.ids[piece] for piece in own], np.int32)[order]
            self.pieces[length] = hashes[order], ids, np.array(model.weights)[ids]
        self._forget()

    def _forget(self) -> None:
        self.first_node: dict[str, int] = {}
        self.n_nodes = 0
        self.until, self.piece, self.length = np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.first_edge = np.zeros(0, np.int32)  # of every node

    def _edges(self, end: int, hashes: deque, reached: deque, n: int) -> tuple[np.ndarray, ...]:
        """Word, piece, length and log-probability of all pieces that end at a position of the first ``n`` words."""
        found = []
        left, newest = np.arange(n), hashes[0]
        for length in range(1, min(end, self.longest) + 1):
            own = newest - hashes[length][left] * self.powers[length]
            more = self.ends[length][own >> TOP]
            left, newest, own = left[more], newest[more], own[more]
            if length in self.pieces:
                known, ids, weights = self.pieces[length]
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                same = known[at] == own
                word, at = left[same], at[same]
                found.append((word, ids[at], np.full(len(word), length, np.int32), reached[length - 1][word] + weights[at]))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)]
        order = np.argsort(columns[0], kind="stable")
        return tuple(column[order] for column in columns)

    def _add(self, words: list[str]) -> None:
        """Forward pass over new words, one position of all of them at a time."""
        words.sort(key=len, reverse=True)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes, starts = _codes(words), np.cumsum(sizes) - sizes
        first = self.n_nodes + starts + np.arange(len(words))
        self.first_node.update(zip(words, first.tolist(), strict=True))
        self.n_nodes += int(sizes.sum()) + len(words)
        # The newest position stands first; as many are kept as a piece is long.
        hashes = deque([np.zeros(len(words), np.uint64)], self.longest + 1)
        reached = deque([np.zeros(len(words))], self.longest)
        edges, n_edges = [], np.zeros(len(codes) + len(words), np.int64)
        for end in range(1, int(sizes[0]) + 1):
            n = int(np.searchsorted(-sizes, -end, side="right"))
            hashes.appendleft(hashes[0][:n] * np.uint64(BASE) + codes[starts[:n] + end - 1])
            word, piece, length, chance = self._edges(end, hashes, reached, n)
            counts = np.bincount(word, minlength=n)
            n_edges[starts[:n] + np.arange(n) + end] = counts
            last = np.cumsum(counts) - 1
            begin = np.concatenate([[0], last[:-1] + 1])
            top = np.maximum.reduceat(chance, begin)
            share = np.exp(chance - top[word])
            total, so_far = np.add.reduceat(share, begin), np.cumsum(share)
            so_far = (so_far - (so_far[begin] - share[begin])[word]) / total[word]
            so_far[last] = 1.0
            edges.append(((first[word] + end) + np.minimum(so_far, 1.0), piece, length))
            reached.appendleft(top + np.log(total))
        new = [np.concatenate(column) for column in zip(*edges, strict=True)]
        order = np.argsort(new[0], kind="stable")
        first_edge = len(self.piece) + np.cumsum(n_edges) - n_edges
        self.first_edge = np.concatenate([self.first_edge, first_edge.astype(np.int32)])
        self.until, self.piece, self.length = (
            np.concatenate([old, column[order]]) for old, column in zip((self.until, self.piece, self.length), new, strict=True)
        )

    def _drawn(self, node: np.ndarray, until: np.ndarray) -> np.ndarray:
        """The first edge into each node that reaches beyond the drawn share. Most nodes have only a few edges."""
        edge = self.first_edge[node].astype(np.int64)
        before = np.flatnonzero(self.until[edge] <= until)
        while len(before):
            edge[before] += 1
            before = before[self.until[edge[before]] <= until[before]]
        return edge

    def nodes_of(self, words: list[str]) -> np.ndarray:
        """The first node of every word; unknown words are added."""
        if len(self.piece) > KNOWN_EDGES:
            self._forget()
        nodes = np.fromiter(map(self.first_node.get, words, repeat(-1)), np.int64, len(words))
        if len(missing := np.flatnonzero(nodes < 0)):
            late = [words[i] for i in missing]
            self._add(list(dict.fromkeys(late)))
            nodes[missing] = np.fromiter(map(self.first_node.__getitem__, late), np.int64, len(late))
        return nodes

    def sample(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """Backward pass over prepared texts: the ids of one sampled way to cut each of them."""
        words_of = [WORD.findall(text) for text in texts]
        words = [word for found in words_of for word in found]
        if not words:
            return [np.zeros(0, np.int32) for _ in texts]
        first = self.nodes_of(words)
        sizes = np.array([len(text) for text in texts])
        starts = np.cumsum(sizes) - sizes
        left = np.fromiter(map(len, words), np.int64, len(words))  # characters of each word that are still to be cut
        ends = np.cumsum(left)
        row = np.repeat(np.arange(len(texts)), [len(found) for found in words_of])
        chosen = np.full(sizes.sum(), -1, np.int32)  # the piece that ends at each character
        while len(left):
            draw = _uniform(seeds[row], ends - starts[row])
            node = first + left
            edge = self._drawn(node, node + draw)
            chosen[ends - 1] = self.piece[edge]
            length = self.length[edge]
            left, ends = left - length, ends - length
            more = left > 0
            first, left, ends, row = first[more], left[more], ends[more], row[more]
        return [(own := chosen[start : start + size])[own >= 0] for start, size in zip(starts, sizes, strict=True)]


def encode(text: Column, key: Column, model: PieceModel) -> Column:
    """Sampled piece ids of a whole text, seeded by the row's key.

    A null text gives null and an empty one an empty list. Rows equal in key and text are cut
    alike; rows with a null key share one seed. Bytes that aren't valid UTF-8 are kept.
    """

    def pieces(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lattices = Lattices(model)
        for texts, seeds in batches:
            seeds = seeds.to_numpy(zero_copy_only=False).view(np.uint64)
            # A batch is taken and given back in blocks, so that only one of them is held in any other form.
            size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
            edges = np.append(np.unique(size // BLOCK_CHARS, return_index=True)[1], len(texts))
            for begin, end in pairwise(edges.tolist()):
                own = texts.slice(begin, end - begin)
                found = lattices.sample([model.prepared(text or b"") for text in own.to_pylist()], seeds[begin:end])
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32(), mask=np.append(own.is_null().to_numpy(zero_copy_only=False), False))
                yield pa.ListArray.from_arrays(offsets, np.concatenate(found))

    pieces = F.arrow_udf(pieces, "array<int>")
    return pieces(text.cast("binary"), F.xxhash64(key))


def decode(ids: Column, model: PieceModel) -> Column:
    """The text that a list of piece ids stands for, as Spark expressions; null for null."""
    spelled = F.from_json(F.lit(json.dumps([spelled.hex() for spelled in model.spelled])), "array<string>")
    joined = F.unhex(F.array_join(F.transform(ids, lambda i: F.get(spelled, i)), ""))
    return F.substring(joined, 2, 1 << 30).cast("string")  # encoding puts a space in front


def encode_documents(
    documents: DataFrame, model: PieceModel, key: str = "doc_id", text: str = "text", pieces: str = "pieces"
) -> DataFrame:
    """Add the column ``pieces`` to every row; an existing one is replaced."""
    return documents.withColumn(pieces, encode(F.col(text), F.col(key), model))


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and whether they decode to exactly its text.

    ``tokenizers`` is the folder with the vocabulary file; by default the one that TOKENIZER_DIR names.
    """
    model = load_pieces(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    encoded = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return encoded.select(
        "doc_id",
        "pieces",
        F.when(F.col("pieces").isNotNull(), F.size("pieces")).alias("n_pieces"),
        decode(F.col("pieces"), model).eqNullSafe(F.col("text")).alias("restored"),
    )
