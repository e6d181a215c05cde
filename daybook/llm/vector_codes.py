"""Compression of vectors into short codes, with an exact search for the nearest codebook entry.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry of its
codebook. The search sorts a codebook's coordinates in every dimension. Beside each sorted
coordinate stands a bit mask of the entries up to there, so the entries within a range are the
difference of two masks. The distance to some near entry gives a radius; whatever is nearer
lies within that radius in every dimension, so the ranges' masks are combined with AND, and only
the entries that are left are measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import read_table, stored
from daybook.llm.whole_vectors import is_finite, to_lists, to_matrix, whole_components

MOST_ENTRIES = 64  # as many as a mask has bits


class Codebook:
    """The entries for one part of the vectors, with their search masks."""

    def __init__(self, entries: np.ndarray) -> None:
        if not 0 < len(entries) <= MOST_ENTRIES:
            raise ValueError(f"a codebook has 1 to {MOST_ENTRIES} entries, not {len(entries)}")
        self.entries = entries.astype(np.int64)
        self.order = np.argsort(self.entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.entries, self.order, axis=0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.up_to = np.vstack([np.zeros((1, bits.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def _distances(self, points: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(axis=1)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """A mask for each point of the entries that can be nearest to it."""
        dimensions = range(points.shape[1])
        radius = None  # from the best of the entries that stand next to the point in one dimension
        for d in dimensions:
            beside = np.minimum(np.searchsorted(self.sorted[:, d], points[:, d]), len(self.entries) - 1)
            distance = self._distances(points, self.order[beside, d])
            radius = distance if radius is None else np.minimum(radius, distance)
        radius = np.sqrt(radius).astype(np.int64) + 1
        found = np.full(len(points), np.iinfo(np.uint64).max, np.uint64)
        for d in dimensions:
            first = np.searchsorted(self.sorted[:, d], points[:, d] - radius, side="left")
            last = np.searchsorted(self.sorted[:, d], points[:, d] + radius, side="right")
            found &= self.up_to[last, d] ^ self.up_to[first, d]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry of every point, ties to the smaller number."""
        left = self.candidates(points)
        entry, best = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        row = np.arange(len(points))
        while len(row):
            lowest = left & (~left + np.uint64(1))
            number = np.frexp(lowest.astype(np.float64))[1] - 1
            distance = self._distances(points[row], number)
            nearer = distance < best[row]
            entry[row[nearer]], best[row[nearer]] = number[nearer], distance[nearer]
            left = left ^ lowest
            row, left = row[left > 0], left[left > 0]
        return entry, best


def _parts(points: np.ndarray, codebooks: list[Codebook]) -> Iterator[tuple[int, np.ndarray]]:
    yield from enumerate(np.split(points, len(codebooks), axis=1))


def _sum_parts(codebooks: list[Codebook], width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many parts each entry is nearest to, and their sums: one row per task and used entry."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(codebooks), MOST_ENTRIES, 1 + width // len(codebooks)), np.int64)
        for batch in batches:
            for number, part in _parts(to_matrix(batch["point"], width), codebooks):
                entry, _ = codebooks[number].nearest(part)
                order = np.argsort(entry, kind="stable")
                found, first = np.unique(entry[order], return_index=True)
                if len(found):
                    counted = np.column_stack([np.ones(len(part), np.int64), part])
                    totals[number, found] += np.add.reduceat(counted[order], first)
        part, entry = np.nonzero(totals[:, :, 0])
        sums = to_lists(totals[part, entry], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), sums], ["part", "entry", "sums"])

    return summed


def fit_codebooks(points: DataFrame, width: int, n_parts: int, n_rounds: int, n_entries: int = MOST_ENTRIES) -> list[Codebook]:
    """A codebook for every part position, from rows with ``key`` and ``point`` (whole numbers).

    The entries start as the parts of the rows with the smallest keys. A round assigns every part
    of every row, then moves each entry to the floor of its parts' mean; unused entries stay.
    """
    first = np.array([row.point for row in points.orderBy("key", "point").limit(n_entries).collect()], np.int64)
    codebooks = [Codebook(part) for part in np.split(first, n_parts, axis=1)]
    for _ in range(n_rounds):
        sums = points.select("point").mapInArrow(_sum_parts(codebooks, width), "part int, entry int, sums array<long>")
        added = (F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(1 + width // n_parts))
        entries = [codebook.entries.copy() for codebook in codebooks]
        for row in sums.groupBy("part", "entry").agg(F.array(*added).alias("sums")).collect():
            count, *components = map(int, row.sums)
            entries[row.part][row.entry] = [component // count for component in components]
        codebooks = list(map(Codebook, entries))
    return codebooks


def _encode(codebooks: list[Codebook], width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    digits = np.frombuffer("".join(f"{i:02x}" for i in range(MOST_ENTRIES)).encode(), np.uint8).reshape(-1, 2)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((batch.num_rows, 2 * len(codebooks)), np.uint8)
            error = np.zeros(batch.num_rows, np.int64)
            for number, part in _parts(to_matrix(batch["point"], width), codebooks):
                entry, distance = codebooks[number].nearest(part)
                codes[:, 2 * number : 2 * number + 2] = digits[entry]
                error += distance
            offsets = pa.py_buffer(np.arange(batch.num_rows + 1, dtype=np.int32) * codes.shape[1])
            text = pa.Array.from_buffers(pa.string(), batch.num_rows, [None, offsets, pa.py_buffer(codes)])
            columns = [batch["key"], batch["label"], text, pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "label", "code", "error"])

    return encoded


def decode_vector(code: Column, codebooks: list[Codebook]) -> Column:
    """The whole-number vector that a code stands for, as Spark expressions."""
    parts = []
    for number, codebook in enumerate(codebooks):
        entry = F.conv(F.substring(code, 2 * number + 1, 2), 16, 10).cast("int")
        parts.append(F.element_at(F.array(*(F.lit(row) for row in codebook.entries.tolist())), entry + 1))
    return F.flatten(F.array(*parts))


def compress_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    width: int = 64,
    n_parts: int = 16,
    n_rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, list[Codebook]]:
    """Code every vector by the nearest codebook entry of each of its parts.

    Components become whole numbers, ``floor(scale * x)``. Returns the table ``key``, ``label``,
    ``code`` (two hex digits per part) and ``error`` (squared distance between a vector and what its code
    stands for), and the codebooks, fitted to all rows. Vectors that are null, have another length or hold a
    null or non-finite component have no row. Repeated keys and vectors count one by one. An empty
    table gives an empty one and no codebooks.
    """
    columns = [F.col(key).alias("key"), F.col(label).alias("label")]
    points = stored(
        vectors.where((F.size(vector) == width) & is_finite(F.col(vector))).select(
            *columns, whole_components(F.col(vector), scale).alias("point")
        )
    )
    kinds = {field.name: field.dataType.simpleString() for field in points.schema}
    schema = f"key {kinds['key']}, label {kinds['label']}, code string, error long"
    if points.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema).withColumnsRenamed({"key": key, "label": label}), []
    codebooks = fit_codebooks(points, width, n_parts, n_rounds)
    return points.mapInArrow(_encode(codebooks, width), schema).withColumnsRenamed({"key": key, "label": label}), codebooks


def codebooks_digest(codebooks: list[Codebook]) -> str:
    """SHA-256 of all components in order of part, entry and position, as decimal numbers between commas."""
    components = [str(x) for codebook in codebooks for x in codebook.entries.ravel().tolist()]
    return hashlib.sha256(",".join(components).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable embedding, with the errors added up over equal labels."""
    codes, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = stored(codes)
    errors = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
