"""Keep one copy of every line that repeats, exactly or nearly, across a corpus.

Lines meet when a band of their MinHash signatures agrees. In each band a line is first
compared with two representatives of those that share it, so a large group of copies costs a
few comparisons per line instead of all pairs. Lines that are then still in different groups are
compared with each other, in blocks of bounded size. Links are kept at an exact Jaccard
similarity of character shingles, and one line of every connected group stays.
Signatures and similarities are computed with numpy; Spark groups and joins the lines.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import broadcast_if_small, read_table, stored
from daybook.llm.components import connected_components
from daybook.llm.embedding_join import forest

SHINGLE = 8  # bytes of UTF-8, so that a shingle is one 64-bit number
# Two lines of similarity 0.8 agree in a band with a probability of 0.993, of 0.9 with 0.9999.
BANDS, BAND_VALUES = 7, 3
# Shingles that are hashed at a time.
BLOCK = 1 << 17
# Bytes of lines on either side of one comparison of many lines with many, and what a line counts besides its text.
SIDE_BYTES, LINE_BYTES = 1 << 18, 64
# Columns of shingles that are multiplied at a time.
COLUMNS = 4096


def _lines(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Every line that isn't blank: ``key``, ``print`` of its document, ``at`` and the trimmed ``line`` with its ``id``."""
    split = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    return split.withColumn("line", F.trim("line")).where("line <> ''").withColumn("id", F.xxhash64("line"))


def _shingles(raw: np.ndarray) -> np.ndarray:
    """The shingle that starts at each byte, as a number; there must be at least one."""
    found = np.empty(len(raw) - SHINGLE + 1, np.uint64)
    for shift in range(min(SHINGLE, len(found))):
        own = found[shift::SHINGLE]
        own[:] = np.frombuffer(raw, "<u8", len(own), shift)
    return found


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def line_bands(lines: pa.Array) -> pa.Array:
    """The buckets of each line, one a band; none for a line shorter than a shingle, which is similar to no other."""
    lines = lines.cast(pa.large_binary())
    ends = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset : lines.offset + len(lines) + 1]
    raw = np.frombuffer(lines.buffers()[2], np.uint8)
    draws = np.random.default_rng(42).integers(0, 1 << 63, BANDS * BAND_VALUES, np.uint64)
    least = np.full((len(draws), len(lines)), np.iinfo(np.uint64).max, np.uint64)
    last = ends[-1] - SHINGLE + 1
    for start in range(ends[0], last, BLOCK):
        stop = min(start + BLOCK, last)
        hashes = np.append(_mixed(_shingles(raw[start : stop + SHINGLE - 1])), np.uint64(0))
        near = np.arange(np.searchsorted(ends, start, "right") - 1, np.searchsorted(ends, stop))
        spans = np.stack([np.maximum(ends[near], start), np.minimum(ends[near + 1] - SHINGLE + 1, stop)], axis=1) - start
        held = spans[:, 0] < spans[:, 1]
        near, spans = near[held], spans[held].ravel()
        if len(near):
            for own, draw in zip(least, draws, strict=True):
                own[near] = np.minimum(own[near], np.minimum.reduceat(hashes ^ draw, spans)[::2])
    buckets = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(lines), axis=1)
    for values in least.reshape(BANDS, BAND_VALUES, -1).swapaxes(0, 1):
        buckets = _mixed(buckets ^ values)
    whole = np.diff(ends) >= SHINGLE
    offsets = np.concatenate([[0], np.cumsum(whole * BANDS)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, buckets.T[whole].ravel().view(np.int64))


def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of common shingles of two lines, each at least a shingle long."""
    found = np.empty(len(left))
    for i, pair in enumerate(zip(left, right, strict=True)):
        a, b = (np.unique(_shingles(np.frombuffer(line.as_buffer(), np.uint8))) for line in pair)
        both = np.sort(np.concatenate([a, b]), kind="stable")
        common = np.count_nonzero(both[1:] == both[:-1])
        found[i] = common / (len(both) - common)
    return pa.array(found)


def similar_lines(left: list[np.ndarray], right: list[np.ndarray], min_similarity: float) -> np.ndarray:
    """Which sets of shingles on the left have at least this Jaccard similarity to which on the right."""
    sets = [*left, *right]
    sizes = np.array([len(held) for held in sets])
    values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    spans = np.diff(starts, append=len(rows))
    # Shingles that the same lines hold, such as those of a common phrase, are one column that counts more.
    draws = np.random.default_rng(43).integers(0, 1 << 63, len(sets), np.uint64)
    _, first, weights = np.unique(np.add.reduceat(draws[rows], starts), return_index=True, return_counts=True)
    shared = spans[first] > 1
    first, weights = first[shared], weights[shared]
    kind = np.float32 if sizes.max() < 1 << 24 else np.float64  # both hold such counts exactly
    common = np.zeros((len(left), len(right)), kind)
    for start in range(0, len(first), COLUMNS):
        own = first[start : start + COLUMNS]
        column = np.repeat(np.arange(len(own)), spans[own])
        at = np.arange(len(column)) + np.repeat(starts[own] - np.cumsum(spans[own]) + spans[own], spans[own])
        held = np.zeros((len(sets), len(own)), kind)
        held[rows[at], column] = 1
        common += (held[: len(left)] * weights[start : start + COLUMNS].astype(kind)) @ held[len(left) :].T
    common = common.astype(float)
    return common / (sizes[: len(left), None] + sizes[None, len(left) :] - common) >= min_similarity


def _compare(min_similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"src": [], "dst": []}).astype("int64")]
        for own in block.groupby("bucket").indices.values():
            home = block.home.to_numpy()[own]
            if home.any() and not home.all():
                sides = own[home], own[~home]
                left, right = ([np.unique(_shingles(np.frombuffer(block.line.iat[i], np.uint8))) for i in side] for side in sides)
                ids = (block.id.to_numpy()[side] for side in sides)
                found.append(forest(similar_lines(left, right, min_similarity), *ids))
        return pd.concat(found)

    return compare


def _late_links(members: DataFrame, groups: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Edges ``src``, ``dst`` that connect similar lines of a bucket which are in different groups so far.

    The lines outside a bucket's largest group are compared with all of the bucket. Small
    buckets are packed together, and large ones are cut into blocks.
    """
    known = groups.select(F.col("node").alias("id"), "component")
    placed = stored(
        members.join(texts.select("id", (F.length("line") + LINE_BYTES).alias("size")), "id")
        .join(known, "id", "left")
        .select("bucket", "id", "size", F.coalesce("component", "id").alias("component"))
    )
    parts = placed.groupBy("bucket", "component").agg(F.sum("size").alias("size"))
    buckets = stored(
        parts.groupBy("bucket")
        .agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size"))
        .where("size > main.size")
        .select(
            "bucket",
            "size",
            F.col("main.component").alias("main"),
            F.ceil((F.col("size") - F.col("main.size")) / SIDE_BYTES).alias("home_blocks"),
            F.ceil(F.col("size") / SIDE_BYTES).alias("near_blocks"),
        )
    )
    count, small = buckets.agg(F.count("*"), F.sum(F.when(F.col("near_blocks") == 1, F.col("size")))).first()
    pack = F.when(F.col("near_blocks") == 1, F.pmod(F.xxhash64("bucket"), F.lit(1 + (small or 0) // SIDE_BYTES))).otherwise(F.col("bucket"))
    split = placed.join(broadcast_if_small(buckets, 40 * count), "bucket").withColumn("pack", pack)

    def side(rows: DataFrame, home: bool, own: tuple[str, str], other: tuple[str, str]) -> DataFrame:
        """Every row in one block of its own side, for all blocks of the other side."""
        block = F.pmod(F.xxhash64("id"), F.col(own[0])).alias(own[1])
        return rows.select("pack", "bucket", "id", F.lit(home).alias("home"), block, F.explode(F.sequence(F.lit(0), F.col(other[0]) - 1)).alias(other[1]))

    home, near = ("home_blocks", "i"), ("near_blocks", "j")
    sides = side(split.where("component <> main"), True, home, near).unionByName(side(split, False, near, home))
    return stored(sides.join(texts, "id").groupBy("pack", "i", "j").applyInPandas(_compare(min_similarity), "src long, dst long"))


def line_groups(bands: DataFrame, lines: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Groups of similar lines: ``node`` and ``component``, both line ids, for every line with a similar one.

    ``bands`` holds the ``id`` and ``bands`` of every line, ``lines`` its ``id`` and ``line``.
    """
    members = bands.groupBy("id").agg(F.first("bands").alias("bands")).select("id", F.explode("bands").alias("bucket"))
    # Every bucket orders the lines in its own way, so a line meets other representatives in each band.
    drawn = F.col("id").bitwiseXOR(F.col("bucket"))
    ends = members.groupBy("bucket").agg(F.min(drawn).alias("low"), F.max(drawn).alias("high"), F.count("*").alias("n")).where("n > 1")
    low, high = (F.col(end).bitwiseXOR(F.col("bucket")).alias(end) for end in ("low", "high"))
    shared = stored(members.join(ends, "bucket").select("bucket", "id", low, high, "n"))
    met = shared.select("id", F.explode(F.array("low", "high")).alias("other")).where("id <> other")
    pairs = stored(met.select(F.greatest("id", "other").alias("src"), F.least("id", "other").alias("dst")).distinct())
    wanted = stored(pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
    texts = stored(
        lines.select("id", F.col("line").cast("binary").alias("line"))
        .join(broadcast_if_small(wanted, 16 * wanted.count()), "id")
        .groupBy("id")
        .agg(F.first("line").alias("line"))
    )
    left, right = (texts.select(F.col("id").alias(end), F.col("line").alias(f"{end}_line")) for end in ("src", "dst"))
    similarity = F.arrow_udf(jaccard, "double")
    similar = pairs.join(left, "src").join(right, "dst").where(similarity("src_line", "dst_line") >= min_similarity)
    groups = connected_components(similar.select("src", "dst"))
    # With three lines or fewer, all have met.
    late = _late_links(shared.where("n > 3 and id <> low and id <> high").select("bucket", "id"), groups, texts, min_similarity)
    if late.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(late))


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", min_similarity: float = 0.8) -> DataFrame:
    """Remove every line that a line kept elsewhere repeats, and add ``n_lines`` and ``n_removed``.

    Lines are compared without their outer spaces. Of each group of similar lines
    the one in the document with the smallest ``key``, and there the first, stays. Blank lines are
    not compared and stay. All rows and columns stay; existing columns of the
    added names are replaced. A document may end up with an empty text; a null
    text stays null and has no lines. Rows equal in key and text are treated as one document and come out alike.
    """
    lines = _lines(documents, key, text)
    bands = F.arrow_udf(line_bands, "array<long>")
    places = stored(lines.select("key", "print", "at", "id", bands(F.col("line").cast("binary")).alias("bands")))
    groups = line_groups(places.select("id", "bands"), lines, min_similarity)
    named = places.drop("bands").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.coalesce("component", "id").alias("group"), F.struct(F.col("key").isNull().alias("last"), "key", "print", "at").alias("place")
    )
    kept = named.groupBy("group").agg(F.min("place").alias("kept"), F.max("place").alias("other")).where("kept <> other")
    removed = stored(
        named.join(kept.drop("other"), "group")
        .where("place <> kept")
        .groupBy(F.col("place.key").alias("_key"), F.col("place.print").alias("_print"))
        .agg(F.collect_set("place.at").alias("_removed"))
    )
    size = removed.agg(F.sum(F.size("_removed") * 8 + 64)).first()[0] or 0
    removed = broadcast_if_small(removed, size)
    rows = documents.drop(*{"n_lines", "n_removed"} - {key, text})
    same = rows[key].eqNullSafe(removed["_key"]) & (F.xxhash64(rows[text]) == removed["_print"])
    split = F.split(text, "\n")
    left = F.array_join(F.filter(split, lambda _, at: ~F.array_contains("_removed", at)), "\n")
    return (
        rows.join(removed, same, "left")
        .withColumn("n_lines", F.coalesce(F.greatest(F.size(split), F.lit(0)), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.greatest(F.size("_removed"), F.lit(0)), F.lit(0)).cast("long"))
        .withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(left))
        .drop("_key", "_print", "_removed")
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat a line kept elsewhere."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
