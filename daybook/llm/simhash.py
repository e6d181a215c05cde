"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are cut into segments, so few that two close fingerprints must
have one segment differing by at most one bit. Such pairs meet on an index of
masked copies: a segment whole or with one bit left out, and with it one part of
the remaining bits that must then be equal. Candidates are verified on all bits.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import cut, read_table
from daybook.llm.components import connected_components

BITS = 64


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles
    count each time. A text of fewer words is one shingle; a null text or one
    without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(digests), 4096):  # small blocks keep the unpacked bits in cache
        votes += np.unpackbits(digests[start : start + 4096], axis=1).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(digests)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprints of a text column, computed in Arrow batches."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _cut_bits(bits: list[int], parts: int) -> list[list[int]]:
    return [bits[len(bits) * i // parts : len(bits) * (i + 1) // parts] for i in range(parts)]


def _mask(bits: list[int]) -> int:
    return sum(1 << bit for bit in bits)


def index_masks(max_bits: int) -> list[tuple[int, int]]:
    """The masked copies under which a fingerprint is indexed, as (bits kept, bit left out or 0).

    Two fingerprints that differ by 1 to ``max_bits`` bits agree on the kept bits of at
    least one mask; where a bit is left out, they differ in it.
    """
    n_segments = max_bits // 2 + 1
    segments = _cut_bits(list(range(BITS)), n_segments)
    masks = []
    for i, segment in enumerate(segments):
        rest = [b for b in range(BITS) if b not in segment]
        # The segment is equal: all differences lie in the rest, which has one part more than that.
        masks += [(_mask(segment + part), 0) for part in _cut_bits(rest, max_bits + 1) if part]
        # No segment is equal: then one of the first few differs by exactly one bit.
        if i <= max_bits - n_segments:
            for bit in segment:
                others = [b for b in segment if b != bit]
                parts = _cut_bits(rest, max_bits) if rest else [[]]
                masks += [(_mask(others + part), 1 << bit) for part in parts]
    return masks


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``src``, ``dst`` of distinct fingerprints that differ by at most ``max_bits`` bits.

    ``fingerprints`` has one column ``fingerprint`` without repeats. A pair may
    come out more than once.
    """
    if max_bits == 0:
        return fingerprints.select(F.col("fingerprint").alias("src"), F.col("fingerprint").alias("dst")).limit(0)
    masks = F.array(
        *(
            F.struct(F.lit(i).alias("mask"), F.lit(_signed(kept)).alias("kept"), F.lit(_signed(left_out)).alias("left_out"))
            for i, (kept, left_out) in enumerate(index_masks(max_bits))
        )
    )
    value = F.col("fingerprint")
    index = fingerprints.select("fingerprint", F.inline(masks)).select(
        "mask", value.bitwiseAND(F.col("kept")).alias("bits"), "left_out", "fingerprint"
    )
    # The side without the bit left out meets the side with it, so no pair meets under more than one such mask.
    zero = index.where("left_out = 0 or fingerprint & left_out = 0").withColumnRenamed("fingerprint", "src")
    one = index.where("left_out = 0 or fingerprint & left_out <> 0").select(
        "mask", "bits", F.col("fingerprint").alias("dst")
    )
    # A merge join: Spark judges the index by the size of the fingerprints it is made from, and would broadcast all copies.
    return (
        zero.join(one.hint("merge"), ["mask", "bits"])
        .where((F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits) & F.expr("left_out <> 0 or src < dst"))
        .select("src", "dst")
    )


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``key``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest key reachable over links between fingerprints at most ``max_bits``
    apart. Documents without words share fingerprint 0 and link like any other. Every
    input row gives one row, repeated rows and null keys included; a null key
    never names a group unless all of its group's keys are null.
    """
    prints = cut(documents.select(F.col(key), fingerprint_column(F.col(text), shingle_words).alias("fingerprint")))
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    groups = connected_components(close_fingerprints(first.select("fingerprint"), max_bits))
    # Merge joins, so that no fingerprint table is broadcast by way of the driver.
    grouped = first.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_key").alias("component_id"))
    by_print = grouped.select("fingerprint", "component").join(smallest.hint("merge"), "component").drop("component")
    return prints.join(by_print.hint("merge"), "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep one document of each group: the one with the smallest key, all of its columns unchanged.

    Rows equal in key and text are one document. Rows that share a key but not the text stay or go
    each by its own group.
    """
    groups = near_duplicates(documents, key, text, shingle_words, max_bits)
    kept = groups.where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("_kept")).distinct()
    rows = documents.join(kept.hint("merge"), documents[key].eqNullSafe(kept["_kept"]), "left_semi")
    return rows.withColumn("_print", F.xxhash64(text)).dropDuplicates([key, "_print"]).drop("_print")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, fingerprints at most 2 bits apart."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
