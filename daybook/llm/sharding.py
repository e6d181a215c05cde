"""Reproducible shuffle of a table into shards of equal row counts.

Every row gets a global row number, a keyed Feistel permutation shuffles the
numbers, and the permuted number gives shard and slot. Shard and slot of a row
can be computed from its row number alone, so no shuffled copy of the table is
needed to know where a row goes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.common import cut, read_table

# Rows are numbered inside this many hash buckets; only their sizes are added up in one place.
BUCKETS = 16384
ROUNDS = 4


def domain(n_rows: int) -> tuple[int, int]:
    """Two factors near the square root whose product covers ``n_rows`` with the fewest spare numbers."""
    root = max(1, math.isqrt(max(n_rows - 1, 0)) + 1)
    return min(
        ((left, -(-n_rows // left) or 1) for left in range(root, root + 1000)),
        key=lambda pair: (pair[0] * pair[1] - n_rows, pair[0]),
    )


def _permuted(number: Column, left_size: int, right_size: int, seed: int) -> Column:
    """A Feistel network on ``left_size * right_size`` numbers; each half in turn adds a hash of the other."""
    right = F.pmod(number, F.lit(right_size))
    left = ((number - right) / F.lit(right_size)).cast("long")
    for step in range(ROUNDS):
        left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(2 * step)), F.lit(left_size)), F.lit(left_size))
        right = F.pmod(
            right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(2 * step + 1)), F.lit(right_size)), F.lit(right_size)
        )
    return left * F.lit(right_size) + right


def permute(number: Column, n_rows: int, seed: int = 0) -> Column:
    """A keyed permutation of the numbers 0 to ``n_rows`` - 1.

    The network covers slightly more numbers than there are rows. A number that
    lands outside walks on along its cycle; it passes each spare number at most
    once, so as many steps as there are spare numbers always suffice.
    """
    left_size, right_size = domain(n_rows)
    spare = left_size * right_size - n_rows
    landed = _permuted(number, left_size, right_size, seed)
    if spare == 0:
        return landed
    return F.when(landed < n_rows, landed).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), F.lit(spare)),
            landed,
            lambda at, _: F.when(at < n_rows, at).otherwise(_permuted(at, left_size, right_size, seed)),
        )
    )


def assign_shards(rows: DataFrame, key: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    Rows are numbered by a hash bucket of ``key``, then by ``key``, then by a
    hash of the whole row, so the result depends on the rows alone and not on files or
    partitions. Shard sizes differ by one row at most, and slots count from 0
    without gaps. Null keys are numbered like any other key; rows equal in all
    columns are interchangeable. An empty table gives an empty result. Existing
    columns called ``row_number``, ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("row_number", "shard", "slot")
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS))
    sizes = cut(rows.select(bucket.alias("_bucket")).groupBy("_bucket").count())
    n_rows = sizes.agg(F.sum("count")).first()[0] or 0
    before = sizes.select(
        "_bucket",
        (F.sum("count").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("count")).alias(
            "_before"
        ),
    )
    within = Window.partitionBy("_bucket").orderBy(F.col(key), F.col("_tie"))
    numbered = (
        rows.withColumn("_bucket", bucket)
        .withColumn("_tie", F.xxhash64(*rows.columns))
        .withColumn("_rank", F.row_number().over(within))
        .join(before, "_bucket")
        .withColumn("row_number", F.col("_before") + F.col("_rank") - 1)
        .drop("_bucket", "_tie", "_rank", "_before")
    )
    place = numbered.withColumn("_place", permute(F.col("row_number"), max(n_rows, 1), seed))
    shard = F.pmod("_place", F.lit(n_shards))
    return (
        place.withColumn("shard", shard.cast("int"))
        .withColumn("slot", ((F.col("_place") - F.col("shard")) / n_shards).cast("long"))
        .drop("_place")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle into 24 shards of equal row counts.

    ``size`` is the UTF-8 length of the text plus 8 bytes; a null text counts
    as none and has a null ``text_crc32``.
    """
    text = F.col("text").cast("binary")
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(documents, "doc_id", 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
