"""Export folders: listing, fingerprinting and decoding of daily files.

A listing has Spark's binary file schema ``(path, modification_time, length,
content)``: read from storage with the ``binaryFile`` source, or from a table
that holds such a listing. Gzip cannot be split, so parallelism comes from
spreading files over tasks; each file is decompressed once, in a vectorised
Python UDF, from the same bytes that were hashed.
"""

from __future__ import annotations

import gzip
import json
import re
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from daybook.functions.json import parse_document

# The decoding UDF travels to Python workers by value, so executors need only
# the standard library and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The folder of daily files inside one account's export root.
DAILY_FOLDER = "Export/JSON/Daily"

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_export_listing(spark: SparkSession, exports_root: str) -> DataFrame:
    """List every file below the export root with the binary file source.

    Only ``*.gz`` files are listed, as no other file is ever read; Spark itself skips names
    starting with '.' or '_'. ``scan_exports`` decides what is a daily file. A
    missing root is an error.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.gz")
        .load(exports_root)
        .withColumnRenamed("modificationTime", "modification_time")
        .withColumn("path", F.regexp_replace("path", "^file:", ""))
    )


def daily_path_pattern(exports_root: str) -> str:
    """Regex over a listed path: group 1 is the account, group 2 the file name."""
    root = re.escape(exports_root.rstrip("/"))
    return rf"^(?:file:)?{root}/([^/]+)/{re.escape(DAILY_FOLDER)}/([^/]+)$"


def account_of(path: Column | str, exports_root: str = "/exports") -> Column:
    """The account that a listed path belongs to, empty when it is no file of a daily folder."""
    return F.regexp_extract(path, daily_path_pattern(exports_root), 1)


def scan_exports(listing: DataFrame, exports_root: str = "/exports") -> DataFrame:
    """Keep the daily files of every account folder and derive their keys.

    A daily file sits directly in ``<root>/<account>/Export/JSON/Daily``, has a
    name ending in '.gz' (case-sensitive) and is not empty. ``date`` is the
    name up to its first dot and is not parsed. All listing columns are kept.
    """
    pattern = daily_path_pattern(exports_root)
    name = F.regexp_extract("path", pattern, 2)
    return (
        listing.filter(F.col("path").rlike(pattern) & name.endswith(".gz") & (F.col("length") > 0))
        .withColumn("account", F.regexp_extract("path", pattern, 1))
        .withColumn("date", F.substring_index(name, ".", 1))
    )


def fingerprint(content: Column | str = "content") -> Column:
    """Lower-case hex SHA-256 of the compressed bytes."""
    return F.sha2(F.col(content) if isinstance(content, str) else content, 256)


def fingerprint_exports(files: DataFrame) -> DataFrame:
    """Add ``sha256`` of each file's compressed bytes, so recompression is a change."""
    return files.withColumn("sha256", fingerprint("content"))


def _reject_constant(name: str) -> None:
    raise ValueError(f"not JSON: {name}")


def _decode_one(data: bytes | None) -> tuple[str | None, str | None]:
    if data is None:
        return None, "gzip"
    try:
        raw = gzip.decompress(data)
    except (EOFError, OSError, zlib.error):
        return None, "gzip"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, "utf8"
    try:
        # Only checks that the text is exactly one strict JSON value; the
        # document itself is parsed on the JVM side into a VARIANT.
        json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None, "json"
    return text, None


# Decoded characters that are handed back at once. Spark sends up to thousands of files together, whose
# texts are many times larger than their compressed bytes.
BLOCK_CHARS = 4 << 20


def _block(decoded: list[tuple[str | None, str | None]]) -> pa.StructArray:
    texts, errors = zip(*decoded, strict=True)
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(errors, pa.string())], ["text", "error"])


def decoded_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
    """Decode batches of files, holding the texts of only one block at a time."""
    for contents in batches:
        block, size = [], 0
        for content in contents:
            block.append(_decode_one(content.as_py()))
            size += len(block[-1][0] or "")
            if size >= BLOCK_CHARS:
                yield _block(block)
                block, size = [], 0
        if block:
            yield _block(block)


DECODED_TYPE = T.StructType([T.StructField("text", T.StringType()), T.StructField("error", T.StringType())])


@F.arrow_udf(DECODED_TYPE)
def gunzip_json(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Decompress gzip bytes into UTF-8 JSON text, or name the first failing stage."""
    return decoded_blocks(batches)


# Keeps the optimizer from running the UDF once more for every filter on its result.
gunzip_json = gunzip_json.asNondeterministic()


def decode_exports(files: DataFrame) -> DataFrame:
    """Add ``doc`` (VARIANT) and ``error`` ('gzip', 'utf8' or 'json') per file.

    ``doc`` is NULL exactly when ``error`` is set. Content bytes are dropped.
    """
    decoded = files.withColumn("_decoded", gunzip_json("content")).drop("content")
    doc = parse_document(F.col("_decoded.text"), "path")
    return (
        decoded.withColumn("doc", doc)
        .withColumn(
            "error",
            F.when(F.col("_decoded.error").isNotNull(), F.col("_decoded.error")).when(F.col("doc").isNull(), "json"),
        )
        .drop("_decoded")
    )


def date_collisions(files: DataFrame) -> DataFrame:
    """(account, date) keys shared by more than one daily file, with their paths."""
    return (
        files.groupBy("account", "date")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sort_array(F.collect_list("path")).alias("paths"))
        .filter(F.col("n_files") > 1)
    )
