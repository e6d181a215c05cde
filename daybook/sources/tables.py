"""The stored tables: raw_files, timeline_item and place.

Tables are Parquet folders. Parquet enforces neither keys nor NOT NULL, so
readers make no assumption about either (see ``daybook.operators.audit``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_FILES_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("json", T.StringType()),
    ]
)
TIMELINE_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("json", T.StringType()),
        T.StructField("place_id", T.StringType()),
        T.StructField("end_date", T.TimestampType()),
        T.StructField("last_saved", T.TimestampType()),
        T.StructField("server_last_updated", T.TimestampType()),
    ]
)
PLACE_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.StringType()),
        T.StructField("json", T.StringType()),
        T.StructField("last_saved", T.TimestampType()),
        T.StructField("server_last_updated", T.TimestampType()),
    ]
)
TABLES = {"raw_files": RAW_FILES_SCHEMA, "timeline_item": TIMELINE_ITEM_SCHEMA, "place": PLACE_SCHEMA}

# What a run remembers of every daily file it has seen. ``pending`` marks changed files of failed accounts.
SEEN_FILES_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("pending", T.BooleanType()),
    ]
)
# The newest version of every item that a stream of changes has published.
ITEM_VERSIONS_SCHEMA = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("last_saved", T.TimestampType())])
# All tables that a store can hold, their keys, and the columns that decide where a row is stored.
STORED = {**TABLES, "seen_files": SEEN_FILES_SCHEMA, "item_versions": ITEM_VERSIONS_SCHEMA}
KEYS = {
    "raw_files": ["account", "date"],
    "timeline_item": ["item_id"],
    "place": ["place_id"],
    "seen_files": ["path"],
    "item_versions": ["item_id"],
}
DIVIDED_BY = {**KEYS, "seen_files": ["account", "date"]}


@dataclass(frozen=True)
class StoredTables:
    """One consistent state of the three stored tables."""

    raw_files: DataFrame
    timeline_item: DataFrame
    place: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"raw_files": self.raw_files, "timeline_item": self.timeline_item, "place": self.place}


def table_path(folder: str, name: str) -> str:
    """Where a table lives in a folder: ``<name>.parquet`` if present, else ``<name>``."""
    candidate = os.path.join(folder, f"{name}.parquet")
    if "://" in folder or os.path.exists(candidate):
        return candidate
    return os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str) -> StoredTables:
    """Read the three stored tables from one folder."""
    return StoredTables(*(read_table(spark, folder, name) for name in TABLES))


def empty_tables(spark: SparkSession) -> StoredTables:
    """The state of a store that has never been loaded."""
    return StoredTables(*(spark.createDataFrame([], schema) for schema in TABLES.values()))


def read_manifest(raw_files: DataFrame) -> DataFrame:
    """The stored file hashes, ``(account, date, sha256)``; documents are never read.

    Only these columns are selected, so the Parquet scan does not touch ``json``.
    """
    return raw_files.select("account", "date", "sha256")


def scan_raw_files(raw_files: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored documents whose (account, date) is in ``keys``; an empty key set gives none."""
    return raw_files.join(keys.select("account", "date"), ["account", "date"], "left_semi")
