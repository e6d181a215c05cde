"""Audits of the stored tables: keys, NOT NULL, references and drift.

Parquet enforces neither primary keys, NOT NULL nor foreign keys, so these
rules of the original schema are checked as queries. UUID keys are compared
case-insensitively.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.json import field, field_text
from daybook.functions.time import instant
from daybook.operators.documents import typed_occurrences
from daybook.operators.merge import stored_version

REQUIRED = {
    "timeline_item": ["item_id", "json", "end_date", "last_saved", "server_last_updated"],
    "place": ["place_id", "json", "last_saved", "server_last_updated"],
    "raw_files": ["account", "date", "sha256", "json"],
}
KEYS = {"timeline_item": ["item_id"], "place": ["place_id"], "raw_files": ["account", "date"]}
UUID_KEYED = {"timeline_item", "place"}


def orphan_items(timeline_item: DataFrame, place: DataFrame) -> DataFrame:
    """Item rows whose non-null place_id names no stored place (duplicates kept)."""
    places = place.select(F.lower("place_id").alias("_pk"))
    items = timeline_item.filter(F.col("place_id").isNotNull()).withColumn("_pk", F.lower("place_id"))
    return items.join(places, "_pk", "left_anti").select("item_id", "place_id")


def _duplicate_rows(table: DataFrame, name: str) -> DataFrame:
    keys = [F.lower(k) if name in UUID_KEYED else F.col(k) for k in KEYS[name]]
    per_key = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("n")).select(
        F.lit(name).alias("tbl"), F.lit("duplicate_key").alias("rule"), F.lit(",".join(KEYS[name])).alias("col"), "n"
    )


def _null_rows(table: DataFrame, name: str) -> DataFrame:
    counts = table.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED[name]))
    stacked = F.stack(
        F.lit(len(REQUIRED[name])), *(x for c in REQUIRED[name] for x in (F.lit(c), F.col(c)))
    ).alias("col", "n")
    return counts.select(F.lit(name).alias("tbl"), F.lit("null").alias("rule"), stacked)


def key_violations(timeline_item: DataFrame, place: DataFrame, raw_files: DataFrame) -> DataFrame:
    """``tbl, rule, col, n`` for every key and required-column rule, zero counts included."""
    tables = {"timeline_item": timeline_item, "place": place, "raw_files": raw_files}
    parts = []
    for name, table in tables.items():
        parts.append(_duplicate_rows(table, name))
        parts.append(_null_rows(table, name))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def integrity_audit(timeline_item: DataFrame, place: DataFrame, raw_files: DataFrame) -> DataFrame:
    """key_violations plus an 'orphan' rule for timeline_item.place_id."""
    orphans = orphan_items(timeline_item, place).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("timeline_item").alias("tbl"), F.lit("orphan").alias("rule"), F.lit("place_id").alias("col"), "n"
    )
    return key_violations(timeline_item, place, raw_files).unionByName(orphans)


def unreferenced_places(place: DataFrame, timeline_item: DataFrame) -> DataFrame:
    """Stored places no item refers to: ``place_id, last_saved, name``, one per lower-case id."""
    refs = timeline_item.filter(F.col("place_id").isNotNull()).select(F.lower("place_id").alias("place_id"))
    rows = place.select(
        F.lower("place_id").alias("place_id"),
        stored_version(place).alias("last_saved"),
        field_text(F.parse_json("json"), "$.name").alias("name"),
        "server_last_updated",
    )
    newest = rows.groupBy("place_id").agg(
        F.max_by(F.struct("last_saved", "name"), F.struct("last_saved", "server_last_updated", "name")).alias("_w")
    )
    return newest.join(refs, "place_id", "left_anti").select("place_id", "_w.last_saved", "_w.name")


def item_place_copy_mismatch(timeline_item: DataFrame, place: DataFrame) -> DataFrame:
    """Items whose embedded place differs from the stored place row (key order ignored)."""
    places = place.select(
        F.lower("place_id").alias("_pk"),
        F.to_json(F.parse_json("json")).alias("_stored"),
        stored_version(place).alias("place_last_saved"),
    )
    items = timeline_item.filter(F.col("place_id").isNotNull()).select(
        "item_id",
        "place_id",
        F.lower("place_id").alias("_pk"),
        field(F.parse_json("json"), "$.place").alias("_copy"),
    )
    joined = items.join(places, "_pk")
    copy_text = F.to_json("_copy")
    return joined.filter(copy_text.isNull() | (copy_text != F.col("_stored"))).select(
        "item_id",
        "place_id",
        instant(F.try_variant_get("_copy", "$.lastSaved", "string")).alias("copy_last_saved"),
        "place_last_saved",
        (instant(F.try_variant_get("_copy", "$.lastSaved", "string")) > F.col("place_last_saved")).alias("copy_is_newer"),
    )


def vanished_export_files(files: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Stored documents whose (account, date) matches no daily file, with their item counts."""
    present = files.select("account", "date")
    gone = raw_files.join(present, ["account", "date"], "left_anti")
    items = F.try_variant_get(F.parse_json("json"), "$.timelineItems", "array<variant>")
    return gone.select("account", "date", "sha256", F.coalesce(F.size(items), F.lit(0)).cast("bigint").alias("n_items"))


def items_missing_from_source(source_ids: DataFrame, timeline_item: DataFrame) -> DataFrame:
    """Stored items no export mentions: ``item_id, last_saved, place_id``.

    ``source_ids`` has one column ``item_id`` of lower-case ids.
    """
    rows = timeline_item.select(
        F.lower("item_id").alias("item_id"),
        stored_version(timeline_item).alias("last_saved"),
        "place_id",
        "server_last_updated",
    )
    newest = rows.groupBy("item_id").agg(
        F.max_by(F.struct("last_saved", "place_id"), F.struct("last_saved", "server_last_updated", "place_id")).alias("_w")
    )
    return newest.join(source_ids, "item_id", "left_anti").select("item_id", "_w.last_saved", "_w.place_id")


def unmerged_newer_versions(raw_files: DataFrame, timeline_item: DataFrame) -> DataFrame:
    """Items whose stored documents hold a newer version than the item table, or none at all."""
    raw = (
        typed_occurrences(raw_files)
        .filter(F.col("item_key").isNotNull())
        .groupBy(F.col("item_key").alias("item_id"))
        .agg(F.max("last_saved").alias("raw_last_saved"))
    )
    stored = timeline_item.groupBy(F.lower("item_id").alias("item_id")).agg(
        F.max(stored_version(timeline_item)).alias("stored_last_saved")
    )
    joined = raw.join(stored, "item_id", "left")
    return joined.filter(
        F.col("stored_last_saved").isNull() | (F.col("raw_last_saved") > F.col("stored_last_saved"))
    )


def stale_place_rows(raw_files: DataFrame, place: DataFrame) -> DataFrame:
    """Places whose newest embedded copy is newer than the stored row, or that have no row."""
    raw = (
        typed_occurrences(raw_files)
        .filter(F.col("place").isNotNull() & F.col("place_key").isNotNull())
        .groupBy(F.col("place_key").alias("place_id"))
        .agg(F.max("place_last_saved").alias("raw_last_saved"))
    )
    stored = place.groupBy(F.lower("place_id").alias("place_id")).agg(
        F.max(stored_version(place)).alias("stored_last_saved")
    )
    joined = raw.join(stored, "place_id", "left")
    return joined.filter(
        F.col("stored_last_saved").isNull() | (F.col("raw_last_saved") > F.col("stored_last_saved"))
    )


# -- migrations re-aimed as table rewrites --------------------------------------


def backfill_last_saved(table: DataFrame) -> DataFrame:
    """Fill NULL ``last_saved`` from the payload; the query fails if any stay NULL."""
    filled = stored_version(table)
    return table.withColumn(
        "last_saved",
        F.when(filled.isNull(), F.raise_error(F.lit("last_saved cannot be filled from json.lastSaved"))).otherwise(filled).cast("timestamp"),
    )


def stamp_server_updated(table: DataFrame, migration_time: datetime) -> DataFrame:
    """Set a NULL ``server_last_updated`` to the migration time."""
    return table.withColumn(
        "server_last_updated", F.coalesce(F.col("server_last_updated"), F.lit(migration_time).cast("timestamp"))
    )


def upgrade_table(table: DataFrame, migration_time: datetime) -> DataFrame:
    """Both migration steps on one item or place table."""
    return stamp_server_updated(backfill_last_saved(table), migration_time)


__all__ = [
    "backfill_last_saved",
    "integrity_audit",
    "item_place_copy_mismatch",
    "items_missing_from_source",
    "key_violations",
    "orphan_items",
    "stale_place_rows",
    "stamp_server_updated",
    "unmerged_newer_versions",
    "unreferenced_places",
    "upgrade_table",
    "vanished_export_files",
]
