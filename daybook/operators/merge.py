"""Version-guarded upserts and arrival-mode overwrites on keyed tables.

Plain Parquet has no MERGE, so an upsert is one full outer join of the stored
table with the candidates on the lower-case key, followed by a new snapshot.
Both sides are aggregated on that key first, so the join reuses their
partitioning and adds no further exchange of its own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.time import instant
from daybook.operators.dedup import ORDER, newest_per_key

ITEM_COLUMNS = ["item_id", "json", "place_id", "end_date", "last_saved", "server_last_updated"]
PLACE_COLUMNS = ["place_id", "json", "last_saved", "server_last_updated"]


def stored_version(table: DataFrame) -> Column:
    """``last_saved``, or for old-format rows the payload's ``lastSaved``."""
    return F.coalesce(
        F.col("last_saved"), instant(F.get_json_object(F.col("json"), "$.lastSaved"))
    )


def current_stored(table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per lower-case key: the stored row with the greatest version.

    Ids stored twice (possibly in different letter case) count once. The
    result has ``_key`` and the table columns, with ``last_saved`` filled.
    """
    rows = table.withColumn("last_saved", stored_version(table)).withColumn("_key", F.lower(key))
    order = ["last_saved", "server_last_updated", key, "json"]
    kept = newest_per_key(rows.filter(F.col("_key").isNotNull()), "_key", order, columns)
    return kept.drop("n").withColumn(key, F.col("_key"))


def stored_versions(table: DataFrame, key: str, candidates: DataFrame) -> DataFrame:
    """``_key, old_last_saved`` for the candidate keys that are stored.

    Only keys present among the candidates are looked up (semi-join reduction).
    """
    versions = table.select(F.lower(key).alias("_key"), stored_version(table).alias("_v"))
    return (
        versions.join(candidates.select("_key"), "_key", "left_semi")
        .groupBy("_key")
        .agg(F.max("_v").alias("old_last_saved"))
    )


def guard(candidates: DataFrame, old_versions: DataFrame) -> DataFrame:
    """Candidates with their stored version and the action a strictly-newer guard takes.

    ``action`` is 'insert' (not stored), 'update' (strictly newer) or 'reject'.
    """
    joined = candidates.join(old_versions, "_key", "left")
    action = (
        F.when(F.col("old_last_saved").isNull(), "insert")
        .when(F.col("last_saved") > F.col("old_last_saved"), "update")
        .otherwise("reject")
    )
    return joined.withColumn("action", action)


def _merged(current: DataFrame, candidates: DataFrame, columns: list[str], guarded: bool) -> DataFrame:
    """One full outer join of the stored rows with the candidate rows on ``_key``.

    Both inputs are aggregated on the key beforehand, so the join needs no
    exchange of its own and each side is read once. ``_action`` is 'insert',
    'update', 'reject' or NULL for stored rows without a candidate; with
    ``guarded`` a candidate must be strictly newer than the stored version.
    """
    new = candidates.select("_key", F.lit(True).alias("_cand"), *(F.col(c).alias(f"_new_{c}") for c in columns))
    old = current.select("_key", F.lit(True).alias("_stored"), *columns)
    joined = old.join(new, "_key", "full")
    newer = F.col("_new_last_saved") > F.col("last_saved")
    if not guarded:
        newer = F.lit(True)
    action = (
        F.when(F.col("_cand").isNull(), F.lit(None).cast("string"))
        .when(F.col("_stored").isNull(), "insert")
        .when(F.coalesce(newer, F.col("last_saved").isNull()), "update")
        .otherwise("reject")
    )
    joined = joined.withColumn("_action", action)
    take = F.col("_action").isin("insert", "update")
    return joined.select(
        "_key", *(F.when(take, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in columns), "_action"
    )


def merged_table(current: DataFrame, candidates: DataFrame, columns: list[str], guarded: bool = True) -> DataFrame:
    """The new table with an ``_action`` column, for counting before it is dropped."""
    return _merged(current, candidates, columns, guarded)


def replace_rows(current: DataFrame, written: DataFrame, columns: list[str]) -> DataFrame:
    """Stored rows whose key is not written, plus the written rows."""
    return _merged(current, written, columns, guarded=False).select(*columns)


# -- candidate rows in table form ---------------------------------------------


def item_rows(candidates: DataFrame, now: datetime | Column) -> DataFrame:
    """Item candidates (``item_candidates``) as timeline_item rows keyed by ``_key``."""
    return candidates.select(
        F.col("item_key").alias("_key"),
        F.col("item_key").alias("item_id"),
        F.to_json("item").alias("json"),
        F.col("place_key").alias("place_id"),
        "end_date",
        "last_saved",
        F.lit(now).cast("timestamp").alias("server_last_updated"),
        *ORDER,
    )


def place_rows(candidates: DataFrame, now: datetime | Column) -> DataFrame:
    """Place candidates (``place_candidates``) as place rows keyed by ``_key``."""
    return candidates.select(
        F.col("place_key").alias("_key"),
        F.col("place_key").alias("place_id"),
        F.to_json("place").alias("json"),
        F.col("place_last_saved").alias("last_saved"),
        F.lit(now).cast("timestamp").alias("server_last_updated"),
        *ORDER,
    )


# -- latest mode ---------------------------------------------------------------


def guarded_items(timeline_item: DataFrame, candidates: DataFrame, now) -> DataFrame:
    """Item candidates with ``old_last_saved`` and ``action`` against the stored table."""
    rows = item_rows(candidates, now)
    return guard(rows, stored_versions(timeline_item, "item_id", rows))


def guarded_places(place: DataFrame, candidates: DataFrame, now) -> DataFrame:
    """Place candidates with ``old_last_saved`` and ``action`` against the stored table."""
    rows = place_rows(candidates, now)
    return guard(rows, stored_versions(place, "place_id", rows))


def upsert(current: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Apply candidate rows with the strictly-newer guard; rejected candidates are dropped."""
    return merged_table(current, rows, columns).select(*columns)


def upsert_items(timeline_item: DataFrame, candidates: DataFrame, now) -> DataFrame:
    """The new timeline_item: one row per lower-case id, strictly newer candidates written."""
    current = current_stored(timeline_item, "item_id", ITEM_COLUMNS)
    return upsert(current, item_rows(candidates, now), ITEM_COLUMNS)


def upsert_places(place: DataFrame, candidates: DataFrame, now) -> DataFrame:
    """The new place table: one row per lower-case id, strictly newer candidates written."""
    current = current_stored(place, "place_id", PLACE_COLUMNS)
    return upsert(current, place_rows(candidates, now), PLACE_COLUMNS)


def changed_item_ids(guarded: DataFrame) -> DataFrame:
    """``item_id, action`` for the candidates the item merge inserts or updates."""
    return guarded.filter(F.col("action") != "reject").select(F.col("_key").alias("item_id"), "action")


def action_counts(guarded: DataFrame, column: str = "action") -> list[Column]:
    """Aggregates counting inserted, updated and rejected candidates."""
    return [
        F.count_if(F.col(column) == "insert").alias("inserted"),
        F.count_if(F.col(column) == "update").alias("updated"),
        F.count_if(F.col(column) == "reject").alias("rejected"),
    ]


def ingest_counts(guarded_places_df: DataFrame, guarded_items_df: DataFrame) -> DataFrame:
    """Two rows, ``tbl, inserted, updated, rejected``, for place and timeline_item."""
    places = guarded_places_df.agg(*action_counts(guarded_places_df)).select(F.lit("place").alias("tbl"), "*")
    items = guarded_items_df.agg(*action_counts(guarded_items_df)).select(F.lit("timeline_item").alias("tbl"), "*")
    return places.unionByName(items)


# -- arrival mode --------------------------------------------------------------


def accepted_runs(runs: DataFrame, timeline_item: DataFrame) -> DataFrame:
    """Runs (``latest_per_run``) whose item is new or strictly newer than stored.

    The stored versions are those from before the run and are never refreshed,
    so several runs of one id can be accepted.
    """
    keyed = runs.withColumn("_key", F.col("item_key"))
    guarded = guard(keyed, stored_versions(timeline_item, "item_id", keyed))
    return guarded.filter(F.col("action") != "reject")


def item_writes(accepted: DataFrame) -> DataFrame:
    """The last accepted run per item id, by (account, date, pos)."""
    return newest_per_key(accepted, "item_key", ORDER, [c for c in accepted.columns if c != "item_key"])


def overwrite_items(timeline_item: DataFrame, accepted: DataFrame, now) -> DataFrame:
    """Write every accepted run in order; per id the last accepted run wins."""
    current = current_stored(timeline_item, "item_id", ITEM_COLUMNS)
    return replace_rows(current, item_rows(item_writes(accepted), now), ITEM_COLUMNS)


def place_writes(accepted: DataFrame) -> DataFrame:
    """The last place write per place id among accepted runs, by (account, date, pos)."""
    with_place = accepted.filter(F.col("place").isNotNull() & F.col("place_key").isNotNull())
    return newest_per_key(with_place, "place_key", ORDER, ["place_id", *ORDER, "place_last_saved", "place_name", "place"])


def overwrite_places(place: DataFrame, accepted: DataFrame, now) -> DataFrame:
    """Write the place of every accepted item without a version guard; the last write wins."""
    written = place_rows(place_writes(accepted), now)
    current = current_stored(place, "place_id", PLACE_COLUMNS)
    return replace_rows(current, written, PLACE_COLUMNS)
