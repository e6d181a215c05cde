"""Profiles and monitoring reports over stored documents and export listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.json import object_map
from daybook.operators.dedup import item_candidates, place_candidates, place_payload_fingerprint
from daybook.operators.documents import parsed_raw_files, raw_occurrences, typed_occurrences, with_item_fields

DATE_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def calendar_date(date_key: F.Column) -> F.Column:
    """The date a key names when it is a valid calendar date written YYYY-MM-DD, else NULL."""
    return F.when(date_key.rlike(DATE_KEY_PATTERN), F.try_to_date(date_key, "yyyy-MM-dd"))


def daily_file_profile(raw_files: DataFrame) -> DataFrame:
    """Per stored document: items, distinct ids, repeats, places, location fixes and size."""
    occ = with_item_fields(raw_occurrences(raw_files)).select(
        "account",
        "date",
        "item_key",
        F.col("place").isNotNull().alias("_has_place"),
        F.coalesce(F.size(F.try_variant_get("item", "$.samples", "array<variant>")), F.lit(0)).alias("_samples"),
    )
    per_doc = occ.groupBy("account", "date").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("item_key").alias("n_distinct"),
        F.count_if("_has_place").alias("n_with_place"),
        F.sum("_samples").cast("bigint").alias("n_samples"),
    )
    docs = raw_files.select("account", "date", F.length("json").cast("bigint").alias("json_chars"))
    joined = docs.join(per_doc, ["account", "date"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "account",
        "date",
        F.coalesce("n_items", zero).alias("n_items"),
        F.coalesce("n_distinct", zero).alias("n_distinct"),
        (F.coalesce("n_items", zero) - F.coalesce("n_distinct", zero)).alias("n_repeats"),
        F.coalesce("n_with_place", zero).alias("n_with_place"),
        F.coalesce("n_samples", zero).alias("n_samples"),
        "json_chars",
    )


def item_key_profile(raw_files: DataFrame) -> DataFrame:
    """Keys carried by items and their places: ``level, key, n, n_null, n_accounts``."""
    occ = raw_occurrences(raw_files).select("account", "item", object_map("item").alias("_m"))
    item_keys = occ.select("account", F.lit("item").alias("level"), F.explode("_m").alias("key", "value"))
    place = F.col("_m")["place"]
    place_map = object_map(place)
    place_keys = occ.select("account", F.lit("place").alias("level"), F.explode(place_map).alias("key", "value"))
    keys = item_keys.unionByName(place_keys)
    return keys.groupBy("level", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.is_variant_null("value")).alias("n_null"),
        F.count_distinct("account").alias("n_accounts"),
    )


def account_activity_summary(raw_files: DataFrame) -> DataFrame:
    """Per account: stored dates, current items it holds, with places, and their time span."""
    occ = typed_occurrences(raw_files).filter(F.col("item_key").isNotNull())
    current = item_candidates(occ, payload=False).select("item_key", "end_date", F.col("place_key").alias("place_id"))
    held = occ.select("account", "item_key").distinct().join(current, "item_key")
    per_account = held.groupBy("account").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count("place_id").alias("n_with_place"),
        F.count_distinct("place_id").alias("n_places"),
        F.min("end_date").alias("first_end"),
        F.max("end_date").alias("last_end"),
    )
    dates = raw_files.groupBy("account").agg(F.count(F.lit(1)).alias("n_dates"))
    zero = F.lit(0).cast("bigint")
    return dates.join(per_account, "account", "left").select(
        "account",
        "n_dates",
        F.coalesce("n_items", zero).alias("n_items"),
        F.coalesce("n_with_place", zero).alias("n_with_place"),
        F.coalesce("n_places", zero).alias("n_places"),
        "first_end",
        "last_end",
    )


def item_version_lag(raw_files: DataFrame) -> DataFrame:
    """Items saved more than once: versions, first and newest save, lag in hours, files."""
    occ = typed_occurrences(raw_files).filter(F.col("item_key").isNotNull())
    per_item = occ.groupBy(F.col("item_key").alias("item_id")).agg(
        F.count_distinct("last_saved").alias("n_versions"),
        F.min("last_saved").alias("first_saved"),
        F.max("last_saved").alias("last_saved"),
        F.count_distinct("account", "date").alias("n_files"),
    )
    lag = (F.unix_micros("last_saved") - F.unix_micros("first_saved")) / F.lit(3_600_000_000.0)
    return per_item.filter(F.col("n_versions") >= 2).select(
        "item_id", "n_versions", "first_saved", "last_saved", lag.alias("lag_hours"), "n_files"
    )


def items_per_place(raw_files: DataFrame) -> DataFrame:
    """Current items per place with the place's current name and their end-date span."""
    occ = typed_occurrences(raw_files)
    items = item_candidates(occ, payload=False).filter(F.col("place_key").isNotNull())
    # Items are counted before they meet the names, so the common place is one row per task there.
    counts = items.groupBy(F.col("place_key").alias("place_id")).agg(
        F.count(F.lit(1)).alias("n_items"), F.min("end_date").alias("first_end"), F.max("end_date").alias("last_end")
    )
    names = place_candidates(occ, payload=False).select(F.col("place_key").alias("place_id"), "place_name")
    return counts.join(names, "place_id", "left").select("place_id", "place_name", "n_items", "first_end", "last_end")


def approx_items_per_account(raw_files: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct item ids per account from an HLL sketch, with the exact number of dates.

    The sketch is exact while small (it keeps a list of hashed ids) and has a
    relative standard error near 0.8% at the default size; sketches merge, so
    per-run sketches can be combined.
    """
    occ = typed_occurrences(raw_files).filter(F.col("item_key").isNotNull())
    sketches = occ.groupBy("account").agg(F.hll_sketch_agg("item_key", lg_config_k).alias("_sketch"))
    dates = raw_files.groupBy("account").agg(F.count(F.lit(1)).alias("n_dates"))
    return dates.join(sketches, "account", "left").select(
        "account",
        F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("double").alias("est_items"),
        "n_dates",
    )


def approx_frequent_places(raw_files: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Places embedded in at least ``min_share`` of all occurrences.

    Counts are aggregated map-side, so the hot place costs one row per task
    before the shuffle and the counts are exact. ``min_share`` lies between
    the shares that must and must not be reported. The total is one scalar
    job whose result becomes a literal of the filter.
    """
    occ = typed_occurrences(raw_files).select("place_key", F.col("place").isNotNull().alias("_has"))
    total = occ.count()
    per_place = occ.filter("_has").groupBy("place_key").agg(F.count(F.lit(1)).alias("c"))
    return per_place.filter(F.col("c") >= F.lit(min_share * total)).select(
        F.col("place_key").alias("place_id"),
        F.col("c").cast("double").alias("est_n"),
        (F.col("c") / F.lit(float(max(total, 1)))).alias("share"),
    )


def place_version_history(raw_files: DataFrame) -> DataFrame:
    """Per place and embedded version: copies, payloads, items, date span and agreed name."""
    copies = typed_occurrences(raw_files).filter(F.col("place").isNotNull() & F.col("place_key").isNotNull())
    copies = copies.select(
        "place_key", "place_last_saved", "date", "item_key", "place_name", place_payload_fingerprint().alias("fp")
    )
    return copies.groupBy(F.col("place_key").alias("place_id"), F.col("place_last_saved").alias("last_saved")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("fp").alias("n_payloads"),
        F.count_distinct("item_key").alias("n_items"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.when(
            (F.count("place_name") == F.count(F.lit(1))) & (F.min("place_name") == F.max("place_name")),
            F.min("place_name"),
        ).alias("name"),
    )


def missing_export_days(files: DataFrame) -> DataFrame:
    """Calendar days with no daily file between an account's first and last exported day.

    ``gap_days`` is the length of the run of consecutive missing days holding
    the date. Only per-account date rows pass through the windows.
    """
    days = files.select("account", calendar_date(F.col("date")).alias("day")).filter(F.col("day").isNotNull()).distinct()
    spans = days.groupBy("account").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    between = spans.filter(F.datediff("_hi", "_lo") > 1).select(
        "account", F.explode(F.sequence(F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias("day")
    )
    missing = between.join(days, ["account", "day"], "left_anti")
    order = Window.partitionBy("account").orderBy("day")
    grouped = missing.withColumn("_grp", F.date_sub("day", F.row_number().over(order).cast("int")))
    run = Window.partitionBy("account", "_grp")
    return grouped.select(
        "account", F.date_format("day", "yyyy-MM-dd").alias("date"), F.count(F.lit(1)).over(run).cast("int").alias("gap_days")
    )


def late_edited_files(files: DataFrame, raw_files: DataFrame, min_delay_hours: float = 48.0) -> DataFrame:
    """Daily files written more than ``min_delay_hours`` after the end of their day."""
    day = calendar_date(F.col("date"))
    end_of_day = F.to_timestamp(F.date_add(day, 1))
    delay = (F.unix_micros("modification_time") - F.unix_micros(end_of_day)) / F.lit(3_600_000_000.0)
    late = files.filter(day.isNotNull()).select(
        "path", "account", "date", "modification_time", delay.alias("delay_hours")
    ).filter(F.col("delay_hours") > F.lit(min_delay_hours))
    stored = raw_files.select("account", "date").distinct().withColumn("stored", F.lit(True))
    return late.join(stored, ["account", "date"], "left").select(
        "path", "account", "date", "modification_time", "delay_hours", F.coalesce("stored", F.lit(False)).alias("stored")
    )


def file_change_report(changes: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Status per (account, date): new, changed, unchanged, vanished or collision.

    ``changes`` holds daily files with ``sha256`` (no content).
    """
    per_key = changes.groupBy("account", "date").agg(
        F.count(F.lit(1)).alias("_files"),
        F.max("modification_time").alias("modification_time"),
        F.first("sha256").alias("_sha"),
    )
    stored = raw_files.select("account", "date", F.col("sha256").alias("_stored"))
    joined = per_key.join(stored, ["account", "date"], "full")
    status = (
        F.when(F.col("_files").isNull(), "vanished")
        .when(F.col("_files") > 1, "collision")
        .when(F.col("_stored").isNull(), "new")
        .when(F.col("_sha") == F.col("_stored"), "unchanged")
        .otherwise("changed")
    )
    return joined.select("account", "date", status.alias("status"), "modification_time")


__all__ = [
    "account_activity_summary",
    "approx_frequent_places",
    "approx_items_per_account",
    "calendar_date",
    "daily_file_profile",
    "file_change_report",
    "item_key_profile",
    "item_version_lag",
    "items_per_place",
    "late_edited_files",
    "missing_export_days",
    "parsed_raw_files",
    "place_version_history",
]
