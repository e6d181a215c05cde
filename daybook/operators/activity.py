"""Reports on what the stored timelines describe: samples, place names, visits, days.

All of them read every stored document. Per-occurrence figures are computed
before any shuffle, so the large ``samples`` arrays never cross one; only
scalars enter the aggregations, which combine partially on the map side (the
hot place reduces to one row per map task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.time import instant
from daybook.operators.dedup import ORDER, newest_per_key
from daybook.operators.documents import typed_occurrences


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def sample_figures(item: Column | str) -> list[Column]:
    """Scalar figures of an item's ``samples`` array (location fixes).

    ``n_samples`` counts the fixes (0 when the key is absent or not an array),
    ``n_moving`` those whose ``movingState`` is 'moving'; ``first_sample`` and
    ``last_sample`` are the earliest and latest valid fix instants and
    ``mean_accuracy`` the mean ``location.horizontalAccuracy`` of the fixes
    that carry one.
    """
    item = F.col(item) if isinstance(item, str) else item
    samples = F.try_variant_get(item, "$.samples", "array<variant>")
    dates = F.transform(samples, lambda s: instant(F.try_variant_get(s, "$.date", "string")))
    accuracies = F.filter(
        F.transform(samples, lambda s: F.try_variant_get(s, "$.location.horizontalAccuracy", "double")),
        lambda a: a.isNotNull(),
    )
    moving = F.filter(samples, lambda s: F.try_variant_get(s, "$.movingState", "string") == F.lit("moving"))
    return [
        F.coalesce(F.array_size(samples), F.lit(0)).alias("n_samples"),
        F.coalesce(F.array_size(moving), F.lit(0)).alias("n_moving"),
        F.array_min(dates).alias("first_sample"),
        F.array_max(dates).alias("last_sample"),
        F.when(
            F.array_size(accuracies) > 0,
            F.aggregate(accuracies, F.lit(0.0), lambda acc, a: acc + a) / F.array_size(accuracies),
        ).alias("mean_accuracy"),
    ]


def item_samples_summary(raw_files: DataFrame) -> DataFrame:
    """Per current item (newest occurrence per lower-case id), its location fixes.

    Sizes trajectory storage: how many fixes each current item holds, how many
    were taken while moving, the time they span and their mean accuracy.
    """
    occ = typed_occurrences(raw_files).filter(F.col("item_key").isNotNull())
    figures = ["n_samples", "n_moving", "first_sample", "last_sample", "mean_accuracy"]
    occ = occ.select("item_key", "last_saved", *ORDER, *sample_figures("item"))
    current = newest_per_key(occ, "item_key", ["last_saved", *ORDER], ["last_saved", *figures])
    return current.select(
        F.col("item_key").alias("item_id"),
        "last_saved",
        "n_samples",
        "n_moving",
        "first_sample",
        "last_sample",
        _seconds_between(F.col("first_sample"), F.col("last_sample")).alias("span_seconds"),
        "mean_accuracy",
    )


def place_name_history(raw_files: DataFrame) -> DataFrame:
    """Every distinct name a place carried in its embedded copies, to audit renames.

    One row per lower-case place id and name (a missing name is its own row),
    with the number of copies, the range of place versions (``lastSaved``) and
    of file dates that carried it, and ``n_names``, the number of distinct
    names of that place.
    """
    copies = typed_occurrences(raw_files).filter(F.col("place").isNotNull() & F.col("place_key").isNotNull())
    names = copies.groupBy(F.col("place_key").alias("place_id"), F.col("place_name").alias("name")).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("place_last_saved").alias("first_last_saved"),
        F.max("place_last_saved").alias("last_last_saved"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    # The grouped rows are few per place, so this window's partitions stay small
    # even for the place that most items share.
    return names.withColumn("n_names", F.count(F.lit(1)).over(Window.partitionBy("place_id")))


def _current_activity(raw_files: DataFrame) -> DataFrame:
    """The current version of every item with the fields the activity reports use."""
    occ = typed_occurrences(raw_files).filter(F.col("item_key").isNotNull())
    occ = occ.select(
        "item_key",
        "last_saved",
        *ORDER,
        "place_key",
        F.coalesce(F.try_variant_get("item", "$.isVisit", "boolean"), F.lit(False)).alias("is_visit"),
        instant(F.col("start_date")).alias("start"),
        "end_date",
    )
    return newest_per_key(
        occ, "item_key", ["last_saved", *ORDER], ["account", "place_key", "is_visit", "start", "end_date"]
    )


def place_visit_summary(raw_files: DataFrame) -> DataFrame:
    """Per place, the visits among the current items: where people spend time.

    ``n_visits`` counts current items with ``isVisit`` true and that place,
    ``visit_seconds`` sums their ``endDate - startDate`` over the visits that
    have both, ``mean_visit_seconds`` is that sum over those visits and
    ``n_accounts`` counts the accounts visiting. The shared place is reduced
    on the map side like every other key.
    """
    visits = _current_activity(raw_files).filter(F.col("is_visit") & F.col("place_key").isNotNull())
    seconds = _seconds_between(F.col("start"), F.col("end_date"))
    return visits.groupBy(F.col("place_key").alias("place_id")).agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.coalesce(F.sum(seconds), F.lit(0.0)).alias("visit_seconds"),
        F.avg(seconds).alias("mean_visit_seconds"),
        F.count_distinct("account").alias("n_accounts"),
    )


def daily_activity_summary(raw_files: DataFrame) -> DataFrame:
    """Per account and UTC day, the visits and trips of the current items.

    Each item counts once, in its current version, on the day its
    ``startDate`` falls (a missing or invalid start gives a NULL day). A visit
    has ``isVisit`` true; every other item is a trip. Durations are
    ``endDate - startDate`` in seconds, summed over the items that have both.
    ``n_places`` counts the distinct places of the day's visits.
    """
    current = _current_activity(raw_files)
    seconds = _seconds_between(F.col("start"), F.col("end_date"))
    visit = F.col("is_visit")
    return (
        current.withColumn("day", F.to_date("start"))
        .groupBy("account", "day")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count_if(visit).alias("n_visits"),
            F.count_if(~visit).alias("n_trips"),
            F.coalesce(F.sum(F.when(visit, seconds)), F.lit(0.0)).alias("visit_seconds"),
            F.coalesce(F.sum(F.when(~visit, seconds)), F.lit(0.0)).alias("trip_seconds"),
            F.count_distinct(F.when(visit, F.col("place_key"))).alias("n_places"),
        )
    )
