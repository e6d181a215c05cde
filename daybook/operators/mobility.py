"""Where people went: location fixes, trips, moves between places, and gaps in a timeline.

All reports look at the current version of every item. An item belongs to every
account whose documents hold it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.json import field
from daybook.functions.time import instant
from daybook.operators.dedup import ORDER, newest_per_key
from daybook.operators.documents import typed_occurrences

EARTH_RADIUS_KM = 6371.0088


def _typed(value: Column, path: str, json_types: str, as_type: str) -> Column:
    """The value at a path if it has one of the JSON types, else NULL; text that looks like a number is not one."""
    found = F.schema_of_variant(field(value, path)).rlike(f"^({json_types})")
    return F.when(found, F.try_variant_get(value, path, as_type))


def _number(value: Column, path: str) -> Column:
    return _typed(value, path, "BIGINT|DOUBLE|FLOAT|DECIMAL", "double")


def usable_fixes(item: Column) -> Column:
    """The elements of ``samples`` with a valid time and position, each with its place ``pos`` in the array.

    NULL when the item has no samples array.
    """
    fixes = F.transform(
        F.try_variant_get(item, "$.samples", "array<variant>"),
        lambda fix, pos: F.struct(
            instant(F.try_variant_get(fix, "$.date", "string")).alias("fix_time"),
            pos.alias("pos"),
            _number(fix, "$.location.latitude").alias("latitude"),
            _number(fix, "$.location.longitude").alias("longitude"),
            _number(fix, "$.location.horizontalAccuracy").alias("accuracy"),
            _typed(fix, "$.movingState", "STRING", "string").alias("moving_state"),
        ),
    )
    return F.filter(
        fixes,
        lambda fix: fix["fix_time"].isNotNull() & fix["latitude"].between(-90, 90) & fix["longitude"].between(-180, 180),
    )


def _identified(raw_files: DataFrame) -> DataFrame:
    return typed_occurrences(raw_files).filter(F.col("item_key").isNotNull())


def location_fixes(raw_files: DataFrame) -> DataFrame:
    """One row per usable location fix of the current items, for maps and mobility analysis."""
    occ = _identified(raw_files).select("item_key", "last_saved", *ORDER, usable_fixes(F.col("item")).alias("fixes"))
    current = newest_per_key(occ, "item_key", ["last_saved", *ORDER], ["fixes"])
    return current.select(F.col("item_key").alias("item_id"), F.inline("fixes")).select(
        "item_id", "pos", "fix_time", "latitude", "longitude", "accuracy", "moving_state"
    )


# The finest level of the heatmap; level n has 2^n columns and rows.
FINEST_LEVEL = 16


def anonymous_heatmap(raw_files: DataFrame, k: int = 3) -> DataFrame:
    """Cells of a world grid with their numbers of fixes and accounts, none with fewer than ``k`` accounts.

    The finest cells that enough accounts share are published; the fixes of all others go on to the cell
    one level up. A cell that isn't published has fewer than ``k`` accounts, so only short lists of names
    move up. Every level is stored before the next, as both the result and the next level read it.
    """
    size = 1 << FINEST_LEVEL
    fixes = location_fixes(raw_files)

    def cell(degrees: Column, span: int) -> Column:
        return F.least(F.floor((degrees + span / 2) / span * size), F.lit(size - 1)).cast("int")

    where = {"cell_x": cell(F.col("longitude"), 360), "cell_y": cell(F.col("latitude"), 180)}
    per_item = fixes.withColumns(where).groupBy("item_id", *where).agg(F.count(F.lit(1)).alias("n_fixes")).checkpoint()
    accounts = _identified(raw_files).select(F.col("item_key").alias("item_id"), "account").distinct()
    visitors = per_item.join(accounts, "item_id").select(*where, "account").distinct().checkpoint()
    n_accounts = visitors.groupBy(*where).agg(F.count(F.lit(1)).alias("n_accounts"))
    few = n_accounts.filter(F.col("n_accounts") < k)
    names = visitors.join(few.select(*where), [*where]).groupBy(*where).agg(F.collect_set("account").alias("accounts"))
    cells = per_item.groupBy(*where).agg(F.sum("n_fixes").alias("n_fixes")).join(n_accounts, [*where]).join(names, [*where], "left")
    published = []
    for level in range(FINEST_LEVEL, -1, -1):
        cells = cells.checkpoint()
        published.append(
            cells.filter(F.col("n_accounts") >= k).select(F.lit(level).alias("level"), *where, "n_fixes", F.col("n_accounts").cast("long"))
        )
        up = cells.filter(F.col("n_accounts") < k).withColumns({name: F.shiftright(name, 1) for name in where})
        cells = up.groupBy(*where).agg(
            F.sum("n_fixes").alias("n_fixes"), F.array_distinct(F.flatten(F.collect_list("accounts"))).alias("accounts")
        ).withColumn("n_accounts", F.size("accounts"))
    return reduce(DataFrame.unionByName, published)


def _distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two fixes."""
    north, east = (F.radians(b[axis] - a[axis]) / 2 for axis in ("latitude", "longitude"))
    across = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * F.sin(east) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.sin(north) ** 2 + across, F.lit(1.0))))


def trip_distances(raw_files: DataFrame) -> DataFrame:
    """How far each current trip (``isVisit`` false) went along its usable fixes in time order.

    A trip with fewer than two fixes has distance 0. Lengths are added up
    per occurrence, so no fix crosses a shuffle.
    """
    item = F.col("item")
    occ = _identified(raw_files).select(
        "item_key",
        "last_saved",
        *ORDER,
        "end_date",
        _typed(item, "$.isVisit", "BOOLEAN", "boolean").alias("is_visit"),
        _typed(item, "$.activityType", "STRING", "string").alias("activity_type"),
        F.array_sort(F.coalesce(usable_fixes(item), F.array())).alias("fixes"),
    )
    n_steps = F.greatest(F.size("fixes") - 1, F.lit(0))
    steps = F.zip_with(F.slice("fixes", 1, n_steps), F.slice("fixes", 2, n_steps), _distance_km)
    occ = occ.withColumn("n_fixes", F.size("fixes").cast("long")).withColumn(
        "distance_km", F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)
    )
    figures = ["activity_type", "end_date", "n_fixes", "distance_km"]
    current = newest_per_key(occ, "item_key", ["last_saved", *ORDER], ["is_visit", *figures])
    return current.filter(~F.col("is_visit")).select(F.col("item_key").alias("item_id"), *figures)


def _held_items(raw_files: DataFrame) -> DataFrame:
    """Every current item once per account that holds it: ``account, item_id, is_visit, place_id, start, end``."""
    version = F.struct(
        "last_saved",
        *ORDER,
        _typed(F.col("item"), "$.isVisit", "BOOLEAN", "boolean").alias("is_visit"),
        F.col("place_key").alias("place_id"),
        instant(F.col("start_date")).alias("start"),
        F.col("end_date").alias("end"),
    )
    held = _identified(raw_files).groupBy("item_key", "account").agg(F.max(version).alias("version"))
    newest = held.withColumn("version", F.max("version").over(Window.partitionBy("item_key")))
    fields = [F.col(f"version.{name}") for name in ("is_visit", "place_id", "start", "end")]
    return newest.select("account", F.col("item_key").alias("item_id"), *fields)


def place_transitions(raw_files: DataFrame) -> DataFrame:
    """How often people go from one place to the next, over all accounts.

    A move is two successive visits of an account at different places, whatever
    trips lie between them. Visits without a place or a valid time are left out.
    """
    visits = _held_items(raw_files).filter("is_visit and place_id is not null and start is not null and end is not null")
    in_time = Window.partitionBy("account").orderBy("start", "end", "item_id")
    moves = visits.select("account", F.lag("place_id").over(in_time).alias("from_place_id"), F.col("place_id").alias("to_place_id"))
    return (
        moves.filter("from_place_id <> to_place_id")
        .groupBy("from_place_id", "to_place_id", "account")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("from_place_id", "to_place_id")
        .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("accounts"))
    )


def untracked_gaps(raw_files: DataFrame) -> DataFrame:
    """Stretches of time between an account's first and last item that no item covers.

    Items without a valid start and end, or that start after their end, are ignored. An
    item of no length splits a gap in two.
    """
    spans = _held_items(raw_files).filter("start <= end")
    earlier = Window.partitionBy("account").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    gaps = spans.select("account", F.max("end").over(earlier).alias("gap_start"), F.col("start").alias("gap_end"))
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    return gaps.filter("gap_start < gap_end").withColumn("gap_seconds", seconds)
