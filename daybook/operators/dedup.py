"""Choosing versions: newest per key, runs of adjacent repeats, repeat audits.

Top-1-per-key is written as ``groupBy(key).agg(max_by(payload, order))``
rather than a window: the aggregation runs partially before the shuffle, so a
hot key (one place embedded in a tenth of all occurrences) is reduced to one
row per map task instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.documents import (
    OCCURRENCE_KEY,
    entry_fingerprint,
    raw_occurrences,
    typed_occurrences,
    with_item_fields,
)

# Occurrence order: the last occurrence in (account, date, pos) wins a tie.
ORDER = ["account", "date", "pos"]


def newest_per_key(
    rows: DataFrame, key: Sequence[str] | str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key: the ``values`` of the row greatest by ``order``.

    Rows whose first order column is NULL never win over non-NULL ones.
    """
    key = [key] if isinstance(key, str) else list(key)
    winner = F.max_by(F.struct(*values), F.struct(*order)).alias("_w")
    return rows.groupBy(*key).agg(winner, F.count(F.lit(1)).alias("n")).select(*key, "_w.*", "n")


def item_candidates(occ: DataFrame, payload: bool = True) -> DataFrame:
    """Newest occurrence per lower-case item id, ties to the last in order.

    ``occ`` holds typed occurrences (``with_item_fields``). The result keys on
    ``item_key`` and keeps the winner's fields, and its ``item`` payload when
    ``payload`` is set. Reports leave the payload out: fields inside an
    aggregate's struct are not pruned, so it would cross the shuffle.
    """
    values = ["item_id", *ORDER, "place_id", "place_key", "end_date", "last_saved"] + (["item"] if payload else [])
    return newest_per_key(
        occ.filter(F.col("item_key").isNotNull()), "item_key", ["last_saved", *ORDER], values
    )


def place_candidates(occ: DataFrame, payload: bool = True) -> DataFrame:
    """Newest embedded place per lower-case place id over all occurrences."""
    values = ["place_id", *ORDER, "place_last_saved", "place_name"] + (["place"] if payload else [])
    places = occ.filter(F.col("place").isNotNull() & F.col("place_key").isNotNull())
    return newest_per_key(places, "place_key", ["place_last_saved", *ORDER], values)


def latest_items(raw_files: DataFrame) -> DataFrame:
    """Exactly one newest stored occurrence per item id."""
    return item_candidates(typed_occurrences(raw_files), payload=False).select(
        F.col("item_key").alias("item_id"), *ORDER, "place_id", "end_date", "last_saved"
    )


def latest_places(raw_files: DataFrame) -> DataFrame:
    """Newest stored payload per place id, over all occurrences."""
    return place_candidates(typed_occurrences(raw_files), payload=False).select(
        F.col("place_key").alias("place_id"),
        *ORDER,
        F.col("place_last_saved").alias("last_saved"),
        F.col("place_name").alias("name"),
    )


def current_items_with_place(raw_files: DataFrame) -> DataFrame:
    """The current version of every item with the name of the newest version of its place."""
    occ = typed_occurrences(raw_files)
    items = item_candidates(occ, payload=False).select(
        F.col("item_key").alias("item_id"), "end_date", "last_saved", F.col("place_key").alias("place_id")
    )
    places = place_candidates(occ, payload=False).select(F.col("place_key").alias("_place"), F.col("place_name"))
    # Items without a place match nothing; a key of their own spreads them over all tasks of the join.
    items = items.withColumn("_place", F.coalesce("place_id", F.concat(F.lit("none of "), "item_id")))
    return items.join(places, "_place", "left").select(
        "item_id", "end_date", "last_saved", "place_id", "place_name"
    )


def latest_with_ties(raw_files: DataFrame) -> DataFrame:
    """Every occurrence whose version equals the newest of its item id, with the tie count."""
    occ = typed_occurrences(raw_files).select(*ORDER, "item_key", "last_saved")
    by_item = Window.partitionBy("item_key")
    newest = occ.withColumn("_max", F.max("last_saved").over(by_item)).filter(F.col("last_saved") == F.col("_max"))
    return newest.select(
        *ORDER,
        F.col("item_key").alias("item_id"),
        "last_saved",
        F.count(F.lit(1)).over(by_item).alias("n_tied"),
    )


def max_last_saved(raw_files: DataFrame) -> DataFrame:
    """Newest version per item id and per place id, as ``kind, id, latest_last_saved, n``."""
    occ = typed_occurrences(raw_files)
    items = occ.filter(F.col("item_key").isNotNull()).groupBy(F.col("item_key").alias("id")).agg(
        F.max("last_saved").alias("latest_last_saved"), F.count(F.lit(1)).alias("n")
    )
    places = (
        occ.filter(F.col("place").isNotNull() & F.col("place_key").isNotNull())
        .groupBy(F.col("place_key").alias("id"))
        .agg(F.max("place_last_saved").alias("latest_last_saved"), F.count(F.lit(1)).alias("n"))
    )
    return items.select(F.lit("item").alias("kind"), "*").unionByName(places.select(F.lit("place").alias("kind"), "*"))


def repeated_item_ids(raw_files: DataFrame) -> DataFrame:
    """Item ids occurring more than once, with occurrence and file counts."""
    occ = typed_occurrences(raw_files).filter(F.col("item_key").isNotNull())
    return (
        occ.groupBy(F.col("item_key").alias("item_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("account", "date").alias("n_files"))
        .filter(F.col("n") > 1)
    )


def repeated_entries(raw_files: DataFrame) -> DataFrame:
    """Every occurrence of an itemId text seen more than once, fields as stored text."""
    from daybook.functions.json import field_text

    occ = raw_occurrences(raw_files).select(
        field_text("item", "$.itemId").alias("item_id"),
        field_text("item", "$.lastSaved").alias("last_saved"),
        field_text("item", "$.endDate").alias("end_date"),
        field_text("item", "$.startDate").alias("start_date"),
    )
    repeated = occ.filter(F.col("item_id").isNotNull()).groupBy("item_id").count().filter("count > 1")
    return occ.join(repeated.select("item_id"), "item_id", "left_semi")


def distinct_places(raw_files: DataFrame) -> DataFrame:
    """One row per distinct embedded place payload (key order ignored), with its count."""
    places = typed_occurrences(raw_files).filter(F.col("place").isNotNull())
    text = F.to_json("place")
    return (
        places.groupBy(F.md5(text).alias("_fp"))
        .agg(
            F.first("place_id").alias("place_id"),
            F.first("place_last_saved").alias("last_saved"),
            F.first(text).alias("place"),
            F.count(F.lit(1)).alias("n"),
        )
        .drop("_fp")
    )


def account_sequence(occ: DataFrame) -> DataFrame:
    """Add ``seq``: the 0-based position of each occurrence in its account's
    (date, pos) order, so adjacency can cross from one document to the next.

    File offsets are a running sum over per-file counts; only those small
    per-file rows pass through the per-account window, never item rows.
    """
    counts = occ.groupBy("account", "date").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("account").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("account", "date", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return occ.join(offsets, ["account", "date"]).withColumn("seq", F.col("_offset") + F.col("pos")).drop("_offset")


def latest_per_run(occ: DataFrame) -> DataFrame:
    """Collapse runs of adjacent equal item ids within an account into their newest member.

    ``occ`` holds typed occurrences. Gaps and islands: within one
    (account, item) the value ``seq - row_number`` is constant exactly along a
    run of consecutive positions. Each run keeps its greatest ``last_saved``,
    ties to the later occurrence. Returns one row per run with ``seq``,
    ``run_length`` and the kept occurrence's columns.
    """
    seq = account_sequence(occ.filter(F.col("item_key").isNotNull()))
    within_item = Window.partitionBy("account", "item_key").orderBy("seq")
    runs = seq.withColumn("_run", F.col("seq") - F.row_number().over(within_item))
    values = [c for c in seq.columns if c not in ("account", "item_key")]
    kept = newest_per_key(runs, ["account", "item_key", "_run"], ["last_saved", "seq"], values)
    return kept.withColumnRenamed("n", "run_length").drop("_run")


def latest_per_run_report(raw_files: DataFrame) -> DataFrame:
    """``account, seq, item_id, date, pos, last_saved, run_length`` per run of stored occurrences."""
    needed = typed_occurrences(raw_files).select("account", "date", "pos", "item_key", "last_saved")
    return latest_per_run(needed).select(
        "account", "seq", F.col("item_key").alias("item_id"), "date", "pos", "last_saved", "run_length"
    )


def item_version_history(raw_files: DataFrame) -> DataFrame:
    """Each distinct version of each item: count, first and last date, place of its last occurrence."""
    occ = typed_occurrences(raw_files).filter(F.col("item_key").isNotNull())
    return occ.groupBy(F.col("item_key").alias("item_id"), "last_saved").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max_by("place_id", F.struct(*ORDER)).alias("place_id"),
    )


def place_payload_fingerprint(place_col: str = "place") -> F.Column:
    """Digest of a place payload with key order and placeId letter case ignored."""
    from daybook.functions.json import object_map

    lowered = F.transform_values(
        object_map(place_col),
        lambda k, v: F.when(
            k == F.lit("placeId"), F.lower(F.try_variant_get(v, "$", "string")).cast("variant")
        ).otherwise(v),
    )
    return F.md5(F.to_json(F.to_variant_object(lowered)))


def place_tie_conflicts(raw_files: DataFrame) -> DataFrame:
    """Places whose newest version appears with more than one payload.

    Copies are first collapsed to distinct (place, version, payload) with
    partial aggregation, so the hot place costs one row per payload.
    """
    places = typed_occurrences(raw_files).filter(F.col("place").isNotNull() & F.col("place_key").isNotNull())
    payloads = places.groupBy("place_key", "place_last_saved", F.md5(F.to_json("place")).alias("fp")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    newest = Window.partitionBy("place_key")
    top = payloads.withColumn("_max", F.max("place_last_saved").over(newest)).filter(
        F.col("place_last_saved") == F.col("_max")
    )
    return (
        top.groupBy(F.col("place_key").alias("place_id"), F.col("place_last_saved").alias("last_saved"))
        .agg(F.count(F.lit(1)).alias("n_payloads"), F.sum("copies").cast("bigint").alias("n_copies"))
        .filter(F.col("n_payloads") > 1)
    )


def repeated_items_agreement(raw_files: DataFrame) -> DataFrame:
    """For each repeated item id, whether its occurrences agree once samples are removed."""
    occ = with_item_fields(raw_occurrences(raw_files)).filter(F.col("item_key").isNotNull())
    occ = occ.select(
        F.col("item_id"),
        "last_saved",
        entry_fingerprint("item").alias("entry_fp"),
        F.md5(F.coalesce(F.to_json(F.variant_get("item", "$.samples", "variant")), F.lit("<absent>"))).alias("samples_fp"),
    )
    per_entry = occ.groupBy("item_id", "entry_fp").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("samples_fp").alias("_samples")
    )
    per_item = per_entry.groupBy("item_id").agg(
        F.sum("_n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("n_entries"),
        F.max(F.col("_samples") > 1).alias("samples_differ"),
    )
    versions = occ.groupBy("item_id").agg(F.count_distinct("last_saved").alias("n_versions"))
    return (
        per_item.filter(F.col("n") > 1)
        .join(versions, "item_id")
        .select("item_id", "n", "n_versions", "n_entries", (F.col("n_entries") == 1).alias("agree"), "samples_differ")
    )


__all__ = [
    "OCCURRENCE_KEY",
    "current_items_with_place",
    "distinct_places",
    "item_candidates",
    "item_version_history",
    "latest_items",
    "latest_per_run",
    "latest_places",
    "latest_with_ties",
    "max_last_saved",
    "newest_per_key",
    "place_candidates",
    "place_tie_conflicts",
    "repeated_entries",
    "repeated_item_ids",
    "repeated_items_agreement",
]
