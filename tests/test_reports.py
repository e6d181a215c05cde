"""Reports without a fixed answer, checked against exact computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from daybook.operators.documents import typed_occurrences
from daybook.plans import jobs
from daybook.sources.tables import read_table
from tests.plain_store import PlainStore, rows_of


def test_approx_items_per_account_within_bounds(spark, sf001):
    raw = read_table(spark, sf001, "raw_files")
    exact = {
        r.account: r.n
        for r in typed_occurrences(raw).groupBy("account").agg(F.count_distinct("item_key").alias("n")).collect()
    }
    for r in jobs.approx_items_per_account(spark, sf001).collect():
        n = exact.get(r.account, 0)
        if n < 100:
            assert r.est_items == n
        else:
            assert abs(r.est_items - n) <= 0.05 * n


def test_approx_frequent_places_within_bounds(spark, sf001):
    occ = typed_occurrences(read_table(spark, sf001, "raw_files"))
    total = occ.count()
    exact = {
        r.place_key: r.c
        for r in occ.filter(F.col("place").isNotNull()).groupBy("place_key").agg(F.count(F.lit(1)).alias("c")).collect()
    }
    got = {r.place_id: r for r in jobs.approx_frequent_places(spark, sf001).collect()}
    for place_id, c in exact.items():
        if c >= 0.01 * total:
            assert place_id in got
        if c < 0.005 * total:
            assert place_id not in got
    for place_id, r in got.items():
        assert abs(r.est_n - exact[place_id]) <= 0.001 * total
        assert abs(r.share - r.est_n / total) < 1e-9


def test_mtime_prefilter_finds_every_changed_file(spark, sf001):
    store = PlainStore(sf001)
    store.ingest(rows_of(sf001, "export_files"), jobs.DEFAULT_RUN_TIME)
    _, told = store.ingest(rows_of(sf001, "export_files_next"), jobs.DEFAULT_RUN_TIME)  # hashes every file
    rows = jobs.mtime_prefilter(spark, sf001).collect()
    assert {r.path: r.changed for r in rows} == {path: changed for path, (_, changed, _) in told.items()}
    assert 0 < sum(r.hashed for r in rows) < len(rows) / 2


def test_modes_differ_only_where_reported(spark, sf001):
    latest = {r.item_id: (r.last_saved, r.place_id) for r in jobs.upsert_items(spark, sf001).collect()}
    arrival = {r.item_id: (r.last_saved, r.place_id) for r in jobs.overwrite_items(spark, sf001).collect()}
    reported = {r.item_id for r in jobs.mode_divergence_items(spark, sf001).collect()}
    assert reported == {k for k in latest.keys() | arrival.keys() if latest.get(k) != arrival.get(k)}


def test_counts_agree_with_guarded_candidates(spark, sf001):
    counts = {r.tbl: r for r in jobs.ingest_counts(spark, sf001).collect()}
    ids = jobs.changed_item_ids(spark, sf001).groupBy("action").count().collect()
    by_action = {r.action: r["count"] for r in ids}
    assert counts["timeline_item"].inserted == by_action.get("insert", 0)
    assert counts["timeline_item"].updated == by_action.get("update", 0)
    summary = jobs.run_summary(spark, sf001).agg(F.sum("items_inserted"), F.sum("items_updated")).first()
    assert (summary[0], summary[1]) == (counts["timeline_item"].inserted, counts["timeline_item"].updated)
