"""Merge semantics of both ingest modes on small hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.plans import ingest
from daybook.plans.store import Attempt, SnapshotStore
from tests.exports_builder import (
    daily,
    doc,
    gz,
    item,
    listing,
    place,
    stored,
    stored_item,
    stored_place,
    uid,
)

NOW = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
A, B = uid("a", 1).lower(), uid("a", 2).lower()
P = uid("b", 1).lower()


def run(spark, scratch, files, state, mode):
    store = SnapshotStore(spark, scratch)
    fn = ingest.ingest_latest if mode == "latest" else ingest.ingest_arrival
    return fn(spark, listing(spark, files), store, state, NOW)


def versions(result):
    return {r.item_id: (r.last_saved.hour, r.place_id) for r in result.tables.timeline_item.collect()}


def place_versions(result):
    return {r.place_id: r.last_saved.hour for r in result.tables.place.collect()}


@pytest.mark.parametrize("mode", ["latest", "arrival"])
def test_new_item_and_place(spark, scratch, mode):
    state = stored(spark, items=[stored_item(2, 1)])
    res = run(spark, scratch, [daily("u1", "2024-02-01.json.gz", gz(doc(item(1, 1, place(1, 1)))))], state, mode)
    assert versions(res) == {A: (1, P), B: (1, None)}
    assert place_versions(res) == {P: 1}


@pytest.mark.parametrize("mode,expected", [("latest", 2), ("arrival", 1)])
def test_separated_repeat(spark, scratch, mode, expected):
    files = [daily("u1", "2024-02-01.json.gz", gz(doc(item(1, 2), item(2, 1), item(1, 1))))]
    res = run(spark, scratch, files, stored(spark), mode)
    assert versions(res)[A][0] == expected


@pytest.mark.parametrize("mode", ["latest", "arrival"])
def test_adjacent_repeats_within_and_across_files(spark, scratch, mode):
    files = [
        daily("u1", "2024-02-01.json.gz", gz(doc(item(1, 2), item(1, 1)))),
        daily("u1", "2024-02-02.json.gz", gz(doc(item(1, 1), item(2, 3)))),
    ]
    res = run(spark, scratch, files, stored(spark), mode)
    assert versions(res) == {A: (2, None), B: (3, None)}


@pytest.mark.parametrize("mode,expected", [("latest", 5), ("arrival", 3)])
def test_older_place_on_newer_item(spark, scratch, mode, expected):
    state = stored(spark, items=[stored_item(1, 1, 1, 5)], places=[stored_place(1, 5)])
    res = run(spark, scratch, [daily("u1", "2024-02-01.json.gz", gz(doc(item(1, 2, place(1, 3)))))], state, mode)
    assert place_versions(res) == {P: expected}


@pytest.mark.parametrize("mode,expected", [("latest", 2), ("arrival", 1)])
def test_only_the_place_is_newer(spark, scratch, mode, expected):
    state = stored(spark, items=[stored_item(1, 1, 1, 1)], places=[stored_place(1, 1)])
    res = run(spark, scratch, [daily("u1", "2024-02-01.json.gz", gz(doc(item(1, 1, place(1, 2)))))], state, mode)
    assert place_versions(res) == {P: expected}
    assert versions(res)[A] == (1, P)


@pytest.mark.parametrize("mode", ["latest", "arrival"])
def test_item_tie_keeps_second(spark, scratch, mode):
    first, second = item(1, 1, note="first"), item(1, 1, note="second")
    res = run(spark, scratch, [daily("u1", "2024-02-01.json.gz", gz(doc(first, second)))], stored(spark), mode)
    row = res.tables.timeline_item.select(F.get_json_object("json", "$.note").alias("note")).first()
    assert row.note == "second"


@pytest.mark.parametrize("mode", ["latest", "arrival"])
def test_place_tie_keeps_later_copy(spark, scratch, mode):
    files = [daily("u1", "2024-02-01.json.gz", gz(doc(item(1, 1, place(1, 1, "x")), item(2, 1, place(1, 1, "y")))))]
    res = run(spark, scratch, files, stored(spark), mode)
    name = res.tables.place.select(F.get_json_object("json", "$.name").alias("n")).first().n
    assert name == "y"


@pytest.mark.parametrize("mode", ["latest", "arrival"])
def test_place_removed(spark, scratch, mode):
    state = stored(spark, items=[stored_item(1, 1, 1, 1)], places=[stored_place(1, 1)])
    res = run(spark, scratch, [daily("u1", "2024-02-01.json.gz", gz(doc(item(1, 2))))], state, mode)
    assert versions(res)[A] == (2, None)
    assert place_versions(res) == {P: 1}


@pytest.mark.parametrize("mode", ["latest", "arrival"])
def test_equal_or_older_is_ignored(spark, scratch, mode):
    state = stored(spark, items=[stored_item(1, 2)])
    res = run(spark, scratch, [daily("u1", "2024-02-01.json.gz", gz(doc(item(1, 2, note="new"), item(1, 1))))], state, mode)
    row = res.tables.timeline_item.first()
    assert row.server_last_updated == dt.datetime(2024, 3, 1)
    assert row.last_saved.hour == 2


def test_offsets_compare_as_instants(spark, scratch):
    early = item(1, 0, lastSaved="2024-02-01T10:00:00+01:00")
    late = item(1, 0, lastSaved="2024-02-01T09:30:00Z", note="later")
    res = run(spark, scratch, [daily("u1", "2024-02-01.json.gz", gz(doc(late, early)))], stored(spark), "latest")
    row = res.tables.timeline_item.first()
    assert (row.last_saved.hour, row.last_saved.minute) == (9, 30)


def test_rerun_changes_nothing(spark, scratch):
    files = [daily("u1", "2024-02-01.json.gz", gz(doc(item(1, 1, place(1, 1)))))]
    first = run(spark, scratch, files, stored(spark), "latest")
    assert first.snapshot is not None
    again = run(spark, scratch, files, stored(spark), "latest")
    assert again.snapshot is None
    assert versions(again) == versions(first)


def test_recompressed_file_rewrites_raw_only(spark, scratch):
    body = doc(item(1, 1))
    run(spark, scratch, [daily("u1", "2024-02-01.json.gz", gz(body, level=9))], stored(spark), "latest")
    res = run(spark, scratch, [daily("u1", "2024-02-01.json.gz", gz(body, level=1))], stored(spark), "latest")
    assert res.counts["timeline_item"] == {"inserted": 0, "updated": 0, "rejected": 1}
    assert res.tables.raw_files.count() == 1


def test_bad_file_fails_its_account_only(spark, scratch):
    files = [
        daily("u1", "2024-02-01.json.gz", gz(doc(item(1, 1)))),
        daily("u1", "2024-02-02.json.gz", gz(doc(item(2, 1)))[:-8]),
        daily("u2", "2024-02-01.json.gz", gz(doc(item(3, 1)))),
    ]
    res = run(spark, scratch, files, stored(spark), "latest")
    assert set(versions(res)) == {uid("a", 3).lower()}
    assert {(r.account, r.rule) for r in res.faults.collect()} == {("u1", "gzip")}


def test_shared_date_prefix_fails_the_account(spark, scratch):
    files = [
        daily("u1", "2024-02-01.json.gz", gz(doc(item(1, 1)))),
        daily("u1", "2024-02-01.backup.gz", gz(doc(item(2, 1)))),
        daily("u2", "2024-02-01.json.gz", gz(doc(item(3, 1)))),
    ]
    res = run(spark, scratch, files, stored(spark), "latest")
    assert set(versions(res)) == {uid("a", 3).lower()}
    assert sorted(r.rule for r in res.faults.collect()) == ["date", "date"]


def test_ignored_names_and_folders(spark, scratch):
    body = gz(doc(item(1, 1)))
    files = [
        daily("u1", "2024-02-01.json", body),
        daily("u1", "2024-02-02.json.GZ", body),
        daily("u1", "old/2024-02-03.json.gz", body),
        daily("u1", ".DS_Store.gz", b""),
    ]
    res = run(spark, scratch, files, stored(spark), "latest")
    assert res.snapshot is None


def test_stored_form_is_normalised(spark, scratch):
    body = doc(item(1, 1, lastSaved="2024-02-01T02:00:00.120+01:00"))
    body["exportVersion"] = 3
    res = run(spark, scratch, [daily("u1", "notes.v2.gz", gz(body))], stored(spark), "latest")
    raw = res.tables.raw_files.first()
    assert raw.date == "notes"
    stored_doc = __import__("json").loads(raw.json)
    assert list(stored_doc) == ["timelineItems"]
    entry = stored_doc["timelineItems"][0]
    assert entry["itemId"] == A
    assert entry["lastSaved"] == "2024-02-01T01:00:00.120Z"
    assert entry["place"] is None


class Stopped(Exception):
    """Stands for a lost driver."""


@pytest.mark.parametrize("mode", ["latest", "arrival"])
def test_run_stopped_at_any_write_is_started_again(spark, scratch, monkeypatch, mode):
    files = [daily("u1", "2024-02-01.json.gz", gz(doc(item(1, 2, place(1, 1)), item(2, 1))))]
    state = stored(spark, items=[stored_item(1, 1)])
    clean = run(spark, scratch + "/clean", files, state, mode)
    write, left = Attempt._write_parts, []

    def stopping(*args):
        if not left:
            raise Stopped
        left.pop()
        return write(*args)

    monkeypatch.setattr(Attempt, "_write_parts", stopping)
    for written in range(3):
        left[:] = [None] * written
        with pytest.raises(Stopped):
            run(spark, scratch + "/stopped", files, state, mode)
        assert SnapshotStore(spark, scratch + "/stopped").latest() is None
    monkeypatch.undo()
    again = run(spark, scratch + "/stopped", files, state, mode)
    for name in ("raw_files", "timeline_item", "place"):
        assert sorted(again.tables.read(name).collect()) == sorted(clean.tables.read(name).collect())
