"""How a store behaves: what a run writes, what stops it, and what is left in its files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from daybook.plans import ingest
from daybook.plans.store import Attempt, SnapshotStore
from tests.exports_builder import daily, doc, gz, item, listing, place, stored, stored_place, uid

NOW = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc)
TABLES = ("raw_files", "timeline_item", "place")


def files(accounts, version=1, mtime=NOW):
    """Two files for each account, with an item each; the first one embeds a place."""
    return [
        daily(f"u{n}", f"2024-02-0{day}.json.gz", gz(doc(item(10 * n + day, version, place(n, version) if day == 1 else None))), mtime.replace(tzinfo=None))
        for n in accounts
        for day in (1, 2)
    ]


def content(state):
    return {name: sorted(state.read(name).collect()) for name in TABLES}


def filled(spark, scratch, accounts=range(1, 9)):
    store = SnapshotStore(spark, scratch)
    result = ingest.ingest_latest(spark, listing(spark, files(accounts)), store, now=NOW, touched_only=True)
    return store, result.tables


def data_files(store):
    return {os.path.join(folder, name) for folder, _, names in os.walk(store.root) for name in names}


def test_one_file_rewrites_only_the_parts_of_its_keys(spark, scratch):
    store, before = filled(spark, scratch)
    changed = files(range(1, 9))
    changed[2:4] = files([2], version=3, mtime=LATER)[:1] + changed[3:4]
    after = ingest.ingest_latest(spark, listing(spark, changed), store, now=LATER, touched_only=True)
    assert sum(row.opened for row in after.files.collect()) == 1
    for name in (*TABLES, "seen_files"):
        assert len(set(after.tables.folders(name)) - set(before.folders(name))) == 1
    assert after.tables.timeline_item.filter("last_saved = timestamp'2024-02-01 03:00:00'").count() == 1
    assert after.tables.timeline_item.count() == 16
    written = data_files(store)
    again = ingest.ingest_latest(spark, listing(spark, changed), store, now=LATER, touched_only=True)
    assert again.snapshot is None and not any(row.opened for row in again.files.collect())
    assert data_files(store) == written


def test_failed_files_are_opened_again(spark, scratch):
    bad = files([1])
    bad[0] = daily("u1", "2024-02-01.json.gz", gz(doc(item(11, 1)))[:-6])  # cut off for the test
    store = SnapshotStore(spark, scratch)
    first = ingest.ingest_latest(spark, listing(spark, bad + files([2])), store, now=NOW, touched_only=True)
    assert first.tables.raw_files.count() == 2
    again = ingest.ingest_latest(spark, listing(spark, bad + files([2])), store, now=NOW, touched_only=True)
    assert again.snapshot is None
    assert sorted(row.account for row in again.files.collect() if row.opened) == ["u1", "u1"]
    assert [row.rule for row in again.faults.collect()] == ["gzip"]


def test_unchanged_folder_writes_nothing(spark, scratch):
    store, _ = filled(spark, scratch)
    written = data_files(store)
    assert ingest.ingest_raw(spark, listing(spark, files(range(1, 9))), store).snapshot is None
    assert data_files(store) == written


def test_second_commit_keeps_what_the_first_wrote(spark, scratch):
    store, start = filled(spark, scratch, [1])
    runs = [
        ingest.run_ingest(spark, listing(spark, files([n], version=n)), store, merge, now=NOW, state=start)
        for n, merge in ((2, ingest.merge_latest), (3, ingest.merge_arrival))
    ]
    assert [run.snapshot for run in runs] == [2, 3]
    assert {row.account for row in store.latest().raw_files.collect()} == {"u1", "u2", "u3"}
    assert store.latest().timeline_item.count() == 6 and store.latest().place.count() == 3


def test_run_from_an_older_state_writes_its_tables_once(spark, scratch, monkeypatch):
    store, start = filled(spark, scratch, [1])
    commit, committed = Attempt.commit, []
    monkeypatch.setattr(Attempt, "commit", lambda *args: committed.append(commit(*args)) or committed[-1])
    ingest.ingest_side_by_side(spark, [listing(spark, files([n], version=n)) for n in (2, 3)], store, now=NOW)
    assert [state and state.number for state in committed] == [start.number + 1, start.number + 2]
    assert {row.account for row in store.latest().raw_files.collect()} == {"u1", "u2", "u3"}


def test_change_is_made_again_when_another_session_commits_first(spark, scratch):
    store, start = filled(spark, scratch, [1])
    seen = []

    def make(attempt):
        seen.append(attempt.state.number)
        if len(seen) == 1:
            ingest.ingest_latest(spark, listing(spark, files([2], version=2)), SnapshotStore(spark, scratch), now=NOW)
        attempt.replace("place", stored(spark, places=[stored_place(9, 1)]).place)
        return {}

    assert store.change(make, start).number == start.number + 2
    assert seen == [start.number, start.number + 1]
    assert {row.account for row in store.latest().raw_files.collect()} == {"u1", "u2"}
    assert uid("b", 9).lower() in {row.place_id for row in store.latest().place.collect()}


def test_older_run_that_commits_last_does_not_undo_newer_rows(spark, scratch):
    store, start = filled(spark, scratch, [1])
    ingest.run_ingest(spark, listing(spark, files([1], version=5)), store, ingest.merge_latest, now=NOW, state=start)
    ingest.run_ingest(spark, listing(spark, files([1], version=3)), store, ingest.merge_latest, now=NOW, state=start)
    assert {row.last_saved.hour for row in store.latest().timeline_item.collect()} == {5}


def test_commit_numbers_are_taken_once(spark, scratch):
    store, state = filled(spark, scratch, [1])
    attempts = [Attempt(store, state) for _ in range(3)]
    assert [attempt.commit({}) is not None for attempt in attempts] == [True, False, False]
    assert store.latest().number == state.number + 1
