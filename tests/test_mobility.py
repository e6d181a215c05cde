"""Fixes, trips, moves and gaps on small hand-built timelines. All items are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from daybook.operators import mobility


def _fix(minute, latitude, longitude, **more):
    return {"date": f"2024-01-01T10:{minute:02}:00Z", "location": {"latitude": latitude, "longitude": longitude}, **more}


def _item(name, start, end, place=None, saved=1, **more):
    item = {"itemId": name, "startDate": f"2024-01-01T{start}:00Z", "endDate": f"2024-01-01T{end}:00Z"}
    item |= {"lastSaved": f"2024-01-0{saved}T23:00:00Z", "isVisit": place is not None, **more}
    return item | ({"place": {"placeId": place, "lastSaved": "2024-01-01T00:00:00Z"}} if place else {})


@pytest.fixture
def raw(spark):
    fixes = [
        _fix(20, 0, 2, movingState="moving"),
        _fix(10, 0.0, 1, movingState=3),
        _fix(15, "0", 1),
        _fix(15, 91, 1),
        "no object",
        _fix(10, 0, 1),
        {"date": "2024-01-01 late", "location": {"latitude": 0, "longitude": 0}},
    ]
    first = [
        _item("v1", "08:00", "09:00", "HOME"),
        _item("T1", "09:00", "10:00", samples=[_fix(1, 5, 5)]),
        _item("v2", "10:30", "12:00", "Work"),
        _item("inside", "11:00", "11:30", "work"),
        _item("point", "13:00", "13:00", isVisit="true"),
        _item("v3", "14:00", "15:00", "home"),
        _item("backwards", "20:00", "19:00"),
    ]
    again = [_item("t1", "09:00", "10:00", saved=2, samples=fixes, activityType="walking"), _item("t2", "14:30", "15:00", samples={})]
    other = [_item("V1", "08:00", "09:00", "home"), _item("w", "09:00", "10:00", "WORK")]
    rows = [("a", "1", first), ("a", "2", again), ("b", "1", other), ("c", "1", [])]
    rows = [(account, date, "0", json.dumps({"timelineItems": items})) for account, date, items in rows]
    return spark.createDataFrame(rows, "account string, date string, sha256 string, json string")


def test_location_fixes_keep_usable_fixes_of_current_items(raw):
    found = sorted(tuple(row) for row in mobility.location_fixes(raw).collect())
    at = [dt.datetime(2024, 1, 1, 10, minute) for minute in (20, 10, 10)]
    assert found == [
        ("t1", 0, at[0], 0.0, 2.0, None, "moving"),
        ("t1", 1, at[1], 0.0, 1.0, None, None),
        ("t1", 5, at[2], 0.0, 1.0, None, None),
    ]


def test_trip_distances_follow_time(raw):
    found = {row.item_id: row for row in mobility.trip_distances(raw).collect()}
    assert set(found) == {"t1", "t2", "backwards"}
    assert (found["t1"].n_fixes, found["t1"].activity_type) == (3, "walking")
    assert found["t1"].distance_km == pytest.approx(math.radians(1) * 6371.0088)
    assert (found["t2"].n_fixes, found["t2"].distance_km) == (0, 0.0)


def test_place_transitions_count_moves_and_accounts(raw):
    assert sorted(tuple(row) for row in mobility.place_transitions(raw).collect()) == [("home", "work", 2, 2), ("work", "home", 1, 1)]


def test_untracked_gaps_between_covered_times(raw):
    found = sorted((row.account, row.gap_start.hour, row.gap_end.hour, row.gap_seconds) for row in mobility.untracked_gaps(raw).collect())
    assert found == [("a", 10, 10, 1800.0), ("a", 12, 13, 3600.0), ("a", 13, 14, 3600.0)]
