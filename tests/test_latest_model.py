"""A latest-mode run on the sf0.001 tables agrees with a plain Python model of it."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from daybook.plans import jobs
from tests.conftest import data_dir

DAILY = re.compile(r"^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$")
UUID = re.compile(
    r"^([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
    r"|\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}"
    r"|urn:uuid:[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})$"
)
TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$")


def instant(text):
    if not isinstance(text, str) or not TIME.match(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.upper().replace(" ", "T"))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def uuid_key(text):
    if not isinstance(text, str) or not UUID.match(text):
        return None
    digits = re.sub(r"[^0-9a-f]", "", text.lower().removeprefix("urn:uuid:"))
    return f"{digits[:8]}-{digits[8:12]}-{digits[12:16]}-{digits[16:20]}-{digits[20:]}"


def item_ok(item):
    if not isinstance(item, dict):
        return False
    if uuid_key(item.get("itemId")) is None or instant(item.get("endDate")) is None or instant(item.get("lastSaved")) is None:
        return False
    place = item.get("place")
    if place is None:
        return True
    return isinstance(place, dict) and uuid_key(place.get("placeId")) is not None and instant(place.get("lastSaved")) is not None


def model(folder):
    listing = pq.read_table(os.path.join(folder, "export_files.parquet")).to_pylist()
    raw = {(r["account"], r["date"]): r["sha256"] for r in pq.read_table(os.path.join(folder, "raw_files.parquet")).to_pylist()}
    files, dates = [], {}
    for row in listing:
        m = DAILY.match(row["path"])
        if not m or not m.group(2).endswith(".gz") or not row["length"]:
            continue
        account, date = m.group(1), m.group(2).split(".")[0]
        dates.setdefault((account, date), []).append(row["path"])
        files.append((account, date, row["content"]))
    failed = {a for (a, _), paths in dates.items() if len(paths) > 1}
    changed = []
    for account, date, content in files:
        if raw.get((account, date)) == hashlib.sha256(content).hexdigest():
            continue
        try:
            document = json.loads(gzip.decompress(content).decode("utf-8"))
            items = document["timelineItems"]
            assert isinstance(items, list) and all(item_ok(i) for i in items)
        except Exception:
            failed.add(account)
            continue
        changed.append((account, date, items))
    candidates = {}
    for account, date, items in changed:
        if account in failed:
            continue
        for pos, item in enumerate(items):
            key = uuid_key(item["itemId"])
            place = item.get("place")
            row = (instant(item["lastSaved"]), account, date, pos, uuid_key(place["placeId"]) if place else None, instant(item["endDate"]))
            if key not in candidates or row[:4] > candidates[key][:4]:
                candidates[key] = row
    stored = {}
    for r in pq.read_table(os.path.join(folder, "timeline_item.parquet")).to_pylist():
        version = r["last_saved"]
        version = version.astimezone(dt.timezone.utc).replace(tzinfo=None) if version else instant(json.loads(r["json"]).get("lastSaved"))
        key = r["item_id"].lower()
        end = r["end_date"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        sort = (version, r["server_last_updated"] is not None and r["server_last_updated"].timestamp() or 0, r["item_id"], r["json"])
        if key not in stored or sort > stored[key][0]:
            stored[key] = (sort, r["place_id"], end, version)
    result = {k: (v[1], v[2], v[3]) for k, v in stored.items()}
    for key, (version, _a, _d, _p, place_id, end) in candidates.items():
        if key not in stored or version > stored[key][3]:
            result[key] = (place_id, end, version)
    return {(k, *v) for k, v in result.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_latest_run_matches_model(spark, scale):
    folder = data_dir(scale)
    got = {tuple(r) for r in jobs.ingest_latest(spark, folder).collect()}
    assert got == model(folder)


def arrival_model(folder):
    """Arrival mode: adjacent runs per account, accepted against the stored versions, last write wins."""
    listing = pq.read_table(os.path.join(folder, "export_files.parquet")).to_pylist()
    raw = {(r["account"], r["date"]): r["sha256"] for r in pq.read_table(os.path.join(folder, "raw_files.parquet")).to_pylist()}
    files, dates = [], {}
    for row in listing:
        m = DAILY.match(row["path"])
        if not m or not m.group(2).endswith(".gz") or not row["length"]:
            continue
        account, date = m.group(1), m.group(2).split(".")[0]
        dates.setdefault((account, date), []).append(row["path"])
        files.append((account, date, row["content"]))
    failed = {a for (a, _), paths in dates.items() if len(paths) > 1}
    changed = {}
    for account, date, content in files:
        if raw.get((account, date)) == hashlib.sha256(content).hexdigest():
            continue
        try:
            items = json.loads(gzip.decompress(content).decode("utf-8"))["timelineItems"]
            assert isinstance(items, list) and all(item_ok(i) for i in items)
        except Exception:
            failed.add(account)
            continue
        changed.setdefault(account, []).append((date, items))
    stored = {}
    for r in pq.read_table(os.path.join(folder, "timeline_item.parquet")).to_pylist():
        version = r["last_saved"]
        version = version.astimezone(dt.timezone.utc).replace(tzinfo=None) if version else instant(json.loads(r["json"]).get("lastSaved"))
        key = r["item_id"].lower()
        end = r["end_date"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        sort = (version, r["server_last_updated"] is not None and r["server_last_updated"].timestamp() or 0, r["item_id"], r["json"])
        if key not in stored or sort > stored[key][0]:
            stored[key] = (sort, r["place_id"], end, version)
    result = {k: (v[1], v[2], v[3]) for k, v in stored.items()}
    for account in sorted(changed):
        if account in failed:
            continue
        occurrences = [(date, pos, item) for date, items in sorted(changed[account]) for pos, item in enumerate(items)]
        runs, current = [], None
        for date, pos, item in occurrences:
            key = uuid_key(item["itemId"])
            row = (instant(item["lastSaved"]), date, pos, item)
            if current and current[0] == key:
                current[1].append(row)
            else:
                current = (key, [row])
                runs.append(current)
        for key, members in runs:
            best = max(members, key=lambda r: (r[0], r[1], r[2]))
            version, item = best[0], best[3]
            if key in stored and not version > stored[key][3]:
                continue
            place = item.get("place")
            result[key] = (uuid_key(place["placeId"]) if place else None, instant(item["endDate"]), version)
    return {(k, *v) for k, v in result.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_arrival_run_matches_model(spark, scale):
    folder = data_dir(scale)
    got = {tuple(r) for r in jobs.ingest_arrival(spark, folder).collect()}
    assert got == arrival_model(folder)


def test_restarted_runs_match_the_models(spark):
    folder = data_dir("sf0.001")
    assert {tuple(r) for r in jobs.resume_interrupted_ingest(spark, folder).collect()} == model(folder)
    assert {tuple(r) for r in jobs.resume_interrupted_arrival(spark, folder).collect()} == arrival_model(folder)
