"""A plain Python version of the store, of latest-mode runs on it and of its upkeep, to compare jobs with."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import os
from collections import Counter

import pyarrow.parquet as pq

from tests.test_latest_model import DAILY, instant, uuid_key


def naive(value: dt.datetime | None) -> dt.datetime | None:
    """A time as UTC without a zone, as collected from Spark."""
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value is not None and value.tzinfo else value


def rows_of(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def element_faults(item) -> int:
    """How many rules one element of timelineItems breaks."""
    if not isinstance(item, dict):
        return 1
    broken = (uuid_key(item.get("itemId")) is None) + (instant(item.get("endDate")) is None) + (instant(item.get("lastSaved")) is None)
    place = item.get("place")
    if isinstance(place, dict):
        return broken + (uuid_key(place.get("placeId")) is None) + (instant(place.get("lastSaved")) is None)
    return broken + (place is not None)


def decoded(content: bytes) -> tuple[list, int]:
    """The items of a file and the number of its faults."""
    try:
        document = json.loads(gzip.decompress(content).decode("utf-8"))
    except Exception:
        return [], 1
    items = document.get("timelineItems") if isinstance(document, dict) else None
    if not isinstance(items, list):
        return [], 1
    return items, sum(map(element_faults, items))


def mentioned(documents: list[list]) -> tuple[set, set]:
    """Item and place ids that documents mention."""
    every = [item for items in documents for item in items]
    return {uuid_key(item["itemId"]) for item in every}, {uuid_key(item["place"]["placeId"]) for item in every if item.get("place")}


class PlainStore:
    """``raw`` maps (account, date) to hash and items; ``items`` and ``places`` map ids to their rows."""

    def __init__(self, folder: str | None = None, stamp: dt.datetime | None = None):
        self.raw, self.items, self.places, self.seen = {}, {}, {}, {}
        if folder is None:
            return
        for row in rows_of(folder, "raw_files"):
            self.raw[row["account"], row["date"]] = row["sha256"], json.loads(row["json"])["timelineItems"]
        for name, key, table in (("timeline_item", "item_id", self.items), ("place", "place_id", self.places)):
            for row in rows_of(folder, name):
                version = naive(row["last_saved"]) or instant(json.loads(row["json"]).get("lastSaved"))
                server = naive(row["server_last_updated"]) or naive(stamp)
                new = {"version": version, "server": server, "place_id": row.get("place_id"), "end": naive(row.get("end_date"))}
                old = table.get(row[key].lower())
                if old is None or (version, server or dt.datetime.min) > (old["version"], old["server"] or dt.datetime.min):
                    table[row[key].lower()] = new

    def ingest(self, listing: list[dict], now: dt.datetime, touched_only: bool = False, accounts=None) -> tuple[dict, dict]:
        """One run; returns its figures per account, and for each daily file whether it was opened, changed and merged."""
        files, dates = {}, Counter()
        for row in listing:
            match = DAILY.match(row["path"])
            if match and match[2].endswith(".gz") and row["length"] and (accounts is None or match[1] in accounts):
                key = match[1], match[2].split(".")[0]
                files[row["path"]] = key, row
                dates[key] += 1
        figures = {account: Counter() for (account, _), _ in files.values()}
        opened, changed = {}, {}
        for path, (key, row) in files.items():
            figures[key[0]]["faults"] += dates[key] > 1
            old = self.seen.get(path)
            if touched_only and old and old[:2] == (row["modification_time"], row["length"]) and not old[2]:
                continue
            opened[path] = digest = hashlib.sha256(row["content"]).hexdigest()
            if self.raw.get(key, (None,))[0] != digest:
                changed[path], faults = decoded(row["content"])
                figures[key[0]]["files_changed"] += 1
                figures[key[0]]["faults"] += faults
        good = {path: items for path, items in changed.items() if not figures[files[path][0][0]]["faults"]}
        items, places = {}, {}
        for path, own in good.items():
            (account, date), _ = files[path]
            self.raw[account, date] = opened[path], own
            figures[account]["files_written"] += 1
            for pos, item in enumerate(own):
                place = item.get("place")
                found = [(items, item["itemId"], item)] + ([(places, place["placeId"], place)] if place else [])
                for table, key, body in found:
                    row = (instant(body["lastSaved"]), account, date, pos, body)
                    if uuid_key(key) not in table or row[:4] > table[uuid_key(key)][:4]:
                        table[uuid_key(key)] = row
        for name, found, table in (("items_written", items, self.items), ("places_written", places, self.places)):
            for key, (version, account, _, _, body) in found.items():
                if key not in table or version > table[key]["version"]:
                    place = uuid_key(body["place"]["placeId"]) if body.get("place") else None
                    table[key] = {"version": version, "server": naive(now), "place_id": place, "end": instant(body.get("endDate"))}
                    figures[account][name] += 1
        self.seen = {
            path: (row["modification_time"], row["length"], path in changed and path not in good if path in opened else self.seen[path][2])
            for path, (_, row) in files.items()
        }
        told = {path: (path in opened, path in changed, path in good) for path in files}
        return {a: f for a, f in figures.items() if f["files_changed"] or f["faults"]}, told

    def versions(self) -> dict:
        """All items and places with their versions."""
        named = {"timeline_item": self.items, "place": self.places}
        return {(name, key): row for name, table in named.items() for key, row in table.items()}
