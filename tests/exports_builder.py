"""Builders for small export listings and stored tables.

All ids, times, names and file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.exports import BINARY_FILE_SCHEMA
from daybook.sources.tables import PLACE_SCHEMA, RAW_FILES_SCHEMA, TIMELINE_ITEM_SCHEMA, StoredTables

MTIME = dt.datetime(2024, 5, 1, 3, 0, 0)


def uid(prefix: str, n: int) -> str:
    """A made-up upper-case UUID such as AAAAAAAA-0000-4000-8000-000000000001."""
    return f"{prefix * 8}-0000-4000-8000-{n:012d}".upper()


def ts(hour: int, day: int = 1, month: int = 2) -> str:
    return f"2024-{month:02d}-{day:02d}T{hour:02d}:00:00Z"


def item(n: int, version: int, place: dict | None = None, **extra) -> dict:
    out = {
        "itemId": uid("a", n),
        "startDate": ts(0),
        "endDate": ts(1),
        "lastSaved": ts(version),
        "samples": [{"v": version}],
    }
    if place is not None:
        out["place"] = place
    out.update(extra)
    return out


def place(n: int, version: int, name: str | None = None) -> dict:
    return {"placeId": uid("b", n), "lastSaved": ts(version), "name": name or f"place-{n}-v{version}"}


def gz(doc: dict | str | bytes, level: int = 9) -> bytes:
    data = doc if isinstance(doc, bytes) else (doc if isinstance(doc, str) else json.dumps(doc)).encode("utf-8")
    return gzip.compress(data, compresslevel=level, mtime=0)


def daily(account: str, name: str, content: bytes, mtime: dt.datetime = MTIME) -> tuple:
    return (f"/exports/{account}/Export/JSON/Daily/{name}", mtime, len(content), content)


def listing(spark: SparkSession, files: list[tuple]) -> DataFrame:
    return spark.createDataFrame(files, BINARY_FILE_SCHEMA)


def doc(*items: dict) -> dict:
    return {"timelineItems": list(items)}


def stored(spark: SparkSession, raw=(), items=(), places=()) -> StoredTables:
    return StoredTables(
        spark.createDataFrame(list(raw), RAW_FILES_SCHEMA),
        spark.createDataFrame(list(items), TIMELINE_ITEM_SCHEMA),
        spark.createDataFrame(list(places), PLACE_SCHEMA),
    )


def stored_item(n: int, version: int, place_n: int | None = None, place_version: int = 0) -> tuple:
    body = item(n, version, place(place_n, place_version) if place_n is not None else None)
    body["itemId"] = body["itemId"].lower()
    if "place" in body:
        body["place"]["placeId"] = body["place"]["placeId"].lower()
    return (
        uid("a", n).lower(),
        json.dumps(body),
        uid("b", place_n).lower() if place_n is not None else None,
        dt.datetime(2024, 2, 1, 1),
        dt.datetime(2024, 2, 1, version),
        dt.datetime(2024, 3, 1),
    )


def stored_place(n: int, version: int) -> tuple:
    body = place(n, version)
    body["placeId"] = body["placeId"].lower()
    return (uid("b", n).lower(), json.dumps(body), dt.datetime(2024, 2, 1, version), dt.datetime(2024, 3, 1))
