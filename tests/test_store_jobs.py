"""Jobs on a store against the plain Python version of it."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from daybook.plans import jobs
from daybook.sources.exports import BINARY_FILE_SCHEMA
from daybook.streaming import changes
from tests.conftest import data_dir
from tests.exports_builder import daily, doc, gz, item, listing, stored, uid
from tests.plain_store import DAILY, PlainStore, decoded, instant, mentioned, naive, rows_of, uuid_key

SCALES = ["sf0.001", "sf0.01", "odd"]


def result(df) -> set[tuple]:
    rows = [tuple(row) for row in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(params=SCALES)
def folder(request):
    return data_dir(request.param)


def test_upgrade_and_ingest(spark, folder):
    store = PlainStore(folder, stamp=jobs.UPGRADE_TIME)
    store.ingest(rows_of(folder, "export_files"), jobs.FIRST_RUN_TIME)
    expected = {(*key, row["version"], row["server"]) for key, row in store.versions().items()}
    assert result(jobs.upgrade_and_ingest(spark, folder)) == expected


def test_prune_deleted_items(spark, folder):
    store = PlainStore(folder)
    store.ingest(rows_of(folder, "export_files_next"), jobs.SECOND_RUN_TIME)
    items, places = mentioned([items for _, items in store.raw.values()])
    places |= {row["place_id"].lower() for key, row in store.items.items() if key in items and row["place_id"]}
    kept = {"timeline_item": items, "place": places}
    expected = {(name, key, row["version"], key not in kept[name]) for (name, key), row in store.versions().items()}
    assert any(row[3] for row in expected)
    assert result(jobs.prune_deleted_items(spark, folder)) == expected


def test_erase_account(spark, folder):
    store = PlainStore(folder)
    account = min(account for account, _ in store.raw)
    own_items, own_places = mentioned([items for (name, _), (_, items) in store.raw.items() if name == account])
    items, places = mentioned([items for (name, _), (_, items) in store.raw.items() if name != account])
    gone = (own_items - items) & store.items.keys()
    places |= {row["place_id"].lower() for key, row in store.items.items() if key not in gone and row["place_id"]}
    referred = {store.items[key]["place_id"].lower() for key in gone if store.items[key]["place_id"]}
    expected = {("raw_files", date) for name, date in store.raw if name == account}
    expected |= {("timeline_item", key) for key in gone}
    expected |= {("place", key) for key in ((own_places | referred) - places) & store.places.keys()}
    assert result(jobs.erase_account(spark, folder)) == expected


def test_compact_store(spark, folder):
    store = PlainStore()
    for name, now in (("export_files", jobs.FIRST_RUN_TIME), ("export_files_next", jobs.SECOND_RUN_TIME)):
        store.ingest(rows_of(folder, name), now)
    first = jobs.FIRST_RUN_TIME.replace(tzinfo=None)
    expected = {(key, row["place_id"], row["end"], row["version"], 1 if row["server"] == first else 2) for key, row in store.items.items()}
    assert result(jobs.compact_store(spark, folder)) == expected


def test_account_ingest_history(spark, folder):
    store, expected = PlainStore(folder), set()
    names = ["files_changed", "faults", "files_written", "items_written", "places_written"]
    for run, listing in enumerate(["export_files", "export_files_next"], start=1):
        figures, _ = store.ingest(rows_of(folder, listing), jobs.FIRST_RUN_TIME)
        expected |= {(run, account, *(own[name] for name in names)) for account, own in figures.items()}
    assert result(jobs.account_ingest_history(spark, folder)) == expected


def test_ingest_touched_files(spark, folder):
    store = PlainStore(folder)
    store.ingest(rows_of(folder, "export_files"), jobs.FIRST_RUN_TIME, touched_only=True)
    _, told = store.ingest(rows_of(folder, "export_files_next"), jobs.SECOND_RUN_TIME, touched_only=True)
    got = result(jobs.ingest_touched_files(spark, folder))
    assert {(row[0], *row[3:]) for row in got} == {(path, *flags) for path, flags in told.items()}
    assert {flags[0] for flags in told.values()} == {True, False}


def test_concurrent_ingests(spark, folder):
    store = PlainStore(folder)
    store.ingest(rows_of(folder, "export_files"), jobs.DEFAULT_RUN_TIME)
    expected = {(*key, row["version"], None) for key, row in store.versions().items()}
    expected |= {("raw_files", f"{account}/{date}", None, digest) for (account, date), (digest, _) in store.raw.items()}
    assert result(jobs.concurrent_ingests(spark, folder)) == expected


def test_integrity_audit_passes_after_the_upgrade(spark, folder):
    rows = {(row.tbl, row.rule, row.col): row.n for row in jobs.integrity_audit(spark, folder).collect()}
    assert len(rows) == 17 and not any(n for (_, rule, _), n in rows.items() if rule != "orphan")


def copies_of(folder):
    """Every copy of an item or place that a store holds after a run which only wrote raw_files, by table and id."""
    store = PlainStore(folder)
    store.ingest(rows_of(folder, "export_files"), jobs.DEFAULT_RUN_TIME)
    copies = defaultdict(list)
    least = dt.datetime.min
    for name, key in (("timeline_item", "item_id"), ("place", "place_id")):
        for row in rows_of(folder, name):
            body = json.loads(row["json"])
            place = body.get("place") if name == "timeline_item" else None
            place_id = place["placeId"].lower() if place else None
            agrees = name == "place" or (row["place_id"] or "").lower() == (place_id or "")
            whole = row["last_saved"] and row["server_last_updated"] and agrees
            version, server = naive(row["last_saved"]) or instant(body["lastSaved"]), naive(row["server_last_updated"]) or least
            copies[name, row[key].lower()].append((version, True, server, "", "", 0, place_id, bool(whole)))
            if place:
                copies["place", place_id].append((instant(place["lastSaved"]), False, least, "", "", 0, None, True))
    for (account, date), (_, items) in store.raw.items():
        for pos, item in enumerate(items):
            place = item.get("place")
            where = (False, least, account, date, pos)
            place_id = uuid_key(place["placeId"]) if place else None
            copies["timeline_item", uuid_key(item["itemId"])].append((instant(item["lastSaved"]), *where, place_id, True))
            if place:
                copies["place", place_id].append((instant(place["lastSaved"]), *where, None, True))
    return copies


def test_repair_store(spark, folder):
    expected = set()
    for (name, key), own in copies_of(folder).items():
        kept, stored = max(own, key=lambda copy: copy[:6]), [copy for copy in own if copy[1]]
        if not stored:
            fault = "missing"
        elif kept[0] > max(copy[0] for copy in stored):
            fault = "stale"
        else:
            fault = "damaged" if len(stored) > 1 or not all(copy[7] for copy in stored) else None
        expected.add((name, key, kept[0], kept[6], fault))
    assert {"missing", "stale", "damaged"} <= {row[4] for row in expected}
    assert result(jobs.repair_store(spark, folder)) == expected


def item_changes(folder):
    files = []
    for number, listing in enumerate(["export_files", "export_files_next"]):
        for row in rows_of(folder, listing):
            match = DAILY.match(row["path"])
            if match and match[2].endswith(".gz") and row["length"]:
                files.append((row["modification_time"], row["path"], number, match[1], row["content"]))
    versions = {key: row["version"] for key, row in PlainStore(folder).items.items()}
    found = set()
    for time, _, _, account, content in sorted(files, key=lambda file: file[:3]):
        items, faults = decoded(content)
        newest = {}
        for item in items if not faults else ():
            key = uuid_key(item["itemId"])
            newest[key] = max(newest.get(key, dt.datetime.min), instant(item["lastSaved"]))
        for key, version in newest.items():
            if key not in versions or version > versions[key]:
                found.add((key, version, versions.get(key), naive(time), account))
                versions[key] = version
    return found


def test_stream_item_changes(spark, folder):
    assert result(changes.stream_item_changes(spark, folder)) == item_changes(folder)


def test_changes_do_not_depend_on_batches_or_restarts(spark, scratch):
    folder = data_dir("sf0.001")
    rows = sorted(
        ((row["modification_time"], row["path"], name, row["length"], row["content"]) for name in ("export_files", "export_files_next") for row in rows_of(folder, name)),
        key=lambda row: row[:3],
    )
    fields = f"{scratch}/listing"
    schema = StructType([*BINARY_FILE_SCHEMA, StructField("listing", StringType())])
    items = spark.read.parquet(f"{folder}/timeline_item.parquet")
    for number, (begin, end) in enumerate([(0, 7), (7, 8), (8, 60), (60, len(rows))]):
        part = [(path, time, length, content, name) for time, path, name, length, content in rows[begin:end]]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{fields}/{number}")
        published = changes.ItemChanges(spark, f"{scratch}/changes", items)
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(fields)
        changes.run_changes(stream, published, f"{scratch}/checkpoint")
    published.process(spark.createDataFrame(part, schema), 3)  # a batch that comes again
    assert result(published.published()) == item_changes(folder)


@pytest.mark.parametrize("k", [1, 2, 3])
def test_anonymous_heatmap(spark, folder, k):
    accounts = defaultdict(set)
    for (account, _), (_, items) in PlainStore(folder).raw.items():
        for item in items:
            accounts[uuid_key(item["itemId"])].add(account)
    size = 1 << 16
    fixes, people = Counter(), defaultdict(set)
    for row in jobs.location_fixes(spark, folder).collect():
        cell = min(int((row.longitude + 180) / 360 * size), size - 1), min(int((row.latitude + 90) / 180 * size), size - 1)
        fixes[cell] += 1
        people[cell] |= accounts[row.item_id]
    expected = set()
    for level in range(16, -1, -1):
        up, up_people = Counter(), defaultdict(set)
        for cell, n in fixes.items():
            if len(people[cell]) >= k:
                expected.add((level, *cell, n, len(people[cell])))
            else:
                up[cell[0] >> 1, cell[1] >> 1] += n
                up_people[cell[0] >> 1, cell[1] >> 1] |= people[cell]
        fixes, people = up, up_people
    assert result(jobs.anonymous_heatmap(spark, folder, k)) == expected


def test_recompression_report_parses_only_files_with_a_new_hash(spark, scratch, monkeypatch):
    content = doc(item(1, 1))
    form = json.dumps(doc({**item(1, 1), "itemId": uid("a", 1).lower(), "place": None}))
    same, packed_anew, edited = gz(content), gz(content, level=1), gz(doc(item(1, 2)))
    files = {"2024-02-01": same, "2024-02-02": packed_anew, "2024-02-03": edited, "2024-02-04": same}
    old = hashlib.sha256(same).hexdigest()
    listing(spark, [daily("u", f"{date}.json.gz", data) for date, data in files.items()]).write.parquet(f"{scratch}/export_files.parquet")
    stored(spark, [("u", date, old, form) for date in list(files)[:3]]).raw_files.write.parquet(f"{scratch}/raw_files.parquet")

    parsed, checked = [], jobs.runs.checked_documents
    monkeypatch.setattr(jobs.runs, "checked_documents", lambda files: parsed.append(files) or checked(files))
    found = result(jobs.recompressed_exports(spark, scratch).select("date", "old_sha256", "new_sha256"))
    assert found == {("2024-02-02", old, hashlib.sha256(packed_anew).hexdigest())}
    assert result(parsed[0].select("date")) == {("2024-02-02",), ("2024-02-03",)}
