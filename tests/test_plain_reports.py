"""Reports on stored documents, stored tables and exports against plain Python versions, odd rows included."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
from collections import Counter, defaultdict

import pytest

from daybook.plans import jobs
from tests.conftest import data_dir
from tests.plain_store import DAILY, PlainStore, instant, naive, rows_of, uuid_key
from tests.test_latest_model import arrival_model, model


def canon(value):
    """A JSON value that can be compared and hashed: no key order, no spelling of numbers."""
    if isinstance(value, dict):
        return frozenset((key, canon(inner)) for key, inner in value.items())
    if isinstance(value, list):
        return tuple(map(canon, value))
    return ("number", float(value)) if isinstance(value, int | float) and not isinstance(value, bool) else (type(value).__name__, value)


def read_json(text):
    return canon(json.loads(text))


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture
def occurrences(folder):
    """(account, date, pos, item) of every stored document."""
    return [
        (row["account"], row["date"], pos, item)
        for row in sorted(rows_of(folder, "raw_files"), key=lambda row: (row["account"], row["date"]))
        for pos, item in enumerate(json.loads(row["json"])["timelineItems"])
    ]


def entry(item):
    return canon({key: value for key, value in item.items() if key != "samples"})


def same(df, expected, **parsed):
    """The rows of a DataFrame are the expected ones, repeats included; ``parsed`` columns are compared as JSON values."""
    got = Counter(tuple(parsed.get(name, lambda value: value)(value) for name, value in row.asDict().items()) for row in df.collect())
    assert got == Counter(expected)


def test_occurrences(spark, folder, occurrences):
    same(jobs.explode_items(spark, folder), [(*key, canon(item)) for *key, item in occurrences], item=read_json)
    same(jobs.strip_samples(spark, folder), [(*key, entry(item)) for *key, item in occurrences], entry=read_json)
    places = [(*key, item["place"]) for *key, item in occurrences if item.get("place") is not None]
    expected = [(*key, p["placeId"], instant(p["lastSaved"]), p.get("name"), canon(p)) for *key, p in places]
    same(jobs.extract_places(spark, folder), expected, place=read_json)
    payloads = Counter((p["placeId"], instant(p["lastSaved"]), canon(p)) for *_, p in places)
    same(jobs.distinct_places(spark, folder), [(*payload, n) for payload, n in payloads.items()], place=read_json)


def test_item_fingerprints(spark, folder, occurrences):
    ids = Counter(item["itemId"] for *_, item in occurrences)
    entries = {tuple(key): entry(item) for *key, item in occurrences if ids[item["itemId"]] > 1}
    rows = jobs.item_fingerprints(spark, folder).collect()
    assert {(row.account, row.date, row.pos) for row in rows} == entries.keys() and len(rows) == len(entries)
    pairs = {(row.fp, entries[row.account, row.date, row.pos]) for row in rows}
    assert len({fp for fp, _ in pairs}) == len({found for _, found in pairs}) == len(pairs)


def test_item_key_profile(spark, folder, occurrences):
    found = defaultdict(list)
    for account, _, _, item in occurrences:
        for level, holder in (("item", item), ("place", item.get("place") or {})):
            for key, value in holder.items():
                found[level, key].append((account, value))
    expected = [(*key, len(own), sum(value is None for _, value in own), len({account for account, _ in own})) for key, own in found.items()]
    same(jobs.item_key_profile(spark, folder), expected)


def test_repeated_items_agreement(spark, folder, occurrences):
    found = defaultdict(list)
    for *_, item in occurrences:
        found[item["itemId"]].append(item)
    expected = []
    for key, own in found.items():
        if len(own) > 1:
            samples = defaultdict(set)
            for item in own:
                samples[entry(item)].add(canon(item["samples"]) if "samples" in item else None)
            versions = {instant(item["lastSaved"]) for item in own}
            expected.append((key, len(own), len(versions), len(samples), len(samples) == 1, any(len(s) > 1 for s in samples.values())))
    same(jobs.repeated_items_agreement(spark, folder), expected)


def test_place_versions(spark, folder, occurrences):
    copies = defaultdict(list)
    for _, date, _, item in occurrences:
        if place := item.get("place"):
            copies[place["placeId"].lower(), instant(place["lastSaved"])].append((date, item["itemId"].lower(), place))
    history, conflicts = [], []
    for (key, version), own in copies.items():
        payloads = {canon(place | {"placeId": place["placeId"].lower()}) for *_, place in own}
        names = {place.get("name") for *_, place in own}
        dates = [date for date, *_ in own]
        history.append((key, version, len(own), len(payloads), len({i for _, i, _ in own}), min(dates), max(dates), names.pop() if len(names) == 1 else None))
        if version == max(v for k, v in copies if k == key) and len(payloads) > 1:
            conflicts.append((key, version, len(payloads), len(own)))
    same(jobs.place_version_history(spark, folder), history)
    same(jobs.place_tie_conflicts(spark, folder), conflicts)


def test_rebuild_from_raw(spark, folder, occurrences):
    newest = {}
    for *_, item in occurrences:
        old = newest.get(item["itemId"].lower())
        if old is None or instant(item["lastSaved"]) >= instant(old["lastSaved"]):
            newest[item["itemId"].lower()] = item
    expected = [
        (key, uuid_key(item["place"]["placeId"]) if item.get("place") else None, instant(item["endDate"]), instant(item["lastSaved"]))
        for key, item in newest.items()
    ]
    same(jobs.rebuild_from_raw(spark, folder), expected)


def test_item_place_copy_mismatch(spark, folder):
    places = defaultdict(list)
    for row in rows_of(folder, "place"):
        body = json.loads(row["json"])
        places[row["place_id"].lower()].append((canon(body), naive(row["last_saved"]) or instant(body["lastSaved"])))
    expected = []
    for row in rows_of(folder, "timeline_item"):
        copy = json.loads(row["json"]).get("place")
        for body, version in places.get((row["place_id"] or "").lower(), ()):
            if canon(copy) != body:
                saved = instant(copy["lastSaved"]) if copy else None
                expected.append((row["item_id"], row["place_id"], saved, version, saved and saved > version))
    same(jobs.item_place_copy_mismatch(spark, folder), expected)


# -- exports ----------------------------------------------------------------------


def daily(folder):
    """(path, account, date, content) of every daily file."""
    found = [(DAILY.match(row["path"]), row) for row in rows_of(folder, "export_files")]
    return [
        (row["path"], match[1], match[2].split(".")[0], row["content"])
        for match, row in found
        if match and match[2].endswith(".gz") and row["length"]
    ]


def file_rules(content):
    """The rules that a file breaks, as (pos, rule), and its document if it can be read."""
    try:
        text = gzip.decompress(content)
    except Exception:
        return [(None, "gzip")], None
    try:
        document = json.loads(text.decode("utf-8"))
    except UnicodeDecodeError:
        return [(None, "utf8")], None
    except ValueError:
        return [(None, "json")], None
    items = document.get("timelineItems") if isinstance(document, dict) else None
    if not isinstance(items, list):
        return [(None, "items")], document
    broken = []
    for pos, item in enumerate(items):
        if not isinstance(item, dict):
            broken.append((pos, "item"))
            continue
        place = item.get("place")
        checks = [("item_id", uuid_key, item, "itemId"), ("end_date", instant, item, "endDate"), ("last_saved", instant, item, "lastSaved")]
        if isinstance(place, dict):
            checks += [("place_id", uuid_key, place, "placeId"), ("place_last_saved", instant, place, "lastSaved")]
        elif place is not None:
            broken.append((pos, "place"))
        broken += [(pos, rule) for rule, read, holder, key in checks if read(holder.get(key)) is None]
    return broken, document


def test_quarantine(spark, folder):
    files = daily(folder)
    dates = Counter(key[1:3] for key in files)
    expected = [(account, path, date, *fault) for path, account, date, content in files for fault in file_rules(content)[0]]
    expected += [(account, path, date, None, "date") for path, account, date, _ in files if dates[account, date] > 1]
    same(jobs.quarantine_bad_exports(spark, folder), expected)


def stored_form(document):
    """A valid document as it is stored, with times as instants."""
    items = []
    for item in document["timelineItems"]:
        new = item | {"itemId": uuid_key(item["itemId"]), "endDate": str(instant(item["endDate"])), "lastSaved": str(instant(item["lastSaved"]))}
        if place := item.get("place"):
            place = place | {"placeId": uuid_key(place["placeId"]), "lastSaved": str(instant(place["lastSaved"]))}
        items.append(canon(new | {"place": place}))
    return tuple(items)


def test_normalized_documents_and_what_is_built_on_them(spark, folder):
    valid = {path: (account, date, content) for path, account, date, content in daily(folder) if not file_rules(content)[0]}
    forms = {path: stored_form(file_rules(content)[1]) for path, (_, _, content) in valid.items()}
    rows = jobs.normalize_exports(spark, folder).collect()
    assert {row.path: (row.account, row.date) for row in rows} == {path: own[:2] for path, own in valid.items()} and len(rows) == len(valid)
    for row in rows:
        document = json.loads(row.doc)
        assert list(document) == ["timelineItems"] and stored_form(document) == forms[row.path]
        assert all(item["lastSaved"].endswith("Z") for item in document["timelineItems"])

    stored = {(row["account"], row["date"]): (row["sha256"], stored_form(json.loads(row["json"]))) for row in rows_of(folder, "raw_files")}
    hashes = {path: hashlib.sha256(content).hexdigest() for path, (*_, content) in valid.items()}
    recompressed = [
        (path, account, date, stored[account, date][0], hashes[path])
        for path, (account, date, _) in valid.items()
        if (account, date) in stored and stored[account, date][0] != hashes[path] and stored[account, date][1] == forms[path]
    ]
    same(jobs.recompressed_exports(spark, folder), recompressed)

    dates = Counter(key[1:3] for key in daily(folder))
    upserted = stored | {own[:2]: (hashes[path], forms[path]) for path, own in valid.items() if dates[own[:2]] == 1}
    expected = [(*key, *row) for key, row in upserted.items()]
    same(jobs.upsert_raw_files(spark, folder), expected, json=lambda text: stored_form(json.loads(text)))


def test_items_missing_from_source(spark, folder):
    source = set()
    for *_, content in daily(folder):
        document = file_rules(content)[1]
        items = document.get("timelineItems") if isinstance(document, dict) else None
        source |= {uuid_key(item.get("itemId")) for item in items or [] if isinstance(item, dict)}
    expected = [(key, row["version"], row["place_id"]) for key, row in PlainStore(folder).items.items() if key not in source]
    same(jobs.items_missing_from_source(spark, folder), expected)


# -- candidates of a run -------------------------------------------------------------


def test_candidates_of_a_run(spark, folder):
    before, after = PlainStore(folder), PlainStore(folder)
    documents = dict(before.raw)
    after.ingest(rows_of(folder, "export_files"), jobs.DEFAULT_RUN_TIME)
    newest = {}
    for key, (digest, items) in after.raw.items():
        if documents.get(key, (None,))[0] != digest:
            for item in items:
                newest[uuid_key(item["itemId"])] = max(newest.get(uuid_key(item["itemId"]), dt.datetime.min), instant(item["lastSaved"]))
    stored = {key: before.items[key]["version"] for key in newest if key in before.items}
    same(jobs.stored_versions(spark, folder), stored.items())
    newer = [(key, version, stored.get(key)) for key, version in newest.items() if key not in stored or version > stored[key]]
    same(jobs.newer_than_stored(spark, folder), newer)
    same(jobs.changed_item_ids(spark, folder), [(key, "update" if old else "insert") for key, _, old in newer])
    changed = {
        (account, date) for path, account, date, content in daily(folder)
        if documents.get((account, date), (None,))[0] != hashlib.sha256(content).hexdigest()
    }
    rows = [(row["account"], row["date"], row["sha256"], row["json"]) for row in rows_of(folder, "raw_files")]
    same(jobs.scan_raw_files(spark, folder), [row for row in rows if row[:2] in changed])


def test_first_load(spark, folder):
    store = PlainStore()
    store.ingest(rows_of(folder, "export_files"), jobs.DEFAULT_RUN_TIME)
    same(jobs.initial_load(spark, folder), [(key, row["place_id"], row["end"], row["version"]) for key, row in store.items.items()])


def test_items_of_both_modes(spark, folder):
    latest, arrival = ({row[0]: row for row in found(folder)} for found in (model, arrival_model))
    expected = []
    for key in latest.keys() | arrival.keys():
        (_, new_place, _, new), (_, old_place, _, old) = latest[key], arrival[key]
        if (new, new_place) != (old, old_place):
            expected.append((key, new, old, new_place, old_place, old < new))
    same(jobs.mode_divergence_items(spark, folder), expected)
