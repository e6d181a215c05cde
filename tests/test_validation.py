"""Validation rules, decoding stages and normalisation of export documents."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F

from daybook.operators.documents import normalize_documents, validate_exports
from daybook.sources.exports import BLOCK_CHARS, decode_exports, decoded_blocks, scan_exports
from tests.exports_builder import daily, doc, gz, item, listing, place


def decoded(spark, files):
    return decode_exports(scan_exports(listing(spark, files)))


def faults(spark, files):
    return {(r.pos, r.field, r.error) for r in validate_exports(decoded(spark, files)).collect()}


def test_decode_stages(spark):
    good = gz(doc(item(1, 1)))
    files = [
        daily("u", "a.gz", good),
        daily("u", "b.gz", good[:-6]),
        daily("u", "c.gz", gz(b"\xff\xfe{}")),
        daily("u", "d.gz", gz("{} {}")),
        daily("u", "e.gz", gz('{"x": NaN}')),
    ]
    errors = {r.date: r.error for r in decoded(spark, files).collect()}
    assert errors == {"a": None, "b": "gzip", "c": "utf8", "d": "json", "e": "json"}


def test_decoding_holds_one_block_of_texts():
    text = '"' + "x" * (1 << 20) + '"'
    contents = pa.array([gz(text), None] * 10, pa.binary())
    blocks = list(decoded_blocks(iter([contents, contents[:1]])))
    assert max(block.field("text").nbytes for block in blocks) <= BLOCK_CHARS + len(text) + 1024
    assert [row for block in blocks for row in block.to_pylist()] == [
        {"text": text, "error": None}, {"text": None, "error": "gzip"}
    ] * 10 + [{"text": text, "error": None}]


def test_workers_get_large_files_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_bytes(contents: pa.Array) -> pa.Array:
        return pa.array([contents.nbytes] * len(contents), pa.int64())

    files = spark.range(40, numPartitions=1).select(F.repeat(F.lit("x"), 1 << 20).cast("binary").alias("content"))
    sizes = [row.size for row in files.select(batch_bytes("content").alias("size")).collect()]
    assert len(sizes) == 40
    assert max(sizes) <= 6 << 20


def test_element_rules(spark):
    bad = [
        5,
        {"endDate": "2024-02-01T00:00:00Z", "lastSaved": "2024-02-01T00:00:00Z"},
        item(2, 1, itemId="not-a-uuid"),
        item(3, 1, endDate="2024-02-01T00:00:00"),
        item(4, 1, lastSaved=7),
        item(5, 1, place="somewhere"),
        item(6, 1, place={"placeId": "x", "lastSaved": "2024-02-01T00:00:00Z"}),
        item(7, 1, place={"placeId": "{AAAAAAAA-0000-4000-8000-000000000001}"}),
        item(8, 1, place=None),
        item(9, 1, itemId="urn:uuid:aaaaaaaa-0000-4000-8000-000000000009", lastSaved="2024-02-01T00:00:00.123456789-05:30"),
    ]
    got = faults(spark, [daily("u", "2024-02-01.json.gz", gz(doc(*bad)))])
    assert got == {
        (0, "item", "5"),
        (1, "item_id", "missing"),
        (2, "item_id", "not-a-uuid"),
        (3, "end_date", "2024-02-01T00:00:00"),
        (4, "last_saved", "7"),
        (5, "place", '"somewhere"'),
        (6, "place_id", "x"),
        (7, "place_last_saved", "missing"),
    }


def test_document_rules(spark):
    files = [
        daily("u", "a.gz", gz("[1, 2]")),
        daily("u", "b.gz", gz('{"timelineItems": {"itemId": 1}}')),
        daily("u", "c.gz", gz('{"other": []}')),
    ]
    got = {(r.date, r.field) for r in validate_exports(decoded(spark, files)).collect()}
    assert got == {("a", "items"), ("b", "items"), ("c", "items")}


def test_repeated_key_counts_by_last_value(spark):
    text = '{"timelineItems": [{"itemId": "x", "itemId": "AAAAAAAA-0000-4000-8000-000000000001", ' \
           '"endDate": "2024-02-01T00:00:00Z", "lastSaved": "2024-02-01T00:00:00Z"}]}'
    assert faults(spark, [daily("u", "a.gz", gz(text))]) == set()


def test_normalising_twice_equals_once(spark):
    body = doc(item(1, 1, place(1, 2), lastSaved="2024-02-01T03:00:00.5+02:00"), item(2, 3, extra={"k": [1, 2.5]}))
    body["topLevel"] = True
    docs = decoded(spark, [daily("u", "2024-02-01.json.gz", gz(body))])
    once = normalize_documents(docs)
    twice = normalize_documents(once)
    a = json.loads(once.select(F.to_json("doc")).first()[0])
    b = json.loads(twice.select(F.to_json("doc")).first()[0])
    assert a == b
    assert list(a) == ["timelineItems"]
    first = a["timelineItems"][0]
    assert first["lastSaved"] == "2024-02-01T01:00:00.500Z"
    assert first["place"]["placeId"] == "bbbbbbbb-0000-4000-8000-000000000001"
    assert a["timelineItems"][1]["place"] is None
    assert a["timelineItems"][1]["extra"] == {"k": [1, 2.5]}
