"""Ids, instants and documents at the edges of their formats. All values are made up for the test."""

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from daybook.functions import instant, is_rfc3339, is_uuid, parse_document
from daybook.plans.ingest import ingest_latest
from daybook.plans.store import SnapshotStore
from daybook.sources import read_export_listing

ID = "0f8fad5b-d9cb-469f-a165-70867728950e"


def test_trailing_newline_is_no_id_and_no_time(spark):
    rows = spark.createDataFrame([(ID, "2024-02-03T04:05:06Z"), (ID + "\n", "2024-02-03T04:05:06Z\n")], "id string, time string")
    found = rows.select(is_uuid(F.col("id")), is_rfc3339(F.col("time"))).collect()
    assert [tuple(row) for row in found] == [(True, True), (False, False)]


@pytest.mark.parametrize(
    "text, utc",
    [
        ("2024-02-03T04:05:06.5+19:30", dt.datetime(2024, 2, 2, 8, 35, 6, 500_000)),
        ("2024-02-03t04:05:06-23:59", dt.datetime(2024, 2, 4, 4, 4, 6)),
        ("2024-02-03 04:05:06z", dt.datetime(2024, 2, 3, 4, 5, 6)),
        ("2024-02-03T04:05:06+24:00", None),
        ("2024-02-30T04:05:06Z", None),
    ],
)
def test_offsets(spark, text, utc):
    row = spark.createDataFrame([(text,)], "time string").select(F.date_format(instant(F.col("time")), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()
    assert row[0] == (utc and utc.strftime("%Y-%m-%d %H:%M:%S.%f"))


def test_oversized_document_stops_with_its_name(spark):
    rows = spark.range(1).select(F.concat(F.lit('["'), F.repeat(F.lit("x"), 150_000_000), F.lit('"]')).alias("json"), F.lit("anna/2024").alias("name"))
    with pytest.raises(Exception, match="anna/2024"):
        rows.select(F.to_json(parse_document("json", "name")).isNotNull()).collect()


def test_example_run_over_a_real_folder(spark, tmp_path):
    daily = tmp_path / "exports" / "anna" / "Export" / "JSON" / "Daily"
    daily.mkdir(parents=True)
    item = f'{{"itemId": "{ID}", "startDate": "2024-02-03T04:00:00Z", "endDate": "2024-02-03T05:00:00Z", "lastSaved": "2024-02-03T06:00:00Z"}}'
    (daily / "2024-02-03.json.gz").write_bytes(gzip.compress(f'{{"timelineItems": [{item}]}}'.encode()))
    (daily / "notes.txt").write_text("not an export")
    root = str(tmp_path / "exports")
    listing = read_export_listing(spark, root)
    assert listing.count() == 1
    result = ingest_latest(spark, listing, SnapshotStore(spark, str(tmp_path / "store")), exports_root=root)
    assert [row.item_id for row in result.tables.timeline_item.collect()] == [ID]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_export_listing(spark, str(tmp_path / "missing"))
