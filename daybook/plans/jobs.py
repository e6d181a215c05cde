"""One job per report or run, each taking ``(spark, folder)``.

``folder`` holds the tables as Parquet: ``export_files`` (a binary file
listing of the export folders), ``raw_files``, ``timeline_item`` and
``place``. Jobs that write keep their snapshots under the session's shared
folder (``spark.checkpoint.dir``). Run times are fixed per call so that
results are reproducible; pass ``now`` for a real run.
"""

from __future__ import annotations

import contextlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators import activity, audit, dedup, documents, merge, mobility, profile
from daybook.plans import ingest as runs
from daybook.plans import maintenance
from daybook.plans.ingest import IngestResult, Merge
from daybook.plans.store import Attempt, SnapshotStore, State
from daybook.session import new_run_dir, prepare, shared_dir, spread
from daybook.sources import exports
from daybook.sources.tables import StoredTables, empty_tables, read_manifest as manifest_of, read_table, read_tables

# The moment the export folders are observed; the default run and migration time.
DEFAULT_RUN_TIME = datetime(2024, 5, 1, tzinfo=timezone.utc)
# Times of a store's upgrade and of two runs, one per listing, that follow each other.
UPGRADE_TIME = datetime(2024, 5, 1, 3, 0, tzinfo=timezone.utc)
FIRST_RUN_TIME = datetime(2024, 5, 1, 3, 4, tzinfo=timezone.utc)
SECOND_RUN_TIME = datetime(2024, 5, 8, 3, 4, tzinfo=timezone.utc)
# Root of the account folders in the listed paths.
EXPORTS_ROOT = "/exports"

ITEM_RESULT = ["item_id", "place_id", "end_date", "last_saved"]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return spread(read_table(spark, folder, "raw_files"))


def _listing(spark: SparkSession, folder: str, name: str = "export_files") -> DataFrame:
    prepare(spark)
    return spread(read_table(spark, folder, name))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return exports.scan_exports(_listing(spark, folder), EXPORTS_ROOT)


def _state(spark: SparkSession, folder: str) -> StoredTables:
    prepare(spark)
    return read_tables(spark, folder)


def _store(spark: SparkSession) -> SnapshotStore:
    return SnapshotStore(spark, new_run_dir(spark, "store"))


# -- stored documents ------------------------------------------------------------


def current_items_with_place(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every item in the stored documents, with its place's name."""
    return dedup.current_items_with_place(_raw(spark, folder))


def explode_items(spark: SparkSession, folder: str) -> DataFrame:
    return documents.explode_items(_raw(spark, folder))


def project_items(spark: SparkSession, folder: str) -> DataFrame:
    return documents.project_items(_raw(spark, folder))


def extract_places(spark: SparkSession, folder: str) -> DataFrame:
    return documents.extract_places(_raw(spark, folder))


def strip_samples(spark: SparkSession, folder: str) -> DataFrame:
    return documents.strip_samples(_raw(spark, folder))


def item_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return documents.item_fingerprints(_raw(spark, folder))


def latest_items(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.latest_items(_raw(spark, folder))


def latest_places(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.latest_places(_raw(spark, folder))


def latest_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.latest_with_ties(_raw(spark, folder))


def max_last_saved(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.max_last_saved(_raw(spark, folder))


def repeated_item_ids(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.repeated_item_ids(_raw(spark, folder))


def repeated_entries(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.repeated_entries(_raw(spark, folder))


def distinct_places(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.distinct_places(_raw(spark, folder))


def latest_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.latest_per_run_report(_raw(spark, folder))


def item_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.item_version_history(_raw(spark, folder))


def place_tie_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.place_tie_conflicts(_raw(spark, folder))


def repeated_items_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.repeated_items_agreement(_raw(spark, folder))


def daily_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.daily_file_profile(_raw(spark, folder))


def item_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.item_key_profile(_raw(spark, folder))


def account_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.account_activity_summary(_raw(spark, folder))


def item_version_lag(spark: SparkSession, folder: str) -> DataFrame:
    return profile.item_version_lag(_raw(spark, folder))


def items_per_place(spark: SparkSession, folder: str) -> DataFrame:
    return profile.items_per_place(_raw(spark, folder))


def approx_items_per_account(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_items_per_account(_raw(spark, folder))


def approx_frequent_places(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_frequent_places(_raw(spark, folder))


def place_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return profile.place_version_history(_raw(spark, folder))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_of(_raw(spark, folder))


def item_samples_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.item_samples_summary(_raw(spark, folder))


def place_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return activity.place_name_history(_raw(spark, folder))


def place_visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.place_visit_summary(_raw(spark, folder))


def daily_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_activity_summary(_raw(spark, folder))


def location_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every location fix of the current items, written as a table divided by UTC day and read back."""
    fixes = mobility.location_fixes(_raw(spark, folder)).withColumn("day", F.to_date("fix_time"))
    target = f"{new_run_dir(spark, 'location_fixes')}/location_fixes"
    fixes.hint("rebalance", "day").write.partitionBy("day").parquet(target)
    return spark.read.schema(fixes.schema).parquet(target).drop("day")


def anonymous_heatmap(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Where people go, in cells so large that each shows at least ``k`` accounts."""
    shared_dir(spark)
    return mobility.anonymous_heatmap(_raw(spark, folder), k)


def trip_distances(spark: SparkSession, folder: str) -> DataFrame:
    return mobility.trip_distances(_raw(spark, folder))


def place_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return mobility.place_transitions(_raw(spark, folder))


def untracked_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return mobility.untracked_gaps(_raw(spark, folder))


def rebuild_tables(raw_files: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """place and timeline_item rebuilt from every stored document, newest version winning."""
    occ = documents.typed_occurrences(raw_files)
    place = merge.place_rows(dedup.place_candidates(occ), now).select(*merge.PLACE_COLUMNS)
    items = merge.item_rows(dedup.item_candidates(occ), now).select(*merge.ITEM_COLUMNS)
    return place, items


def rebuild_from_raw(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Rebuild timeline_item and place from raw_files as a first load, in one snapshot."""
    raw = _raw(spark, folder)

    def rebuild(attempt: Attempt) -> dict:
        place, items = rebuild_tables(raw, now)
        for name, table in (("raw_files", raw), ("place", place), ("timeline_item", items)):
            attempt.write_table(name, table)
        return {"run_time": now.isoformat()}

    return _store(spark).change(rebuild).timeline_item.select(*ITEM_RESULT)


# -- stored tables ---------------------------------------------------------------


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    t = _state(spark, folder)
    return audit.orphan_items(t.timeline_item, t.place)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _state(spark, folder)
    return audit.key_violations(t.timeline_item, t.place, t.raw_files)


def unreferenced_places(spark: SparkSession, folder: str) -> DataFrame:
    t = _state(spark, folder)
    return audit.unreferenced_places(t.place, t.timeline_item)


def item_place_copy_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = _state(spark, folder)
    return audit.item_place_copy_mismatch(t.timeline_item, t.place)


def unmerged_newer_versions(spark: SparkSession, folder: str) -> DataFrame:
    t = _state(spark, folder)
    return audit.unmerged_newer_versions(t.raw_files, t.timeline_item)


def stale_place_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _state(spark, folder)
    return audit.stale_place_rows(t.raw_files, t.place)


def backfill_last_saved(spark: SparkSession, folder: str) -> DataFrame:
    t = _state(spark, folder)
    return audit.backfill_last_saved(t.timeline_item).select("item_id", "last_saved")


def stamp_server_updated(spark: SparkSession, folder: str, migration_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    t = _state(spark, folder)
    return audit.stamp_server_updated(t.place, migration_time).select("place_id", "server_last_updated")


def _versions(state: State) -> DataFrame:
    """``tbl, id, last_saved, server_last_updated`` of all items and places of a state."""
    columns = ["last_saved", "server_last_updated"]
    return state.timeline_item.select(F.lit("timeline_item").alias("tbl"), F.col("item_id").alias("id"), *columns).unionByName(
        state.place.select(F.lit("place").alias("tbl"), F.col("place_id").alias("id"), *columns)
    )


def upgrade_stored_tables(spark: SparkSession, folder: str, migration_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Bring old-format item and place rows up to date, row by row.

    Both tables are computed before anything is committed; a version that cannot be filled fails the job
    and leaves no readable state.
    """
    t = _state(spark, folder)

    def upgrade(attempt: Attempt) -> dict:
        attempt.write_table("raw_files", t.raw_files)
        attempt.write_table("timeline_item", audit.upgrade_table(t.timeline_item, migration_time))
        attempt.write_table("place", audit.upgrade_table(t.place, migration_time))
        return {"migration_time": migration_time.isoformat()}

    return _versions(_store(spark).change(upgrade)).withColumnRenamed("tbl", "kind")


# -- upkeep of a store -------------------------------------------------------------


def _upgraded_and_ingested(spark: SparkSession, folder: str, upgrade_time: datetime, now: datetime) -> State:
    """A store filled with the folder's tables as they are, upgraded in place, then brought up to date."""
    store = _store(spark)
    store.adopt(_state(spark, folder))
    maintenance.upgrade_store(store, upgrade_time)
    return runs.ingest_latest(spark, _listing(spark, folder), store, now=now, exports_root=EXPORTS_ROOT).tables


def upgrade_and_ingest(
    spark: SparkSession, folder: str, upgrade_time: datetime = UPGRADE_TIME, now: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Start a run on an old-format store: upgrade its tables in place, then ingest the changed files."""
    return _versions(_upgraded_and_ingested(spark, folder, upgrade_time, now))


def prune_deleted_items(spark: SparkSession, folder: str, now: datetime = SECOND_RUN_TIME) -> DataFrame:
    """Ingest the newer listing, then remove the items and places that were deleted in the app.

    Returns every row as the ingest left it, and whether it was removed.
    """
    store = _store(spark)
    before = runs.ingest_latest(spark, _listing(spark, folder, "export_files_next"), store, _state(spark, folder), now, EXPORTS_ROOT).tables
    after = maintenance.prune_deleted(store) or before
    left = _versions(after).select("tbl", "id", F.lit(False).alias("_removed"))
    return _versions(before).join(left, ["tbl", "id"], "left").select(
        "tbl", "id", "last_saved", F.coalesce("_removed", F.lit(True)).alias("removed")
    )


def erase_account(spark: SparkSession, folder: str, account: str | None = None) -> DataFrame:
    """Erase one account (by default the first one by name) from a store of the folder's tables; lists what was removed."""
    tables = _state(spark, folder)
    account = account or tables.raw_files.agg(F.min("account")).first()[0]
    store = _store(spark)
    store.adopt(tables)
    return maintenance.erase_account(store, account, new_run_dir(spark, "erased")).removed


def repair_store(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Mend the store that a run leaves which ended after writing raw_files; lists every id with its fault."""
    tables = _state(spark, folder)
    raw = runs.ingest_raw(spark, _listing(spark, folder), _store(spark), tables, EXPORTS_ROOT).tables.raw_files
    store = _store(spark)
    store.adopt(StoredTables(raw, tables.timeline_item, tables.place))
    return maintenance.repair_store(store, now, new_run_dir(spark, "repaired"))


def _two_runs(spark: SparkSession, folder: str, base: StoredTables | None, touched_only: bool = False) -> tuple[SnapshotStore, IngestResult]:
    """Ingest both listings, one after the other, into one store."""
    store = _store(spark)
    for listing, now in (("export_files", FIRST_RUN_TIME), ("export_files_next", SECOND_RUN_TIME)):
        result = runs.ingest_latest(spark, _listing(spark, folder, listing), store, base, now, EXPORTS_ROOT, touched_only)
    return store, result


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the store that two ingest runs have filled; returns the items with the run that last wrote each."""
    store, _ = _two_runs(spark, folder, None)
    state, _ = maintenance.compact_store(store)
    run = F.when(F.col("server_last_updated") == F.lit(FIRST_RUN_TIME), 1).otherwise(2)
    return state.timeline_item.select(*ITEM_RESULT, run.alias("run"))


def account_ingest_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each of two runs found and wrote per account, from the reports kept with their commits."""
    store, result = _two_runs(spark, folder, _state(spark, folder))
    return store.read_reports(result.tables.reports("accounts"))


def ingest_touched_files(spark: SparkSession, folder: str) -> DataFrame:
    """A second run that opens only the files touched since the first; returns what it did with each daily file."""
    _, result = _two_runs(spark, folder, _state(spark, folder), touched_only=True)
    failed = runs.failed_accounts(result.faults).withColumn("_failed", F.lit(True))
    merged = F.col("changed") & F.col("_failed").isNull()
    return result.files.join(failed, "account", "left").select("path", "account", "date", "opened", "changed", merged.alias("merged"))


def concurrent_ingests(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Ingest two halves of the accounts at the same time into one store; returns every key of the final store."""
    listing, account = _listing(spark, folder), exports.account_of("path", EXPORTS_ROOT)
    accounts = exports.scan_exports(listing.drop("content"), EXPORTS_ROOT).select("account").distinct()
    # Only account names are ranked in one task.
    ranked = accounts.withColumn("rank", F.row_number().over(Window.orderBy("account")))
    last = ranked.filter(F.col("rank") <= accounts.count() // 2).agg(F.max("account")).first()[0] or ""
    store = _store(spark)
    runs.ingest_side_by_side(
        spark, [listing.filter(account <= last), listing.filter(account > last)], store, _state(spark, folder), now, EXPORTS_ROOT
    )
    state = store.latest()
    files = state.raw_files.select(
        F.lit("raw_files").alias("tbl"), F.concat_ws("/", "account", "date").alias("id"), F.lit(None).cast("timestamp").alias("last_saved"), "sha256"
    )
    return _versions(state).select("tbl", "id", "last_saved", F.lit(None).cast("string").alias("sha256")).unionByName(files)


# -- export folders --------------------------------------------------------------


def scan_exports(spark: SparkSession, folder: str) -> DataFrame:
    return _files(spark, folder).select("path", "account", "date", "length")


def fingerprint_exports(spark: SparkSession, folder: str) -> DataFrame:
    return exports.fingerprint_exports(_files(spark, folder)).select("path", "account", "date", "sha256")


def decode_exports(spark: SparkSession, folder: str) -> DataFrame:
    decoded = exports.decode_exports(_files(spark, folder))
    return decoded.select("path", "account", "date", F.to_json("doc").alias("doc"), "error")


def validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    return documents.validate_exports(exports.decode_exports(_files(spark, folder)))


def _valid_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily file that decodes without a fault: ``account, date, path, sha256`` and its stored form ``doc``."""
    checked = runs.checked_documents(runs.daily_files(_listing(spark, folder), EXPORTS_ROOT))
    return checked.filter(F.col("doc").isNotNull())


def normalize_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The stored form of every valid daily file. Files that share a date give a row each."""
    return _valid_documents(spark, folder).select("path", "account", "date", F.to_json("doc").alias("doc"))


def date_prefix_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return exports.date_collisions(_files(spark, folder))


def quarantine_bad_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every fault of every daily file, written to a quarantine table and returned."""
    faults = runs.quarantine(_files(spark, folder))
    target = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    faults.write.parquet(target)
    return spark.read.parquet(target)


def missing_export_days(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_export_days(_files(spark, folder))


def late_edited_files(spark: SparkSession, folder: str, min_delay_hours: float = 48.0) -> DataFrame:
    return profile.late_edited_files(_files(spark, folder), _raw(spark, folder), min_delay_hours)


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    files = runs.daily_files(_listing(spark, folder), EXPORTS_ROOT)
    return runs.file_changes(files, manifest_of(_raw(spark, folder)))


def file_change_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile.file_change_report(_changes(spark, folder), _raw(spark, folder))


def changed_files(spark: SparkSession, folder: str) -> DataFrame:
    return _changes(spark, folder).filter("changed").select("path", "account", "date", "sha256", "is_new")


def scan_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    from daybook.sources.tables import scan_raw_files as scan

    return scan(_raw(spark, folder), changed_files(spark, folder))


def vanished_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return audit.vanished_export_files(_files(spark, folder), _raw(spark, folder))


def items_missing_from_source(spark: SparkSession, folder: str) -> DataFrame:
    from daybook.functions.uuid import normalize_uuid

    decoded = exports.decode_exports(_files(spark, folder)).filter(F.col("error").isNull())
    ids = documents.occurrences(decoded).select(
        normalize_uuid(F.try_variant_get("item", "$.itemId", "string")).alias("item_id")
    ).filter(F.col("item_id").isNotNull())
    return audit.items_missing_from_source(ids, _state(spark, folder).timeline_item)


def recompressed_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Files with a new hash whose normalised document equals the stored one.

    Only files and stored documents that differ in their hashes are parsed. Their texts meet as digests.
    """
    files = runs.daily_files(_listing(spark, folder), EXPORTS_ROOT)
    stored = _raw(spark, folder).withColumnRenamed("sha256", "old_sha256").filter(F.col("json").isNotNull())
    same_day = ["account", "date"]
    hashes = files.select(*same_day, "sha256").join(stored.select(*same_day, "old_sha256"), same_day)
    differing = hashes.filter(F.col("sha256") != F.col("old_sha256"))
    docs = runs.checked_documents(files.join(differing, [*same_day, "sha256"], "left_semi")).select(
        "path", *same_day, "sha256", F.sha2(F.to_json("doc"), 256).alias("_document")
    )
    old = stored.join(differing, [*same_day, "old_sha256"], "left_semi").select(
        *same_day, "old_sha256", F.sha2(F.to_json(F.parse_json("json")), 256).alias("_stored")
    )
    # A file with faults has no document. Null-safe equality spares Spark a second parse that only looks for nulls.
    return docs.join(old, same_day).filter(
        (F.col("sha256") != F.col("old_sha256")) & F.col("_document").eqNullSafe(F.col("_stored"))
    ).select("path", *same_day, "old_sha256", F.col("sha256").alias("new_sha256"))


def mtime_prefilter(spark: SparkSession, folder: str) -> DataFrame:
    """Change detection that hashes only the files touched since the last run.

    A run on the older listing remembers time, length and hash of every daily file. In the newer listing only files
    that are new, look different or were left over by a failed account are hashed; the others cannot have changed.
    Output: ``path, account, date, hashed, changed``.
    """
    store = _store(spark)
    runs.run_ingest(spark, _listing(spark, folder), store, runs.merge_nothing, _state(spark, folder), touched_only=True)
    files, _ = runs.compare_files(_listing(spark, folder, "export_files_next"), store.latest(), EXPORTS_ROOT, touched_only=True)
    return files.select("path", "account", "date", F.col("opened").alias("hashed"), "changed")


def upsert_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Insert or replace the stored document of every valid daily file whose date no other file shares, and commit."""
    clash = exports.date_collisions(_files(spark, folder).drop("content")).select("account", "date")
    incoming = _valid_documents(spark, folder).join(clash, ["account", "date"], "left_anti")
    store = _store(spark)

    def upsert(attempt: Attempt) -> dict:
        rows = attempt.stage("incoming", incoming.select("account", "date", "sha256", F.to_json("doc").alias("json")))
        attempt.replace("raw_files", rows)
        return {"upserted": "raw_files"}

    return store.change(upsert, store.state(_state(spark, folder))).raw_files


# -- incremental runs --------------------------------------------------------------


def _incoming(spark: SparkSession, folder: str) -> tuple[StoredTables, DataFrame]:
    state = _state(spark, folder)
    return state, runs.plan_incoming(_listing(spark, folder), state, EXPORTS_ROOT)


def _item_result(items: DataFrame) -> DataFrame:
    return items.select(*ITEM_RESULT)


def ingest_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Bring raw_files up to date and commit it as a new snapshot."""
    result = runs.ingest_raw(spark, _listing(spark, folder), _store(spark), _state(spark, folder), EXPORTS_ROOT)
    return result.tables.raw_files.select("account", "date", "sha256", "json")


def ingest_latest(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Full latest-mode run; returns the resulting timeline_item."""
    result = runs.ingest_latest(spark, _listing(spark, folder), _store(spark), _state(spark, folder), now, EXPORTS_ROOT)
    return _item_result(result.tables.timeline_item)


def ingest_arrival(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Full arrival-mode run; returns the resulting timeline_item."""
    result = runs.ingest_arrival(spark, _listing(spark, folder), _store(spark), _state(spark, folder), now, EXPORTS_ROOT)
    return _item_result(result.tables.timeline_item)


class Stopped(Exception):
    """Ends a run in a restart drill."""


def _restarted(spark: SparkSession, folder: str, merge_documents: Merge, now: datetime) -> DataFrame:
    """A restart drill: one run ends after raw_files is written, one before its commit, and a third one does it all."""

    def after_documents(*_) -> None:
        raise Stopped

    def before_commit(*arguments) -> None:
        merge_documents(*arguments)
        raise Stopped

    store = _store(spark)
    for step in (after_documents, before_commit, merge_documents):
        with contextlib.suppress(Stopped):
            result = runs.run_ingest(spark, _listing(spark, folder), store, step, _state(spark, folder), now, EXPORTS_ROOT)
    return _item_result(result.tables.timeline_item)


def resume_interrupted_ingest(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Restart a stopped latest-mode run; nothing of the stopped run is lost, repeated or shown."""
    return _restarted(spark, folder, runs.merge_latest, now)


def resume_interrupted_arrival(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Restart a stopped arrival-mode run."""
    return _restarted(spark, folder, runs.merge_arrival, now)


def initial_load(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """First load of the whole export history into an empty store."""
    prepare(spark)
    result = runs.ingest_latest(spark, _listing(spark, folder), _store(spark), empty_tables(spark), now, EXPORTS_ROOT)
    return _item_result(result.tables.timeline_item)


def _latest_guarded(spark: SparkSession, folder: str, now: datetime) -> tuple[StoredTables, DataFrame, DataFrame]:
    state, incoming = _incoming(spark, folder)
    places, items = runs.latest_merge(state, incoming, now)
    return state, places, items


def upsert_places(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    state, incoming = _incoming(spark, folder)
    place, _ = runs.latest_tables(state, incoming, now)
    return _place_result(place)


def _place_result(table: DataFrame) -> DataFrame:
    from daybook.functions.json import field_text

    return table.select("place_id", "last_saved", field_text(F.parse_json("json"), "$.name").alias("name"), "server_last_updated")


def upsert_items(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    state, incoming = _incoming(spark, folder)
    _, items = runs.latest_tables(state, incoming, now)
    return items.select(*ITEM_RESULT, "server_last_updated")


def changed_item_ids(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    _, _, items = _latest_guarded(spark, folder, now)
    return merge.changed_item_ids(items)


def stored_versions(spark: SparkSession, folder: str) -> DataFrame:
    state, incoming = _incoming(spark, folder)
    candidates = dedup.item_candidates(runs.incoming_occurrences(incoming)).withColumn("_key", F.col("item_key"))
    found = merge.stored_versions(state.timeline_item, "item_id", candidates)
    return found.select(F.col("_key").alias("item_id"), F.col("old_last_saved").alias("last_saved"))


def newer_than_stored(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    _, _, items = _latest_guarded(spark, folder, now)
    return items.filter(F.col("action") != "reject").select(F.col("_key").alias("item_id"), "last_saved", "old_last_saved")


def ingest_counts(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    _, places, items = _latest_guarded(spark, folder, now)
    return merge.ingest_counts(places, items)


def _arrival(spark: SparkSession, folder: str) -> tuple[StoredTables, DataFrame]:
    state, incoming = _incoming(spark, folder)
    return state, runs.arrival_merge(state, incoming)


def overwrite_places(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    state, accepted = _arrival(spark, folder)
    return _place_result(merge.overwrite_places(state.place, accepted, now))


def overwrite_items(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    state, accepted = _arrival(spark, folder)
    return merge.overwrite_items(state.timeline_item, accepted, now).select(*ITEM_RESULT, "server_last_updated")


def missed_place_updates(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Place versions arrival mode never writes because their item run was rejected."""
    state, incoming = _incoming(spark, folder)
    runs_df = dedup.latest_per_run(runs.incoming_occurrences(incoming))
    keyed = runs_df.withColumn("_key", F.col("item_key"))
    guarded = merge.guard(keyed, merge.stored_versions(state.timeline_item, "item_id", keyed))
    with_place = guarded.filter(F.col("place").isNotNull() & F.col("place_key").isNotNull())
    stored = state.place.groupBy(F.lower("place_id").alias("place_key")).agg(
        F.max(merge.stored_version(state.place)).alias("stored_last_saved")
    )
    writes = with_place.filter(F.col("action") != "reject").groupBy("place_key").agg(
        F.max("place_last_saved").alias("_max_write")
    )
    rejected = (
        with_place.filter(F.col("action") == "reject")
        .join(stored, "place_key", "left")
        .join(writes, "place_key", "left")
        .filter(F.col("stored_last_saved").isNull() | (F.col("place_last_saved") > F.col("stored_last_saved")))
        .filter(F.col("_max_write").isNull() | (F.col("place_last_saved") > F.col("_max_write")))
    )
    missed = rejected.groupBy("place_key").agg(
        F.max("place_last_saved").alias("missed_last_saved"), F.first("stored_last_saved").alias("stored_last_saved")
    )
    accepted = guarded.filter(F.col("action") != "reject")
    final = merge.overwrite_places(state.place, accepted, now).select(
        F.col("place_id").alias("place_key"), F.col("last_saved").alias("arrival_last_saved")
    )
    return missed.join(final, "place_key", "left").select(
        F.col("place_key").alias("place_id"), "missed_last_saved", "stored_last_saved", "arrival_last_saved"
    )


def run_summary(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Per-account report of one latest-mode run."""
    state = _state(spark, folder)
    planned = runs.plan_run(_listing(spark, folder), state, EXPORTS_ROOT)
    changes, incoming = planned.changes, planned.incoming
    failed = runs.failed_accounts(planned.faults).withColumn("failed", F.lit(True))
    places, items = runs.latest_merge(state, incoming, now)
    per_file = changes.groupBy("account").agg(
        F.count(F.lit(1)).alias("files"), F.count_if("changed").alias("changed")
    )

    def tally(guarded: DataFrame, prefix: str) -> DataFrame:
        return guarded.groupBy("account").agg(
            *(F.count_if(F.col("action") == a).alias(f"{prefix}_{name}") for a, name in
              (("insert", "inserted"), ("update", "updated"), ("reject", "rejected")))
        )

    out = per_file.join(failed, "account", "left").join(tally(items, "items"), "account", "left").join(
        tally(places, "places"), "account", "left"
    )
    counts = [f"{p}_{n}" for p in ("items", "places") for n in ("inserted", "updated", "rejected")]
    return out.select(
        "account",
        "files",
        "changed",
        F.coalesce("failed", F.lit(False)).alias("failed"),
        *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts),
    )


def integrity_audit(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Upgrade a store, ingest into it, audit the committed tables and fail on violations."""
    t = _upgraded_and_ingested(spark, folder, UPGRADE_TIME, now)
    report = audit.integrity_audit(t.timeline_item, t.place, t.raw_files)
    guarded = report.withColumn(
        "n",
        F.when(
            (F.col("rule") != "orphan") & (F.col("n") > 0),
            F.raise_error(F.concat(F.lit("integrity violated: "), F.col("tbl"), F.lit(" "), F.col("rule"), F.lit(" "), F.col("col"))),
        ).otherwise(F.col("n")).cast("bigint"),
    )
    return guarded


def _both_modes(spark: SparkSession, folder: str, now: datetime) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    state, incoming = _incoming(spark, folder)
    latest_places_df, latest_items_df = runs.latest_tables(state, incoming, now)
    accepted = runs.arrival_merge(state, incoming)
    arrival_items_df = merge.overwrite_items(state.timeline_item, accepted, now)
    arrival_places_df = merge.overwrite_places(state.place, accepted, now)
    return latest_items_df, arrival_items_df, latest_places_df, arrival_places_df


def mode_divergence_items(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Items whose final version or place differs between arrival and latest mode."""
    latest, arrival, _, _ = _both_modes(spark, folder, now)
    a = arrival.select("item_id", F.col("last_saved").alias("arrival_last_saved"), F.col("place_id").alias("arrival_place_id"))
    l = latest.select("item_id", F.col("last_saved").alias("latest_last_saved"), F.col("place_id").alias("latest_place_id"))
    joined = l.join(a, "item_id", "full")
    differs = (~F.col("latest_last_saved").eqNullSafe(F.col("arrival_last_saved"))) | (
        ~F.col("latest_place_id").eqNullSafe(F.col("arrival_place_id"))
    )
    return joined.filter(differs).select(
        "item_id",
        "latest_last_saved",
        "arrival_last_saved",
        "latest_place_id",
        "arrival_place_id",
        (F.col("arrival_last_saved") < F.col("latest_last_saved")).alias("arrival_older"),
    )


def mode_divergence_places(spark: SparkSession, folder: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Places whose final version differs between the modes or exists in only one."""
    _, _, latest, arrival = _both_modes(spark, folder, now)
    l = latest.select("place_id", F.col("last_saved").alias("latest_last_saved"))
    a = arrival.select("place_id", F.col("last_saved").alias("arrival_last_saved"))
    joined = l.join(a, "place_id", "full")
    return joined.filter(~F.col("latest_last_saved").eqNullSafe(F.col("arrival_last_saved"))).select(
        "place_id",
        "latest_last_saved",
        "arrival_last_saved",
        (F.col("arrival_last_saved") < F.col("latest_last_saved")).alias("arrival_older"),
    )
