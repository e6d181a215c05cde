"""Incremental ingest runs.

A run hashes the daily files, decodes only the changed ones, validates and
normalises them, and merges their items and places into the stored tables.
Only the parts of the tables that hold changed keys are written, and all of
them are committed together.

Decoding happens exactly once per changed file: the normalised documents are
staged and every later step reads them from there, so neither gunzip nor
parsing is repeated and lineage stays short.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import merge
from daybook.operators.dedup import item_candidates, latest_per_run, place_candidates
from daybook.operators.documents import document_faults as document_rule_faults
from daybook.operators.documents import normalized_document, occurrences, validate_documents, with_item_fields
from daybook.plans.store import Attempt, SnapshotStore, State
from daybook.session import prepare
from daybook.sources.exports import date_collisions, decode_exports, fingerprint, scan_exports
from daybook.sources.tables import KEYS, StoredTables, read_manifest


def daily_files(listing: DataFrame, exports_root: str = "/exports") -> DataFrame:
    """Daily files with ``account``, ``date`` and ``sha256`` of their compressed bytes."""
    return scan_exports(listing, exports_root).withColumn("sha256", fingerprint("content"))


def file_changes(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every daily file with ``is_new`` and ``changed``, without its content.

    Only hashes and keys meet the manifest, so file bytes are never shuffled.
    """
    keys = files.select("path", "account", "date", "modification_time", "length", "sha256")
    stored = manifest.select("account", "date", F.col("sha256").alias("_stored_sha"))
    joined = keys.join(stored, ["account", "date"], "left")
    return joined.select(
        *keys.columns,
        F.col("_stored_sha").isNull().alias("is_new"),
        (F.col("_stored_sha").isNull() | (F.col("_stored_sha") != F.col("sha256"))).alias("changed"),
    )


def changed_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """The daily files, with content, that are new or whose bytes changed.

    The small set of changed (path, sha256) keys is joined back to the files;
    the hash is recomputed in that same stage, so the bytes decoded later are
    the bytes that were compared.
    """
    changes = file_changes(files, manifest).filter("changed").select("path", "sha256", "is_new")
    return files.join(changes, ["path", "sha256"], "inner")


def file_faults(decoded: DataFrame) -> DataFrame:
    """File-level faults of decoded files: ``account, path, date, pos, rule``."""
    return decoded.filter(F.col("error").isNotNull()).select(
        "account", "path", "date", F.lit(None).cast("int").alias("pos"), F.col("error").alias("rule")
    )


def document_faults(decoded: DataFrame) -> DataFrame:
    """Rule violations inside documents that decoded: ``account, path, date, pos, rule``."""
    ok = decoded.filter(F.col("error").isNull())
    return validate_documents(ok).select("account", "path", "date", "pos", F.col("field").alias("rule"))


def collision_faults(files: DataFrame) -> DataFrame:
    """A 'date' fault for every daily file sharing its date with another file of its account."""
    clash = date_collisions(files).select("account", "date")
    return files.join(clash, ["account", "date"], "left_semi").select(
        "account", "path", "date", F.lit(None).cast("int").alias("pos"), F.lit("date").alias("rule")
    )


def quarantine(files: DataFrame) -> DataFrame:
    """Every fault of every given daily file (with content), in stages.

    A file failing gzip, utf8 or json is not checked further; the date rule is
    checked for every file.
    """
    decoded = decode_exports(files)
    return file_faults(decoded).unionByName(document_faults(decoded)).unionByName(collision_faults(files))


def failed_accounts(faults: DataFrame) -> DataFrame:
    return faults.select("account").distinct()


def normalized_incoming(decoded: DataFrame, failed: DataFrame) -> DataFrame:
    """Stored form of changed documents of accounts that did not fail: ``account, date, sha256, doc``."""
    ok = decoded.filter(F.col("error").isNull()).join(failed, "account", "left_anti")
    return ok.select("account", "date", "sha256", normalized_document("doc").alias("doc"))


def upsert_raw_files(raw_files: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert or replace stored documents by (account, date), unconditionally."""
    rows = incoming.select("account", "date", "sha256", F.to_json("doc").alias("json"))
    kept = raw_files.select("account", "date", "sha256", "json").join(rows, ["account", "date"], "left_anti")
    return kept.unionByName(rows)


def all_faults(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """Faults of decoded changed files plus date collisions among all daily files."""
    return file_faults(decoded).unionByName(document_faults(decoded)).unionByName(collision_faults(files))


@dataclass
class PlannedRun:
    """The raw step of a run computed without writing any table.

    Decoded and normalised documents are checkpointed into the shared folder,
    so every report built on them decodes each changed file once.
    """

    files: DataFrame
    changes: DataFrame
    decoded: DataFrame
    faults: DataFrame
    incoming: DataFrame


def plan_run(listing: DataFrame, state: StoredTables, exports_root: str = "/exports") -> PlannedRun:
    files = daily_files(listing, exports_root)
    manifest = read_manifest(state.raw_files)
    decoded = decode_exports(changed_files(files, manifest)).checkpoint()
    faults = all_faults(files, decoded)
    incoming = normalized_incoming(decoded, failed_accounts(faults)).checkpoint()
    return PlannedRun(files, file_changes(files, manifest), decoded, faults, incoming)


def plan_incoming(listing: DataFrame, state: StoredTables, exports_root: str = "/exports") -> DataFrame:
    """Normalised changed documents of non-failed accounts, without writing a table."""
    return plan_run(listing, state, exports_root).incoming


@dataclass
class FoundChanges:
    """What the export folders hold that the stored documents don't.

    ``files`` has every daily file without its content, with ``opened``, ``changed`` and ``is_new``.
    ``documents`` has each changed file decoded, with its faults and, if it has none, its stored form.
    """

    files: DataFrame
    documents: DataFrame | None
    faults: DataFrame
    n_changed: int

    def incoming(self, known: DataFrame | None = None) -> DataFrame:
        """Documents of accounts that did not fail, without the ``known`` ones."""
        ok = self.documents.filter(F.size("faults") == 0).join(failed_accounts(self.faults), "account", "left_anti")
        if known is not None:
            ok = ok.join(known, FILE_VERSION, "left_anti")
        return ok.select(*FILE_VERSION, "doc")

    def known_to(self, stored: DataFrame) -> DataFrame:
        """Keys of the documents that ``stored`` (a manifest) already has; no document is read for them."""
        return self.documents.select(*FILE_VERSION).join(stored, FILE_VERSION, "left_semi")


# What tells one version of a daily document from the others.
FILE_VERSION = ["account", "date", "sha256"]


def untouched_files(files: DataFrame, seen: DataFrame) -> DataFrame:
    """Paths of files that the last run saw with the same time and length and did not leave pending."""
    same = ["path", "modification_time", "length"]
    return files.join(seen.filter(~F.col("pending")).select(*same), same, "left_semi").select("path")


def checked_documents(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded daily files: ``account, date, path, sha256, faults`` and ``doc``, the stored form of those without faults.

    ``keep`` names further columns to carry along.
    ``faults`` is an array of ``pos`` and ``rule``; a file that cannot be decoded has one, without ``pos``.
    """
    kind = "array<struct<pos: int, rule: string>>"
    whole = F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.col("error").alias("rule"))).cast(kind)
    inside = F.transform(document_rule_faults("doc"), lambda f: F.struct(f["pos"].alias("pos"), f["field"].alias("rule")))
    checked = decode_exports(files).withColumn("faults", F.when(F.col("error").isNotNull(), whole).otherwise(inside.cast(kind)))
    return checked.select(
        *("account", "date", "path", "sha256", *keep, "faults"),
        F.when(F.size("faults") == 0, normalized_document("doc")).alias("doc"),
    )


def compare_files(
    listing: DataFrame, state: State, exports_root: str = "/exports", touched_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Every daily file with ``opened``, ``changed`` and ``is_new``, and the opened ones with content and hash.

    With ``touched_only``, files that the last run has seen as they are now count as unchanged, and
    their content is not read.
    """
    manifest = read_manifest(state.raw_files)
    if not state.current:
        manifest = manifest.distinct()
    if touched_only:
        every = scan_exports(listing.drop("content"), exports_root)
        listing = listing.join(untouched_files(every, state.read("seen_files")), "path", "left_anti")
    hashed = daily_files(listing, exports_root)
    files = file_changes(hashed, manifest).withColumn("opened", F.lit(True))
    if touched_only:
        others = every.join(files.select("path"), "path", "left_anti")
        files = files.unionByName(others.withColumns({"opened": F.lit(False), "changed": F.lit(False), "is_new": F.lit(False)}), True)
    return files.persist(), hashed


def find_changes(
    listing: DataFrame, state: State, scratch: Callable[[str, DataFrame], DataFrame], exports_root: str, touched_only: bool
) -> FoundChanges:
    """Compare the listing with the stored hashes, then decode, check and normalise the changed files.

    Nothing is written when no file changed. Otherwise each changed file is decompressed once, and what
    later steps need is staged with ``scratch``.
    """
    files, hashed = compare_files(listing, state, exports_root, touched_only)
    n_changed = files.filter("changed").count()
    clashes = collision_faults(files)
    if not n_changed:
        return FoundChanges(files, None, clashes, 0)
    content = hashed
    if not state.raw_files.isEmpty():  # otherwise every file is new
        content = hashed.join(files.filter("changed").select("path", "sha256"), ["path", "sha256"], "left_semi")
    documents = scratch("documents", checked_documents(content))
    # Staged, so that joins know how few faults there are and don't shuffle the documents to meet them.
    faults = scratch("faults", rule_faults(documents).unionByName(clashes))
    return FoundChanges(files, documents, faults, n_changed)


def rule_faults(documents: DataFrame) -> DataFrame:
    """The faults of checked documents, a row each: ``account, path, date, pos, rule``."""
    exploded = documents.select("account", "path", "date", F.explode("faults").alias("_f"))
    return exploded.select("account", "path", "date", "_f.pos", "_f.rule")


def run_time(now: datetime | None) -> datetime:
    return now or datetime.now(timezone.utc)


@dataclass
class IngestResult:
    """The tables after a run, its faults and counts, and the number of its commit if it wrote anything."""

    tables: State
    faults: DataFrame
    counts: dict
    snapshot: int | None
    files: DataFrame


# Applies a merge to an attempt: (attempt, normalised documents, run time) -> rows written per account, counts.
Merge = Callable[[Attempt, DataFrame, datetime], tuple[list[DataFrame], dict]]


def account_figures(run: int, found: FoundChanges, written: list[DataFrame]) -> DataFrame:
    """One row per account with a changed file or a fault: what the run found and wrote.

    ``written`` holds rows ``account, files_written, items_written, places_written`` to be added up.
    """
    columns = ["files_changed", "faults", "files_written", "items_written", "places_written"]

    def only(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy("account").agg(F.count(F.lit(1)).alias(column))

    parts = [only(found.files.filter("changed"), "files_changed"), only(found.faults.distinct(), "faults"), *written]
    padded = [
        df.select("account", *(F.col(c) if c in df.columns else F.lit(0).cast("long").alias(c) for c in columns)) for df in parts
    ]
    total = reduce(DataFrame.unionByName, padded).groupBy("account").agg(*(F.sum(c).alias(c) for c in columns))
    return total.filter("files_changed > 0 or faults > 0").select(F.lit(run).alias("run"), "account", *columns)


def remembered_files(found: FoundChanges, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``seen_files`` to write for this listing, and those of files that have vanished."""
    columns = ["account", "date", "path", "modification_time", "length", "sha256", "pending"]
    failed = failed_accounts(found.faults).withColumn("_failed", F.lit(True))
    now = found.files.join(failed, "account", "left").withColumn("pending", F.col("changed") & F.col("_failed").isNotNull())
    old = seen.select("path", *(F.col(c).alias(f"_{c}") for c in ("modification_time", "length", "sha256", "pending")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("modification_time", "length", "sha256", "pending")]
    written = now.filter("opened").join(old, "path", "left").filter(~reduce(Column.__and__, same))
    return written.select(*columns), seen.join(found.files, "path", "left_anti")


def run_ingest(
    spark: SparkSession,
    listing: DataFrame,
    store: SnapshotStore,
    merge_documents: Merge,
    base: StoredTables | None = None,
    now: datetime | None = None,
    exports_root: str = "/exports",
    touched_only: bool = False,
    state: State | None = None,
) -> IngestResult:
    """Find the changed files, merge them into the newest state, and commit all tables together.

    A run that changes nothing writes nothing. Each commit keeps the run's faults and its figures per
    account. If another run has committed since ``state`` (by default the newest one), the documents are merged
    again into what it left.
    """
    prepare(spark)
    now = run_time(now)
    state = state or store.state(base)
    scratch = store.new_folder()
    found = find_changes(listing, state, lambda name, df: store.write(f"{scratch}/{name}", df), exports_root, touched_only)
    counts: dict = {"changed_files": found.n_changed, "run_time": now.isoformat()}
    kept: dict[str, DataFrame] = {}

    def apply(attempt: Attempt) -> dict | None:
        written: list[DataFrame] = []
        merged = False
        if found.n_changed:
            moved_on = attempt.state.number != state.number
            known = attempt.stage("known", found.known_to(read_manifest(attempt.state.raw_files))) if moved_on else None
            incoming = found.incoming(known)
            counts["written_files"] = incoming.count()
            merged = counts["written_files"] > 0
            if merged:
                attempt.replace("raw_files", incoming.withColumn("json", F.to_json("doc")))
                written, more = merge_documents(attempt, incoming, now)
                counts.update(more)
                written.append(incoming.groupBy("account").agg(F.count(F.lit(1)).alias("files_written")))
        if touched_only:
            new, gone = remembered_files(found, attempt.state.read("seen_files"))
            new = attempt.stage("seen_files", new)
            if not (new.isEmpty() and gone.isEmpty()):
                attempt.replace("seen_files", new, gone)
                merged = True
        if not merged:
            return None
        attempt.runs += 1
        kept["faults"] = attempt.report("faults", found.faults)
        attempt.report("accounts", account_figures(attempt.runs, found, written))
        return counts

    committed = store.change(apply, state)
    if found.n_changed:
        faults = kept["faults"] if committed else store.write(f"{store.new_folder()}/faults", found.faults)
        store.delete([scratch])
    else:
        faults = found.faults
    return IngestResult(committed or state, faults, counts, committed and committed.number, found.files)


def merge_nothing(attempt: Attempt, incoming: DataFrame, now: datetime) -> tuple[list[DataFrame], dict]:
    """Leave items and places as they are."""
    return [], {}


def ingest_raw(
    spark: SparkSession,
    listing: DataFrame,
    store: SnapshotStore,
    base: StoredTables | None = None,
    exports_root: str = "/exports",
) -> IngestResult:
    """Bring raw_files up to date; items and places stay as they are."""
    return run_ingest(spark, listing, store, merge_nothing, base, exports_root=exports_root)


def incoming_occurrences(incoming: DataFrame) -> DataFrame:
    """Typed occurrences of the normalised changed documents."""
    return with_item_fields(occurrences(incoming))


def latest_merge(state: StoredTables, incoming: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """Guarded place and item candidates of a latest-mode merge (reports; no table rewrite)."""
    occ = incoming_occurrences(incoming)
    places = merge.guarded_places(state.place, place_candidates(occ), now)
    items = merge.guarded_items(state.timeline_item, item_candidates(occ), now)
    return places, items


def latest_tables(state: StoredTables, incoming: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """The new place and timeline_item of a latest-mode merge, each with ``_action``."""
    occ = incoming_occurrences(incoming)
    current_places = merge.current_stored(state.place, "place_id", merge.PLACE_COLUMNS)
    current_items = merge.current_stored(state.timeline_item, "item_id", merge.ITEM_COLUMNS)
    place = merge.merged_table(current_places, merge.place_rows(place_candidates(occ), now), merge.PLACE_COLUMNS)
    items = merge.merged_table(current_items, merge.item_rows(item_candidates(occ), now), merge.ITEM_COLUMNS)
    return place, items


def _guarded(attempt: Attempt, name: str, rows: DataFrame) -> DataFrame:
    """Candidate rows of a table with the action that the strictly-newer guard takes for each.

    Only the parts that can hold their keys are read, and of those only keys and versions.
    """
    rows = attempt.stage(name, rows)
    stored = attempt.state.versions(name, attempt.touched(name, rows))
    return merge.guard(rows, merge.stored_versions(stored, KEYS[name][0], rows))


def merge_latest(attempt: Attempt, incoming: DataFrame, now: datetime) -> tuple[list[DataFrame], dict]:
    """Write the newest version of every place and item of the documents, if it is newer than the stored one."""
    occ = incoming_occurrences(incoming)
    written, counts = [], {}
    for name, rows, column in (
        ("place", merge.place_rows(place_candidates(occ), now), "places_written"),
        ("timeline_item", merge.item_rows(item_candidates(occ), now), "items_written"),
    ):
        guarded = _guarded(attempt, name, rows)
        counts[name] = guarded.agg(*merge.action_counts(guarded)).first().asDict()
        accepted = guarded.filter(F.col("action") != "reject")
        if counts[name]["inserted"] + counts[name]["updated"]:
            attempt.replace(name, accepted)
        written.append(accepted.groupBy("account").agg(F.count(F.lit(1)).alias(column)))
    return written, counts


def ingest_latest(
    spark: SparkSession,
    listing: DataFrame,
    store: SnapshotStore,
    base: StoredTables | None = None,
    now: datetime | None = None,
    exports_root: str = "/exports",
    touched_only: bool = False,
) -> IngestResult:
    """Full incremental run in which the newest version wins.

    raw_files is refreshed first; then every place and item candidate of the changed documents is
    inserted when new and replaces the stored row only when strictly newer. Place is written before
    timeline_item, all written rows carry one run time, and all tables are committed together.
    ``touched_only`` reads only files whose time or length changed since the last such run.
    """
    return run_ingest(spark, listing, store, merge_latest, base, now, exports_root, touched_only)


def arrival_merge(state: StoredTables, incoming: DataFrame) -> DataFrame:
    """Accepted runs of an arrival-mode merge, in (account, date, pos) order."""
    runs = latest_per_run(incoming_occurrences(incoming))
    return merge.accepted_runs(runs, state.timeline_item)


def ingest_side_by_side(
    spark: SparkSession,
    listings: list[DataFrame],
    store: SnapshotStore,
    base: StoredTables | None = None,
    now: datetime | None = None,
    exports_root: str = "/exports",
) -> list[IngestResult]:
    """Several latest-mode runs at the same time, one per listing, all from the state that the store has now.

    Accounts must not be split over listings.
    """
    state = store.state(base)
    with ThreadPoolExecutor(len(listings)) as pool:
        started = [
            pool.submit(inheritable_thread_target(spark)(run_ingest), spark, listing, store, merge_latest, None, now, exports_root, state=state)
            for listing in listings
        ]
        return [run.result() for run in started]


def merge_arrival(attempt: Attempt, incoming: DataFrame, now: datetime) -> tuple[list[DataFrame], dict]:
    """Write the accepted runs of the documents in order, each with its place and without a version guard."""
    runs = latest_per_run(incoming_occurrences(incoming))
    touched = attempt.touched("timeline_item", occurrences(incoming).select(F.variant_get("item", "$.itemId", "string").alias("item_id")))
    accepted = attempt.stage("accepted", merge.accepted_runs(runs, attempt.state.versions("timeline_item", touched)))
    written, counts = [], {"accepted_runs": accepted.count()}
    for name, rows, column in (
        ("place", merge.place_rows(merge.place_writes(accepted), now), "places_written"),
        ("timeline_item", merge.item_rows(merge.item_writes(accepted), now), "items_written"),
    ):
        if counts["accepted_runs"]:
            attempt.replace(name, rows)
        written.append(rows.groupBy("account").agg(F.count(F.lit(1)).alias(column)))
    return written, counts


def ingest_arrival(
    spark: SparkSession,
    listing: DataFrame,
    store: SnapshotStore,
    base: StoredTables | None = None,
    now: datetime | None = None,
    exports_root: str = "/exports",
) -> IngestResult:
    """Incremental run in which the last accepted occurrence wins.

    Adjacent repeats of an item collapse into their newest member; a run is accepted when new or
    strictly newer than the version stored before the run; accepted runs are written in order and
    each writes its place with no version guard.
    """
    return run_ingest(spark, listing, store, merge_arrival, base, now, exports_root)
