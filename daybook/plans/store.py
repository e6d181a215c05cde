"""Store of the tables that ingest runs keep up to date.

Every table is divided into parts by a hash of its key, and every part is a folder of Parquet
files. A run writes only the parts that hold changed keys. It then adds one commit record, which
names the folder of every part of every table, so all its changes become visible together and
nothing is readable before. Unchanged parts are named again and never copied.

Records are numbered, and each number can be taken once. A run that finds its number taken started
from a state that is no longer the newest: its changes are applied again to the newest one. Paths go
through Hadoop's FileSystem API, so the same code works on local disks and HDFS. An object store must
refuse to rename a file to a name that exists already.
"""

from __future__ import annotations

import json
import os
import threading
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.merge import ITEM_COLUMNS, PLACE_COLUMNS, current_stored
from daybook.sources.tables import DIVIDED_BY, KEYS, STORED, TABLES, StoredTables

# Parts that a table is first divided into; compaction fits their number to the table's size.
PARTS = 16
# Size that compaction aims at for a part and for a file.
PART_BYTES, FILE_BYTES = 1 << 30, 256 << 20


def part_of(name: str, parts: int) -> Column:
    """The part of a table that a row belongs to."""
    return F.pmod(F.xxhash64(*(F.lower(column) for column in DIVIDED_BY[name])), F.lit(parts)).cast("int")


class State:
    """One complete state of all tables: a commit of a store, or tables that come from elsewhere."""

    def __init__(self, store: SnapshotStore, record: dict, given: StoredTables | None = None):
        self._store, self._given, self.record = store, given, record
        self.number: int = record.get("number", 0)
        # False while rows may have repeated keys or lack a version; the next run then rewrites whole tables.
        self.current: bool = record.get("current", False)

    def parts(self, name: str) -> int:
        return self.record.get("tables", {}).get(name, {}).get("parts", self._store.parts)

    def folders(self, name: str, parts: Iterable[int] | None = None) -> list[str]:
        folders = self.record.get("tables", {}).get(name, {}).get("folders", {})
        return sorted(folders.values() if parts is None else (folders[str(p)] for p in parts if str(p) in folders))

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """A table as it is stored, or only some of its parts."""
        if self._given is not None:
            if name in TABLES:
                return getattr(self._given, name)
            return self._store.spark.createDataFrame([], STORED[name])
        return self._store.read_folders(self.folders(name, parts), STORED[name])

    def rows(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """A table, or some of its parts, with one row per key and no version missing."""
        table = self.read(name, parts)
        if self.current or name not in TABLES:
            return table
        if name == "raw_files":
            return table.select(*TABLES[name].names).dropDuplicates(KEYS[name])
        columns = ITEM_COLUMNS if name == "timeline_item" else PLACE_COLUMNS
        return current_stored(table, KEYS[name][0], columns).select(*columns)

    def versions(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """Key and version of the rows of an item or place table; payloads are only read where a version may be missing."""
        table = self.read(name, parts)
        return table.withColumn("json", F.lit(None).cast("string")) if self.current else table

    @property
    def raw_files(self) -> DataFrame:
        return self.read("raw_files")

    @property
    def timeline_item(self) -> DataFrame:
        return self.read("timeline_item")

    @property
    def place(self) -> DataFrame:
        return self.read("place")

    def reports(self, name: str) -> list[str]:
        """Folders of one kind of report, of all runs up to this state."""
        return self.record.get("reports", {}).get(name, [])


class Attempt:
    """One attempt to turn a state into the next one. Nothing that it writes is readable before ``commit``."""

    def __init__(self, store: SnapshotStore, state: State):
        self.store, self.state = store, state
        self.folder = store.new_folder()
        self.tables: dict[str, dict] = dict(state.record.get("tables", {})) if state.current else {}
        self.reports: dict[str, list[str]] = {name: list(found) for name, found in state.record.get("reports", {}).items()}
        self.runs: int = state.record.get("runs", 0)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Compute rows once that several steps of this attempt need; they are deleted with the attempt's end."""
        return self.store.write(f"{self.folder}/staging/{name}", df)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Keep a report with this commit. It stays readable from all later states."""
        path = f"{self.folder}/reports/{name}"
        self.reports.setdefault(name, []).append(path)
        return self.store.write(path, df)

    def write_table(self, name: str, rows: DataFrame, parts: int | None = None) -> None:
        """Write a whole table anew."""
        parts = parts or self.state.parts(name)
        self.tables[name] = {"parts": parts, "folders": self._write_parts(name, rows, parts)}

    def _write_parts(self, name: str, rows: DataFrame, parts: int) -> dict[str, str]:
        target = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        divided = rows.select(*STORED[name].names, part_of(name, parts).alias("part")).hint("rebalance", "part")
        divided.write.partitionBy("part").parquet(self.store.path(target))
        return {found.removeprefix("part="): f"{target}/{found}" for found in self.store.names(target) if found.startswith("part=")}

    def touched(self, name: str, keys: DataFrame) -> list[int] | None:
        """The parts that hold the given keys; None for all, if the state isn't in the current format."""
        if not self.state.current:
            return None
        return sorted(row[0] for row in keys.select(part_of(name, self.state.parts(name))).distinct().collect())

    def replace(self, name: str, written: DataFrame | None = None, removed: DataFrame | None = None) -> None:
        """Add rows or put them in place of the stored rows with their keys, and remove the rows with other keys.

        ``written`` has one row per key, and both have the key as it is stored. Only parts with such keys are written.
        """
        keys = list(dict.fromkeys([*KEYS[name], *DIVIDED_BY[name]]))
        changed = [df.select(*keys) for df in (written, removed) if df is not None]
        gone = changed[0] if len(changed) == 1 else changed[0].unionByName(changed[1])
        touched = self.touched(name, gone)
        if touched == []:
            return
        rows = self.state.rows(name, touched).join(gone, KEYS[name], "left_anti").select(*STORED[name].names)
        if written is not None:
            rows = rows.unionByName(written.select(*STORED[name].names))
        parts = self.state.parts(name)
        kept = self.tables.get(name, {}).get("folders", {}) if touched is not None else {}
        folders = {part: folder for part, folder in kept.items() if int(part) not in touched}
        self.tables[name] = {"parts": parts, "folders": folders | self._write_parts(name, rows, parts)}

    def rewrite_parts(self, name: str, parts: list[int]) -> None:
        """Write some parts anew, row by row as they are."""
        folders = self._write_parts(name, self.state.read(name, parts), self.state.parts(name))
        self.tables[name] = {**self.tables[name], "folders": self.tables[name]["folders"] | folders}

    def commit(self, info: dict) -> State | None:
        """Make all that was written visible at once; None if another run has committed since this one started."""
        if not self.state.current:
            for name in TABLES:
                if name not in self.tables:
                    self.write_table(name, self.state.rows(name))
        record = {
            "number": self.state.number + 1,
            "time": datetime.now(timezone.utc).isoformat(),
            "current": True,
            "runs": self.runs,
            "tables": self.tables,
            "reports": self.reports,
            "info": info,
        }
        committed = self.store.add_record(record, f"{self.folder}/record.json")
        self.store.delete([f"{self.folder}/staging"] if committed else [self.folder])
        return State(self.store, record) if committed else None


class SnapshotStore:
    """A folder of divided tables and the commit records that tell which parts belong together."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._made: set[str] = set()
        self._turn = threading.RLock()

    # -- files

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, name: str):
        path = self._hadoop.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def names(self, folder: str) -> list[str]:
        """Names in a folder of the store; none if there is no such folder."""
        fs, path = self._fs(folder)
        return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []

    def sizes(self, folder: str) -> tuple[int, int]:
        """Number of data files in a folder, and their bytes."""
        fs, path = self._fs(folder)
        sizes = [status.getLen() for status in fs.listStatus(path) if status.getPath().getName().endswith(".parquet")]
        return len(sizes), sum(sizes)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read_folders(self, folders: list[str], schema) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*map(self.path, folders))

    def new_folder(self) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        self._made.add(folder)
        return folder

    def delete(self, folders: Iterable[str]) -> list[str]:
        """Delete folders that this object has made, and return the others.

        Folders from earlier sessions are left to whoever looks after the storage.
        """
        left = []
        for folder in folders:
            if "/".join(folder.split("/")[:2]) in self._made:
                fs, path = self._fs(folder)
                fs.delete(path, True)
            else:
                left.append(folder)
        return left

    def read_reports(self, folders: list[str]) -> DataFrame:
        """Reports of several runs as one table."""
        return self.spark.read.parquet(*map(self.path, folders))

    def clean(self) -> list[str]:
        """Delete everything that the newest state doesn't need; returns the folders that were made elsewhere.

        That includes what stopped runs have left, and also the files of runs that are still under way.
        """
        state = self.latest()
        needed: set[str] = set()
        for table in state.record["tables"].values() if state else ():
            needed |= set(table["folders"].values())
        for folders in state.record.get("reports", {}).values() if state else ():
            needed |= set(folders)
        unused = []
        for run in self.names("data"):
            folder = f"data/{run}"
            if not any(path.startswith(f"{folder}/") for path in needed):
                unused.append(folder)
                continue
            for name in self.names(folder):
                inner = [f"{folder}/{name}"]
                if any(path.startswith(f"{inner[0]}/") for path in needed):  # a table, of which some parts may be replaced
                    inner = [f"{inner[0]}/{part}" for part in self.names(inner[0]) if part.startswith("part=") or name == "reports"]
                unused += [path for path in inner if path not in needed]
        return self.delete(unused)

    # -- states

    def record_names(self) -> list[str]:
        return [name for name in self.names("commits") if name.endswith(".json") and name[0] != "."]

    def record(self, name: str) -> dict:
        fs, path = self._fs(f"commits/{name}")
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()

    def add_record(self, record: dict, draft: str) -> bool:
        """Write a commit record under its number, unless that is taken. Readers never see half a record."""
        fs, source = self._fs(draft)
        out = fs.create(source, False)
        out.write(bytearray(json.dumps(record, default=str).encode("utf-8")))
        out.close()
        _, target = self._fs(f"commits/{record['number']:08d}.json")
        fs.mkdirs(target.getParent())
        if fs.getUri().getScheme() != "file":
            return not fs.exists(target) and fs.rename(source, target)
        # A local rename would replace an existing file; a link never does.
        try:
            os.link(source.toUri().getPath(), target.toUri().getPath())
        except FileExistsError:
            return False
        fs.delete(source, False)
        return True

    def latest(self) -> State | None:
        """The newest committed state, or None for an empty store."""
        names = self.record_names()
        return State(self, self.record(names[-1])) if names else None

    def state(self, base: StoredTables | None = None) -> State:
        """The state that a run starts from: the newest committed one, else ``base``, else empty tables."""
        empty = {name: self.spark.createDataFrame([], schema) for name, schema in TABLES.items()}
        return self.latest() or State(self, {}, base or StoredTables(**empty))

    def adopt(self, tables: StoredTables) -> State:
        """Fill an empty store with tables written by others, row by row as they are."""
        attempt = Attempt(self, State(self, {}, tables))
        for name in TABLES:
            attempt.write_table(name, getattr(tables, name))
        record = {"number": 1, "current": False, "tables": attempt.tables, "info": {"adopted": True}}
        if not self.add_record(record, f"{attempt.folder}/record.json"):
            self.delete([attempt.folder])
            raise RuntimeError(f"the store {self.root} already holds tables")
        return State(self, record)

    def change(self, make: Callable[[Attempt], dict | None], state: State | None = None) -> State | None:
        """Apply a change to a state and commit it; None if there was nothing to change.

        ``make`` writes to the attempt and returns what the record should tell, or None for no change. If another
        run commits first, ``make`` is called again with an attempt on the state that the other run left. Runs that
        share this object take turns here, so that none writes tables that it could not commit.
        """
        with self._turn:
            newest = self.latest()
            if state is None or (newest and newest.number != state.number):
                state = newest or self.state()
            while True:
                attempt = Attempt(self, state)
                info = make(attempt)
                if info is None:
                    self.delete([attempt.folder])
                    return None
                if committed := attempt.commit(info):
                    return committed
                state = self.latest()
