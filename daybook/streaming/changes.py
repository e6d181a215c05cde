"""A stream of item changes: every new version of a timeline item, published as export files arrive.

The newest published version of every item is kept in a store that is divided by item id, so a
batch reads and writes only the parts of its own items, however many files came before. Every batch writes
its changes to a folder of its own and then commits the versions with its number. A batch that is
started again after a crash writes the same folder again, so each change is published once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.documents import occurrences, with_item_fields
from daybook.operators.merge import stored_version
from daybook.plans import ingest as runs
from daybook.plans.store import Attempt, SnapshotStore
from daybook.session import new_run_dir, prepare, spread
from daybook.sources.exports import BINARY_FILE_SCHEMA
from daybook.sources.tables import read_table

# Files take effect in this order; batches must arrive in it, and may be cut anywhere.
FILE_ORDER = ["modification_time", "path", "listing"]
CHANGES = "item_id string, last_saved timestamp, previous_last_saved timestamp, changed_at timestamp, account string"


class ItemChanges:
    """Batch logic of one stream of changes. ``timeline_item`` has the versions known before the stream began."""

    def __init__(self, spark: SparkSession, root: str, timeline_item: DataFrame, exports_root: str = "/exports"):
        self.spark, self.root, self.exports_root = spark, root.rstrip("/"), exports_root
        self.store = SnapshotStore(spark, f"{self.root}/store")
        if self.store.latest() is None:
            known = timeline_item.select(F.lower("item_id").alias("item_id"), stored_version(timeline_item).alias("last_saved"))
            newest = known.groupBy("item_id").agg(F.max("last_saved").alias("last_saved"))
            self.store.change(lambda attempt: attempt.write_table("item_versions", newest) or {"batch_id": -1})

    def published(self) -> DataFrame:
        """All changes of the batches that have been committed."""
        last = self.store.latest().record["info"]["batch_id"]
        if last < 0:
            return self.spark.createDataFrame([], CHANGES)
        return self.spark.read.schema(f"{CHANGES}, batch long").parquet(f"{self.root}/changes").filter(F.col("batch") <= last).drop("batch")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Publish the changes of one batch of listed files; a committed batch is skipped."""
        if self.store.latest().record["info"]["batch_id"] < batch_id:
            self.store.change(lambda attempt: self._apply(attempt, batch, batch_id))

    def _apply(self, attempt: Attempt, batch: DataFrame, batch_id: int) -> dict:
        files = runs.checked_documents(runs.daily_files(spread(batch), self.exports_root), ("modification_time", "listing"))
        occ = with_item_fields(occurrences(files.filter(F.size("faults") == 0), keep=("path", "modification_time", "listing")))
        versions = attempt.stage(
            "versions", occ.groupBy(F.col("item_key").alias("item_id"), "account", *FILE_ORDER).agg(F.max("last_saved").alias("last_saved"))
        )
        known = attempt.state.read("item_versions", attempt.touched("item_versions", versions))
        earlier = Window.partitionBy("item_id").orderBy(*FILE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
        before = F.greatest(F.col("_known"), F.max("last_saved").over(earlier))
        changes = (
            versions.join(known.withColumnRenamed("last_saved", "_known"), "item_id", "left")
            .withColumn("previous_last_saved", before)
            .filter("previous_last_saved is null or last_saved > previous_last_saved")
            .select("item_id", "last_saved", "previous_last_saved", F.col("modification_time").alias("changed_at"), "account")
        )
        target = f"{self.root}/changes/batch={batch_id}"
        changes.write.mode("overwrite").parquet(target)
        written = self.spark.read.schema(CHANGES).parquet(target)
        attempt.replace("item_versions", written.groupBy("item_id").agg(F.max("last_saved").alias("last_saved")))
        return {"batch_id": batch_id}


def run_changes(stream: DataFrame, changes: ItemChanges, checkpoint: str) -> None:
    """Publish everything that has arrived on a stream of listing rows with a ``listing`` column."""
    writer = stream.writeStream.foreachBatch(changes.process).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def stream_item_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every item change in the export listings of a folder, taken as one stream of files in the order of their times."""
    prepare(spark)
    run_dir = new_run_dir(spark, "changes")
    listings = spark.readStream.schema(BINARY_FILE_SCHEMA).parquet(f"{folder}/export_files*")
    stream = listings.withColumn("listing", F.regexp_extract("_metadata.file_path", "export_files[^/]*", 0))
    changes = ItemChanges(spark, run_dir, read_table(spark, folder, "timeline_item"))
    run_changes(stream, changes, f"{run_dir}/checkpoint")
    return changes.published()
