"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import new_run_dir, shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage.

    The rows go to the shared checkpoint folder, so a lost executor costs no
    recomputation and later steps read what the first pass wrote.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def crc_fold(key: Column, folds: int) -> Column:
    """A fixed fold number for a row, from the CRC-32 of its key as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % F.lit(folds)


def stored(df: DataFrame) -> DataFrame:
    """Write a small table to the shared folder and read it back.

    The planner then knows its true size, so it broadcasts the table only when it
    is below the session's broadcast threshold and shuffles otherwise.
    """
    path = new_run_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WrittenTable:
    """A table written to the shared folder that can be deleted once a later step has replaced it."""

    def __init__(self, df: DataFrame) -> None:
        self._spark, self._schema = df.sparkSession, df.schema
        self._path = new_run_dir(self._spark, "llm")
        df.write.parquet(self._path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path)

    def delete(self) -> None:
        """Delete the folder that this object wrote. Nothing may read the table afterwards."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


# Largest table that is sent to every executor.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(table: DataFrame, n_bytes: int) -> DataFrame:
    """Have a join send a table of this measured size to every executor; a larger one is left to a shuffle."""
    return F.broadcast(table) if n_bytes <= BROADCAST_BYTES else table


def labelled_rows(
    documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_rows: int
) -> DataFrame:
    """Texts and labels of at most ``max_rows`` labelled documents, picked by a hash of their keys.

    Returns ``text`` (as bytes) and ``label`` (0 or 1). Labels other than 0 and 1 are
    left out. Only the picked keys meet the documents, so no text is shuffled
    while those keys are few enough to broadcast.
    """
    order = [F.xxhash64("_key"), "_key", "label"]
    picked = stored(
        labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
        .where("label in (0, 1) and _key is not null")
        .orderBy(*order)
        .limit(max_rows)
    )
    texts = documents.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("text"))
    return texts.join(picked, "_key").select("text", "label")
