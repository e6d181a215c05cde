"""Session settings the operators rely on, and where runs keep their state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings without which results would differ: instants are printed in UTC,
# and a key repeated inside one JSON object keeps its last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only shape the physical plan.
PLAN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Python workers get export files by bytes, not thousands at once however large they are.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on and return the session."""
    for key, value in {**PLAN_CONF, **REQUIRED_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores.

    A scan with fewer partitions than the cluster has cores (one small file,
    say) would leave per-row work such as decompression on a few tasks; it is
    redistributed round-robin. A large scan is returned unchanged, so this
    never adds a shuffle of big inputs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written state, from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local session
    without the setting gets a fresh folder of its own, which is then also
    set as the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running a job that writes")
    folder = tempfile.mkdtemp(prefix="daybook-")
    sc.setCheckpointDir(folder)
    sc._conf.set("spark.checkpoint.dir", folder)
    return folder


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A new folder name under the shared folder for one job's output.

    The folder is not created; writers create it, so a name is never reused.
    """
    return f"{shared_dir(spark)}/{kind}/run-{uuid.uuid4().hex}"
