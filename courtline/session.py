"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that must materialise intermediate results (checkpoints, written tables,
streaming progress) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is expected to be shared storage that
survives the loss of an executor; a machine-local folder is never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here benefits from: adaptive execution re-plans joins
# and shuffle sizes at run time, splits skewed join partitions, and turns a
# join into a broadcast only when the measured size of one side is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (deduplication keys, per-match aggregates) lives in RocksDB
    # on local disk and in the checkpoint, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "courtline",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with the recommended settings applied.

    ``master`` is left to the cluster manager when not given.  ``conf`` entries
    override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Raises when the session names none: writing job state to a folder only one
    machine can see would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write intermediate state"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{shared_checkpoint_root(spark)}/courtline/{purpose}-{uuid.uuid4().hex}"
