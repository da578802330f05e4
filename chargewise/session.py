"""Session helpers: a tuned SparkSession and the shared folder for job state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: adaptive execution for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast switching), exact ANSI
# arithmetic, a fixed UTC session zone so dates never shift, and state of streams
# on local disk instead of in the executors' memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "chargewise", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Jobs write their durable state (ratio cache appends, reports, sizing
    results, streaming checkpoints) below this folder, so that every executor
    and a restarted driver see the same files.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach."
        )
    return root.rstrip("/")


def new_run_dir(state_dir: str) -> str:
    """A fresh folder for one run of a job whose ``state_dir`` lasts, so that the job can be run again."""
    return f"{state_dir}/run-{uuid.uuid4().hex[:12]}"


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/chargewise/{job}-{uuid.uuid4().hex[:12]}"
