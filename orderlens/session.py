"""Session settings and the shared working folder.

Jobs that store intermediate state (snapshots, checkpoints, exports made by the
convenience runners) keep it under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. A local session without that setting gets a fresh
temporary folder; a cluster session without it is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: adaptive execution (runtime coalescing,
# skew-join splitting and broadcast decisions from measured sizes) and a
# fixed session time zone so NTZ arithmetic never shifts. On a large cluster
# set spark.sql.shuffle.partitions high (a few times the total cores, e.g.
# 4000-20000 for 100 TB of logs) and let adaptive execution coalesce small
# partitions toward the advisory size; scans split files at
# spark.sql.files.maxPartitionBytes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "orderlens", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local sessions."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{root}/orderlens/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
