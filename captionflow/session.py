"""Spark session helpers shared by jobs, streams and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every captionflow job relies on: UTC times, AQE for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast
# conversion from measured sizes) and Arrow for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "captionflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the captionflow defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    one gets a fresh temporary folder, which is then set as its checkpoint dir.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; captionflow needs a shared folder for "
                           "checkpoints and intermediate tables")
    # spark.checkpoint.dir is a static setting, so a local session without one
    # registers a new temporary folder with its context instead.
    root = tempfile.mkdtemp(prefix="captionflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file, or a folder that holds anything, in any store that Spark reads.

    What a write that was cut short leaves behind doesn't count.  A failing
    store raises its error.
    """
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = new_path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(target):
        return False
    return store.getFileStatus(target).isFile() or any(
        not status.getPath().getName().startswith((".", "_temporary")) for status in store.listStatus(target))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, in any store that Spark reads; none if it doesn't exist."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(target):
        return []
    names = [status.getPath().getName() for status in store.listStatus(target) if status.isDirectory()]
    return [name for name in names if not name.startswith((".", "_"))]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")
