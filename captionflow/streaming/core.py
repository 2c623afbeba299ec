"""Building blocks for the streaming jobs: table streams, an idempotent batch log, a runner.

Every streaming job here has the same shape: a file-source stream, one
built-in stateful operator (an aggregation in update mode, or a
de-duplication in append mode) whose state lives in the checkpoint, and a
``foreachBatch`` sink that writes the micro-batch's changed rows into a log
folder ``batch_id=<n>``.  A replayed micro-batch after a restart overwrites
its own folder, so the log holds each batch once.  The current table is a
grouped reduction over the log, which is how the final results equal the
batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import path_exists

BATCH_COL = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in here keep their state in RocksDB, so it needn't fit into the executors' memory."""
    previous = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, previous) if previous else spark.conf.unset(STATE_STORE)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (one file or a folder of files) as a stream, in file order."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


class BatchLog:
    """A Parquet folder holding the rows of every micro-batch under ``batch_id=<n>``.

    Writing batch ``n`` replaces only that batch's folder, so a batch applied
    twice (a restart replays the last one) leaves the log unchanged.  Columns
    named ``within`` split that folder further.
    """

    def __init__(self, path: str, within: tuple[str, ...] = ()):
        self.path, self.within = path, within

    def write(self, rows: DataFrame, batch_id: int, sort_by: tuple[str, ...] = ()) -> None:
        """Write one batch; ``sort_by`` orders rows inside files so readers filtering on it skip row groups."""
        rows = rows.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        if sort_by:
            rows = rows.sortWithinPartitions(*sort_by)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL, *self.within).parquet(self.path))

    def exists(self, spark: SparkSession) -> bool:
        """Whether any batch has rows; a batch without rows leaves no folder."""
        return bool(batch_ids(spark, self.path))

    def read_batch(self, spark: SparkSession, batch_id: int, like: DataFrame) -> DataFrame:
        """The stored rows of one batch; none, with the columns of ``like``, if it had no rows."""
        path = f"{self.path}/{BATCH_COL}={batch_id}"
        return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], like.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def run_stream(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
               output_mode: str = "update", timeout_s: float | None = None,
               processing_time: str | None = None) -> StreamingQuery:
    """Run ``stream`` through ``on_batch`` with a checkpoint.

    By default it processes everything available and stops
    (``availableNow``); ``timeout_s`` stops it at a deadline instead, leaving
    unprocessed input for the next start.  ``processing_time`` runs it
    continuously.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if processing_time is None or timeout_s is not None:
        finished = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination()
        if finished is False:
            query.stop()
    return query


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete ``batch_id=<n>`` folders under ``path``, ascending."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH_COL}="):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)
