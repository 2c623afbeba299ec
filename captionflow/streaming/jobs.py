"""Results of upload jobs as a stream: merged into the items, with the progress of each job."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..operators import jobs as ops
from ..session import path_exists, scratch_path, table_path
from .core import BATCH_COL, BatchLog, run_stream, state_on_disk, table_stream

# An item whose first result changed, and how many items of its job have one now.
CHANGE_SCHEMA = "job_id string, ordinal int, result string, finished_at timestamp, done bigint"


class FirstResults(StatefulProcessor):
    """First recorded result of each item of one job: the earliest-timed one, ties by smallest text.

    Items are entries of a map and their number stands beside it, so a new result
    reads and writes its own entry only.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.firsts = handle.getMapState("firsts", "ordinal int", "finished_us bigint, result string")
        self.done = handle.getValueState("done", "items bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # Of the new rows only the first result of each item counts.
        new: dict[int, tuple[int, str]] = {}
        for frame in rows:
            for ordinal, *found in zip(frame["ordinal"].tolist(), frame["finished_us"].tolist(), frame["result"]):
                new[ordinal] = min(new.get(ordinal, tuple(found)), tuple(found))
        before = self.done.get()[0] if self.done.exists() else 0
        done, changed = before, []
        for ordinal, found in sorted(new.items()):
            known = self.firsts.containsKey((ordinal,))
            if not known or found < tuple(self.firsts.getValue((ordinal,))):
                self.firsts.updateValue((ordinal,), found)
                changed.append((key[0], ordinal, found[1], pd.Timestamp(found[0], unit="us", tz="UTC")))
            done += not known
        if done != before:
            self.done.update((done,))
        if changed:
            yield pd.DataFrame(changed, columns=["job_id", "ordinal", "result", "finished_at"]).assign(done=done)

    def close(self) -> None:
        pass


class JobResultsStream:
    """Results of upload items arriving as a stream, merged into the item table.

    ``items`` is the static item table of admitted requests; results that match
    no item are ignored.  A result arriving late but timed earlier still wins.
    The log under ``out_dir/changes`` has a folder per micro-batch, which holds
    the changed items and the number of done items of their jobs: a batch reads
    and writes nothing of other jobs.  State is kept in RocksDB.
    """

    def __init__(self, spark: SparkSession, results_path: str, items: DataFrame, out_dir: str,
                 max_files_per_trigger: int | None = None):
        self.spark, self.source, self.items = spark, results_path, items
        self.out_dir = out_dir.rstrip("/")
        self.max_files = max_files_per_trigger
        self.changes = BatchLog(f"{self.out_dir}/changes")

    def _stored_items(self) -> None:
        """Write the item table once under ``out_dir/items`` so micro-batches read it instead of recomputing it."""
        path = f"{self.out_dir}/items"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            self.items.write.mode("overwrite").parquet(path)
        self.items = self.spark.read.parquet(path)

    def run(self, timeout_s: float | None = None):
        self._stored_items()
        stream = table_stream(self.spark, self.source, self.max_files).select(
            "job_id", "ordinal", "result", F.unix_micros("finished_at").alias("finished_us"))
        known = stream.join(self.items.select(*ops.ITEM_KEY), list(ops.ITEM_KEY))
        # Maps as state need this state store.
        with state_on_disk(self.spark):
            changes = known.groupBy("job_id").transformWithStateInPandas(
                FirstResults(), CHANGE_SCHEMA, "append", "none")
            return run_stream(changes, f"{self.out_dir}/checkpoint", self.changes.write, "append", timeout_s)

    def _latest(self, key: list[str], *values: str) -> DataFrame:
        """Per key the values of the last micro-batch that changed it."""
        found = self.changes.read(self.spark).groupBy(*key).agg(F.max(F.struct(BATCH_COL, *values)).alias("_last"))
        return found.select(*key, *(F.col(f"_last.{name}").alias(name) for name in values))

    def item_table(self) -> DataFrame:
        """The item table with each item's first recorded result so far."""
        columns = ("job_id", "ordinal", "position", "filename", "result", "finished_at")
        if not self.changes.exists(self.spark):
            return self.items.withColumns({"result": F.lit(None).cast("string"),
                                           "finished_at": F.lit(None).cast("timestamp")}).select(*columns)
        return self.items.join(self._latest(list(ops.ITEM_KEY), "result", "finished_at"), list(ops.ITEM_KEY),
                               "left").select(*columns)

    def progress(self) -> DataFrame:
        """Progress of every admitted job so far."""
        totals = self.items.groupBy("job_id").agg(F.count(F.lit(1)).alias("total"))
        if self.changes.exists(self.spark):
            totals = totals.join(self._latest(["job_id"], "done"), "job_id", "left")
        else:
            totals = totals.withColumn("done", F.lit(0))
        return ops.progress_columns(totals.withColumn("done", F.coalesce("done", F.lit(0)).cast("bigint")))


def stream_merge_job_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload results merged into the item table as they arrive as a stream; the final table."""
    items = ops.register_items(spark.read.parquet(table_path(base_dir, "upload_files")))
    job = JobResultsStream(spark, table_path(base_dir, "job_results"), items,
                           scratch_path(spark, "stream-merge-job-results"))
    job.run()
    return job.item_table()


def stream_job_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-job progress kept up to date as results arrive as a stream; the final state."""
    items = ops.register_items(spark.read.parquet(table_path(base_dir, "upload_files")))
    job = JobResultsStream(spark, table_path(base_dir, "job_results"), items,
                           scratch_path(spark, "stream-job-progress"))
    job.run()
    return job.progress()
