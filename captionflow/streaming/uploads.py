"""Upload requests as a stream: files are registered, and captioned, as they arrive.

Nothing marks a request as whole, so after each micro-batch the items are those of
the files received so far: later files add items and may renumber them, and a
request that grows too large, or turns out to start with a nameless file, loses
all its items.  A micro-batch reads and writes only what belongs to the requests
that it brings files of.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import jobs as ops
from ..plans.captioning import caption_upload_items
from ..session import scratch_path, table_path
from .core import BATCH_COL, BatchLog, run_stream, table_stream

# Folders that the logged files of a micro-batch are dealt to by request.
REQUEST_BUCKETS = 64


class UploadStream:
    """Items of upload requests, and their captions if there is a ``model_factory``.

    ``out_dir`` holds three logs with a folder per micro-batch, which a replay of
    the batch replaces: ``files`` (names and sizes, by bucket of the request),
    ``items`` (all items of the requests that the batch touched) and ``captions``
    (by request and position, so that a caption stays with its file when items
    are renumbered).
    """

    def __init__(self, spark: SparkSession, files_path: str, out_dir: str,
                 model_factory: Callable[[], Any] | None = None, max_files_per_trigger: int | None = None):
        self.spark, self.source, self.model_factory = spark, files_path, model_factory
        self.out_dir, self.max_files = out_dir.rstrip("/"), max_files_per_trigger
        self.files_log = BatchLog(f"{self.out_dir}/files", ("bucket",))
        self.items_log = BatchLog(f"{self.out_dir}/items")
        self.captions_log = BatchLog(f"{self.out_dir}/captions")

    def _on_batch(self, files: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("job_id"), F.lit(REQUEST_BUCKETS)).cast("int").alias("bucket")
        self.files_log.write(ops.upload_scan(files).select("*", bucket), batch_id)
        if not self.files_log.exists(self.spark):
            return
        logged = self.files_log.read(self.spark)
        touched = logged.filter(F.col(BATCH_COL) == batch_id).select("job_id", "bucket").distinct()
        buckets = [row.bucket for row in touched.select("bucket").distinct().collect()]
        so_far = (logged.filter(F.col("bucket").isin(buckets) & (F.col(BATCH_COL) <= batch_id))
                  .join(touched.select("job_id"), "job_id", "left_semi").dropDuplicates(["job_id", "position"]))
        jobs = ops.admit_jobs(so_far)
        # A request without items has one row without an ordinal, which takes the place of earlier items.
        items = touched.select("job_id").join(ops.register_items(so_far, jobs), "job_id", "left")
        self.items_log.write(items, batch_id)
        if self.model_factory is not None:
            # What is too large stays so; any other request may still be admitted, so its files are captioned now.
            too_large = jobs.filter(F.col("reason") == "too_large").select("job_id")
            accepted = ops.admit_uploads(files).filter(F.col("outcome") == "accepted").join(too_large, "job_id", "left_anti")
            self.captions_log.write(caption_upload_items(accepted, self.model_factory, key=("job_id", "position")), batch_id)

    def run(self, timeout_s: float | None = None):
        stream = table_stream(self.spark, self.source, self.max_files)
        return run_stream(stream, f"{self.out_dir}/checkpoint", self._on_batch, "append", timeout_s)

    def items(self) -> DataFrame:
        """Items of the files received so far: ``job_id, ordinal, position, filename``."""
        columns = ("job_id", "ordinal", "position", "filename")
        if not self.items_log.exists(self.spark):
            return self.spark.createDataFrame([], "job_id string, ordinal int, position int, filename string")
        versions = self.items_log.read(self.spark)
        latest = versions.groupBy("job_id").agg(F.max(BATCH_COL).alias(BATCH_COL))
        return versions.join(latest, ["job_id", BATCH_COL]).filter("ordinal IS NOT NULL").select(*columns)

    def results(self) -> DataFrame:
        """Captions of all items so far: ``job_id, ordinal, filename, result``."""
        if not self.captions_log.exists(self.spark):
            return self.items().select("job_id", "ordinal", "filename", F.lit(None).cast("string").alias("result"))
        captions = self.captions_log.read(self.spark).dropDuplicates(["job_id", "position"])
        return self.items().join(captions, ["job_id", "position"]).select("job_id", "ordinal", "filename", "result")


def stream_register_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload requests admitted and registered as their files arrive as a stream; the items after the last file."""
    job = UploadStream(spark, table_path(base_dir, "upload_files"), scratch_path(spark, "stream-register-uploads"))
    job.run()
    return job.items()
