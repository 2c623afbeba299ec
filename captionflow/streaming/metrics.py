"""The live utilisation dashboard: CPU and RAM percent from samples read as a stream.

The stream de-duplicates samples per series and time (largest value) in a
streaming aggregation and logs the changed samples per micro-batch.  Each
batch then refreshes the report rows of the touched nodes for the steps its
samples can affect (from their time up to five minutes later), reading only
the samples of those nodes in that time range.  Late blocks and repeats are
folded in, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as ops
from ..session import scratch_path, table_path
from .core import BATCH_COL, BatchLog, run_stream, table_stream


def _merge_sample_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("series", "ts").agg(
        F.first("metric").alias("metric"), F.first("instance").alias("instance"), F.first("cpu").alias("cpu"),
        F.first("mode").alias("mode"), F.max("value").alias("value"), F.max("n_rows").alias("n_rows"))


def utilisation_from_clean(clean: DataFrame, bounds: tuple[int, int] | None = None) -> DataFrame:
    """CPU and RAM percent per instance and step from de-duplicated samples.

    ``bounds`` are the first and last step in epoch microseconds; by default
    they come from the samples themselves.
    """
    bounds = ops.step_bounds(clean) if bounds is None else bounds
    rates = ops.counter_rate(clean.filter(F.col("metric") == ops.CPU_METRIC), bounds)
    mem_rows = clean.filter(F.col("metric").isin(ops.MEM_AVAILABLE_METRIC, ops.MEM_TOTAL_METRIC))
    mem = ops.memory_usage(ops.align_samples(mem_rows, bounds))
    return ops.utilisation(ops.cpu_usage(rates), mem)


class SampleStream:
    def __init__(self, spark: SparkSession, samples_path: str, out_dir: str,
                 max_files_per_trigger: int | None = None):
        self.spark, self.source = spark, samples_path
        self.out_dir = out_dir.rstrip("/")
        self.max_files = max_files_per_trigger
        self.samples_log = BatchLog(f"{self.out_dir}/sample_versions")
        self.report_log = BatchLog(f"{self.out_dir}/report_updates")

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.samples_log.write(batch, batch_id)
        changed = self.spark.read.parquet(f"{self.samples_log.path}/{BATCH_COL}={batch_id}")
        span = changed.agg(F.unix_micros(F.min("ts")).alias("lo"), F.unix_micros(F.max("ts")).alias("hi")).first()
        if span["lo"] is None:
            return
        # A sample at ts can change steps in [ts, ts + lookback]; those steps read samples back to
        # one lookback before them.  Only the touched nodes and that time range are recomputed.
        reach = ops.LOOKBACK_S * 1_000_000
        lo = F.timestamp_micros(F.lit(span["lo"] - reach - ops.RATE_WINDOW_S * 1_000_000))
        hi = F.timestamp_micros(F.lit(span["hi"] + reach))
        nodes = changed.select("instance").distinct()
        bounds = ops.step_bounds(self.samples_log.read(self.spark).select("ts"))
        nearby = (self.clean().filter((F.col("ts") > lo) & (F.col("ts") <= hi))
                  .join(nodes, "instance", "left_semi"))
        report = utilisation_from_clean(nearby, bounds)
        report = report.filter((F.col("step") >= F.timestamp_micros(F.lit(span["lo"]))) & (F.col("step") <= hi))
        self.report_log.write(report, batch_id)

    def run(self, timeout_s: float | None = None):
        stream = table_stream(self.spark, self.source, self.max_files)
        return run_stream(ops.dedupe_samples(stream), f"{self.out_dir}/checkpoint", self._on_batch, "update",
                          timeout_s)

    def clean(self) -> DataFrame:
        return _merge_sample_versions(self.samples_log.read(self.spark).drop(BATCH_COL))

    def report(self) -> DataFrame:
        return utilisation_from_clean(self.clean())


def stream_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The utilisation report kept live from node samples read as a stream; the final state."""
    job = SampleStream(spark, table_path(base_dir, "node_samples"), scratch_path(spark, "stream-utilisation"))
    job.run()
    return job.report()
