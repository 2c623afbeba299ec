"""Streams equal the batch jobs at the end, also when fed in several files and restarted midway."""

from __future__ import annotations

import datetime as dt
import os
import sys

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import functions as F

from captionflow.operators import jobs as job_ops
from captionflow.streaming.core import batch_ids
from captionflow.streaming.jobs import CHANGE_SCHEMA, JobResultsStream
from captionflow.streaming.metrics import SampleStream
from captionflow.streaming.uploads import UploadStream
from captionflow.plans import metrics as metric_plans

from oracle import spark_rows

# The captioner below runs on executors, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split(table_path: str, folder: str, parts: int) -> str:
    """Write the table as ``parts`` files in table order, so a stream sees several micro-batches."""
    os.makedirs(folder)
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _add_file(src_folder: str, dst_folder: str, name: str) -> None:
    os.makedirs(dst_folder, exist_ok=True)
    with open(os.path.join(src_folder, name), "rb") as a, open(os.path.join(dst_folder, name), "wb") as b:
        b.write(a.read())


def test_replayed_batch_changes_nothing(spark, sf001, scratch):
    src = _split(f"{sf001}/job_results.parquet", os.path.join(scratch, "res"), 3)
    items = job_ops.register_items(spark.read.parquet(f"{sf001}/upload_files.parquet"))
    job = JobResultsStream(spark, src, items, os.path.join(scratch, "out"), max_files_per_trigger=1)
    job.run()
    before = spark_rows(job.item_table())
    progress_before = spark_rows(job.progress())
    last = batch_ids(spark, job.changes.path)[-1]
    # Replay the last micro-batch, as a restart after a failed commit would.
    job.changes.write(spark.createDataFrame(job.changes.read_batch(spark, last, items).toPandas(), CHANGE_SCHEMA), last)
    assert spark_rows(job.progress()) == progress_before
    assert spark_rows(job.item_table()) == before
    batch = job_ops.merge_results(items, spark.read.parquet(f"{sf001}/job_results.parquet"))
    assert before == spark_rows(batch)
    assert spark_rows(job.progress()) == spark_rows(job_ops.job_progress(batch))


def test_a_batch_of_results_writes_only_its_own_jobs(spark, scratch):
    items = spark.createDataFrame([(job, i, i, f"{i}.png") for job in ("a", "b") for i in range(2)],
                                  "job_id string, ordinal int, position int, filename string")
    source, early = os.path.join(scratch, "results"), dt.datetime(2026, 1, 1)
    late = early + dt.timedelta(hours=1)
    # Made-up results: the last batch repeats one, brings an earlier-timed one, and one of no known item.
    batches = [[("a", 0, "late", late), ("a", 1, "one", early)], [("b", 0, "b", late)],
               [("a", 0, "early", early), ("a", 1, "one", early), ("b", 7, "x", early)]]
    job = JobResultsStream(spark, source, items, os.path.join(scratch, "out"))
    touched = []
    for rows in batches:
        spark.createDataFrame(rows, "job_id string, ordinal int, result string, finished_at timestamp").coalesce(
            1).write.mode("append").parquet(source)
        job.run()
        last = batch_ids(spark, job.changes.path)[-1]
        touched.append(sorted((r.job_id, r.ordinal, r.done) for r in job.changes.read_batch(spark, last, items).collect()))
    assert touched == [[("a", 0, 2), ("a", 1, 2)], [("b", 0, 1)], [("a", 0, 2)]]
    assert {(r.job_id, r.done, r.status) for r in job.progress().collect()} == {("a", 2, "complete"), ("b", 1, "processing")}
    assert sorted(r.result or "" for r in job.item_table().collect()) == ["", "b", "early", "one"]


def test_items_are_current_after_every_batch_of_uploads(spark, odd, scratch):
    src, live = _split(f"{odd}/upload_files.parquet", os.path.join(scratch, "files"), 4), os.path.join(scratch, "live")
    for name in sorted(os.listdir(src)):
        _add_file(src, live, name)
        job = UploadStream(spark, live, os.path.join(scratch, "out"))
        job.run()
        assert spark_rows(job.items()) == spark_rows(job_ops.register_items(spark.read.parquet(live)))


def test_later_files_renumber_and_withdraw_items(spark, scratch):
    received = dt.datetime(2026, 1, 1)
    # Made-up uploads: a later file comes first, one makes its request too large, one first file has no name.
    batches = [[("a", 2, "c.png", b"c"), ("big", 0, "x.png", b"x"), ("none", 1, "y.png", b"y"), ("late", 0, "z.pdf", b"z")],
               [("a", 0, "a.png", b"a"), ("a", 1, "b.txt", b"b")],
               [("big", 1, "more.gif", bytes(100 * 1024 * 1024)), ("none", 0, "", b"n"), ("late", 1, "w.jpg", b"w")]]
    expected = [[("a", 0, "c.png"), ("big", 0, "x.png"), ("none", 0, "y.png")],
                [("a", 0, "a.png"), ("a", 1, "c.png"), ("big", 0, "x.png"), ("none", 0, "y.png")],
                [("a", 0, "a.png"), ("a", 1, "c.png"), ("late", 0, "w.jpg")]]
    live, seen = os.path.join(scratch, "live"), os.path.join(scratch, "seen")
    os.makedirs(live)
    os.makedirs(seen)

    class Model:
        """Made-up captioner that says what the file holds, and notes each file that it sees."""

        def decode(self, data):
            return data

        def generate(self, images):
            for data in images:
                with open(os.path.join(seen, data.decode()), "x"):
                    pass
            return [f"shows {data.decode()}" for data in images]

    for i, (files, items) in enumerate(zip(batches, expected)):
        table = pa.Table.from_pylist(
            [dict(zip(("job_id", "position", "filename", "content", "received_at"), (*file, received))) for file in files],
            pa.schema([("job_id", pa.string()), ("position", pa.int32()), ("filename", pa.string()),
                       ("content", pa.binary()), ("received_at", pa.timestamp("us", "UTC"))]))
        pq.write_table(table, os.path.join(live, f"part-{i}.parquet"))
        job = UploadStream(spark, live, os.path.join(scratch, "out"), Model)
        job.run()
        results = sorted(tuple(r) for r in job.results().collect())
        assert results == [(*item, f"shows {item[2][0]}") for item in items]


def test_sample_stream_with_late_block_equals_batch(spark, odd, scratch):
    src = _split(f"{odd}/node_samples.parquet", os.path.join(scratch, "samples"), 3)
    job = SampleStream(spark, src, os.path.join(scratch, "out"), max_files_per_trigger=1)
    job.run()
    assert spark_rows(job.report()) == spark_rows(metric_plans.utilisation_report(spark, odd))


def test_sample_stream_updates_match_final_report(spark, odd, scratch):
    src = _split(f"{odd}/node_samples.parquet", os.path.join(scratch, "samples"), 4)
    job = SampleStream(spark, src, os.path.join(scratch, "out"), max_files_per_trigger=1)
    job.run()
    def rounded(row):
        return tuple(None if v is None else round(v, 9) for v in (row.cpu_pct, row.mem_pct))

    final = {(r.instance, r.step): rounded(r) for r in job.report().collect()}
    updates = job.report_log.read(spark)
    last = updates.groupBy("instance", "step").agg({"batch_id": "max"}).withColumnRenamed("max(batch_id)", "batch_id")
    latest = {(r.instance, r.step): rounded(r) for r in updates.join(last, ["instance", "step", "batch_id"]).collect()}
    assert latest == final


def test_results_stream_survives_batches_that_change_nothing(spark, sf001, scratch):
    """Repeats only, results of unknown items only, and an empty file, each followed by a restart."""
    results = spark.read.parquet(f"{sf001}/job_results.parquet")
    items = job_ops.register_items(spark.read.parquet(f"{sf001}/upload_files.parquet"))
    source, out = os.path.join(scratch, "results"), os.path.join(scratch, "out")

    def deliver(rows):
        rows.coalesce(1).write.mode("append").parquet(source)
        job = JobResultsStream(spark, source, items, out)
        job.run()
        return spark_rows(job.item_table()), spark_rows(job.progress())

    unknown = results.withColumn("job_id", F.concat(F.lit("unknown-"), "job_id"))
    assert deliver(unknown)[0] == spark_rows(job_ops.merge_results(items, results.limit(0)))
    merged = job_ops.merge_results(items, results)
    expected = spark_rows(merged), spark_rows(job_ops.job_progress(merged))
    assert deliver(results) == expected
    assert deliver(results) == expected
    assert deliver(results.limit(0)) == expected
