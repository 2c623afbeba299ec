"""Upload jobs: registration and merging against a brute force, and merge idempotence."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from captionflow.operators import jobs as ops
from captionflow.plans.jobs import merge_results_into, write_registration
from captionflow.sinks.tables import bucket_of, read_buckets
from captionflow.sources.uploads import read_upload_dirs


def _brute_items(files):
    """Registration worked out row by row in plain Python."""
    by_job = {}
    for f in files:
        by_job.setdefault(f["job_id"], []).append(f)
    items = {}
    for job, rows in by_job.items():
        rows.sort(key=lambda r: r["position"])
        def outcome(r):
            name, data = r["filename"], r["content"] or b""
            if not name:
                return "ignored"
            if "." not in name or name.rsplit(".", 1)[1].lower() not in ("png", "jpg", "jpeg"):
                return "bad_type"
            return "empty" if len(data) == 0 else "accepted"
        total = sum(len(r["content"] or b"") for r in rows)
        accepted = [r for r in rows if outcome(r) == "accepted"]
        if total > 100 * 1024 * 1024 or not rows[0]["filename"] or not accepted:
            continue
        for i, r in enumerate(accepted):
            items[(job, i)] = r["position"]
    return items


def test_registration_matches_brute_force(spark, sf001, odd):
    for base in (sf001, odd):
        files_df = spark.read.parquet(f"{base}/upload_files.parquet")
        files = [r.asDict() for r in files_df.collect()]
        got = {(r.job_id, r.ordinal): r.position for r in ops.register_items(files_df).collect()}
        assert got == _brute_items(files)


def _results(spark, rows):
    return spark.createDataFrame(
        [(j, o, r, dt.datetime(2026, 1, 1, 0, 0, s)) for j, o, r, s in rows],
        "job_id string, ordinal int, result string, finished_at timestamp")


def test_merge_keeps_first_result_in_any_order_and_twice(spark, scratch):
    items = spark.createDataFrame([("j", 0, 0, "a.png"), ("j", 1, 1, "b.png"), ("k", 0, 0, "c.png")],
                                  "job_id string, ordinal int, position int, filename string")
    early = _results(spark, [("j", 0, "a cat", 5), ("x", 0, "orphan", 1)])
    late = _results(spark, [("j", 0, "a dog", 9), ("j", 1, "ERROR: Caption generation failed (OSError)", 7)])
    a = os.path.join(scratch, "a")
    merge_results_into(spark, items, late, a)
    merge_results_into(spark, items, early, a)
    merge_results_into(spark, items, early, a)
    b = os.path.join(scratch, "b")
    merge_results_into(spark, items, early, b)
    merge_results_into(spark, items, late, b)
    def rows(path):
        return sorted(tuple(r) for r in read_buckets(spark, path).select("job_id", "ordinal", "result").collect())

    assert rows(a) == rows(b) == [("j", 0, "a cat"), ("j", 1, "ERROR: Caption generation failed (OSError)"),
                                  ("k", 0, None)]
    progress = {r.job_id: (r.done, r.total, r.status) for r in ops.job_progress(read_buckets(spark, a)).collect()}
    assert progress == {"j": (2, 2, "complete"), "k": (0, 1, "processing")}


def test_merge_leaves_the_files_of_other_buckets(spark, scratch):
    schema = "job_id string, ordinal int, position int, filename string"
    names = [f"job{i}" for i in range(40)]
    items = spark.createDataFrame([(job, i, i, "a.png") for job in names for i in range(2)], schema)
    merge_results_into(spark, items, _results(spark, [("job1", 0, "a cat", 5)]), scratch)

    def files():
        return set(read_buckets(spark, scratch).inputFiles())

    before = files()
    assert len(before) == spark.createDataFrame([(job,) for job in names], "job_id string").select(
        bucket_of("job_id")).distinct().count()
    os.makedirs(os.path.join(scratch, "v=1", "bucket=3"))  # a merge that was cut short
    merge_results_into(spark, items, _results(spark, [("job7", 1, "a dog", 6)]), scratch)
    assert len(before - files()) == len(files() - before) == 1
    before = files()
    # A job registered later appears with the next merge, whatever jobs that one has results of.
    more = items.union(spark.createDataFrame([("new", 0, 0, "b.png")], schema))
    merge_results_into(spark, more, _results(spark, []), scratch)
    assert len(files() - before) == 1
    table = read_buckets(spark, scratch)
    assert table.count() == 81
    assert {(r.job_id, r.ordinal, r.result) for r in table.filter("result IS NOT NULL").collect()} == {
        ("job1", 0, "a cat"), ("job7", 1, "a dog")}


def test_progress_truncates_like_the_results_page(spark):
    per_job = spark.createDataFrame([("a", 3, 0), ("b", 3, 2), ("c", 100, 29), ("d", 3, 3), ("e", 100, 57)],
                                    "job_id string, total bigint, done bigint")
    got = {r.job_id: (r.progress, r.status) for r in ops.progress_columns(per_job).collect()}
    assert got == {"a": (0, "processing"), "b": (66, "processing"), "c": (28, "processing"),
                   "d": (100, "complete"), "e": (56, "processing")}


def test_registration_tables_and_upload_folders(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/upload_files.parquet")
    out = os.path.join(scratch, "reg")
    write_registration(spark, files, out)
    items = spark.read.parquet(f"{out}/items")
    jobs = spark.read.parquet(f"{out}/jobs")
    assert items.count() == ops.register_items(files).count()
    assert jobs.agg(F.sum("n_items")).first()[0] == items.count()
    root = os.path.join(scratch, "uploads")
    # made-up request folders with a few small files
    for job, names in {"job1": ["b.png", "a.jpg", "c.gif", ".d.png", "_e.png"], "job2": ["x.JPEG"], "empty": []}.items():
        os.makedirs(os.path.join(root, job))
        for name in names:
            with open(os.path.join(root, job, name), "wb") as fh:
                fh.write(b"\x89PNG")
    rows = read_upload_dirs(spark, root).collect()
    assert sorted((r.job_id, r.position, r.filename) for r in rows) == [
        ("job1", 0, ".d.png"), ("job1", 1, "_e.png"), ("job1", 2, "a.jpg"), ("job1", 3, "b.png"), ("job1", 4, "c.gif"),
        ("job2", 0, "x.JPEG")]
    assert all(bytes(r.content) == b"\x89PNG" and r.received_at for r in rows)
    os.makedirs(os.path.join(scratch, "none"))
    assert read_upload_dirs(spark, os.path.join(scratch, "none")).count() == 0
