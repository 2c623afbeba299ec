"""Upload jobs: file and request admission, item registration, result merging and progress.

A request (job) is a set of uploaded files.  Files are admitted one by one,
requests as a whole; admitted requests get items numbered from 0 in upload
order.  Results are recorded per item, and the first recorded result wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import result_state, safe_filename, upload_outcome

# Largest admitted request, in bytes of file content (100 MiB).
MAX_REQUEST_BYTES = 100 * 1024 * 1024

ITEM_KEY = ("job_id", "ordinal")


def file_size(files: DataFrame) -> Column:
    """Bytes of each file: the ``n_bytes`` column when present, else the content length."""
    if "n_bytes" in files.columns:
        return F.col("n_bytes")
    return F.coalesce(F.length("content"), F.lit(0)).cast("bigint")


def upload_scan(files: DataFrame) -> DataFrame:
    """Uploaded files in the upload schema with their sizes: ``job_id, position, filename, n_bytes, received_at``."""
    return files.select("job_id", "position", "filename", file_size(files).alias("n_bytes"), "received_at")


def admit_uploads(files: DataFrame) -> DataFrame:
    """Add ``outcome``: accepted, bad_type, empty or ignored, tested in that order on the raw name."""
    return files.withColumn("outcome", upload_outcome("filename", size=file_size(files)))


def admit_jobs(files: DataFrame, max_bytes: int = MAX_REQUEST_BYTES) -> DataFrame:
    """Per request: ``job_id, n_files, total_bytes, n_accepted, reason, admitted``.

    Reasons are tested in order: too_large (file bytes summed, refused files
    included), no_name (the first file has no name), none_accepted.
    """
    judged = admit_uploads(files)
    per_job = judged.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum(file_size(files)), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count_if(F.col("outcome") == "accepted").alias("n_accepted"),
        F.min(F.struct("position", "filename")).alias("_first"),
    )
    first_name = F.col("_first.filename")
    reason = (F.when(F.col("total_bytes") > F.lit(max_bytes), F.lit("too_large"))
              .when(first_name.isNull() | (first_name == F.lit("")), F.lit("no_name"))
              .when(F.col("n_accepted") == 0, F.lit("none_accepted")))
    return per_job.select("job_id", "n_files", "total_bytes", "n_accepted", reason.alias("reason"),
                          reason.isNull().alias("admitted"))


def register_items(files: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Items of admitted requests: ``job_id, ordinal, position, filename`` (safe name).

    ``ordinal`` counts the accepted files of the same request at smaller
    positions; the window is per request, whose size the upload limit bounds.
    """
    jobs = admit_jobs(files) if jobs is None else jobs
    admitted = jobs.filter("admitted").select("job_id")
    accepted = (admit_uploads(files).filter(F.col("outcome") == "accepted")
                .select("job_id", "position", "filename")
                .join(admitted, "job_id", "left_semi"))
    w = Window.partitionBy("job_id").orderBy("position")
    return accepted.select("job_id", (F.row_number().over(w) - F.lit(1)).cast("int").alias("ordinal"),
                           "position", safe_filename("filename").alias("filename"))


def first_results(results: DataFrame) -> DataFrame:
    """Per item, its result row with the earliest finished_at, ties by smallest result."""
    first = results.groupBy(*ITEM_KEY).agg(F.min(F.struct("finished_at", "result")).alias("_r"),
                                           F.count(F.lit(1)).alias("n_result_rows"))
    return first.select(*ITEM_KEY, F.col("_r.result").alias("result"), F.col("_r.finished_at").alias("finished_at"),
                        "n_result_rows")


def merge_results(items: DataFrame, results: DataFrame) -> DataFrame:
    """Items with their first recorded result; results matching no item are ignored."""
    first = first_results(results).drop("n_result_rows")
    return items.join(first, list(ITEM_KEY), "left").select(
        "job_id", "ordinal", "position", "filename", "result", "finished_at")


def job_progress(merged: DataFrame) -> DataFrame:
    """Per admitted job: ``total, done, progress, status``; an item is done once it has any result row."""
    per_job = merged.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("finished_at").isNotNull()).alias("done"))
    return progress_columns(per_job)


def progress_columns(per_job: DataFrame, *others: str) -> DataFrame:
    """``progress = floor(done / total * 100)`` in double precision, the job status, and ``others`` as they are."""
    complete = F.col("done") == F.col("total")
    pct = F.when(complete, F.lit(100)).otherwise(
        F.floor(F.col("done").cast("double") / F.col("total").cast("double") * F.lit(100.0)))
    return per_job.select("job_id", "total", "done", pct.cast("int").alias("progress"),
                          F.when(complete, F.lit("complete")).otherwise(F.lit("processing")).alias("status"), *others)


def result_states(merged: DataFrame) -> DataFrame:
    return merged.select("job_id", "ordinal", "result", result_state("result").alias("state"))


def results_page(merged: DataFrame) -> DataFrame:
    """Per admitted job: progress and its items in ordinal order, with display states."""
    entry = F.struct(F.col("ordinal"), F.col("filename"), F.col("result"), result_state("result").alias("state"))
    per_job = merged.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("finished_at").isNotNull()).alias("done"),
        F.array_sort(F.collect_list(entry)).alias("items"))
    return progress_columns(per_job, "items")


def job_turnaround(merged: DataFrame, files: DataFrame) -> DataFrame:
    """Per admitted job: received time, first and last result time, completeness and turnaround."""
    received = files.groupBy("job_id").agg(F.min("received_at").alias("received"))
    per_job = merged.groupBy("job_id").agg(
        F.min("finished_at").alias("first_result"),
        F.max("finished_at").alias("last_result"),
        F.bool_and(F.col("finished_at").isNotNull()).alias("complete"))
    seconds = (F.unix_micros("last_result") - F.unix_micros("received")) / F.lit(1_000_000.0)
    return per_job.join(received, "job_id").select(
        "job_id", "received", "first_result", "last_result", "complete",
        F.when(F.col("complete"), seconds).cast("double").alias("turnaround_s"))


def lookup_jobs(ids: DataFrame, jobs: DataFrame, items: DataFrame, results: DataFrame) -> DataFrame:
    """For many job IDs at once: ``job_id, found, n_items, n_results``."""
    n_items = items.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_items"))
    n_results = results.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_results"))
    admitted = jobs.filter("admitted").select("job_id", F.lit(True).alias("found"))
    return (ids.join(admitted, "job_id", "left").join(n_items, "job_id", "left").join(n_results, "job_id", "left")
            .select("job_id", F.coalesce("found", F.lit(False)).alias("found"),
                    F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
                    F.coalesce("n_results", F.lit(0)).cast("bigint").alias("n_results")))
