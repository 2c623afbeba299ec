"""Captioning pipelines: the per-URL worker path, batch runs, reruns and upload jobs.

The network and the model are the only Python stages, and each runs once per
distinct cache key:

    validate (JVM) -> cache lookup (join) -> fetch misses (mapInArrow)
      -> store fetched bytes (Parquet, cuts lineage so retries never re-fetch)
      -> append successes to the shared cache -> caption per key (mapInArrow)
      -> join results back to every input row (no bytes in this shuffle)

Components are passed in: ``transport_factory`` builds the HTTP client of a
task and ``model_factory`` the captioning model of a Python worker.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import Any

from pyspark import Accumulator, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions import batch_error_text, classify_outcome, clean_caption, upload_error_text
from ..functions.results import ERROR_DOWNLOAD_HTTP_PREFIX, URL_UNAVAILABLE
from ..operators import jobs as job_ops
from ..operators import runs as run_ops
from ..operators.captioning import blip_factory, caption_images
from ..operators.fetch import Transport, fetch_urls, requests_transport, validate_urls
from ..session import path_exists, table_path
from ..sinks.csv import write_captions_csv
from ..sinks.image_cache import append_images, cache_bucket, read_cache
from .sql import strip_sql

log = logging.getLogger(__name__)

# Manifest lines after which a step of a run takes up no further cache bucket.
LINES_PER_STEP = 100_000
# Steps of a run at work together: one downloads while another stores its images and a third is captioned.
STEPS_AT_ONCE = 3
# Seconds between two progress messages of a run.
PROGRESS_SECONDS = 30.0
# Exception class an image library reports for bytes it cannot open, empty ones included.
EMPTY_IMAGE_ERROR = "UnidentifiedImageError"


def cache_key_for(key: str) -> Callable[[], F.Column]:
    """Cache key of a validated row: the ID-based ``<image id>.jpg`` file name or a SHA-256 of the URL."""
    if key == "image_id":
        return lambda: F.concat(F.col("image_id"), F.lit(".jpg"))
    if key == "url":
        return lambda: F.sha2(F.col("url"), 256)
    raise ValueError(f"unknown cache key kind {key!r}")


def _finish_marks() -> dict[str, Column]:
    """When and on which host a row gets here; ``current_timestamp`` would be one time for the whole query."""
    now = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis"))
    host = F.reflect(F.lit("java.net.InetAddress"), F.lit("getLocalHost"))
    return {"finished_at": F.timestamp_millis(now.cast("bigint")), "worker": F.substring_index(host, "/", 1)}


def caption_urls(spark: SparkSession, rows: DataFrame, cache_path: str, work_dir: str,
                 transport_factory: Callable[[], Transport] = requests_transport,
                 model_factory: Callable[[], Any] = blip_factory, key: str = "url",
                 keep: tuple[str, ...] = ("ord",), partitions: int | None = None,
                 intended_http_text: bool = False, deadline: float | None = None,
                 captioned: Accumulator | None = None) -> DataFrame:
    """The whole worker path for every input row; one result row per input row.

    Output: ``keep..., url, image_id, cache_key, hit, result, error_code,
    error_detail, finished_at, worker, class``.  ``image_id`` is NULL for blank URLs and the URL
    itself when no ID can be derived, as the captions CSV writes them.
    Fetched bytes are stored in a new folder under ``work_dir`` and successful
    downloads are appended to the cache at ``cache_path`` before any decoding.
    Of the cache, only the buckets of the rows' own keys are read.

    From ``deadline`` on (seconds since the epoch), tasks start no download and
    no model call, and rows without a result by then are left out.  ``captioned``
    counts the images that the model has seen.
    """
    lines_path, seen = f"{work_dir.rstrip('/')}/lines-{uuid.uuid4().hex[:12]}", Observation()
    keyed = with_cache_key(rows.select(*keep, "url"), key)
    (keyed.observe(seen, F.collect_set(F.when(F.col("cache_key").isNotNull(), cache_bucket())).alias("buckets"))
     .write.parquet(lines_path))
    stored = spark.read.schema(keyed.schema).parquet(lines_path)
    return caption_lines(spark, stored, sorted(seen.get["buckets"]), cache_path, work_dir, transport_factory,
                         model_factory, keep, partitions, intended_http_text, deadline, captioned)


def with_cache_key(rows: DataFrame, key: str) -> DataFrame:
    """Validated rows with the cache key of those that pass; the others have none."""
    return validate_urls(rows).withColumn("cache_key", F.when(F.col("error_code").isNull(), cache_key_for(key)()))


def caption_lines(spark: SparkSession, checked: DataFrame, buckets: list[int], cache_path: str, work_dir: str,
                  transport_factory: Callable[[], Transport], model_factory: Callable[[], Any],
                  keep: tuple[str, ...], partitions: int | None = None, intended_http_text: bool = False,
                  deadline: float | None = None, captioned: Accumulator | None = None,
                  cache_turn: AbstractContextManager = nullcontext()) -> DataFrame:
    """:func:`caption_urls` for lines from :func:`with_cache_key`, whose images lie in ``buckets`` of the cache.

    The cache is written to inside ``cache_turn``, a lock for callers at work together.
    """
    valid = checked.filter(F.col("cache_key").isNotNull()).select(*keep, "url", "id", "cache_key")
    cache = read_cache(spark, cache_path, buckets)
    misses = (valid.groupBy("cache_key").agg(F.min_by("url", F.col(keep[0]) if keep else F.col("url")).alias("url"))
              .join(cache.select("cache_key"), "cache_key", "left_anti"))
    fetched_path = f"{work_dir.rstrip('/')}/fetched-{uuid.uuid4().hex[:12]}"
    answers = fetch_urls(misses.withColumnRenamed("cache_key", "fetch_key"), transport_factory, partitions=partitions,
                         deadline=deadline).withColumns(_finish_marks())
    answers.write.parquet(fetched_path)
    fetched = spark.read.schema(answers.schema).parquet(fetched_path)
    downloaded = (fetched.filter(F.col("error_code").isNull())
                  .select(F.col("fetch_key").alias("cache_key"), "content", F.current_timestamp().alias("written_at")))
    with cache_turn:
        append_images(downloaded, cache_path, buckets)
    to_caption = (cache.join(valid.select("cache_key"), "cache_key", "left_semi")
                  .select("cache_key", "content", F.lit(True).alias("hit"))
                  .unionByName(downloaded.select("cache_key", "content", F.lit(False).alias("hit"))))
    captions = caption_images(to_caption, model_factory, keep=("cache_key", "hit"), partitions=partitions,
                              deadline=deadline, captioned=captioned)
    marks = ("error_code", "error_detail", "finished_at", "worker")
    fetch_errors = fetched.filter(F.col("error_code").isNotNull()).select(
        F.col("fetch_key").alias("cache_key"), F.lit(False).alias("hit"), F.lit(None).cast("string").alias("caption"), *marks)
    per_key = captions.withColumns(_finish_marks()).select("cache_key", "hit", "caption", *marks).unionByName(fetch_errors)
    lines = (valid.join(per_key, "cache_key", "left" if deadline is None else "inner")
             .withColumn("hit", F.coalesce("hit", F.lit(False))))
    # An empty cached file fails to open as an image, like any other undecodable bytes.
    empty = F.col("error_code") == F.lit("empty_image")
    code = F.when(F.col("caption").isNull(),
                  F.when(empty, F.lit("caption")).otherwise(F.coalesce("error_code", F.lit("wrapper"))))
    detail = F.when(F.col("caption").isNull(),
                    F.when(empty, F.lit(EMPTY_IMAGE_ERROR)).otherwise(F.coalesce("error_detail", F.lit("MissingResult"))))
    lines = lines.select(*keep, "url", F.col("id").alias("image_id"), "cache_key", "hit",
                         F.coalesce("caption", batch_error_text(code, detail, intended_http_text)).alias("result"),
                         code.alias("error_code"), detail.alias("error_detail"), "finished_at", "worker")
    failed = checked.filter(F.col("error_code").isNotNull()).select(
        *keep, "url", F.col("id").alias("image_id"), F.lit(None).cast("string").alias("cache_key"),
        F.lit(False).alias("hit"), "result", "error_code", F.lit(None).cast("string").alias("error_detail"),
        *(column.alias(name) for name, column in _finish_marks().items()))
    out = lines.unionByName(failed)
    return out.withColumn("class", F.when(F.col("image_id").isNull(), F.lit("error"))
                          .otherwise(classify_outcome("result")))


@contextmanager
def progress_messages(run_id: str, captioned: Accumulator, seconds: float = PROGRESS_SECONDS) -> Iterator[None]:
    """Log every ``seconds`` how many images the finished tasks have captioned, and how fast."""
    begun, ended = time.monotonic(), threading.Event()

    def report() -> None:
        while not ended.wait(seconds):
            done = captioned.value
            log.info("run %s: %d images captioned, %.1f images/s", run_id, done, done / (time.monotonic() - begun))

    reporter = threading.Thread(target=report, daemon=True)
    reporter.start()
    try:
        yield
    finally:
        ended.set()
        reporter.join()


def _queue_steps(spark: SparkSession, lines: DataFrame, key: str, lines_per_step: int,
                 path: str) -> list[tuple[DataFrame, list[int]]]:
    """Store the lines by cache bucket, and give them back in steps of about so many lines, each with its buckets.

    As no bucket is in two steps, a run reads each part of the cache once,
    however many steps it takes.
    """
    keyed = with_cache_key(lines.select("ord", "url"), key).withColumn("bucket", cache_bucket())
    keyed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    queue = spark.read.schema(keyed.schema).parquet(path)
    steps: list[list[int]] = []
    size = lines_per_step
    for bucket, count in queue.groupBy("bucket").count().orderBy("bucket").collect():
        if size >= lines_per_step:
            steps.append([])
            size = 0
        steps[-1].append(bucket)
        size += count
    return [(queue.filter(F.col("bucket").isin(buckets)).drop("bucket"), buckets) for buckets in steps]


def run_captioning(spark: SparkSession, manifest: DataFrame, cache_path: str, run_dir: str, run_id: str,
                   transport_factory: Callable[[], Transport] = requests_transport,
                   model_factory: Callable[[], Any] = blip_factory, key: str = "url",
                   partitions: int | None = None, lines_per_step: int = LINES_PER_STEP,
                   timeout_s: float | None = None, progress_s: float = PROGRESS_SECONDS) -> DataFrame:
    """Caption every manifest line; write the results table, the captions CSV and the run summary.

    Results go to ``run_dir/results`` (one row per line, with ``run_id``,
    submission and finish times and the host), the CSV to ``run_dir/captions``,
    the summary to ``run_dir/summary``.  Returns the stored results.

    Lines are captioned in steps of about ``lines_per_step`` lines whose images
    lie together in the cache.  Each step stores its results.  A few steps are at
    work together, as no two share a part of the cache.  Progress is logged
    every ``progress_s`` seconds and after each step.  After ``timeout_s`` seconds
    the tasks at work stop too; what they have finished is stored.

    Calling it again on the same ``run_dir`` resumes the run: results already
    written stay, only lines without a result are captioned and appended, and
    a finished run queues and writes nothing.
    """
    begun, run_dir = time.monotonic(), run_dir.rstrip("/")
    deadline = None if timeout_s is None else time.time() + timeout_s
    results_path, work = f"{run_dir}/results", f"{run_dir}/work/{uuid.uuid4().hex[:8]}"
    lines = manifest.select(F.col("ord").cast("bigint").alias("ord"), "url")
    resumed = path_exists(spark, results_path)
    if resumed:
        lines = lines.join(spark.read.parquet(results_path).select("ord"), "ord", "left_anti")
    steps = _queue_steps(spark, lines, key, lines_per_step, f"{work}/queue")
    if not steps and not resumed:
        steps = [(with_cache_key(lines, key).limit(0), [])]  # an empty manifest has an empty results table
    totals = dict.fromkeys(("submitted", "success", "unavailable", "error"), 0)
    captioned = spark.sparkContext.accumulator(0)
    # Two jobs that append to one table at a time would remove each other's unfinished files.
    cache_turn, results_turn = threading.Lock(), threading.Lock()

    def caption_step(number: int) -> None:
        if number and deadline is not None and time.time() >= deadline:
            return
        step, buckets = steps[number]
        submitted_at = F.timestamp_millis(F.lit(time.time_ns() // 1_000_000))
        results = caption_lines(spark, step, buckets, cache_path, f"{work}/{number}", transport_factory, model_factory,
                                keep=("ord",), partitions=partitions, deadline=deadline, captioned=captioned,
                                cache_turn=cache_turn)
        counters = Observation()
        counted = (results.select(F.lit(run_id).alias("run_id"), "ord", "url", "image_id", "result", "error_code",
                                  "error_detail", submitted_at.alias("submitted_at"), "finished_at", "worker", "hit", "class")
                   .observe(counters, F.count(F.lit(1)).alias("submitted"),
                            *(F.count_if(F.col("class") == name).alias(name) for name in ("success", "unavailable", "error")))
                   .drop("class"))
        with results_turn:
            counted.write.mode("append").parquet(results_path)
            for name in totals:
                totals[name] += counters.get[name]
            log.info("run %s: step %d of %d, %s, %.1f images/s", run_id, number + 1, len(steps), totals,
                     totals["success"] / (time.monotonic() - begun))

    with progress_messages(run_id, captioned, progress_s), ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
        # Going through the answers raises the error of a failed step, and then no further step begins.
        for _ in pool.map(inheritable_thread_target(spark)(caption_step), range(len(steps))):
            pass
    if deadline is not None and time.time() >= deadline:
        log.warning("run %s: stopped at its time limit; run it again to go on", run_id)
    stored = spark.read.parquet(results_path)
    csv_rows = (stored.filter(F.col("image_id").isNotNull())
                .select("run_id", "ord", F.col("image_id").alias("ImageID"), F.col("result").alias("Caption"),
                        "finished_at"))
    write_captions_csv(csv_rows, f"{run_dir}/captions")
    log_rows = stored.select("run_id", "ord", "url", "result", "submitted_at", "finished_at", "worker")
    run_ops.run_summary(run_ops.tasks(log_rows)).write.mode("overwrite").parquet(f"{run_dir}/summary")
    return stored


def retry_candidates(run_log: DataFrame) -> DataFrame:
    """URLs whose latest finished task failed to download (``url``)."""
    return run_ops.retry_failed_urls(run_ops.tasks(run_log)).select("url")


def rerun_failures(spark: SparkSession, urls: DataFrame, cache_path: str, work_dir: str,
                   transport_factory: Callable[[], Transport] = requests_transport,
                   model_factory: Callable[[], Any] = blip_factory, key: str = "url",
                   max_rounds: int = 3, partitions: int | None = None) -> DataFrame:
    """Caption ``urls`` again, round after round, over those still failing to download.

    Stops when a round changes no URL's outcome or after ``max_rounds``.
    Returns every round's results with a ``round`` column.  Each round is
    stored before the next starts, so only one number per round reaches the
    driver (how many failures changed).
    """
    work_dir = work_dir.rstrip("/")
    pending = urls.select("url").distinct().withColumn("ord", F.monotonically_increasing_id())
    previous: DataFrame | None = None
    for rnd in range(1, max_rounds + 1):
        out = f"{work_dir}/rounds/round={rnd}"
        (caption_urls(spark, pending, cache_path, f"{work_dir}/work/{rnd}", transport_factory, model_factory,
                      key=key, partitions=partitions)
         .write.mode("overwrite").parquet(out))
        result = spark.read.parquet(out)
        failed = result.filter((F.col("result") == URL_UNAVAILABLE)
                               | F.col("result").startswith(ERROR_DOWNLOAD_HTTP_PREFIX)).select("url", "ord")
        now = result.select("url", "result")
        if previous is not None:
            changed = now.join(previous, "url").filter(F.col("result") != F.col("_prev")).limit(1).count()
            if changed == 0:
                break
        previous = now.withColumnRenamed("result", "_prev")
        if failed.limit(1).count() == 0:
            break
        pending = failed
    return spark.read.parquet(f"{work_dir}/rounds")


def caption_upload_items(items_with_bytes: DataFrame, model_factory: Callable[[], Any] = blip_factory,
                         partitions: int | None = None, key: tuple[str, ...] = job_ops.ITEM_KEY) -> DataFrame:
    """Caption upload items from their bytes: ``key..., result, finished_at``.

    Empty bytes and decode or model failures become the upload path's error texts.
    """
    captions = caption_images(items_with_bytes, model_factory, keep=key, partitions=partitions)
    return captions.select(*key, F.coalesce("caption", upload_error_text("error_code", "error_detail")).alias("result"),
                           F.current_timestamp().alias("finished_at"))


def upload_caption_job(spark: SparkSession, files: DataFrame, out_dir: str,
                       model_factory: Callable[[], Any] = blip_factory, partitions: int | None = None) -> DataFrame:
    """Admit files and requests, register items, caption them, record results; returns the results pages.

    Writes ``out_dir/jobs`` (admission per request), ``out_dir/items`` and
    ``out_dir/results``.
    """
    out_dir = out_dir.rstrip("/")
    jobs = job_ops.admit_jobs(files)
    jobs.write.mode("overwrite").parquet(f"{out_dir}/jobs")
    items = job_ops.register_items(files, spark.read.parquet(f"{out_dir}/jobs"))
    items.write.mode("overwrite").parquet(f"{out_dir}/items")
    items = spark.read.parquet(f"{out_dir}/items")
    with_bytes = items.join(files.select("job_id", "position", "content"), ["job_id", "position"])
    caption_upload_items(with_bytes, model_factory, partitions).write.mode("overwrite").parquet(f"{out_dir}/results")
    merged = job_ops.merge_results(items, spark.read.parquet(f"{out_dir}/results"))
    return job_ops.results_page(merged)


def resume_upload_jobs(spark: SparkSession, files: DataFrame, results: DataFrame, new_results_path: str,
                       model_factory: Callable[[], Any] = blip_factory, partitions: int | None = None) -> DataFrame:
    """Caption the items of admitted requests that have no result yet: ``job_id, ordinal, filename, result, resumed``.

    Only the bytes of those items are read.  Their results are stored at
    ``new_results_path`` in the form of ``results``, to be added to them;
    recorded results stay as they are.  With all results recorded, nothing is
    captioned.
    """
    items = job_ops.merge_results(job_ops.register_items(files), results).checkpoint()
    open_items = items.filter(F.col("result").isNull()).select("job_id", "ordinal", "position")
    with_bytes = open_items.join(files.select("job_id", "position", "content"), ["job_id", "position"])
    caption_upload_items(with_bytes, model_factory, partitions).write.mode("overwrite").parquet(new_results_path)
    new = spark.read.parquet(new_results_path).select("job_id", "ordinal", F.col("result").alias("_new"))
    return items.join(new, list(job_ops.ITEM_KEY), "left").select(
        "job_id", "ordinal", "filename", F.coalesce("result", "_new").alias("result"),
        F.col("result").isNull().alias("resumed"))


def clean_caption_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw model texts cleaned for the captions CSV (the ``documents`` table stands for raw model output)."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return docs.select("doc_id", clean_caption("text").alias("caption"))


# Line feeds to spaces and commas to semicolons, before stripping.
_TRANSLATED_TEXT_SQL = "replace(replace(text, chr(10), ' '), ',', ';')"

CLEAN_CAPTION_SQL = f"SELECT doc_id, {strip_sql(_TRANSLATED_TEXT_SQL)} AS caption FROM documents"
