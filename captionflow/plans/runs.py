"""Batch-run jobs over the task log (``run_log``) and the download cache.

Each function takes a session and the folder holding the tables.  ``*_SQL``
constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import image_id, parse_batch_result, parse_upload_result, render_upload_text, strip_text
from ..operators import runs as ops
from ..session import table_path
from .manifest import build_manifest
from .sql import MANIFEST_SQL, TASK_CLASS_SQL, TASKS_SQL, image_id_sql, strip_sql


def _run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "run_log"))


def _tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.tasks(_run_log(spark, base_dir))


def classify_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome class of every task, as the run counters count it."""
    return ops.classify_tasks(_tasks(spark, base_dir))


CLASSIFY_OUTCOME_SQL = f"SELECT run_id, ord, result, {TASK_CLASS_SQL} AS class FROM ({TASKS_SQL})"


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-of-run counters and throughput of every run."""
    return ops.run_summary(_tasks(spark, base_dir))


RUN_SUMMARY_SQL = f"""
WITH t AS (SELECT *, {TASK_CLASS_SQL} AS class FROM ({TASKS_SQL})),
r AS (SELECT run_id, min(submitted_at) s0, max(finished_at) f1, max(submitted_at) s1 FROM run_log GROUP BY run_id),
c AS (SELECT run_id, count(*) AS submitted, count_if(class='success') AS success,
             count_if(class='unavailable') AS unavailable, count_if(class='error') AS error,
             count_if(class='pending') AS pending FROM t GROUP BY run_id)
SELECT c.run_id, submitted, success, unavailable, error, pending,
       (epoch_us(coalesce(f1, s1)) - epoch_us(s0)) / 1e6 AS duration_s,
       CASE WHEN duration_s <> 0 THEN success / duration_s END AS images_per_s,
       3600 * images_per_s AS images_per_h
FROM c JOIN r USING (run_id)
"""


def run_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative counters of every run at each 30-second mark."""
    return ops.run_progress(_tasks(spark, base_dir))


RUN_PROGRESS_SQL = f"""
WITH t AS (SELECT *, {TASK_CLASS_SQL} AS class FROM ({TASKS_SQL})),
s AS (SELECT run_id, min(submitted_at) AS s0 FROM t GROUP BY run_id),
tb AS (SELECT t.*, floor((epoch_us(submitted_at) - epoch_us(s0)) / 30000000)::BIGINT AS sb,
              floor((epoch_us(finished_at) - epoch_us(s0)) / 30000000)::BIGINT AS fb FROM t JOIN s USING (run_id)),
b AS (SELECT run_id, unnest(range(0, greatest(max(sb), coalesce(max(fb), 0)) + 1)) AS bucket FROM tb GROUP BY run_id)
SELECT b.run_id, b.bucket,
  (SELECT count(*) FROM tb WHERE tb.run_id = b.run_id AND sb <= b.bucket) AS submitted,
  (SELECT count(*) FROM tb WHERE tb.run_id = b.run_id AND fb <= b.bucket AND class = 'success') AS success,
  (SELECT count(*) FROM tb WHERE tb.run_id = b.run_id AND fb <= b.bucket AND class = 'unavailable') AS unavailable,
  (SELECT count(*) FROM tb WHERE tb.run_id = b.run_id AND fb <= b.bucket AND class = 'error') AS error,
  (SELECT count(*) FROM tb WHERE tb.run_id = b.run_id AND sb <= b.bucket)
    - (SELECT count(*) FROM tb WHERE tb.run_id = b.run_id AND fb <= b.bucket) AS active,
  30.0 * (b.bucket + 1) AS elapsed_s,
  (SELECT count(*) FROM tb WHERE tb.run_id = b.run_id AND fb <= b.bucket AND class = 'success')
    / (30.0 * (b.bucket + 1)) AS rate
FROM b
"""


def error_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tasks per run and outcome, failures split by error code."""
    return ops.error_breakdown(_tasks(spark, base_dir))


BATCH_CODE_SQL = """CASE WHEN result = 'ERROR_EMPTY_URL' THEN 'empty_url'
  WHEN result = 'ERROR_ID_EXTRACTION_FAILED' THEN 'no_id'
  WHEN result = 'URL Unavailable' THEN 'unavailable'
  WHEN starts_with(result, 'ERROR_DOWNLOAD_HTTP_') AND length(result) > 20 THEN 'http'
  WHEN starts_with(result, 'ERROR_CAPTION_FAILED_') AND length(result) > 21 THEN 'caption'
  WHEN starts_with(result, 'ERROR_PROCESS_WRAPPER_') AND length(result) > 22 THEN 'wrapper' END"""

_BATCH_DETAIL_SQL = """CASE
  WHEN starts_with(result, 'ERROR_DOWNLOAD_HTTP_') AND length(result) > 20 THEN substr(result, 21)
  WHEN starts_with(result, 'ERROR_CAPTION_FAILED_') AND length(result) > 21 THEN substr(result, 22)
  WHEN starts_with(result, 'ERROR_PROCESS_WRAPPER_') AND length(result) > 22 THEN substr(result, 23) END"""

ERROR_BREAKDOWN_SQL = f"""
WITH t AS (SELECT run_id, CASE WHEN finished_at IS NULL THEN 'pending' WHEN result IS NULL THEN 'crashed'
                  ELSE coalesce({BATCH_CODE_SQL}, 'caption') END AS outcome FROM ({TASKS_SQL}))
SELECT run_id, outcome, count(*) AS tasks, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM t GROUP BY run_id, outcome
"""


def retry_failed_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs whose latest finished outcome was a download failure."""
    return ops.retry_failed_urls(_tasks(spark, base_dir))


RETRY_FAILED_URLS_SQL = f"""
WITH f AS (SELECT * FROM ({TASKS_SQL}) WHERE finished_at IS NOT NULL),
l AS (SELECT url, run_id, finished_at, result, count(*) OVER (PARTITION BY url) AS attempts,
             row_number() OVER (PARTITION BY url ORDER BY finished_at DESC, submitted_at DESC, run_id DESC) AS rn
      FROM f)
SELECT url, run_id AS last_run_id, finished_at AS last_finished_at, attempts FROM l
WHERE rn = 1 AND (result = 'URL Unavailable' OR starts_with(result, 'ERROR_DOWNLOAD_HTTP_'))
"""


def run_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact per-run latency percentiles (nearest rank) and maximum."""
    return ops.run_latency(_tasks(spark, base_dir))


RUN_LATENCY_SQL = f"""
WITH l AS (SELECT run_id, (epoch_us(finished_at) - epoch_us(submitted_at)) / 1e6 AS lat
           FROM ({TASKS_SQL}) WHERE finished_at IS NOT NULL),
r AS (SELECT run_id, lat, row_number() OVER (PARTITION BY run_id ORDER BY lat) AS k,
             count(*) OVER (PARTITION BY run_id) AS n FROM l)
SELECT run_id, max(n) AS finished,
  min(lat) FILTER (WHERE k >= ceil(0.50 * n)) AS p50,
  min(lat) FILTER (WHERE k * 100 >= 90 * n) AS p90,
  min(lat) FILTER (WHERE k * 100 >= 99 * n) AS p99,
  max(lat) AS max_s
FROM r GROUP BY run_id
"""


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run latency percentiles from a quantile sketch."""
    return ops.approx_latency_quantiles(_tasks(spark, base_dir))


def outcome_by_extension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished-task outcome counts by URL file extension."""
    return ops.outcome_by_extension(_tasks(spark, base_dir))


_EXT_SQL = """CASE WHEN contains(split_part(split_part(url, '/', -1), '?', 1), '.')
  THEN lower(split_part(split_part(split_part(url, '/', -1), '?', 1), '.', -1)) ELSE '' END"""

OUTCOME_BY_EXTENSION_SQL = f"""
WITH t AS (SELECT {_EXT_SQL} AS extension, {TASK_CLASS_SQL} AS class FROM ({TASKS_SQL}) WHERE finished_at IS NOT NULL)
SELECT extension, count(*) AS tasks, count_if(class='success') AS success,
       count_if(class='unavailable') AS unavailable, count_if(class='error') AS error
FROM t GROUP BY extension
"""


def flaky_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs whose outcome class differs between their finished tasks."""
    return ops.flaky_urls(_tasks(spark, base_dir))


FLAKY_URLS_SQL = f"""
WITH t AS (SELECT url, {TASK_CLASS_SQL} AS class FROM ({TASKS_SQL}) WHERE finished_at IS NOT NULL)
SELECT url, count(*) AS n_tasks, list_sort(list(DISTINCT class)) AS classes FROM t
GROUP BY url HAVING count(DISTINCT class) >= 2
"""


def write_captions_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captions CSV rows of every run: ImageID and Caption of each finished task with a result."""
    return ops.captions_rows(_tasks(spark, base_dir))


WRITE_CAPTIONS_CSV_SQL = f"""
SELECT run_id, ord,
  CASE WHEN {image_id_sql(strip_sql('url'))} <> '' THEN {image_id_sql(strip_sql('url'))} ELSE {strip_sql('url')} END
    AS "ImageID", result AS "Caption", finished_at
FROM ({TASKS_SQL}) WHERE finished_at IS NOT NULL AND result IS NOT NULL
"""


def caption_run_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest lines each run still has to caption after it stopped."""
    return ops.unfinished_lines(build_manifest(spark, base_dir), _run_log(spark, base_dir))


CAPTION_RUN_RESTART_SQL = f"""
WITH m AS ({MANIFEST_SQL}), r AS (SELECT DISTINCT run_id FROM run_log),
d AS (SELECT DISTINCT run_id, ord FROM run_log WHERE finished_at IS NOT NULL)
SELECT r.run_id, m.ord, m.url FROM r CROSS JOIN m
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.run_id = r.run_id AND d.ord = m.ord)
"""


def parse_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error code and detail of every distinct result text of both paths."""
    batch = (_run_log(spark, base_dir).filter(F.col("result").isNotNull())
             .groupBy("result").agg(F.count(F.lit(1)).alias("n_rows")))
    b_code, b_detail = parse_batch_result("result")
    upload = (spark.read.parquet(table_path(base_dir, "job_results")).filter(F.col("result").isNotNull())
              .groupBy("result").agg(F.count(F.lit(1)).alias("n_rows")))
    u_code, u_detail = parse_upload_result("result")
    return (batch.select(F.lit("batch").alias("path"), "result", "n_rows", b_code.alias("error_code"),
                         b_detail.alias("error_detail"))
            .unionByName(upload.select(F.lit("upload").alias("path"), "result", "n_rows",
                                       u_code.alias("error_code"), u_detail.alias("error_detail"))))


_UPLOAD_CODE_SQL = """CASE WHEN result = 'ERROR: Empty image data received' THEN 'empty_image'
  WHEN starts_with(result, 'ERROR: Caption generation failed (') AND ends_with(result, ')') AND length(result) > 35
    THEN 'caption'
  WHEN starts_with(result, 'ERROR: Processing wrapper failed (') AND ends_with(result, ')') AND length(result) > 35
    THEN 'wrapper'
  WHEN starts_with(result, 'ERROR: Task failed - ') AND length(result) > 21 THEN 'task' END"""

_UPLOAD_DETAIL_SQL = """CASE
  WHEN starts_with(result, 'ERROR: Caption generation failed (') AND ends_with(result, ')') AND length(result) > 35
    THEN substr(result, 35, length(result) - 35)
  WHEN starts_with(result, 'ERROR: Processing wrapper failed (') AND ends_with(result, ')') AND length(result) > 35
    THEN substr(result, 35, length(result) - 35)
  WHEN starts_with(result, 'ERROR: Task failed - ') AND length(result) > 21 THEN substr(result, 22) END"""

PARSE_RESULT_SQL = f"""
SELECT 'batch' AS path, result, count(*) AS n_rows, {BATCH_CODE_SQL} AS error_code,
       {_BATCH_DETAIL_SQL} AS error_detail FROM run_log WHERE result IS NOT NULL GROUP BY result
UNION ALL
SELECT 'upload' AS path, result, count(*) AS n_rows, {_UPLOAD_CODE_SQL} AS error_code,
       {_UPLOAD_DETAIL_SQL} AS error_detail FROM job_results WHERE result IS NOT NULL GROUP BY result
"""


def render_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct batch result text in the upload path's wording."""
    texts = _run_log(spark, base_dir).filter(F.col("result").isNotNull()).select("result").distinct()
    return texts.select(F.col("result").alias("batch_text"), render_upload_text("result").alias("upload_text"))


RENDER_RESULT_SQL = """
SELECT result AS batch_text,
  CASE WHEN starts_with(result, 'ERROR_CAPTION_FAILED_') AND length(result) > 21
         THEN 'ERROR: Caption generation failed (' || substr(result, 22) || ')'
       WHEN starts_with(result, 'ERROR_PROCESS_WRAPPER_') AND length(result) > 22
         THEN 'ERROR: Processing wrapper failed (' || substr(result, 23) || ')'
       ELSE result END AS upload_text
FROM (SELECT DISTINCT result FROM run_log WHERE result IS NOT NULL)
"""


def run_cache_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the tasks that found their image in their worker's cache before submission."""
    t = _tasks(spark, base_dir)
    # A task finds its image if the key's first entry on its worker is older.
    cache = spark.read.parquet(table_path(base_dir, "image_cache")).groupBy(F.col("node").alias("worker"), "cache_key").agg(
        F.min("written_at").alias("first_written"))
    iid = image_id(strip_text("url"))
    keyed = t.select("run_id", "worker", "submitted_at", F.when(iid != F.lit(""), F.concat(iid, F.lit(".jpg"))).alias("cache_key"))
    per_run = keyed.join(cache, ["worker", "cache_key"], "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("worker").isNotNull()).alias("with_worker"),
        F.count_if(F.col("first_written") < F.col("submitted_at")).alias("hits"))
    return per_run.withColumn(
        "hit_ratio", F.when(F.col("with_worker") != 0, F.col("hits") / F.col("with_worker")).cast("double"))


RUN_CACHE_HITS_SQL = f"""
WITH t AS (SELECT *, {image_id_sql(strip_sql('url'))} AS iid FROM ({TASKS_SQL})),
h AS (SELECT run_id, ord, worker IS NOT NULL AS ww,
        worker IS NOT NULL AND iid <> '' AND EXISTS (SELECT 1 FROM image_cache c WHERE c.node = t.worker
          AND c.cache_key = t.iid || '.jpg' AND c.written_at < t.submitted_at) AS hit FROM t)
SELECT run_id, count(*) AS tasks, count_if(ww) AS with_worker, count_if(hit) AS hits,
       CASE WHEN count_if(ww) <> 0 THEN count_if(hit) / count_if(ww) END AS hit_ratio
FROM h GROUP BY run_id
"""


def worker_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished tasks, successes, mean latency and images per second of every worker in every run."""
    return ops.worker_throughput(_tasks(spark, base_dir))


WORKER_THROUGHPUT_SQL = f"""
WITH t AS (SELECT *, {TASK_CLASS_SQL} AS class FROM ({TASKS_SQL}) WHERE finished_at IS NOT NULL AND worker IS NOT NULL),
w AS (SELECT run_id, worker, count(*) AS finished, count_if(class = 'success') AS success,
             avg((epoch_us(finished_at) - epoch_us(submitted_at)) / 1e6) AS mean_latency_s,
             (epoch_us(max(finished_at)) - epoch_us(min(submitted_at))) / 1e6 AS span
      FROM t GROUP BY run_id, worker)
SELECT run_id, worker, finished, success, mean_latency_s, CASE WHEN span <> 0 THEN success / span END AS images_per_s
FROM w
"""


def cache_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: tasks served from their worker's cache and the bytes that saved, against tasks whose
    entry was written on that worker during the task (downloaded), with those bytes."""
    t = _tasks(spark, base_dir)
    cache = spark.read.parquet(table_path(base_dir, "image_cache")).select(
        F.col("node").alias("worker"), "cache_key", "written_at", F.length("content").cast("bigint").alias("_bytes"))
    iid = image_id(strip_text("url"))
    keyed = (t.filter(F.col("worker").isNotNull())
             .withColumn("cache_key", F.when(iid != F.lit(""), F.concat(iid, F.lit(".jpg")))))
    joined = keyed.join(cache, ["worker", "cache_key"], "left")
    hit = F.col("written_at") < F.col("submitted_at")
    fetched = (F.col("written_at") >= F.col("submitted_at")) & (
        F.col("finished_at").isNull() | (F.col("written_at") <= F.col("finished_at")))
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(hit).alias("hits"),
        F.coalesce(F.sum(F.when(hit, F.col("_bytes"))), F.lit(0)).cast("bigint").alias("hit_bytes"),
        F.count_if(fetched).alias("downloads"),
        F.coalesce(F.sum(F.when(fetched, F.col("_bytes"))), F.lit(0)).cast("bigint").alias("download_bytes"))


CACHE_SAVINGS_SQL = f"""
WITH t AS (SELECT *, {image_id_sql(strip_sql('url'))} AS iid FROM ({TASKS_SQL}) WHERE worker IS NOT NULL),
j AS (SELECT t.run_id, t.submitted_at, t.finished_at, c.written_at, octet_length(c.content)::BIGINT AS b
      FROM t LEFT JOIN image_cache c ON c.node = t.worker AND t.iid <> '' AND c.cache_key = t.iid || '.jpg')
SELECT run_id, count(*) AS tasks, count_if(written_at < submitted_at) AS hits,
       coalesce(sum(b) FILTER (WHERE written_at < submitted_at), 0)::BIGINT AS hit_bytes,
       count_if(written_at >= submitted_at AND (finished_at IS NULL OR written_at <= finished_at)) AS downloads,
       coalesce(sum(b) FILTER (WHERE written_at >= submitted_at AND (finished_at IS NULL OR written_at <= finished_at)),
                0)::BIGINT AS download_bytes
FROM j GROUP BY run_id
"""


# Words reported per run by the caption vocabulary.
VOCABULARY_TOP = 10


def caption_vocabulary(spark: SparkSession, base_dir: str, top: int = VOCABULARY_TOP) -> DataFrame:
    """Per run, the ``top`` most frequent words of successful captions (ties by word), with their counts.

    Words are maximal runs of letters, lower-cased.  Counting is a partial
    aggregate per (run, word); the ranking window runs per run over its
    distinct words, which the language bounds.
    """
    t = ops.classified(_tasks(spark, base_dir)).filter(F.col("class") == "success")
    words = t.select("run_id", F.explode(F.split(F.lower("result"), r"\P{L}+")).alias("word"))
    counts = words.filter(F.col("word") != "").groupBy("run_id", "word").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("n"), "word"))
    return (counts.withColumn("rank", rank).filter(F.col("rank") <= top)
            .select("run_id", F.col("rank").cast("int").alias("rank"), "word", "n"))


CAPTION_VOCABULARY_SQL = f"""
WITH t AS (SELECT run_id, result FROM ({TASKS_SQL})
           WHERE finished_at IS NOT NULL AND result IS NOT NULL AND result <> 'URL Unavailable'
             AND NOT contains(result, 'ERROR')),
w AS (SELECT run_id, unnest(regexp_split_to_array(lower(result), '\\P{{L}}+')) AS word FROM t),
c AS (SELECT run_id, word, count(*) AS n FROM w WHERE word <> '' GROUP BY run_id, word),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, word) AS rank FROM c)
SELECT run_id, rank::INT AS rank, word, n FROM r WHERE rank <= {VOCABULARY_TOP}
"""
