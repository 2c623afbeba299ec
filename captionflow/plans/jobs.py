"""Upload-job jobs over ``upload_files`` and ``job_results``.

Each function takes a session and the folder holding the tables.  ``*_SQL``
constants state the same results in DuckDB SQL where DuckDB can (it has no
NFKD fold, so safe file names are tested against Python instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import safe_filename
from ..operators import jobs as ops
from ..session import table_path
from ..sinks.tables import bucket_of, read_buckets, write_buckets


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "upload_files"))


def _results(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "job_results"))


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.register_items(_files(spark, base_dir))


def _merged(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.merge_results(_items(spark, base_dir), _results(spark, base_dir))


def upload_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded files with their sizes, ready for admission."""
    return ops.upload_scan(_files(spark, base_dir))


UPLOAD_SCAN_SQL = """
SELECT job_id, position, filename, octet_length(content)::BIGINT AS n_bytes, received_at FROM upload_files
"""

_OUTCOME_SQL = """CASE WHEN filename IS NULL OR filename = '' THEN 'ignored'
  WHEN NOT (contains(filename, '.') AND lower(split_part(filename, '.', -1)) IN ('png', 'jpg', 'jpeg')) THEN 'bad_type'
  WHEN octet_length(content) = 0 THEN 'empty' ELSE 'accepted' END"""


def admit_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission outcome of every uploaded file."""
    return ops.admit_uploads(_files(spark, base_dir)).select("job_id", "position", "outcome")


ADMIT_UPLOADS_SQL = f"SELECT job_id, position, {_OUTCOME_SQL} AS outcome FROM upload_files"


def admit_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission of every upload request with the first reason it is refused."""
    return ops.admit_jobs(_files(spark, base_dir))


ADMIT_JOBS_SQL = f"""
WITH f AS (SELECT *, {_OUTCOME_SQL} AS outcome FROM upload_files),
j AS (SELECT job_id, count(*) AS n_files, sum(octet_length(content))::BIGINT AS total_bytes,
             count_if(outcome = 'accepted') AS n_accepted, arg_min(filename, position) AS first_name
      FROM f GROUP BY job_id)
SELECT job_id, n_files, total_bytes, n_accepted,
  CASE WHEN total_bytes > 104857600 THEN 'too_large' WHEN first_name IS NULL OR first_name = '' THEN 'no_name'
       WHEN n_accepted = 0 THEN 'none_accepted' END AS reason,
  reason IS NULL AS admitted
FROM j
"""

# Items of admitted jobs, without the safe file name (DuckDB has no NFKD).
ITEMS_WITHOUT_NAMES_SQL = f"""
SELECT job_id, (row_number() OVER (PARTITION BY job_id ORDER BY position) - 1)::INT AS ordinal, position
FROM (SELECT *, {_OUTCOME_SQL} AS outcome FROM upload_files)
WHERE outcome = 'accepted' AND job_id IN (SELECT job_id FROM ({ADMIT_JOBS_SQL}) WHERE admitted)
"""

_FIRST_RESULTS_SQL = """
SELECT job_id, ordinal, arg_min(result, (finished_at, result)) AS result, min(finished_at) AS finished_at,
       count(*) AS n_rows
FROM job_results GROUP BY job_id, ordinal
"""

MERGED_WITHOUT_NAMES_SQL = f"""
SELECT i.job_id, i.ordinal, i.position, r.result, r.finished_at
FROM ({ITEMS_WITHOUT_NAMES_SQL}) i LEFT JOIN ({_FIRST_RESULTS_SQL}) r USING (job_id, ordinal)
"""


def safe_filename_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storage-safe name of every uploaded file with a name."""
    files = _files(spark, base_dir).filter(F.col("filename") != F.lit(""))
    return files.select("job_id", "position", safe_filename("filename").alias("safe_name"))


def register_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of every admitted request, numbered from 0 in upload order, with safe names."""
    return _items(spark, base_dir)


def merge_job_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of admitted requests with their first recorded result."""
    return _merged(spark, base_dir)


def job_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items, finished items, percent complete and status of every admitted job."""
    return ops.job_progress(_merged(spark, base_dir))


JOB_PROGRESS_SQL = f"""
SELECT job_id, count(*) AS total, count(finished_at) AS done,
  (CASE WHEN count(finished_at) = count(*) THEN 100
        ELSE floor(count(finished_at)::DOUBLE / count(*)::DOUBLE * 100) END)::INT AS progress,
  CASE WHEN count(finished_at) = count(*) THEN 'complete' ELSE 'processing' END AS status
FROM ({MERGED_WITHOUT_NAMES_SQL}) GROUP BY job_id
"""


def result_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display state of every upload item: pending, error or caption."""
    return ops.result_states(_merged(spark, base_dir))


RESULT_STATE_SQL = f"""
SELECT job_id, ordinal, result,
  CASE WHEN result IS NULL OR result = '' THEN 'pending' WHEN starts_with(result, 'ERROR:') THEN 'error'
       ELSE 'caption' END AS state
FROM ({MERGED_WITHOUT_NAMES_SQL})
"""


def job_results_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The results page of every admitted job: status, progress and items in upload order."""
    return ops.results_page(_merged(spark, base_dir))


def job_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from upload to first and last recorded result of every admitted job."""
    return ops.job_turnaround(_merged(spark, base_dir), _files(spark, base_dir))


JOB_TURNAROUND_SQL = f"""
WITH m AS ({MERGED_WITHOUT_NAMES_SQL}), r AS (SELECT job_id, min(received_at) AS received FROM upload_files GROUP BY job_id)
SELECT job_id, received, min(finished_at) AS first_result, max(finished_at) AS last_result,
  bool_and(finished_at IS NOT NULL) AS complete,
  CASE WHEN bool_and(finished_at IS NOT NULL) THEN (epoch_us(max(finished_at)) - epoch_us(received)) / 1e6 END
    AS turnaround_s
FROM m JOIN r USING (job_id) GROUP BY job_id, received
"""


def lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Existence, item count and result rows of every job ID seen in uploads or results."""
    files, results = _files(spark, base_dir), _results(spark, base_dir)
    ids = files.select("job_id").union(results.select("job_id")).distinct()
    jobs = ops.admit_jobs(files)
    return ops.lookup_jobs(ids, jobs, ops.register_items(files, jobs), results)


LOOKUP_JOB_SQL = f"""
WITH ids AS (SELECT job_id FROM upload_files UNION SELECT job_id FROM job_results),
a AS (SELECT job_id FROM ({ADMIT_JOBS_SQL}) WHERE admitted),
i AS (SELECT job_id, count(*) AS n FROM ({ITEMS_WITHOUT_NAMES_SQL}) GROUP BY job_id),
r AS (SELECT job_id, count(*) AS n FROM job_results GROUP BY job_id)
SELECT ids.job_id, a.job_id IS NOT NULL AS found, coalesce(i.n, 0)::BIGINT AS n_items,
       coalesce(r.n, 0)::BIGINT AS n_results
FROM ids LEFT JOIN a USING (job_id) LEFT JOIN i USING (job_id) LEFT JOIN r USING (job_id)
"""


def write_registration(spark: SparkSession, files: DataFrame, out_dir: str) -> None:
    """Write the item table (``out_dir/items``, keyed by job_id, ordinal) and each admitted
    request with its item count (``out_dir/jobs``)."""
    out_dir = out_dir.rstrip("/")
    ops.register_items(files).write.mode("overwrite").parquet(f"{out_dir}/items")
    items = spark.read.parquet(f"{out_dir}/items")
    counts = items.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_items"))
    ops.admit_jobs(files).filter("admitted").join(counts, "job_id").write.mode("overwrite").parquet(f"{out_dir}/jobs")


def merge_results_into(spark: SparkSession, items: DataFrame, results: DataFrame, table_dir: str) -> None:
    """Merge a batch of recorded results into the item table kept in buckets of jobs under ``table_dir``.

    Per (job_id, ordinal) the earliest-timed result wins, so a recorded
    result is never replaced by a later one, and applying a batch twice or in
    any order gives the same table.  Only buckets that hold a job of the batch,
    or whose items differ from ``items``, are written.  Items may be added
    between batches, but not removed.  :func:`~captionflow.sinks.tables.read_buckets`
    reads the table.
    """
    columns = ["job_id", "ordinal", "position", "filename"]

    def state(rows: DataFrame) -> DataFrame:
        return rows.groupBy(bucket_of("job_id").alias("bucket")).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns)))

    results = results.select(*ops.ITEM_KEY, "result", "finished_at")
    held = read_buckets(spark, table_dir)
    changed = state(items) if held is None else state(items).subtract(state(held))
    touched = [r.bucket for r in changed.select("bucket").union(results.select(bucket_of("job_id"))).distinct().collect()]
    known = read_buckets(spark, table_dir, touched)
    if known is not None:
        results = results.unionByName(known.select(results.columns))
    merged = ops.merge_results(items.filter(bucket_of("job_id").isin(touched)), results.filter("finished_at IS NOT NULL"))
    write_buckets(merged, table_dir, "job_id")
