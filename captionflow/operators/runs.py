"""Batch-run analytics over the task log: tasks, counters, progress, latency, retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import classify_outcome, image_id, parse_batch_result, strip_text, url_extension
from ..functions.results import ERROR_DOWNLOAD_HTTP_PREFIX, URL_UNAVAILABLE

# Seconds per progress report, as the run loop logs them.
PROGRESS_INTERVAL_S = 30
# Latency percentiles reported per run.
LATENCY_PERCENTILES = (50, 90, 99)
# Low bits of a microsecond latency dropped by the first histogram level (2**20 us, about 1 s).
_LATENCY_COARSE_BITS = 20

TASK_KEY = ("run_id", "ord")


def micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    return ((micros(later) - micros(earlier)) / F.lit(1_000_000.0)).cast("double")


def tasks(run_log: DataFrame) -> DataFrame:
    """One row per (run_id, ord) task: its row with the earliest finished_at, NULL last,
    ties by smallest result, NULL last.

    The choice is a ``min`` over a struct whose first fields encode that order,
    so repeated rows collapse in the map-side partial aggregate.  The task also
    keeps the earliest submitted_at and latest finished_at over all its rows.
    """
    rep = F.struct(
        F.col("finished_at").isNull().alias("_f_null"), F.col("finished_at"),
        F.col("result").isNull().alias("_r_null"), F.col("result"),
        F.col("submitted_at"), F.col("worker").isNull().alias("_w_null"), F.col("worker"), F.col("url"),
    )
    agg = run_log.groupBy(*TASK_KEY).agg(
        F.min(rep).alias("_rep"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("finished_at").alias("last_finished_at"),
        F.max("submitted_at").alias("last_submitted_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(*TASK_KEY, "_rep.url", "_rep.result", "_rep.submitted_at", "_rep.finished_at",
                      "_rep.worker", "first_submitted_at", "last_finished_at", "last_submitted_at", "n_rows")


def classified(task_rows: DataFrame) -> DataFrame:
    return task_rows.withColumn("class", classify_outcome("result", "finished_at"))


def run_summary(task_rows: DataFrame) -> DataFrame:
    """End-of-run counters and throughput per run."""
    t = classified(task_rows)
    per_run = t.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count_if(F.col("class") == "success").alias("success"),
        F.count_if(F.col("class") == "unavailable").alias("unavailable"),
        F.count_if(F.col("class") == "error").alias("error"),
        F.count_if(F.col("class") == "pending").alias("pending"),
        F.min("first_submitted_at").alias("_start"),
        F.max("last_finished_at").alias("_end_finished"),
        F.max("last_submitted_at").alias("_end_submitted"),
    )
    return summary_columns(per_run)


def summary_columns(per_run: DataFrame) -> DataFrame:
    duration = seconds_between(F.coalesce("_end_finished", "_end_submitted"), "_start")
    ips = F.when(F.col("duration_s") != 0, F.col("success") / F.col("duration_s"))
    return (per_run.withColumn("duration_s", duration)
            .withColumn("images_per_s", ips.cast("double"))
            .withColumn("images_per_h", (F.lit(3600.0) * F.col("images_per_s")).cast("double"))
            .select("run_id", "submitted", "success", "unavailable", "error", "pending",
                    "duration_s", "images_per_s", "images_per_h"))


def run_progress(task_rows: DataFrame, interval_s: int = PROGRESS_INTERVAL_S) -> DataFrame:
    """Cumulative counters at the end of every ``interval_s`` bucket of each run.

    Tasks are counted into the bucket of their submission and finish times
    (an aggregate per run and bucket), the buckets of each run are generated
    with ``sequence`` so empty ones appear, and running sums go over the small
    bucket table of each run.
    """
    t = classified(task_rows)
    start = t.groupBy("run_id").agg(F.min("submitted_at").alias("_start"))
    step = F.lit(interval_s * 1_000_000)
    t = t.join(start, "run_id")
    t = t.withColumns({
        "_sb": F.floor((micros("submitted_at") - micros("_start")) / step).cast("bigint"),
        # A finish before the first submission counts from the first bucket on.
        "_fb": F.when(F.col("finished_at").isNotNull(), F.greatest(
            F.floor((micros("finished_at") - micros("_start")) / step).cast("bigint"), F.lit(0).cast("bigint"))),
    })
    last = t.groupBy("run_id").agg(F.greatest(F.max("_sb"), F.max("_fb")).alias("_last"))
    buckets = last.select("run_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_last"))).alias("bucket"))
    submitted = t.groupBy("run_id", F.col("_sb").alias("bucket")).agg(F.count(F.lit(1)).alias("_sub"))
    finished = (t.filter(F.col("_fb").isNotNull())
                .groupBy("run_id", F.col("_fb").alias("bucket"))
                .agg(F.count(F.lit(1)).alias("_fin"),
                     F.count_if(F.col("class") == "success").alias("_ok"),
                     F.count_if(F.col("class") == "unavailable").alias("_unav"),
                     F.count_if(F.col("class") == "error").alias("_err")))
    grid = (buckets.join(submitted, ["run_id", "bucket"], "left")
            .join(finished, ["run_id", "bucket"], "left").na.fill(0))
    return progress_columns(grid, interval_s)


def progress_columns(grid: DataFrame, interval_s: int = PROGRESS_INTERVAL_S) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = {c: F.sum(c).over(w) for c in ("_sub", "_fin", "_ok", "_unav", "_err")}
    elapsed = ((F.col("bucket") + F.lit(1)) * F.lit(float(interval_s))).cast("double")
    return grid.select(
        "run_id", "bucket",
        cum["_sub"].cast("bigint").alias("submitted"),
        cum["_ok"].cast("bigint").alias("success"),
        cum["_unav"].cast("bigint").alias("unavailable"),
        cum["_err"].cast("bigint").alias("error"),
        (cum["_sub"] - cum["_fin"]).cast("bigint").alias("active"),
        elapsed.alias("elapsed_s"),
        (cum["_ok"] / elapsed).cast("double").alias("rate"),
    )


def error_breakdown(task_rows: DataFrame) -> DataFrame:
    """Tasks per run and outcome, failures split by their error code."""
    code, _ = parse_batch_result("result")
    outcome = (F.when(F.col("finished_at").isNull(), F.lit("pending"))
               .when(F.col("result").isNull(), F.lit("crashed"))
               .otherwise(F.coalesce(code, F.lit("caption"))))
    counts = task_rows.groupBy("run_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("tasks"))
    total = F.sum("tasks").over(Window.partitionBy("run_id"))
    return counts.select("run_id", "outcome", "tasks", (F.col("tasks") / total).cast("double").alias("share"))


def finished_tasks(task_rows: DataFrame) -> DataFrame:
    return task_rows.filter(F.col("finished_at").isNotNull())


def retry_failed_urls(task_rows: DataFrame) -> DataFrame:
    """URLs whose latest finished task failed to download, as a retry list."""
    latest = F.struct("finished_at", "submitted_at", "run_id", "result")
    per_url = finished_tasks(task_rows).groupBy("url").agg(
        F.max(latest).alias("_last"), F.count(F.lit(1)).alias("attempts"))
    failed = (F.col("_last.result") == F.lit(URL_UNAVAILABLE)) | F.col("_last.result").startswith(
        ERROR_DOWNLOAD_HTTP_PREFIX)
    return per_url.filter(failed).select(
        "url", F.col("_last.run_id").alias("last_run_id"), F.col("_last.finished_at").alias("last_finished_at"),
        "attempts")


def latencies(task_rows: DataFrame) -> DataFrame:
    """Finished tasks with their latency in microseconds."""
    return finished_tasks(task_rows).select(
        "run_id", (micros("finished_at") - micros("submitted_at")).alias("latency_us"))


def exact_percentiles(values: DataFrame, group_cols: Sequence[str], value_col: str,
                      percentiles: Sequence[int], coarse_bits: int = _LATENCY_COARSE_BITS) -> DataFrame:
    """Nearest-rank percentiles of a BIGINT column per group, exact and without a per-group sort.

    For each group and ``p`` the answer is the smallest value ``v`` with at
    least ``p``% of the group's values <= ``v``: the value of rank
    ``ceil(p * n / 100)``.  A first histogram over ``value >> coarse_bits``
    finds the coarse bucket holding that rank; a second one counts the exact
    values inside only those buckets.  Each level is a partial aggregate plus a
    running sum over a table bounded by the value range, so a group holding a
    third of all rows still never lands in one task.
    """
    gcols = list(group_cols)
    hi = F.shiftright(F.col(value_col), coarse_bits)
    coarse = values.groupBy(*gcols, hi.alias("_hi")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*gcols).orderBy("_hi").rowsBetween(Window.unboundedPreceding, 0)
    coarse = coarse.withColumns({"_cum": F.sum("_n").over(w), "_total": F.sum("_n").over(Window.partitionBy(*gcols))})
    ps = F.explode(F.array(*[F.lit(p) for p in percentiles])).alias("_p")
    ranked = coarse.select("*", ps).withColumn(
        "_k", F.floor((F.col("_p") * F.col("_total") + F.lit(99)) / F.lit(100)).cast("bigint"))
    targets = ranked.filter((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))).select(
        *gcols, "_hi", "_p", (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_k_in"))
    inside = values.withColumn("_hi", hi).join(targets, [*gcols, "_hi"])
    fine = inside.groupBy(*gcols, "_p", "_k_in", value_col).agg(F.count(F.lit(1)).alias("_m"))
    w2 = Window.partitionBy(*gcols, "_p").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("_cum2", F.sum("_m").over(w2))
    picked = fine.filter((F.col("_cum2") - F.col("_m") < F.col("_k_in")) & (F.col("_k_in") <= F.col("_cum2")))
    return picked.groupBy(*gcols).agg(
        *[F.max(F.when(F.col("_p") == p, F.col(value_col))).alias(f"p{p}") for p in percentiles])


def run_latency(task_rows: DataFrame) -> DataFrame:
    """Exact latency distribution per run: finished, p50, p90, p99, max_s (seconds)."""
    lat = latencies(task_rows)
    pct = exact_percentiles(lat, ["run_id"], "latency_us", LATENCY_PERCENTILES)
    basic = lat.groupBy("run_id").agg(F.count(F.lit(1)).alias("finished"), F.max("latency_us").alias("_max"))
    sec = [(F.col(f"p{p}") / F.lit(1_000_000.0)).cast("double").alias(f"p{p}") for p in LATENCY_PERCENTILES]
    return basic.join(pct, "run_id").select(
        "run_id", "finished", *sec, (F.col("_max") / F.lit(1_000_000.0)).cast("double").alias("max_s"))


def approx_latency_quantiles(task_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-run latency percentiles from a mergeable quantile sketch (no sort of all tasks)."""
    lat = latencies(task_rows).withColumn("latency_s", F.col("latency_us") / F.lit(1_000_000.0))
    q = F.percentile_approx("latency_s", [p / 100 for p in LATENCY_PERCENTILES], accuracy)
    return lat.groupBy("run_id").agg(q.alias("_q")).select(
        "run_id", *[F.col("_q")[i].cast("double").alias(f"p{p}") for i, p in enumerate(LATENCY_PERCENTILES)])


def outcome_by_extension(task_rows: DataFrame) -> DataFrame:
    """Finished tasks by URL file extension: tasks, success, unavailable, error."""
    t = classified(finished_tasks(task_rows)).withColumn("extension", url_extension("url"))
    return t.groupBy("extension").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("class") == "success").alias("success"),
        F.count_if(F.col("class") == "unavailable").alias("unavailable"),
        F.count_if(F.col("class") == "error").alias("error"),
    )


def flaky_urls(task_rows: DataFrame) -> DataFrame:
    """URLs whose finished tasks fall into two or more outcome classes."""
    t = classified(finished_tasks(task_rows))
    per_class = t.groupBy("url", "class").agg(F.count(F.lit(1)).alias("_n"))
    return (per_class.groupBy("url")
            .agg(F.sum("_n").cast("bigint").alias("n_tasks"), F.array_sort(F.collect_list("class")).alias("classes"))
            .filter(F.size("classes") >= 2))


def classify_tasks(task_rows: DataFrame) -> DataFrame:
    return classified(task_rows).select("run_id", "ord", "result", "class")


def captions_rows(task_rows: DataFrame) -> DataFrame:
    """CSV rows of finished tasks with a result: ``run_id, ord, ImageID, Caption, finished_at``."""
    t = task_rows.filter(F.col("finished_at").isNotNull() & F.col("result").isNotNull())
    stripped = strip_text("url")
    iid = image_id(stripped)
    return t.select("run_id", "ord",
                    F.when(iid != F.lit(""), iid).otherwise(stripped).alias("ImageID"),
                    F.col("result").alias("Caption"), "finished_at")


def unfinished_lines(manifest: DataFrame, run_log: DataFrame) -> DataFrame:
    """Manifest lines each run still has to caption: ``run_id, ord, url``.

    A line is finished for a run when some row of that run and ord has a
    finish time (crashed tasks included).  The finished ords of a run are kept as
    bits, 64 to a number, and brought to the manifest lines.  Each line then
    gives a row for every run whose bit isn't set, so the rows of the result are
    made where they are written and never shuffled.
    """
    bit = F.expr("shiftleft(1L, CAST(ord & 63 AS INT))")
    done = (run_log.filter(F.col("finished_at").isNotNull() & F.col("run_id").isNotNull())
            .groupBy("run_id", F.shiftright("ord", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
            .groupBy("_word").agg(F.map_from_entries(F.collect_list(F.struct("run_id", "_bits"))).alias("_done")))
    lines = manifest.select("ord", "url", F.shiftright("ord", 6).alias("_word")).join(done, "_word", "left")
    finished = F.coalesce(F.col("_done")[F.col("run_id")], F.lit(0).cast("bigint")).bitwiseAND(bit)
    return (lines.crossJoin(F.broadcast(run_log.select("run_id").distinct()))
            .filter(finished == 0).select("run_id", "ord", "url"))


def merge_task_versions(versions: DataFrame) -> DataFrame:
    """Reduce logged versions of task rows (as produced by :func:`tasks`) to one row per task.

    The representative row is a ``min`` and the time bounds are ``min``/``max``,
    so merging versions in any order, or the same version twice, gives the
    same task table as :func:`tasks` over all the rows at once.
    """
    rep = F.struct(
        F.col("finished_at").isNull().alias("_f_null"), F.col("finished_at"),
        F.col("result").isNull().alias("_r_null"), F.col("result"),
        F.col("submitted_at"), F.col("worker").isNull().alias("_w_null"), F.col("worker"), F.col("url"),
    )
    agg = versions.groupBy(*TASK_KEY).agg(
        F.min(rep).alias("_rep"),
        F.min("first_submitted_at").alias("first_submitted_at"),
        F.max("last_finished_at").alias("last_finished_at"),
        F.max("last_submitted_at").alias("last_submitted_at"),
        F.max("n_rows").alias("n_rows"),
    )
    return agg.select(*TASK_KEY, "_rep.url", "_rep.result", "_rep.submitted_at", "_rep.finished_at",
                      "_rep.worker", "first_submitted_at", "last_finished_at", "last_submitted_at", "n_rows")


def worker_throughput(task_rows: DataFrame) -> DataFrame:
    """Per run and worker: finished tasks, successes, mean latency and successes per second.

    The rate is successes over the seconds from the worker's first submission
    to its last finish in the run, NULL when that span is 0.
    """
    t = classified(finished_tasks(task_rows)).filter(F.col("worker").isNotNull())
    per_worker = t.groupBy("run_id", "worker").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count_if(F.col("class") == "success").alias("success"),
        F.avg((micros("finished_at") - micros("submitted_at")) / F.lit(1_000_000.0)).alias("mean_latency_s"),
        F.min("submitted_at").alias("_first"), F.max("finished_at").alias("_last"))
    span = seconds_between("_last", "_first")
    return per_worker.select(
        "run_id", "worker", "finished", "success", F.col("mean_latency_s").cast("double").alias("mean_latency_s"),
        F.when(span != 0, F.col("success") / span).cast("double").alias("images_per_s"))
