"""Node metrics: sample cleaning, counter rates, as-of alignment and utilisation.

Samples are ``metric, labels MAP<STRING,STRING>, ts, value``.  A series is a
metric with its full label set; maps cannot be grouped in Spark, so every job
first derives a text key with the labels sorted by key.  Steps are the
multiples of the step width (15 s) between the earliest and latest sample.
Each sample is copied only to the few steps it can affect (4 for a one-minute
rate window, up to 20 for a five-minute as-of lookback), so every step is a
plain grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CPU_METRIC = "node_cpu_seconds_total"
MEM_AVAILABLE_METRIC = "node_memory_MemAvailable_bytes"
MEM_TOTAL_METRIC = "node_memory_MemTotal_bytes"

DEFAULT_STEP_S = 15
RATE_WINDOW_S = 60
LOOKBACK_S = 300
SCRAPE_INTERVAL_S = 5

_US = 1_000_000


def series_key(metric: str | Column = "metric", labels: str | Column = "labels") -> Column:
    """``metric{k1="v1",k2="v2"}`` with labels sorted by key in binary order."""
    m = F.col(metric) if isinstance(metric, str) else metric
    lab = F.col(labels) if isinstance(labels, str) else labels
    pairs = F.transform(F.array_sort(F.map_entries(lab)),
                        lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"')))
    return F.concat(m, F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def select_series(samples: DataFrame, metric: str, labels: dict[str, str] | None = None,
                  start=None, end=None) -> DataFrame:
    """Samples of one metric whose labels include ``labels`` exactly, with ``start < ts <= end``.

    Bounds are timestamps or timestamp columns; either may be None.  Filters on ``metric`` and ``ts`` reach the
    Parquet scan; label tests run on the map column.
    """
    cond = F.col("metric") == F.lit(metric)
    for key, value in (labels or {}).items():
        cond = cond & (F.col("labels")[key] == F.lit(value))
    if start is not None:
        cond = cond & (F.col("ts") > (start if isinstance(start, Column) else F.lit(start)))
    if end is not None:
        cond = cond & (F.col("ts") <= (end if isinstance(end, Column) else F.lit(end)))
    return samples.filter(cond)


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """One row per series and ts with the largest value: ``series, metric, instance, cpu, mode, ts, value, n_rows``."""
    keyed = samples.select(series_key().alias("series"), "metric",
                           F.col("labels")["instance"].alias("instance"), F.col("labels")["cpu"].alias("cpu"),
                           F.col("labels")["mode"].alias("mode"), "ts", "value")
    return keyed.groupBy("series", "ts").agg(
        F.first("metric").alias("metric"), F.first("instance").alias("instance"), F.first("cpu").alias("cpu"),
        F.first("mode").alias("mode"), F.max("value").alias("value"), F.count(F.lit(1)).alias("n_rows"))


def step_bounds(samples: DataFrame, step_s: int = DEFAULT_STEP_S) -> tuple[int, int] | None:
    """First and last step (epoch microseconds) inside [earliest ts, latest ts]; None without samples.

    Only these two numbers reach the driver.
    """
    row = samples.agg(F.unix_micros(F.min("ts")).alias("lo"), F.unix_micros(F.max("ts")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    step = step_s * _US
    return -(-row["lo"] // step) * step, (row["hi"] // step) * step


def _with_bounds(rows: DataFrame, bounds: tuple[int, int] | None) -> DataFrame:
    if bounds is None:
        return rows.withColumns({"_t0": F.lit(0).cast("bigint"), "_t1": F.lit(-1).cast("bigint")})
    return rows.withColumns({"_t0": F.lit(bounds[0]).cast("bigint"), "_t1": F.lit(bounds[1]).cast("bigint")})


# Length of the time chunks a series is cut into for neighbour lookups (one hour).
CHUNK_US = 3600 * _US


def with_neighbours(rows: DataFrame, keys: tuple[str, ...] = ("series",), value_col: str | None = "value",
                    chunk_us: int = CHUNK_US) -> DataFrame:
    """Add ``prev_ts``, ``prev_value`` and ``next_ts``: the neighbours of each row in ts order within ``keys``.

    ``ts`` must be unique within ``keys``.  Rows are cut into hourly chunks, so
    the lag/lead windows run per (key, chunk) and one long or hot series is
    spread over many tasks; the neighbours across chunk edges come from a
    small table of each chunk's first and last row, ordered per key.
    """
    key_cols = list(keys)
    val = F.col(value_col) if value_col else F.lit(None).cast("double")
    chunked = rows.withColumn("_chunk", F.floor(F.unix_micros("ts") / F.lit(chunk_us)).cast("bigint"))
    inside = Window.partitionBy(*key_cols, "_chunk").orderBy("ts")
    chunked = chunked.withColumns({"_lag_ts": F.lag("ts").over(inside), "_lag_v": F.lag(val).over(inside),
                                   "_lead_ts": F.lead("ts").over(inside)})
    edges = chunked.groupBy(*key_cols, "_chunk").agg(
        F.min(F.struct(F.col("ts"), val.alias("v"))).alias("_first"),
        F.max(F.struct(F.col("ts"), val.alias("v"))).alias("_last"))
    across = Window.partitionBy(*key_cols).orderBy("_chunk")
    edges = edges.select(*key_cols, "_chunk", F.lag("_last").over(across).alias("_before"),
                         F.lead("_first").over(across).alias("_after"))
    joined = chunked.join(edges, [*key_cols, "_chunk"])
    return joined.withColumns({
        "prev_ts": F.coalesce("_lag_ts", "_before.ts"),
        "prev_value": F.when(F.col("_lag_ts").isNotNull(), F.col("_lag_v")).otherwise(F.col("_before.v")),
        "next_ts": F.coalesce("_lead_ts", "_after.ts"),
    }).drop("_chunk", "_lag_ts", "_lag_v", "_lead_ts", "_before", "_after")


def with_previous(series_rows: DataFrame) -> DataFrame:
    """Add the previous sample's ts and value within each series."""
    return with_neighbours(series_rows).drop("next_ts")


def counter_rate(clean: DataFrame, bounds: tuple[int, int] | None, step_s: int = DEFAULT_STEP_S,
                 window_s: int = RATE_WINDOW_S) -> DataFrame:
    """Per-second increase of each counter over the trailing window, reset-corrected and extrapolated.

    ``clean`` is deduplicated samples of counter series.  Each sample is copied
    to the steps T with ``T - window < ts <= T``; a decrease counts toward T
    only when the sample before it is inside the same window.
    """
    step, win = step_s * _US, window_s * _US
    rows = with_previous(clean).withColumn("_ts", F.unix_micros("ts"))
    rows = rows.withColumn("_prev_us", F.unix_micros("prev_ts"))
    rows = _with_bounds(rows, bounds)
    first = (F.ceil(F.col("_ts") / F.lit(step)) * F.lit(step)).cast("bigint")
    n_steps = -(-window_s // step_s)
    steps = F.explode(F.array(*[first + F.lit(k * step) for k in range(n_steps)])).alias("_t")
    copied = rows.select("series", "instance", "cpu", "mode", "_ts", "value", "_prev_us", "prev_value", "_t0", "_t1",
                         steps)
    copied = copied.filter((F.col("_t") < F.col("_ts") + F.lit(win)) & (F.col("_t") >= F.col("_t0"))
                           & (F.col("_t") <= F.col("_t1")))
    reset = F.when((F.col("value") < F.col("prev_value")) & (F.col("_prev_us") > F.col("_t") - F.lit(win)),
                   F.col("prev_value")).otherwise(F.lit(0.0))
    per_step = copied.groupBy("series", "instance", "cpu", "mode", "_t").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("_ts", "value")).alias("_first"),
        F.max(F.struct("_ts", "value")).alias("_last"),
        F.sum(reset).alias("_resets"))
    per_step = per_step.filter(F.col("_n") >= 2)
    return per_step.select("series", "instance", "cpu", "mode", F.timestamp_micros("_t").alias("step"),
                           _extrapolated_rate(window_s).alias("rate"))


def _extrapolated_rate(window_s: int) -> Column:
    t_first = F.col("_first._ts") / F.lit(float(_US))
    t_last = F.col("_last._ts") / F.lit(float(_US))
    v_first, v_last = F.col("_first.value"), F.col("_last.value")
    t = F.col("_t") / F.lit(float(_US))
    delta = v_last - v_first + F.col("_resets")
    span = t_last - t_first
    gap = span / (F.col("_n") - F.lit(1))
    head0 = t_first - (t - F.lit(float(window_s)))
    head1 = F.when(head0 >= F.lit(1.1) * gap, gap / F.lit(2.0)).otherwise(head0)
    head = F.when((delta > 0) & (v_first >= 0), F.least(head1, span * v_first / delta)).otherwise(head1)
    tail0 = t - t_last
    tail = F.when(tail0 >= F.lit(1.1) * gap, gap / F.lit(2.0)).otherwise(tail0)
    return (delta * (span + head + tail) / span / F.lit(float(window_s))).cast("double")


def cpu_usage(rates: DataFrame) -> DataFrame:
    """``100 - 100 * mean idle rate`` over the CPUs of each instance and step; not clamped."""
    idle = rates.filter(F.col("mode") == "idle")
    return idle.groupBy("instance", "step").agg(
        (F.lit(100.0) - F.lit(100.0) * F.avg("rate")).alias("cpu_pct"))


def align_samples(clean: DataFrame, bounds: tuple[int, int] | None, step_s: int = DEFAULT_STEP_S,
                  lookback_s: int = LOOKBACK_S) -> DataFrame:
    """At each step, the latest sample of each series within the lookback: ``series, metric, instance, step, ts, value``.

    A sample answers every step from its own ts up to (not including) the next
    sample's ts or the end of the lookback, whichever is first.  Samples that
    answer no step are dropped before the steps are generated.
    """
    step, look = step_s * _US, lookback_s * _US
    neighbours = with_neighbours(clean).drop("prev_ts", "prev_value")
    rows = _with_bounds(neighbours.withColumn("_next", F.unix_micros("next_ts")), bounds)
    ts = F.unix_micros("ts")
    end = F.least(F.coalesce(F.col("_next"), ts + F.lit(look)), ts + F.lit(look)) - F.lit(1)
    lo = F.greatest((F.ceil(ts / F.lit(step)) * F.lit(step)).cast("bigint"), F.col("_t0"))
    hi = F.least((F.floor(end / F.lit(step)) * F.lit(step)).cast("bigint"), F.col("_t1"))
    ranged = rows.select("series", "metric", "instance", "ts", "value", lo.alias("_lo"), hi.alias("_hi"))
    ranged = ranged.filter(F.col("_lo") <= F.col("_hi"))
    exploded = ranged.select("series", "metric", "instance", "ts", "value",
                             F.explode(F.sequence("_lo", "_hi", F.lit(step))).alias("_t"))
    return exploded.select("series", "metric", "instance", F.timestamp_micros("_t").alias("step"), "ts", "value")


def memory_usage(aligned: DataFrame) -> DataFrame:
    """``100 * (1 - mean available / mean total)`` per instance and step with both; NULL for a zero total."""
    per = aligned.groupBy("instance", "step").agg(
        F.avg(F.when(F.col("metric") == MEM_AVAILABLE_METRIC, F.col("value"))).alias("_a"),
        F.avg(F.when(F.col("metric") == MEM_TOTAL_METRIC, F.col("value"))).alias("_m"))
    per = per.filter(F.col("_a").isNotNull() & F.col("_m").isNotNull())
    return per.select("instance", "step",
                      (F.lit(100.0) * (F.lit(1.0) - F.try_divide("_a", "_m"))).cast("double").alias("mem_pct"))


def memory_peak(mem: DataFrame) -> DataFrame:
    """Per instance: highest RAM use, the first step reaching it, and the number of steps with a value."""
    valued = mem.filter(F.col("mem_pct").isNotNull())
    per = valued.groupBy("instance").agg(
        F.max(F.struct(F.col("mem_pct"), F.negative(F.unix_micros("step")).alias("_neg"))).alias("_peak"),
        F.count(F.lit(1)).alias("steps"))
    return per.select("instance", F.col("_peak.mem_pct").alias("peak_pct"),
                      F.timestamp_micros(F.negative(F.col("_peak._neg"))).alias("peak_step"), "steps")


def counter_resets(clean_counters: DataFrame) -> DataFrame:
    """Per counter series: distinct sample times, resets (drops in value) and the first reset time."""
    rows = with_previous(clean_counters)
    is_reset = F.col("value") < F.col("prev_value")
    return rows.groupBy("series", "instance", "cpu", "mode").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(is_reset).alias("resets"),
        F.min(F.when(is_reset, F.col("ts"))).alias("first_reset"))


def cpu_mode_share(clean_counters: DataFrame) -> DataFrame:
    """Seconds per instance and mode summed over CPUs (resets corrected) and their share of the instance."""
    rows = with_previous(clean_counters)
    inc = (F.when(F.col("prev_value").isNull(), F.lit(0.0))
           .when(F.col("value") < F.col("prev_value"), F.col("value"))
           .otherwise(F.col("value") - F.col("prev_value")))
    per = rows.groupBy("instance", "mode").agg(F.sum(inc).alias("seconds"))
    total = F.sum("seconds").over(Window.partitionBy("instance"))
    return per.select("instance", "mode", "seconds",
                      F.when(total != 0, F.lit(100.0) * F.col("seconds") / total).cast("double").alias("pct"))


def scrape_gaps(samples: DataFrame, interval_s: float = SCRAPE_INTERVAL_S) -> DataFrame:
    """Stretches longer than 1.5 scrape intervals in which an instance reported nothing."""
    times = samples.select(F.col("labels")["instance"].alias("instance"), "ts").distinct()
    pairs = with_neighbours(times, ("instance",), None).select(
        "instance", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"))
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(float(_US))
    gaps = pairs.filter(F.col("gap_start").isNotNull()).withColumn("seconds", seconds.cast("double"))
    gaps = gaps.filter(F.col("seconds") > F.lit(1.5 * interval_s))
    return gaps.select("instance", "gap_start", "gap_end", "seconds",
                       (F.round(F.col("seconds") / F.lit(float(interval_s))) - F.lit(1)).cast("bigint").alias("missed"))


def utilisation(cpu: DataFrame, mem: DataFrame) -> DataFrame:
    """CPU and RAM percent per instance and step; either may be NULL."""
    return cpu.join(mem, ["instance", "step"], "full_outer").select("instance", "step", "cpu_pct", "mem_pct")


def host_of_instance(instance: str | Column = "instance") -> Column:
    """The host part of an ``host:port`` instance label (text before the last ':')."""
    c = F.col(instance) if isinstance(instance, str) else instance
    return F.when(F.instr(c, ":") > 0, F.regexp_extract(c, r"^(.*):[^:]*$", 1)).otherwise(c)


def node_reboots(clean_counters: DataFrame) -> DataFrame:
    """Reboot times of each instance: scrape times at which any of its CPU counters fell.

    Output: ``instance, reboot_at, series_reset`` (how many counter series fell at that time).
    """
    rows = with_previous(clean_counters)
    resets = rows.filter(F.col("value") < F.col("prev_value"))
    return resets.groupBy("instance", F.col("ts").alias("reboot_at")).agg(
        F.count(F.lit(1)).alias("series_reset"))


def tasks_in_flight(reboots: DataFrame, task_rows: DataFrame) -> DataFrame:
    """For each reboot, the tasks on that host submitted before it and not finished before it.

    Each task meets its host's reboots as one list, and only the reboots that
    interrupted it (submitted by then, not finished by then) become rows.
    """
    hosts = reboots.groupBy(host_of_instance("instance").alias("host")).agg(
        F.collect_list(F.struct("instance", "reboot_at")).alias("reboots"))
    tasks = task_rows.filter(F.col("worker").isNotNull()).select(
        F.col("worker").alias("host"), "run_id", "submitted_at", "finished_at")
    interrupted = F.filter("reboots", lambda r: (F.col("submitted_at") <= r["reboot_at"]) & (
        F.col("finished_at").isNull() | (F.col("finished_at") > r["reboot_at"])))
    hit = tasks.join(hosts, "host").select("run_id", F.explode(interrupted).alias("reboot")).select("run_id", "reboot.*")
    per_reboot = hit.groupBy("instance", "reboot_at").agg(
        F.count(F.lit(1)).alias("tasks_in_flight"), F.array_sort(F.collect_set("run_id")).alias("runs"))
    return (reboots.join(per_reboot, ["instance", "reboot_at"], "left")
            .select("instance", "reboot_at", "series_reset",
                    F.coalesce("tasks_in_flight", F.lit(0)).cast("bigint").alias("tasks_in_flight"),
                    F.coalesce("runs", F.array().cast("array<string>")).alias("runs")))
