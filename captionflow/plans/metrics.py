"""Monitoring jobs over ``node_samples``: the dashboard's CPU and RAM panels and sample checks.

Each function takes a session and the folder holding the tables.  ``*_SQL``
constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as ops
from ..operators import runs as run_ops
from ..session import table_path
from .sql import TASKS_SQL

# The idle-CPU selection: metric, label and look-back from the latest sample.
SELECT_METRIC = ops.CPU_METRIC
SELECT_LABEL = ("mode", "idle")
SELECT_RANGE_S = 3600


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "node_samples"))


def _clean(samples: DataFrame, *metrics: str) -> DataFrame:
    if metrics:
        samples = samples.filter(F.col("metric").isin(*metrics))
    return ops.dedupe_samples(samples)


def dedupe_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per series and time, with a stable text key per series."""
    return ops.dedupe_samples(_samples(spark, base_dir)).select("series", "metric", "ts", "value", "n_rows")


_SERIES_SQL = """metric || '{' || array_to_string(list_transform(list_sort(map_entries(labels)),
    lambda e: e.key || '="' || e.value || '"'), ',') || '}'"""

_CLEAN_SQL = f"""
SELECT {_SERIES_SQL} AS series, any_value(metric) AS metric, any_value(labels['instance']) AS instance,
       any_value(labels['cpu']) AS cpu, any_value(labels['mode']) AS mode, ts, max(value) AS value,
       count(*) AS n_rows
FROM node_samples GROUP BY series, ts
"""

DEDUPE_SAMPLES_SQL = f"SELECT series, metric, ts, value, n_rows FROM ({_CLEAN_SQL})"


def select_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Idle CPU samples of the last hour of data, exact repeats once."""
    samples = _samples(spark, base_dir)
    end_us = samples.agg(F.unix_micros(F.max("ts")).alias("_end")).first()["_end"]
    label, wanted = SELECT_LABEL
    if end_us is None:
        picked = ops.select_series(samples, SELECT_METRIC, {label: wanted})
    else:
        end = F.timestamp_micros(F.lit(end_us))
        start = F.timestamp_micros(F.lit(end_us - SELECT_RANGE_S * 1_000_000))
        picked = ops.select_series(samples, SELECT_METRIC, {label: wanted}, start, end)
    distinct = picked.select(ops.series_key().alias("_series"), F.col("labels")["instance"].alias("instance"),
                             F.col("labels")["cpu"].alias("cpu"), "ts", "value").distinct()
    return distinct.select("instance", "cpu", "ts", "value")


SELECT_SERIES_SQL = f"""
SELECT instance, cpu, ts, value FROM (
  SELECT DISTINCT {_SERIES_SQL} AS s, labels['instance'] AS instance, labels['cpu'] AS cpu, ts, value
  FROM node_samples
  WHERE metric = 'node_cpu_seconds_total' AND labels['mode'] = 'idle'
    AND ts > (SELECT max(ts) FROM node_samples) - INTERVAL 3600 SECOND AND ts <= (SELECT max(ts) FROM node_samples))
"""


def _rates(spark: SparkSession, base_dir: str) -> DataFrame:
    samples = _samples(spark, base_dir)
    return ops.counter_rate(_clean(samples, ops.CPU_METRIC), ops.step_bounds(samples))


def counter_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-second increase of every CPU counter over the trailing minute, at every step."""
    return _rates(spark, base_dir).select("instance", "cpu", "mode", "step", "rate")


_STEPS_SQL = """
SELECT unnest(generate_series(
  make_timestamp(CAST(ceil(epoch_us(min(ts)) / 15000000) * 15000000 AS BIGINT)),
  make_timestamp(CAST(floor(epoch_us(max(ts)) / 15000000) * 15000000 AS BIGINT)), INTERVAL 15 SECOND))::TIMESTAMPTZ
  AS t FROM node_samples
"""

_RATE_SQL = f"""
WITH c AS (SELECT *, lag(ts) OVER w AS pts, lag(value) OVER w AS pv FROM ({_CLEAN_SQL})
           WHERE metric = 'node_cpu_seconds_total' WINDOW w AS (PARTITION BY series ORDER BY ts)),
s AS ({_STEPS_SQL}),
j AS (SELECT c.*, s.t FROM c JOIN s ON c.ts > s.t - INTERVAL 60 SECOND AND c.ts <= s.t),
g AS (SELECT series, any_value(instance) AS instance, any_value(cpu) AS cpu, any_value(mode) AS mode, t,
        count(*) AS n, epoch_us(min(ts)) / 1e6 AS tf, epoch_us(max(ts)) / 1e6 AS tl,
        arg_min(value, ts) AS vf, arg_max(value, ts) AS vl,
        sum(CASE WHEN value < pv AND pts > t - INTERVAL 60 SECOND THEN pv ELSE 0 END) AS resets,
        epoch_us(t) / 1e6 AS tt
      FROM j GROUP BY series, t HAVING count(*) >= 2),
h AS (SELECT *, vl - vf + resets AS delta, tl - tf AS span, (tl - tf) / (n - 1) AS gap FROM g),
e AS (SELECT *, CASE WHEN tf - (tt - 60) >= 1.1 * gap THEN gap / 2 ELSE tf - (tt - 60) END AS head0,
             CASE WHEN tt - tl >= 1.1 * gap THEN gap / 2 ELSE tt - tl END AS tail FROM h)
SELECT instance, cpu, mode, t AS step,
  delta * (span + CASE WHEN delta > 0 AND vf >= 0 THEN least(head0, span * vf / delta) ELSE head0 END + tail)
    / span / 60 AS rate
FROM e
"""

COUNTER_RATE_SQL = _RATE_SQL


def cpu_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU use in percent per instance and step."""
    return ops.cpu_usage(_rates(spark, base_dir))


CPU_USAGE_SQL = f"""
SELECT instance, step, 100 - 100 * avg(rate) AS cpu_pct FROM ({_RATE_SQL}) WHERE mode = 'idle'
GROUP BY instance, step
"""


def _aligned(spark: SparkSession, base_dir: str) -> DataFrame:
    samples = _samples(spark, base_dir)
    clean = _clean(samples, ops.MEM_AVAILABLE_METRIC, ops.MEM_TOTAL_METRIC)
    return ops.align_samples(clean, ops.step_bounds(samples))


def align_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest sample of each memory series within five minutes of every step."""
    return _aligned(spark, base_dir).select("metric", "instance", "step", "ts", "value")


_ALIGN_SQL = f"""
WITH c AS (SELECT * FROM ({_CLEAN_SQL})
           WHERE metric IN ('node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes')),
s AS ({_STEPS_SQL})
SELECT any_value(metric) AS metric, any_value(instance) AS instance, s.t AS step,
       max(c.ts) AS ts, arg_max(value, c.ts) AS value
FROM c JOIN s ON c.ts > s.t - INTERVAL 300 SECOND AND c.ts <= s.t GROUP BY series, s.t
"""

ALIGN_SAMPLES_SQL = _ALIGN_SQL


def _memory(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.memory_usage(_aligned(spark, base_dir))


def memory_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """RAM use in percent per instance and step."""
    return _memory(spark, base_dir)


_MEMORY_SQL = f"""
SELECT instance, step, 100 * (1 - a / nullif(m, 0)) AS mem_pct FROM (
  SELECT instance, step, avg(value) FILTER (WHERE metric = 'node_memory_MemAvailable_bytes') AS a,
         avg(value) FILTER (WHERE metric = 'node_memory_MemTotal_bytes') AS m
  FROM ({_ALIGN_SQL}) GROUP BY instance, step) WHERE a IS NOT NULL AND m IS NOT NULL
"""

MEMORY_USAGE_SQL = _MEMORY_SQL


def memory_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest RAM use of every instance and the first step it occurred."""
    return ops.memory_peak(_memory(spark, base_dir))


MEMORY_PEAK_SQL = f"""
SELECT instance, max(mem_pct) AS peak_pct, arg_min(step, (-mem_pct, step)) AS peak_step, count(*) AS steps
FROM ({_MEMORY_SQL}) WHERE mem_pct IS NOT NULL GROUP BY instance
"""


def utilisation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU and RAM percent per instance and step, as the dashboard's two panels show them."""
    return ops.utilisation(cpu_usage(spark, base_dir), _memory(spark, base_dir))


UTILISATION_REPORT_SQL = f"""
SELECT coalesce(c.instance, m.instance) AS instance, coalesce(c.step, m.step) AS step, cpu_pct, mem_pct
FROM ({CPU_USAGE_SQL}) c FULL OUTER JOIN ({_MEMORY_SQL}) m ON c.instance = m.instance AND c.step = m.step
"""


def counter_resets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resets of every CPU counter series with the time of the first one."""
    clean = _clean(_samples(spark, base_dir), ops.CPU_METRIC)
    return ops.counter_resets(clean).select("instance", "cpu", "mode", "samples", "resets", "first_reset")


COUNTER_RESETS_SQL = f"""
WITH c AS (SELECT *, lag(value) OVER (PARTITION BY series ORDER BY ts) AS pv FROM ({_CLEAN_SQL})
           WHERE metric = 'node_cpu_seconds_total')
SELECT any_value(instance) AS instance, any_value(cpu) AS cpu, any_value(mode) AS mode, count(*) AS samples,
       count_if(value < pv) AS resets, min(ts) FILTER (WHERE value < pv) AS first_reset
FROM c GROUP BY series
"""


def scrape_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missed scrapes: stretches longer than 1.5 intervals without any sample of a node."""
    return ops.scrape_gaps(_samples(spark, base_dir))


SCRAPE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT labels['instance'] AS instance, ts FROM node_samples),
p AS (SELECT instance, lag(ts) OVER (PARTITION BY instance ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT instance, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS seconds,
       (round(seconds / 5) - 1)::BIGINT AS missed
FROM p WHERE gap_start IS NOT NULL AND seconds > 7.5
"""


def cpu_mode_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of CPU time per mode and node over the whole span, resets corrected."""
    return ops.cpu_mode_share(_clean(_samples(spark, base_dir), ops.CPU_METRIC))


CPU_MODE_SHARE_SQL = f"""
WITH c AS (SELECT *, lag(value) OVER (PARTITION BY series ORDER BY ts) AS pv FROM ({_CLEAN_SQL})
           WHERE metric = 'node_cpu_seconds_total'),
s AS (SELECT instance, mode, sum(CASE WHEN pv IS NULL THEN 0 WHEN value < pv THEN value ELSE value - pv END) AS seconds
      FROM c GROUP BY instance, mode)
SELECT instance, mode, seconds,
  CASE WHEN sum(seconds) OVER (PARTITION BY instance) <> 0
       THEN 100 * seconds / sum(seconds) OVER (PARTITION BY instance) END AS pct
FROM s
"""


def cpu_vs_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host and minute: mean CPU use next to the captions finished successfully there."""
    cpu = cpu_usage(spark, base_dir).withColumns({
        "host": ops.host_of_instance("instance"),
        "minute": F.date_trunc("minute", "step")})
    per_minute = cpu.groupBy("host", "minute").agg(F.avg("cpu_pct").alias("cpu_pct"))
    tasks = run_ops.classified(run_ops.tasks(spark.read.parquet(table_path(base_dir, "run_log"))))
    done = (tasks.filter((F.col("class") == "success") & F.col("worker").isNotNull())
            .groupBy(F.col("worker").alias("host"), F.date_trunc("minute", "finished_at").alias("minute"))
            .agg(F.count(F.lit(1)).alias("successes")))
    return (per_minute.join(done, ["host", "minute"], "left")
            .select("host", "minute", "cpu_pct", F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes")))


def write_utilisation_report(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the per-node, per-step CPU and RAM report as a Parquet table."""
    utilisation_report(spark, base_dir).write.mode("overwrite").parquet(out_path)


CPU_VS_THROUGHPUT_SQL = f"""
WITH c AS (SELECT regexp_extract(instance, '^(.*):[^:]*$', 1) AS h0, instance, date_trunc('minute', step) AS minute,
                  cpu_pct FROM ({CPU_USAGE_SQL})),
m AS (SELECT CASE WHEN contains(instance, ':') THEN h0 ELSE instance END AS host, minute, avg(cpu_pct) AS cpu_pct
      FROM c GROUP BY ALL),
t AS (SELECT worker AS host, date_trunc('minute', finished_at) AS minute, count(*) AS n FROM ({TASKS_SQL})
      WHERE finished_at IS NOT NULL AND result IS NOT NULL AND result <> 'URL Unavailable'
        AND NOT contains(result, 'ERROR') AND worker IS NOT NULL GROUP BY ALL)
SELECT m.host, m.minute, m.cpu_pct, coalesce(t.n, 0)::BIGINT AS successes FROM m LEFT JOIN t USING (host, minute)
"""


def node_reboots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node, reboot times inferred from CPU counter resets, with the tasks and runs in flight at each."""
    clean = _clean(_samples(spark, base_dir), ops.CPU_METRIC)
    tasks = run_ops.tasks(spark.read.parquet(table_path(base_dir, "run_log")))
    return ops.tasks_in_flight(ops.node_reboots(clean), tasks)


NODE_REBOOTS_SQL = f"""
WITH c AS (SELECT *, lag(value) OVER (PARTITION BY series ORDER BY ts) AS pv FROM ({_CLEAN_SQL})
           WHERE metric = 'node_cpu_seconds_total'),
r AS (SELECT instance, ts AS reboot_at, count(*) AS series_reset FROM c WHERE value < pv GROUP BY instance, ts),
h AS (SELECT *, CASE WHEN contains(instance, ':') THEN regexp_extract(instance, '^(.*):[^:]*$', 1)
                     ELSE instance END AS host FROM r),
t AS (SELECT * FROM ({TASKS_SQL}) WHERE worker IS NOT NULL),
f AS (SELECT h.instance, h.reboot_at, count(*) AS n, list_sort(list(DISTINCT t.run_id)) AS runs
      FROM h JOIN t ON t.worker = h.host AND t.submitted_at <= h.reboot_at
                   AND (t.finished_at IS NULL OR t.finished_at > h.reboot_at)
      GROUP BY h.instance, h.reboot_at)
SELECT r.instance, r.reboot_at, r.series_reset, coalesce(f.n, 0)::BIGINT AS tasks_in_flight,
       coalesce(f.runs, []::VARCHAR[]) AS runs
FROM r LEFT JOIN f USING (instance, reboot_at)
"""
