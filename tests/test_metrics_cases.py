"""Counter rate, CPU and memory percent on hand-built samples with resets, gaps and late starts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from captionflow.operators import metrics as ops

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)  # a whole minute, so T = 60 s is a step


def _samples(spark, rows):
    data = [(m, labels, T0 + dt.timedelta(seconds=s), float(v)) for m, labels, s, v in rows]
    return spark.createDataFrame(data, "metric string, labels map<string,string>, ts timestamp, value double")


def _cpu(instance, cpu):
    return {"instance": instance, "cpu": str(cpu), "mode": "idle", "job": "node"}


@pytest.fixture()
def cpu_samples(spark):
    rows = []
    for t in range(5, 61, 5):
        rows.append((ops.CPU_METRIC, _cpu("a", 0), t, 100 + 0.75 * t))
        rows.append((ops.CPU_METRIC, _cpu("a", 1), t, 100 + 0.25 * t))
    rows += [(ops.CPU_METRIC, _cpu("b", 0), t, v) for t, v in ((15, 100), (30, 110), (45, 5), (60, 15))]
    rows += [(ops.CPU_METRIC, _cpu("c", 0), 60, 9)]
    rows += [(ops.CPU_METRIC, _cpu("d", 0), t, v) for t, v in ((50, 100), (55, 104), (60, 108))]
    # a made-up repeat of one sample with a smaller value: the larger one counts
    rows += [(ops.CPU_METRIC, _cpu("b", 0), 30, 1)]
    return _samples(spark, rows)


def test_counter_rates_at_sixty_seconds(spark, cpu_samples):
    clean = ops.dedupe_samples(cpu_samples)
    t60 = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) + 60_000_000
    rates = ops.counter_rate(clean, (t60, t60))
    at60 = {(r.instance, r.cpu): r.rate for r in
            rates.filter(F.col("step") == F.lit(T0 + dt.timedelta(seconds=60))).collect()}
    assert at60[("a", "0")] == pytest.approx(0.75)
    assert at60[("a", "1")] == pytest.approx(0.25)
    assert at60[("b", "0")] == pytest.approx(0.555556, rel=1e-5)
    assert ("c", "0") not in at60
    assert at60[("d", "0")] == pytest.approx(0.166667, rel=1e-5)
    cpu = {r.instance: r.cpu_pct for r in ops.cpu_usage(rates).filter(
        F.col("step") == F.lit(T0 + dt.timedelta(seconds=60))).collect()}
    assert cpu["a"] == pytest.approx(50.0)
    assert cpu["b"] == pytest.approx(44.4444, rel=1e-5)
    assert cpu["d"] == pytest.approx(83.3333, rel=1e-5)


def test_memory_percent_and_missing_total(spark):
    gib = 1024 ** 3
    rows = [(ops.MEM_AVAILABLE_METRIC, {"instance": "a"}, 60, 8 * gib),
            (ops.MEM_TOTAL_METRIC, {"instance": "a"}, 60, 32 * gib),
            (ops.MEM_AVAILABLE_METRIC, {"instance": "b"}, 60, 8 * gib),
            (ops.MEM_AVAILABLE_METRIC, {"instance": "z"}, 45, 1),
            (ops.MEM_TOTAL_METRIC, {"instance": "z"}, 45, 0)]
    samples = _samples(spark, rows)
    clean = ops.dedupe_samples(samples)
    aligned = ops.align_samples(clean, ops.step_bounds(samples))
    mem = {(r.instance, r.step): r.mem_pct for r in ops.memory_usage(aligned).collect()}
    assert mem[("a", T0 + dt.timedelta(seconds=60))] == pytest.approx(75.0)
    assert not any(k[0] == "b" for k in mem)
    assert [v for k, v in mem.items() if k[0] == "z"] == [None, None]


def test_series_key_ignores_label_order(spark):
    df = spark.createDataFrame([("m", {"b": "2", "a": "1"}), ("m", {"a": "1", "b": "2"})],
                               "metric string, labels map<string,string>")
    keys = {r[0] for r in df.select(ops.series_key()).collect()}
    assert keys == {'m{a="1",b="2"}'}


def test_resets_and_mode_share(spark, cpu_samples):
    clean = ops.dedupe_samples(cpu_samples)
    resets = {r.instance: (r.samples, r.resets) for r in ops.counter_resets(clean).collect()}
    assert resets["b"] == (4, 1)
    share = {(r.instance, r.mode): r.seconds for r in ops.cpu_mode_share(clean).collect()}
    assert share[("b", "idle")] == pytest.approx(10 + 5 + 10)


def test_neighbours_do_not_depend_on_chunking(spark, odd):
    clean = ops.dedupe_samples(spark.read.parquet(f"{odd}/node_samples.parquet"))

    def neighbours(chunk_us):
        got = ops.with_neighbours(clean, chunk_us=chunk_us).select("series", "ts", "prev_ts", "prev_value", "next_ts")
        return sorted(tuple(r) for r in got.collect())

    assert neighbours(7_000_000) == neighbours(10 ** 15)
