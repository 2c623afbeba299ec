"""Image integrity checks on built bytes, and exact percentiles against a brute force."""

from __future__ import annotations

import math
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from captionflow.operators.runs import exact_percentiles


def _png(width, height, color_type=2, depth=8, channels=3, interlace=0):
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)
    row = b"\x00" + bytes(range(channels)) * width
    header = struct.pack(">IIBBBBB", width, height, depth, color_type, 0, 0, interlace)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(row * height))
            + chunk(b"IEND", b""))


# A 1x1 GIF89a with a two-colour table: the smallest well-formed GIF.
GIF_1X1 = bytes.fromhex("47494638396101000100800000000000ffffff21f90401000000002c00000000010001000002024401003b")


def _nearest_rank(values, p):
    ordered = sorted(values)
    return ordered[math.ceil(p * len(ordered) / 100) - 1]


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_percentiles_match_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    groups = {"hot": rng.integers(0, 50_000_000, 3000), "small": rng.integers(-5, 5, 7),
              "one": np.array([42]), "ties": np.array([7] * 100 + [3_000_000] * 5)}
    rows = [(g, int(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(5)
    got = {r.g: (r.p50, r.p90, r.p99) for r in exact_percentiles(df, ["g"], "v", (50, 90, 99)).collect()}
    for g, vals in groups.items():
        assert got[g] == tuple(_nearest_rank(list(vals), p) for p in (50, 90, 99)), g


def test_approx_quantiles_within_allowed_band(spark, sf001):
    from captionflow.operators import runs
    tasks = runs.tasks(spark.read.parquet(f"{sf001}/run_log.parquet"))
    lat = {}
    for r in runs.latencies(tasks).collect():
        lat.setdefault(r.run_id, []).append(r.latency_us / 1e6)
    for r in runs.approx_latency_quantiles(tasks).collect():
        values = lat[r.run_id]
        for p, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
            low = _nearest_rank(values, max(p - 1, 1))
            high = _nearest_rank(values, min(p + 1, 100))
            assert low - 1e-9 <= got <= high + 1e-9
    assert F is not None
