"""Manifest building from shard files, first-N selection, text round trips and partition independence."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from captionflow.operators import manifest as mf
from captionflow.operators.ordering import  positions_by_key, take_first
from captionflow.plans import manifest
from captionflow.sinks.text import write_manifest_batches, write_url_list
from captionflow.sources.url_list import read_lines, scan_url_list


@pytest.fixture()
def shard_dir(scratch):
    folder = os.path.join(scratch, "meta")
    os.makedirs(folder)
    pd.DataFrame({"url": ["b", None, " ", "a", "b"], "other": range(5)}).to_parquet(f"{folder}/p0.parquet")
    pd.DataFrame({"url": [" a", "c", "a", "d"]}).to_parquet(f"{folder}/p1.parquet")
    return folder


def test_take_first_numbers_the_smallest_keys(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"), F.col("id").cast("string").alias("v"))
    keys = sorted(i * 7 % 5003 for i in range(5000))
    for n in (0, 300, 4999, 9000):
        got = sorted((r.rank, r.k) for r in take_first(df, "k", n, "rank").collect())
        assert got == list(enumerate(keys[:n]))
    assert positions_by_key(df, "k", "p").agg(F.max("p")).first()[0] == 4999


def test_url_list_round_trip_keeps_order_and_line_numbers(spark, scratch):
    # Made-up lines: blanks, white space only, inner carriage returns and line feeds.
    values = ["http://a/1.jpg", "  ", "http://b/2.png\r", "x\ny", "", " http://c/3.gif ", "　"]
    df = spark.createDataFrame(list(enumerate(values)), "ord bigint, url string").repartition(3)
    path = os.path.join(scratch, "urls")
    write_url_list(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part"))
    physical = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")[:-1]
    expected = [(i, line.strip()) for i, line in enumerate(physical) if line.strip()]
    got = sorted((r.line_no, r.url) for r in scan_url_list(spark, path).collect())
    assert got == expected
    assert read_lines(spark, path).count() == len(physical)
    with pytest.raises(Exception):
        scan_url_list(spark, os.path.join(scratch, "missing")).count()


def test_manifest_batches_written_one_file_each(spark, scratch):
    manifest = spark.range(0, 25).select(F.col("id").alias("ord"), F.concat(F.lit("u"), "id").alias("url"))
    batches = mf.manifest_batches(manifest, 10)
    assert sorted(r.batch for r in batches.select("batch").distinct().collect()) == [0, 1, 2]
    path = os.path.join(scratch, "batches")
    write_manifest_batches(batches, path)
    folders = sorted(d for d in os.listdir(path) if d.startswith("batch="))
    assert folders == ["batch=0000000000", "batch=0000000001", "batch=0000000002"]
    lines = []
    for folder in folders:
        files = [f for f in os.listdir(os.path.join(path, folder)) if f.startswith("part")]
        assert len(files) == 1
        lines += open(os.path.join(path, folder, files[0])).read().split("\n")[:-1]
    assert lines == [f"u{i}" for i in range(25)]
