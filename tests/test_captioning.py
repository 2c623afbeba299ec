"""The captioning path with test doubles for the network and the model (both made up for the test)."""

from __future__ import annotations

import csv
import glob
import itertools
import logging
import os
import sys
import threading
import time

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from captionflow.plans import captioning
from captionflow.plans.captioning import caption_upload_items, caption_urls
from captionflow.sinks.csv import write_captions_csv

# The test doubles below run on executors, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Made-up tiny PNG (1x1, RGB) served as the "image" by the fake transport.
PNG_1X1 = bytes.fromhex("89504e470d0a1a0a0000000d49484452000000010000000108020000009077"
                        "53de0000000c4944415478da63f8cfc0000003010100c9fe92ef0000000049454e44ae426082")


class FakeModel:
    """Made-up captioner: a fixed text with a comma and a line feed; rejects anything not PNG."""

    def decode(self, data):
        if not data.startswith(b"\x89PNG"):
            raise ValueError("not an image")
        return data

    def generate(self, images):
        return [" a cat,\nasleep " for _ in images]


def fake_model():
    return FakeModel()


URLS = ["http://h/a/1.jpg", "http://h/404/2.png", "http://h/down/3.gif", "http://h/html/4.jpg",
        "http://h/a/", "   ", "http://h/a/1.jpg", "http://h/b/5.JPEG"]


def _rows(spark):
    return spark.createDataFrame(list(enumerate(URLS)), "ord bigint, url string")


def test_captions_csv_is_quoted_and_ordered(spark, scratch):
    # Made-up IDs and captions holding commas, quotes and line breaks.
    rows = spark.createDataFrame([
        ("r1", 2, "b", 'say "hi"', "2026-01-01 00:00:03"),
        ("r1", 1, "a,b", "line\nbreak", "2026-01-01 00:00:01"),
        ("r1", 3, "c", "", "2026-01-01 00:00:01"),
        ("r2", 0, "z", "plain", "2026-01-01 00:00:00"),
    ], "run_id string, ord bigint, ImageID string, Caption string, finished_at string").withColumn(
        "finished_at", F.col("finished_at").cast("timestamp"))
    path = os.path.join(scratch, "csv")
    write_captions_csv(rows, path)
    write_captions_csv(rows.filter(F.col("run_id") == "r2").withColumn("Caption", F.lit("new")), path)
    files = sorted(glob.glob(os.path.join(path, "run_id=r1", "*.csv")))
    lines = []
    for f in files:
        with open(f, newline="") as fh:
            lines += list(csv.reader(fh))
    assert lines == [["ImageID", "Caption"], ["a,b", "line\nbreak"], ["c", ""], ["b", 'say "hi"']]
    r2 = glob.glob(os.path.join(path, "run_id=r2", "*.csv"))
    with open(r2[0], newline="") as fh:
        assert list(csv.reader(fh)) == [["ImageID", "Caption"], ["z", "new"]]


def test_upload_failures_become_texts(spark):
    items = spark.createDataFrame([("j", 0, PNG_1X1), ("j", 1, b"junk"), ("j", 2, b"")],
                                  "job_id string, ordinal int, content binary")
    got = [r.result for r in caption_upload_items(items, fake_model).orderBy("ordinal").collect()]
    assert got == ["a cat; asleep", "ERROR: Caption generation failed (ValueError)", "ERROR: Empty image data received"]


def test_a_url_is_stripped_once_per_row(spark):
    plan = captioning.validate_urls(_rows(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") == 1
