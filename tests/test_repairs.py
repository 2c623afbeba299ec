"""Mending what goes wrong between runs: unusable cached files, and upload items left without a result."""

from __future__ import annotations

import datetime as dt
import os
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F
from captionflow.plans.captioning import resume_upload_jobs
from captionflow.plans.manifest import build_manifest

# The captioner below runs on executors, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Model:
    """Made-up captioner: rejects empty texts, and says what the file holds."""

    def decode(self, data):
        if data.startswith(b"bad"):
            raise ValueError("not an image")
        return data

    def generate(self, images):
        return [f"shows {data.decode()}" for data in images]


def test_only_open_items_are_captioned(spark, scratch):
    at = dt.datetime(2026, 1, 1)
    files = spark.createDataFrame(
        [("a", 0, "0.png", b"a0", at), ("a", 1, "1.png", b"a1", at), ("a", 2, "2.png", b"bad", at),
         ("b", 0, "0.jpg", b"b0", at), ("refused", 0, "x.pdf", b"x", at)],
        "job_id string, position int, filename string, content binary, received_at timestamp")
    results = spark.createDataFrame([("a", 0, "", at), ("a", 0, "later", at + dt.timedelta(1)), ("a", 9, "no item", at)],
                                    "job_id string, ordinal int, result string, finished_at timestamp")
    path = os.path.join(scratch, "new")
    rows = sorted(map(tuple, resume_upload_jobs(spark, files, results, path, Model).collect()))
    assert rows == [("a", 0, "0.png", "", False), ("a", 1, "1.png", "shows a1", True),
                    ("a", 2, "2.png", "ERROR: Caption generation failed (ValueError)", True),
                    ("b", 0, "0.jpg", "shows b0", True)]
    recorded = results.unionByName(spark.read.parquet(path))
    second = os.path.join(scratch, "second")
    again = resume_upload_jobs(spark, files, recorded, second, Model)
    assert sorted(map(tuple, again.withColumn("resumed", ~F.col("resumed")).select("job_id", "ordinal", "result").collect())) == [
        (job, ordinal, result) for job, ordinal, _, result, _ in rows]
    assert spark.read.parquet(second).count() == 0
