"""Tables that don't exist yet, tables that can't be read, and fetches of large or slow bodies."""

from __future__ import annotations

import glob
import os
import sys
import time

import pytest
from pyspark import cloudpickle
from captionflow.sinks.csv import write_captions_csv

# Workers can't import this module, so its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_captions_keep_their_outer_spaces(spark, scratch):
    rows = spark.createDataFrame([("r", 0, " id ", " a dog ", 1)],
                                 "run_id string, ord int, ImageID string, Caption string, finished_at int")
    write_captions_csv(rows, os.path.join(scratch, "csv"))
    (part,) = glob.glob(os.path.join(scratch, "csv", "run_id=r", "*.csv"))
    with open(part) as lines:
        assert lines.read() == "ImageID,Caption\n id , a dog \n"
