"""Every job with reference SQL equals that SQL over the same tables (DuckDB), on clean and odd data."""

from __future__ import annotations

import os

import pytest

from captionflow.plans import  jobs, manifest

from oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_items_and_merge_equal_sql_apart_from_safe_names(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(jobs.register_job(spark, base).drop("filename"), jobs.ITEMS_WITHOUT_NAMES_SQL, base)
    assert_matches(jobs.merge_job_results(spark, base).drop("filename"), jobs.MERGED_WITHOUT_NAMES_SQL, base)
