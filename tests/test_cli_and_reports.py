"""The manifest command, the results page against a brute force, and approximate counts within their bound."""

from __future__ import annotations

import logging
import os

import pandas as pd

from captionflow import cli
from captionflow.functions.text import PY_WHITESPACE
from captionflow.plans import jobs, manifest


def test_build_manifest_command_writes_lines_and_counts(spark, scratch, caplog):
    meta = os.path.join(scratch, "meta")
    os.makedirs(meta)
    pd.DataFrame({"url": ["b", None, " ", "a", "b"]}).to_parquet(f"{meta}/p0.parquet")
    pd.DataFrame({"url": [" a", "c", "a", "d"]}).to_parquet(f"{meta}/p1.parquet")
    out = os.path.join(scratch, "manifest")
    with caplog.at_level(logging.WARNING, logger="captionflow"):
        stats = cli.build_manifest_command(spark, meta, "url", out, 9)
    assert (stats["loaded"], stats["non_blank"], stats["distinct_raw"], stats["selected"]) == (9, 7, 5, 5)
    assert any("fewer than" in r.message for r in caplog.records)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part"))
    assert text == "b\na\na\nc\nd\n"
    cli.build_manifest_command(spark, meta, "url", out, 2)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part"))
    assert text == "b\na\n"


def test_cli_exits_non_zero_on_failure(scratch):
    missing = os.path.join(scratch, "nothing-here")
    os.makedirs(missing)
    assert cli.main(["build-manifest", "--meta-dir", missing, "--output", os.path.join(scratch, "o"),
                     "--count", "3"]) == 1


def test_results_page_matches_brute_force(spark, odd):
    page = {r.job_id: r for r in jobs.job_results_page(spark, odd).collect()}
    merged = [r.asDict() for r in jobs.merge_job_results(spark, odd).collect()]
    by_job = {}
    for row in merged:
        by_job.setdefault(row["job_id"], []).append(row)
    assert set(page) == set(by_job)
    for job_id, rows in by_job.items():
        rows.sort(key=lambda r: r["ordinal"])
        done = sum(r["finished_at"] is not None for r in rows)
        got = page[job_id]
        assert (got.total, got.done) == (len(rows), done)
        assert got.status == ("complete" if done == len(rows) else "processing")
        states = []
        for r in rows:
            text = r["result"]
            states.append("pending" if not text else "error" if text.startswith("ERROR:") else "caption")
        assert [(i.ordinal, i.filename, i.result, i.state) for i in got["items"]] == [
            (r["ordinal"], r["filename"], r["result"], s) for r, s in zip(rows, states)]


def test_approx_distinct_within_five_percent(spark, sf001, odd):
    for base in (sf001, odd):
        meta = spark.read.parquet(f"{base}/image_meta.parquet").select("shard", "url").toPandas()
        keep = meta["url"].map(lambda u: u is not None and u.strip(PY_WHITESPACE) != "")
        kept = meta[keep]
        exact = kept.groupby("shard")["url"].nunique().to_dict()
        # A shard with only blank URLs still has its row.
        exact = dict.fromkeys(meta["shard"], 0) | exact
        exact[None] = kept["url"].nunique()
        got = {r.shard: r.estimate for r in manifest.approx_distinct_urls(spark, base).collect()}
        assert set(got) == set(exact)
        for shard, n in exact.items():
            assert abs(got[shard] - n) <= 0.05 * n


def test_utilisation_report_command_writes_the_report(spark, sf001, scratch):
    from captionflow.plans import metrics
    out = os.path.join(scratch, "utilisation")
    assert cli.main(["utilisation-report", "--tables", sf001, "--output", out]) == 0
    written = {tuple(r) for r in spark.read.parquet(out).collect()}
    expected = {tuple(r) for r in metrics.utilisation_report(spark, sf001).collect()}
    assert written == expected
