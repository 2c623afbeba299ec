"""What a stopped run still has to caption."""

from __future__ import annotations

from pyspark.sql import functions as F

from captionflow.operators.runs import unfinished_lines


def test_the_queue_has_every_unfinished_line_and_is_not_shuffled(spark):
    manifest = spark.range(200).select(F.col("id").alias("ord"), F.format_string("u%d", "id").alias("url"))
    # Made-up log: run a finished lines 0, 63, 64 and 199, one of them twice; run b has only begun line 5.
    log = spark.createDataFrame([("a", o, 1) for o in (0, 63, 64, 64, 199)] + [("a", 7, None), ("b", 5, None)],
                                "run_id string, ord bigint, t int").withColumn("finished_at", F.timestamp_seconds("t"))
    queue = unfinished_lines(manifest, log)
    got = {(r.run_id, r.ord, r.url) for r in queue.collect()}
    assert got == {(run, o, f"u{o}") for run in "ab" for o in range(200) if run == "b" or o not in (0, 63, 64, 199)}
    assert queue.count() == len(got)
    plan = queue._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("NestedLoopJoin") < plan.index("Join", plan.index("NestedLoopJoin") + 20)
