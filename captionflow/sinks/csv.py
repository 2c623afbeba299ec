"""The captions CSV: header ``ImageID,Caption``, one line per finished task, quoted properly."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_captions_csv(rows: DataFrame, path: str) -> None:
    """Write ``ImageID, Caption`` per run under ``path/run_id=<id>/``, lines ordered by (finished_at, ord).

    Fields holding a comma, quote or line break are quoted and inner quotes
    doubled.  Each run's folder is replaced as a whole (dynamic partition
    overwrite), other runs stay.  Rows are range-partitioned on
    (run_id, finished_at, ord), so a run's part files in name order hold its
    lines in order, each with the header; a small run is one file.
    """
    ordered = rows.repartitionByRange("run_id", "finished_at", "ord").sortWithinPartitions(
        "run_id", "finished_at", "ord")
    (ordered.select("run_id", "ImageID", "Caption")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", False).option("emptyValue", "")
     .partitionBy("run_id").csv(path))
