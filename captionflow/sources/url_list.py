"""URL list text files: one URL per line, as the manifest writer produces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import strip_text
from ..operators.ordering import assign_positions


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a text file or folder of part files: ``line_no, value``.

    Lines end at LF, CR or CR LF.  ``line_no`` counts all lines, blank ones
    included, in file-name order and then file order.  Each split of a file is
    read by one task in order, so a line's place is (file, split start,
    position inside the split); the splits are numbered as cells of bounded
    size, never in one task.  A missing path is an error.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
    )
    numbered = assign_positions(raw, ["_file", "_split"], ["_seq"], "line_no")
    return numbered.select("line_no", "value")


def scan_url_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a URL list: strip each line, skip blank ones, keep duplicates: ``line_no, url``."""
    lines = read_lines(spark, path)
    stripped = lines.select("line_no", strip_text("value").alias("url"))
    return stripped.filter(F.col("url") != F.lit(""))
