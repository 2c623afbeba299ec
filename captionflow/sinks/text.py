"""Text sinks: URL lists and manifest batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Width of the zero-padded batch number in batch folder names, so that name
# order is batch order.
BATCH_NAME_WIDTH = 10


def write_url_list(lines: DataFrame, path: str, order_col: str = "ord", value_col: str = "url",
                   mode: str = "overwrite") -> None:
    """Write one value per line, no header, in ``order_col`` order.

    Rows are range-partitioned on the order key, so part files in name order
    hold the lines in order and many tasks write at once.  ``mode='ignore'``
    keeps an existing output, like a step that only runs when its file is absent.
    """
    (lines.repartitionByRange(order_col).sortWithinPartitions(order_col)
     .select(F.col(value_col).cast("string").alias("value"))
     .write.mode(mode).text(path))


def batch_name(batch_col: str = "batch") -> F.Column:
    return F.lpad(F.col(batch_col).cast("string"), BATCH_NAME_WIDTH, "0")


def write_manifest_batches(batches: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write each batch as its own text file under ``batch=<zero-padded number>``.

    All lines of a batch go to one task, so each batch folder holds one file
    with its lines in order; batches are bounded in size by construction.
    """
    (batches.withColumn("batch", batch_name("batch"))
     .repartition("batch").sortWithinPartitions("batch", "ord")
     .select("batch", F.col("url").alias("value"))
     .write.mode(mode).partitionBy("batch").text(path))
