"""Table sinks: append-only keyed tables, tables in buckets that are replaced one by one, and reports."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists

BUCKETS = 256


def append_new_keys(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows whose key the table at ``path`` does not hold yet.

    ``rows`` hold each key once.  An entry once written is never replaced, and
    appending the same rows again adds nothing, so the step can be rerun after
    a failure.
    """
    spark = rows.sparkSession
    existing = spark.read.parquet(path).select(*keys) if path_exists(spark, path) else None
    new = rows if existing is None else rows.join(existing, list(keys), "left_anti")
    new.write.mode("append").parquet(path)


def write_table(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    rows.write.mode(mode).parquet(path)


def bucket_of(key: str) -> Column:
    """The bucket of a key in tables written by :func:`write_buckets`."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _writes(spark: SparkSession, path: str) -> dict[int, list[str] | None]:
    """Per write to the table its folders, or None if it was cut short; newest first."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = new_path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(folder) -> list[str]:
        return [status.getPath().getName() for status in store.listStatus(folder)] if store.exists(folder) else []

    numbers = sorted((int(name[2:]) for name in names(root) if name.startswith("v=")), reverse=True)
    found = {}
    for number in numbers:
        inside = names(new_path(root, f"v={number}"))
        found[number] = inside if "_SUCCESS" in inside else None
    return found


def read_buckets(spark: SparkSession, path: str, buckets: Collection[int] | None = None) -> DataFrame | None:
    """The rows of the given buckets, or of all, as the last complete writes left them; None if there are none."""
    newest: dict[int, str] = {}
    for number, folders in _writes(spark, path).items():
        for name in folders or ():
            if name.startswith("bucket="):
                newest.setdefault(int(name[7:]), f"{path}/v={number}/{name}")
    wanted = [folder for bucket, folder in sorted(newest.items()) if buckets is None or bucket in buckets]
    return spark.read.option("basePath", path).parquet(*wanted).drop("v", "bucket") if wanted else None


def write_buckets(rows: DataFrame, path: str, key: str) -> None:
    """Replace the buckets that ``rows`` belong to by these rows; the files of all other buckets stay as they are.

    Each write has a folder of its own, which counts once it is complete, so
    readers never see half of it.  Replaced files stay too, for readers that
    have begun with them.
    """
    number = max(_writes(rows.sparkSession, path), default=-1) + 1
    (rows.withColumn("bucket", bucket_of(key)).repartition("bucket")
     .write.partitionBy("bucket").parquet(f"{path}/v={number}"))
