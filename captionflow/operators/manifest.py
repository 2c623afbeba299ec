"""Manifest building: blank filtering, exact distinct, first-N selection and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import image_id, is_not_blank, strip_text
from .ordering import assign_positions, block_of, take_first

# Default number of URLs a manifest holds.
DEFAULT_MANIFEST_SIZE = 15_000_000


def drop_blank_urls(rows: DataFrame, url_col: str = "url") -> DataFrame:
    """Drop rows whose URL is NULL, empty or white space only; survivors stay unstripped."""
    return rows.filter(is_not_blank(url_col))


def distinct_urls(scan: DataFrame, strip_first: bool = False) -> DataFrame:
    """Exact, case-sensitive distinct of non-blank URLs: ``url, first_ord, n_rows``.

    Keeps each URL's first position.  The hot placeholder URL is collapsed by
    the map-side partial aggregate before the shuffle on ``url``.
    ``strip_first=True`` compares stripped URLs instead of raw ones.
    """
    rows = drop_blank_urls(scan)
    if strip_first:
        rows = rows.withColumn("url", strip_text("url"))
    return rows.groupBy("url").agg(F.min("ord").alias("first_ord"), F.count(F.lit(1)).alias("n_rows"))


def take_first_urls(distinct: DataFrame, n: int) -> DataFrame:
    """First ``n`` distinct URLs by first position: ``rank, url, first_ord``."""
    return take_first(distinct.select("url", "first_ord"), "first_ord", n, "rank").select(
        "rank", "url", "first_ord")


# Columns that give the input order of metadata rows.
ORDER_COLUMNS = ("shard", "shard_row", "image_key")


def first_occurrences(rows: DataFrame, strip_first: bool = False) -> DataFrame:
    """Each distinct non-blank URL with the order key of its first row: ``url, shard, shard_row, image_key``.

    The ``min`` over the order key is a partial aggregate, so a URL repeated
    on a third of all rows is collapsed before the shuffle on ``url``.
    """
    kept = drop_blank_urls(rows)
    if strip_first:
        kept = kept.withColumn("url", strip_text("url"))
    first = kept.groupBy("url").agg(F.min(F.struct(*ORDER_COLUMNS)).alias("_first"))
    return first.select("url", *[F.col(f"_first.{c}").alias(c) for c in ORDER_COLUMNS])


def build_manifest(rows: DataFrame, n: int = DEFAULT_MANIFEST_SIZE, strip_first: bool = False) -> DataFrame:
    """The manifest: first ``n`` distinct non-blank URLs in input order, stripped: ``ord, url``.

    ``rows`` carry ``shard, shard_row, image_key, url`` (unnumbered shard rows)
    or ``ord, url`` (numbered rows).  Distinct runs on the raw text, so two URLs
    differing only in outer white space both appear, with equal stripped text.
    Only distinct URLs are numbered, cell by cell and never in one task.
    """
    if n is None or n < 0:
        raise ValueError(f"manifest size must be >= 0, got {n!r}")
    if "ord" in rows.columns and not set(ORDER_COLUMNS) <= set(rows.columns):
        kept = take_first(distinct_urls(rows, strip_first).select("url", "first_ord"), "first_ord", n, "ord")
        return kept.select("ord", strip_text("url").alias("url"))
    firsts = first_occurrences(rows, strip_first)
    ranked = assign_positions(firsts, ["shard", block_of("shard_row")], ["shard_row", "image_key"], "ord", first=n)
    return ranked.select("ord", strip_text("url").alias("url"))


def manifest_stats(scan: DataFrame, n: int = DEFAULT_MANIFEST_SIZE) -> DataFrame:
    """One row: loaded, non_blank, distinct_raw, distinct_stripped, selected, shortfall."""
    keep = is_not_blank("url")
    stats = scan.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(keep).alias("non_blank"),
        F.count_distinct(F.when(keep, F.col("url"))).alias("distinct_raw"),
        F.count_distinct(F.when(keep, strip_text("url"))).alias("distinct_stripped"),
    )
    return stats.select(
        "loaded", "non_blank", "distinct_raw", "distinct_stripped",
        F.least(F.col("distinct_raw"), F.lit(n).cast("bigint")).alias("selected"),
        (F.col("distinct_raw") < F.lit(n)).alias("shortfall"),
    )


def shard_row_counts(scan: DataFrame) -> DataFrame:
    """Per shard: rows, NULL and blank URLs, first and last row number and holes."""
    return scan.groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("url").isNull()).alias("null_urls"),
        F.count_if(F.col("url").isNotNull() & (strip_text("url") == F.lit(""))).alias("blank_urls"),
        F.min("shard_row").alias("first_row"),
        F.max("shard_row").alias("last_row"),
        F.count_distinct("shard_row").alias("_distinct_rows"),
    ).select("shard", "rows", "null_urls", "blank_urls", "first_row", "last_row",
             (F.col("last_row") - F.col("first_row") + F.lit(1) - F.col("_distinct_rows")).alias("holes"))


def manifest_batches(manifest: DataFrame, batch_size: int = 10_000, position: str = "ord") -> DataFrame:
    """Number consecutive manifest lines, in the order of ``position``, into batches of ``batch_size``: ``ord, url, batch``."""
    if batch_size <= 0:
        raise ValueError("batch size must be positive")
    return manifest.select("ord", "url", F.floor(F.col(position) / F.lit(batch_size)).cast("bigint").alias("batch"))


def with_image_ids(manifest: DataFrame) -> DataFrame:
    """Add ``image_id`` (possibly empty) to stripped manifest URLs."""
    return manifest.withColumn("image_id", image_id("url"))


def image_id_collisions(manifest: DataFrame) -> DataFrame:
    """Image IDs shared by two or more distinct manifest URLs: ``image_id, n_urls, urls``.

    The URL list of an ID is gathered only after the IDs with a single URL are
    dropped by a count, so a group holds just the colliding URLs.
    """
    ids = with_image_ids(manifest).filter(F.col("image_id") != F.lit("")).select("image_id", "url").distinct()
    shared = ids.groupBy("image_id").agg(F.count(F.lit(1)).alias("n_urls")).filter(F.col("n_urls") >= 2)
    return (ids.join(shared, "image_id", "left_semi")
            .groupBy("image_id")
            .agg(F.count(F.lit(1)).alias("n_urls"), F.array_sort(F.collect_list("url")).alias("urls")))

