"""Manifest jobs over the image metadata table.

Every function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected.  ``*_SQL`` constants state the same result
in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import id_cache_key, image_id, is_not_blank, strip_text, url_cache_key
from ..operators import manifest as mf
from ..session import table_path
from ..sources.shards import first_rows, number_in_input_order, read_url_shards, scan_url_shards
from .sql import MANIFEST_SQL, ORDERED_META_SQL, image_id_sql, strip_sql

# Number of URLs kept by the first-N report.
FIRST_URLS_N = 1_000
# Lines per manifest batch.
MANIFEST_BATCH_SIZE = 10_000


def _meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "image_meta"))


def _scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_url_shards(spark, table_path(base_dir, "image_meta"))


def url_shard_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The url column of all shards as one union, numbered globally in shard order."""
    return _scan(spark, base_dir).select("ord", "shard", "shard_row", "url")


URL_SHARD_SCAN_SQL = f"SELECT ord, shard, shard_row, url FROM ({ORDERED_META_SQL})"


def shard_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shard: row count, NULL and blank URLs, and holes in the row numbering."""
    rows = _meta(spark, base_dir).select("shard", "shard_row", "url")
    return mf.shard_row_counts(rows)


SHARD_ROW_COUNTS_SQL = f"""
SELECT shard, count(*) AS rows, count_if(url IS NULL) AS null_urls,
       count_if(url IS NOT NULL AND {strip_sql('url')} = '') AS blank_urls,
       min(shard_row) AS first_row, max(shard_row) AS last_row,
       max(shard_row) - min(shard_row) + 1 - count(DISTINCT shard_row) AS holes
FROM image_meta GROUP BY shard
"""


def drop_blank_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata rows whose URL is not blank, URL unchanged."""
    rows = _meta(spark, base_dir).select("image_key", "shard", "shard_row", "url")
    return mf.drop_blank_urls(rows)


DROP_BLANK_URLS_SQL = f"""
SELECT image_key, shard, shard_row, url FROM image_meta
WHERE url IS NOT NULL AND {strip_sql('url')} <> ''
"""


def distinct_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw non-blank URLs with their first position and number of rows."""
    return mf.distinct_urls(_scan(spark, base_dir))


DISTINCT_URLS_SQL = f"""
SELECT url, min(ord) AS first_ord, count(*) AS n_rows FROM ({ORDERED_META_SQL})
WHERE url IS NOT NULL AND {strip_sql('url')} <> '' GROUP BY url
"""


def take_first_urls(spark: SparkSession, base_dir: str, n: int = FIRST_URLS_N) -> DataFrame:
    """The first ``n`` distinct non-blank URLs in input order.

    Rows are read up to a cutoff only.  If they hold too few distinct URLs, it
    moves on to four times as many rows.
    """
    rows = read_url_shards(spark, table_path(base_dir, "image_meta"))
    read, enough = max(4 * n, 1), False
    while not enough:
        part, complete = first_rows(rows, read)
        enough = complete or mf.drop_blank_urls(part).select("url").distinct().count() >= n
        read *= 4
    return mf.take_first_urls(mf.distinct_urls(number_in_input_order(part)), n)


TAKE_FIRST_URLS_SQL = f"""
SELECT row_number() OVER (ORDER BY first_ord) - 1 AS rank, url, first_ord
FROM ({DISTINCT_URLS_SQL}) QUALIFY row_number() OVER (ORDER BY first_ord) <= {FIRST_URLS_N}
"""


def manifest_stats(spark: SparkSession, base_dir: str, n: int = mf.DEFAULT_MANIFEST_SIZE) -> DataFrame:
    """Loaded, non-blank, distinct and selected counts of the manifest build."""
    return mf.manifest_stats(_meta(spark, base_dir).select("url"), n)


MANIFEST_STATS_SQL = f"""
SELECT count(*) AS loaded,
       count_if(url IS NOT NULL AND {strip_sql('url')} <> '') AS non_blank,
       count(DISTINCT CASE WHEN url IS NOT NULL AND {strip_sql('url')} <> '' THEN url END) AS distinct_raw,
       count(DISTINCT CASE WHEN url IS NOT NULL AND {strip_sql('url')} <> '' THEN {strip_sql('url')} END)
         AS distinct_stripped,
       least(distinct_raw, 15000000) AS selected, distinct_raw < 15000000 AS shortfall
FROM image_meta
"""


def strip_text_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each non-NULL URL stripped of Unicode white space at both ends."""
    meta = _meta(spark, base_dir)
    return meta.filter(F.col("url").isNotNull()).select("image_key", strip_text("url").alias("stripped"))


STRIP_TEXT_SQL = f"SELECT image_key, {strip_sql('url')} AS stripped FROM image_meta WHERE url IS NOT NULL"


def _stripped_non_blank(spark: SparkSession, base_dir: str) -> DataFrame:
    meta = _meta(spark, base_dir)
    return meta.filter(is_not_blank("url")).select("image_key", strip_text("url").alias("url"))


def image_id_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image ID of each non-blank URL, as the captioning workers derive it."""
    rows = _stripped_non_blank(spark, base_dir).withColumn("image_id", image_id("url"))
    return rows.select("image_key", "url", "image_id", (F.col("image_id") != F.lit("")).alias("ok"))


IMAGE_ID_SQL = f"""
SELECT image_key, url, {image_id_sql('url')} AS image_id, {image_id_sql('url')} <> '' AS ok
FROM (SELECT image_key, {strip_sql('url')} AS url FROM image_meta
      WHERE url IS NOT NULL AND {strip_sql('url')} <> '')
"""


def cache_key_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both cache keys of each non-blank URL: ID-based file name and URL hash."""
    rows = _stripped_non_blank(spark, base_dir)
    return rows.select("image_key", id_cache_key(image_id("url")).alias("id_key"),
                       url_cache_key("url").alias("url_key"))


CACHE_KEY_SQL = f"""
SELECT image_key, CASE WHEN {image_id_sql('url')} <> '' THEN {image_id_sql('url')} || '.jpg' END AS id_key,
       sha256(url) AS url_key
FROM (SELECT image_key, {strip_sql('url')} AS url FROM image_meta
      WHERE url IS NOT NULL AND {strip_sql('url')} <> '')
"""


def build_manifest(spark: SparkSession, base_dir: str, n: int = mf.DEFAULT_MANIFEST_SIZE) -> DataFrame:
    """The URL manifest: first ``n`` distinct non-blank URLs in shard order, stripped."""
    return mf.build_manifest(read_url_shards(spark, table_path(base_dir, "image_meta")), n)


BUILD_MANIFEST_SQL = MANIFEST_SQL


def manifest_batches(spark: SparkSession, base_dir: str, batch_size: int = MANIFEST_BATCH_SIZE) -> DataFrame:
    """Manifest lines numbered into consecutive batches of fixed size."""
    return mf.manifest_batches(build_manifest(spark, base_dir), batch_size)


MANIFEST_BATCHES_SQL = f"SELECT ord, url, ord // {MANIFEST_BATCH_SIZE} AS batch FROM ({MANIFEST_SQL})"


def image_id_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image IDs shared by different manifest URLs."""
    return mf.image_id_collisions(build_manifest(spark, base_dir))


IMAGE_ID_COLLISIONS_SQL = f"""
SELECT image_id, count(*) AS n_urls, list_sort(list(url)) AS urls FROM (
  SELECT DISTINCT {image_id_sql('url')} AS image_id, url FROM ({MANIFEST_SQL}))
WHERE image_id <> '' GROUP BY image_id HAVING count(*) >= 2
"""


def near_duplicate_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """URL forms (scheme and host lower-cased) reached by two or more distinct raw URLs."""
    from ..functions import url_form
    rows = _meta(spark, base_dir).select("url").filter(is_not_blank("url"))
    per_raw = rows.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    return (per_raw.groupBy(url_form(strip_text("url")).alias("form"))
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_rows"))
            .filter(F.col("n_variants") >= 2))


NEAR_DUPLICATE_URLS_SQL = f"""
WITH r AS (SELECT url, count(*) AS n FROM image_meta WHERE url IS NOT NULL AND {strip_sql('url')} <> '' GROUP BY url),
f AS (SELECT *, {strip_sql('url')} AS s, strpos({strip_sql('url')}, '://') AS p FROM r),
g AS (SELECT n, CASE WHEN p = 0 THEN s
        ELSE lower(substr(s, 1, p - 1)) || '://'
          || CASE WHEN strpos(substr(s, p + 3), '/') > 0
                  THEN lower(substr(substr(s, p + 3), 1, strpos(substr(s, p + 3), '/') - 1))
                    || substr(substr(s, p + 3), strpos(substr(s, p + 3), '/'))
                  ELSE lower(substr(s, p + 3)) END END AS form FROM f)
SELECT form, count(*) AS n_variants, sum(n)::BIGINT AS n_rows FROM g GROUP BY form HAVING count(*) >= 2
"""


def approx_distinct_urls(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-blank raw URLs per shard and overall (shard NULL)."""
    rows = _meta(spark, base_dir).select("shard", F.when(is_not_blank("url"), F.col("url")).alias("url"))
    return (rows.rollup("shard")
            .agg(F.approx_count_distinct("url", rsd).cast("double").alias("estimate")))


def validate_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-download check of every metadata row: blank URLs and URLs without an image ID fail."""
    from ..operators.fetch import validate_urls as validate
    meta = _meta(spark, base_dir).select("image_key", "url")
    return validate(meta).select("image_key", "url", "error_code", "result", "id")


VALIDATE_URLS_SQL = f"""
SELECT image_key, s AS url,
  CASE WHEN s IS NULL OR s = '' THEN 'empty_url' WHEN {image_id_sql('s')} = '' THEN 'no_id' END AS error_code,
  CASE WHEN s IS NULL OR s = '' THEN 'ERROR_EMPTY_URL'
       WHEN {image_id_sql('s')} = '' THEN 'ERROR_ID_EXTRACTION_FAILED' END AS result,
  CASE WHEN s IS NULL OR s = '' THEN NULL WHEN {image_id_sql('s')} = '' THEN s ELSE {image_id_sql('s')} END AS id
FROM (SELECT image_key, {strip_sql('url')} AS s FROM image_meta)
"""
