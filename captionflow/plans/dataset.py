"""The captioned dataset, the next run's manifest and caption search, over ``image_meta`` and ``run_log``.

``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dataset as ops
from ..operators.runs import tasks
from ..session import scratch_path, table_path
from ..sinks.text import write_url_list
from .runs import BATCH_CODE_SQL
from .sql import ORDERED_META_SQL, TASKS_SQL, image_id_sql, strip_sql

SEARCH_PHRASES = ("red bus", "old man on a horse", "dog near a window")
SEARCH_RESULTS = 100


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.parquet(table_path(base_dir, "image_meta")),
            tasks(spark.read.parquet(table_path(base_dir, "run_log"))))


def captioned_dataset(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Every image record with its latest caption, written as a table (by default in a new scratch folder)."""
    path = out_path or scratch_path(spark, "captioned-dataset")
    ops.captioned_dataset(*_inputs(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_LATEST_SQL = f"""
SELECT {strip_sql('url')} AS url, result AS caption, run_id, finished_at AS captioned_at FROM ({TASKS_SQL})
WHERE finished_at IS NOT NULL AND result IS NOT NULL AND ({BATCH_CODE_SQL}) IS NULL AND {strip_sql('url')} <> ''
QUALIFY row_number() OVER (PARTITION BY {strip_sql('url')} ORDER BY finished_at DESC, run_id DESC, ord DESC) = 1
"""

CAPTIONED_DATASET_SQL = f"""
SELECT image_key, {strip_sql('m.url')} AS url, title, author, license, caption, run_id, captioned_at
FROM image_meta m LEFT JOIN ({_LATEST_SQL}) c ON c.url = {strip_sql('m.url')}
"""


def next_run_manifest(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """URLs that no run has captioned yet; also written as text, one URL per line, in place of an earlier list."""
    path = out_path or scratch_path(spark, "next-manifest")
    rows = ops.next_run_manifest(*_inputs(spark, base_dir)).checkpoint()
    write_url_list(rows, path)
    return rows


NEXT_RUN_MANIFEST_SQL = f"""
WITH c AS (SELECT {strip_sql('url')} AS url, min(ord) AS first_ord FROM ({ORDERED_META_SQL})
           WHERE {strip_sql('url')} <> '' GROUP BY 1),
a AS (SELECT {strip_sql('url')} AS url, count(*) AS attempts FROM ({TASKS_SQL}) WHERE finished_at IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY first_ord) - 1 AS ord, c.url, coalesce(attempts, 0)::BIGINT AS attempts
FROM c LEFT JOIN a USING (url)
WHERE {image_id_sql('c.url')} <> '' AND c.url NOT IN (SELECT url FROM ({_LATEST_SQL}))
"""


def search_captions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best captions of the dataset for a few phrases."""
    dataset = ops.captioned_dataset(*_inputs(spark, base_dir)).filter("caption IS NOT NULL")
    # One row per URL, written once: the search reads it twice.
    documents = dataset.groupBy("url").agg({"caption": "min"}).toDF("url", "caption").checkpoint()
    return ops.search_captions(documents, SEARCH_PHRASES, SEARCH_RESULTS)


SEARCH_CAPTIONS_SQL = f"""
WITH d AS (SELECT url, min(caption) AS caption,
             list_transform(regexp_extract_all(min(caption), '[A-Za-z0-9]+'), lambda w: lower(w)) AS words
           FROM ({CAPTIONED_DATASET_SQL}) WHERE caption IS NOT NULL GROUP BY url),
p AS (SELECT phrase, unnest(string_split(phrase, ' ')) AS word FROM (SELECT unnest({list(SEARCH_PHRASES)}) AS phrase)),
s AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean FROM d),
w AS (SELECT word, count(*) AS n FROM (SELECT DISTINCT word FROM p) q JOIN d ON list_contains(words, word) GROUP BY word),
h AS (SELECT phrase, url, caption, len(words) AS l, n, n_docs, mean, len(list_filter(words, lambda x: x = word)) AS f
      FROM p JOIN w USING (word) JOIN d ON list_contains(words, word), s),
r AS (SELECT phrase, url, caption,
        round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
      FROM h GROUP BY phrase, url, caption)
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY score DESC, url))::INT AS rank, url, caption, score
FROM r QUALIFY rank <= {SEARCH_RESULTS}
"""
