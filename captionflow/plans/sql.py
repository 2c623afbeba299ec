"""Shared fragments for the DuckDB reference SQL that tests compare the jobs with."""

from __future__ import annotations

from ..functions.text import PY_WHITESPACE

# DuckDB expression holding the 29 white-space characters of Python's str.strip().
WS_CHARS = " || ".join(f"chr({ord(ch)})" for ch in PY_WHITESPACE)


def strip_sql(expr: str) -> str:
    return f"trim({expr}, {WS_CHARS})"


def image_id_sql(expr: str) -> str:
    return (f"coalesce(nullif(regexp_extract({expr}, '(?i)/([^/]+)\\.(?:jpg|jpeg|png|gif)$', 1), ''), "
            f"split_part(split_part({expr}, '/', -1), '.', 1))")


# Input order of the metadata table and the resulting 0-based position.
ORDERED_META_SQL = (
    "SELECT row_number() OVER (ORDER BY shard, shard_row, image_key) - 1 AS ord, "
    "shard, shard_row, image_key, url FROM image_meta"
)

# One representative row per (run_id, ord) task of the run log.
TASKS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, ord
         ORDER BY finished_at ASC NULLS LAST, result ASC NULLS LAST,
                  submitted_at, worker NULLS LAST, url) AS rn
  FROM run_log) WHERE rn = 1
"""

TASK_CLASS_SQL = """CASE WHEN finished_at IS NULL THEN 'pending'
     WHEN result IS NULL THEN 'error'
     WHEN result = 'URL Unavailable' THEN 'unavailable'
     WHEN contains(result, 'ERROR') THEN 'error'
     ELSE 'success' END"""

# Manifest with N = 15,000,000 over the metadata table.
MANIFEST_SQL = f"""
WITH o AS ({ORDERED_META_SQL}),
d AS (SELECT url, min(ord) AS first_ord FROM o
      WHERE url IS NOT NULL AND {strip_sql('url')} <> '' GROUP BY url)
SELECT row_number() OVER (ORDER BY first_ord) - 1 AS ord, {strip_sql('url')} AS url
FROM d QUALIFY row_number() OVER (ORDER BY first_ord) <= 15000000
"""
