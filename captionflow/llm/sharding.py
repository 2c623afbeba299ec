"""Sharding: spread rows over shards so that every shard has the mixture of the whole.

Rows are shuffled by a seeded hash and ranked within their source.  A rank
divided by the source's size says how far through its source a row is; sorting
all rows by that fraction interleaves the sources in proportion, and equal cuts
of the order are the shards.  Shard sizes differ by one row at most, and so
does each source's share of a shard, up to rounding.

Ranks come from windows over cells, a fine cut of the sort key, with offsets
from the cells' row counts, so neither a large source nor the global order is
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from captionflow.session import table_path

# Cells per source and cells of the global order: at most this many rows are summed in one window.
CELLS = 4096


def _with_rank(df: DataFrame, group: str, cell: Column, order: list[str], out: str) -> DataFrame:
    """Add ``out``, each row's rank from 0 within its group by (cell, order)."""
    cells = df.withColumn("_cell", cell)
    sizes = cells.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_cell", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_cell").orderBy(*order)
    return (cells.withColumn("_in_cell", F.row_number().over(within) - 1).join(offsets, [group, "_cell"])
            .withColumn(out, F.col("_offset") + F.col("_in_cell")).drop("_cell", "_offset", "_in_cell"))


def interleave(rows: DataFrame, n_shards: int, key: str = "doc_id", source: str = "source", seed: int = 42) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (the row's place in its shard, from 0) to every row.

    A NULL source is a source of its own.  Rows with equal keys, or NULL keys,
    stand next to each other in their source's shuffled order; if they differ,
    their order follows the remaining columns.  Columns named shard or slot are replaced.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, got {n_shards}")
    rows = rows.drop("shard", "slot")
    rest = [c for c in rows.columns if c != key]
    total = rows.count()
    ranked = rows.select("*", F.xxhash64(F.lit(seed), F.col(key)).alias("_hash"), F.coalesce(
        F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source"))
    ranked = _with_rank(ranked, "_source", F.pmod("_hash", F.lit(CELLS)), ["_hash", key, *rest], "_rank")
    sizes = rows.groupBy(F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source")).agg(
        F.count(F.lit(1)).alias("_size"))
    placed = (ranked.join(sizes, "_source")
              .withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_size"))
              .withColumn("_all", F.lit(0)))
    placed = _with_rank(placed, "_all", F.floor(F.col("_fraction") * CELLS), ["_fraction", "_source", "_rank"], "_place")
    # Shard s holds the places from floor(s * total / n) up to the next shard's first.
    shard = F.expr(f"(_place * {n_shards} + {n_shards - 1}) div {max(total, 1)}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_place") - F.expr(f"(shard * {total}) div {n_shards}"))
            .select(*rows.columns, "shard", "slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of equal row counts, with each text's size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(tables, "documents")).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return interleave(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
