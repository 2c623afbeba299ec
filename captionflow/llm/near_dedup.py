"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at a few differing bits.

Fingerprints are cut into 2d + 1 segments that form a ring, d being the largest
distance.  If two fingerprints differ in at most d bits, then from some segment
on, every chain of l segments differs in at most l * d / (2d + 1) bits.  For the
first two segments that budget is below one bit, so they are equal and serve as
a join key; longer chains prune the pairs before the full Hamming check.

A crowded bucket isn't compared in pairs.  Its fingerprints go through their
neighbourhoods instead: two fingerprints within d bits share a centre within
d / 2 bits of both, and all those around one centre are linked to its smallest.
This finds the same groups with a number of rows in proportion to the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from captionflow.llm.components import connected_components
from captionflow.session import table_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Fingerprints in a bucket up to which they are compared in pairs.
PAIRED_BUCKET = 32
_HASH_BLOCK = 65_536


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half the shingles' hashes.

    ASCII letters are lower-cased, words end at ASCII white space, and a text
    with fewer words than a shingle is one shingle.  No words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    ones, total = np.zeros(64, np.int64), 0
    for block in batched(shingles, _HASH_BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in block], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def simhash_column(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("bigint")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _chain_masks(distance: int) -> list[list[int]]:
    """``[length - 1][start]``: mask of the segments of the chain of that length from that segment on."""
    n = 2 * distance + 1
    edges = [64 * i // n for i in range(n + 1)]
    segments = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(n)]
    return [[_signed(reduce(int.__or__, (segments[(start + k) % n] for k in range(length)))) for start in range(n)]
            for length in range(1, n + 1)]


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all those within ``distance`` bits.

    ``fingerprints`` has one BIGINT column ``fp`` without repeats.  ``distance``
    is an even number of bits.
    """
    if distance < 2 or distance % 2:
        raise ValueError(f"distance must be an even number of bits from 2 on, got {distance}")
    masks = _chain_masks(distance)
    keys = F.array(*(F.struct(F.lit(start).alias("start"), F.col("fp").bitwiseAND(F.lit(mask)).alias("key"))
                     for start, mask in enumerate(masks[1])))
    buckets = fingerprints.select("fp", F.explode(keys).alias("bucket")).select("fp", "bucket.*")
    sizes = buckets.groupBy("start", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = buckets.join(sizes, ["start", "key"])

    few = members.filter(F.col("size") <= PAIRED_BUCKET)
    left, right = few.select("start", "key", F.col("fp").alias("a")), few.select("start", "key", F.col("fp").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(differing) <= distance
    for length in range(3, 2 * distance + 1):
        chain = F.element_at(F.array(*map(F.lit, masks[length - 1])), F.col("start") + 1)
        within = (F.bit_count(differing.bitwiseAND(chain)) <= length * distance // (2 * distance + 1)) & within
    pairs = left.join(right, ["start", "key"]).filter((F.col("a") < F.col("b")) & within).select("a", "b")

    flips = [_signed(sum(1 << bit for bit in bits)) for n in range(distance // 2 + 1)
             for bits in combinations(range(64), n)]
    crowded = members.filter(F.col("size") > PAIRED_BUCKET).select("fp").distinct()
    around = crowded.select("fp", F.explode(F.transform(
        F.array(*map(F.lit, flips)), lambda flip: F.col("fp").bitwiseXOR(flip))).alias("centre"))
    # No more fingerprints than flips lie around a centre, so these lists are short.
    groups = around.groupBy("centre").agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1)
    stars = groups.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).filter("a <> b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` for every row.

    ``component_id`` is the smallest ID that links lead to.  NULL and empty texts
    have fingerprint zero and are linked like any other; a row with a NULL ID
    gets its component, but never names one.
    """
    hashed = docs.select(F.col(id_col).alias("_id"), simhash_column(text_col, shingle_words).alias("fp")).checkpoint()
    nodes = hashed.groupBy("fp").agg(F.min("_id").alias("first_id"))
    members = connected_components(near_links(nodes.select("fp"), distance))
    # Components are named by fingerprint first, then by their smallest document.
    placed = nodes.join(members, nodes["fp"] == members["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(named, "component").select("fp", "component_id")
    return hashed.join(classes, "fp").select(F.col("_id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(table_path(tables, "documents")))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without near-copies of one with a smaller ID.

    Rows that share an ID are one document and stay or go together; rows
    without an ID stay.
    """
    copies = near_duplicates(docs).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
