"""Filter interaction audit: what each quality filter removes, alone and after others.

An index of posting lists holds, per part of the corpus and range of document
IDs, the sorted list of the documents that fail each filter.  One galloping merge
of a range's lists counts its documents by the set of lists that hold them.  The
size of every union and difference of lists is a sum of such counts, and sizes of
ranges add up.  So any order of the filters is answered without the texts.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from captionflow.llm.batches import slices_by_text
from captionflow.session import table_path

# Filters of a text, and last the one that compares texts with each other.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
# Lists of the labelled documents that are good and toxic, after those of the filters.
_GOOD, _TOXIC = len(FILTERS), len(FILTERS) + 1
_N_LISTS = len(FILTERS) + 2


def failed_filters(text: str) -> int:
    """A bit for each of filters A to D that a text fails: short, repetitive, capitals, symbols."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    failed = (len(words) < MIN_WORDS,
              100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITALS_PERCENT * len(text),
              len(data) != len(data.translate(None, _SYMBOLS)))
    return sum(fails << i for i, fails in enumerate(failed))


def judge_documents(docs: DataFrame) -> DataFrame:
    """``(part, doc_id, lists)``: per document a bit for each filter that it fails.

    The part is the language, NULL being an empty string; NULL texts are empty.
    A document fails the last filter if a smaller ID has the same text.
    """
    schema = "part string, doc_id bigint, failed int, digest binary"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_text(batches, "text"):
            texts = [text.as_py() or "" for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("doc_id"), pa.array(map(failed_filters, texts), pa.int32()),
                 pa.array([hashlib.sha256(text.encode()).digest() for text in texts], pa.binary())],
                ["part", "doc_id", "failed", "digest"])

    # Small rows, which are used twice: the texts are read and judged once.
    judged = docs.select(F.coalesce("lang", F.lit("")).alias("part"), F.col("doc_id").cast("bigint"), "text").mapInArrow(
        judge, schema).checkpoint()
    # Joined by document and not by text, so that a text with many copies stays spread out.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(firsts, ["doc_id", "digest"], "left").select(
        "part", "doc_id", F.col("failed").bitwiseOR(repeats.cast("int") * (1 << FILTERS.index("E"))).alias("lists"))


def posting_lists(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, doc_ids, lists)``: per part and range of IDs its sorted documents, and where in them each list's stand.

    The lists are those of the filters, then the good and the toxic documents
    by ``labels``.  A range is one Arrow batch at most.  Rows that share an ID,
    or have none, count as documents of their own.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))

    def flag(name: str, bit: int) -> Column:
        return F.coalesce(name, F.lit(False)).cast("int") * (1 << bit)

    rows = judged.join(marks, "doc_id", "left").select(
        "part", "doc_id", F.col("lists").bitwiseOR(flag("good", _GOOD)).bitwiseOR(flag("toxic", _TOXIC)).alias("lists"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, at = batch.column("part").to_pylist(), 0
            for part, same in groupby(parts):
                rows = batch.slice(at, len(list(same)))
                at += rows.num_rows
                bits = rows.column("lists").to_numpy()
                places = [np.flatnonzero(bits >> i & 1).astype(np.int32) for i in range(_N_LISTS)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([places], pa.list_(pa.list_(pa.int32())))], ["part", "doc_ids", "lists"])

    return rows.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id").mapInArrow(
        collect, "part string, doc_ids array<bigint>, lists array<array<int>>")


def gallop(places: Sequence[int], start: int, bound: int) -> int:
    """The first position from ``start`` on whose place isn't below ``bound``, searched in doubling steps."""
    step = 1
    while start + step < len(places) and places[start + step] < bound:
        start, step = start + step, 2 * step
    low, high = start, min(start + step, len(places))
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if places[middle] < bound else (low, middle)
    return low


def merge_lists(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many documents each set of the sorted lists holds, a set being a bit per list."""
    counts: Counter[int] = Counter()
    heads = [(places[0], i, 0) for i, places in enumerate(lists) if len(places)]
    heapq.heapify(heads)
    while heads:
        first, holders = heads[0][0], []
        while heads and heads[0][0] == first:
            holders.append(heapq.heappop(heads)[1:])
        if len(holders) == 1:
            # Until the next other list begins, all documents are in this one alone.
            [(i, at)] = holders
            after = gallop(lists[i], at, heads[0][0]) if heads else len(lists[i])
            counts[1 << i] += after - at
            holders = [(i, after - 1)]
        else:
            counts[sum(1 << i for i, _ in holders)] += 1
        for i, at in holders:
            if at + 1 < len(lists[i]):
                heapq.heappush(heads, (lists[i][at + 1], i, at + 1))
    return counts


@dataclass(frozen=True)
class _Step:
    """One filter of an order: the bits of the filters before it, and its own."""

    filter_order: str
    step: int
    before: int
    own: int


def _steps() -> list[_Step]:
    bit = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    return [_Step("".join(order), k + 1, sum(bit[x] for x in order[:k]), bit[order[k]])
            for order in permutations(FILTERS) for k in range(len(order))]


def audit_filters(lists: DataFrame) -> DataFrame:
    """Per part, order of the filters and step, what the step's filter removes and what it would remove elsewhere.

    ``kept`` documents are left after the step, ``removed`` go in it, and
    ``redundant`` ones fail its filter but are gone already.  ``unique_fails``
    fail this filter only.  Of the removed, ``good_lost`` are labelled good and
    ``toxic_lost`` toxic.  ``shapley`` sums the filter's removals over all orders.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, size, found in zip(*(column.to_pylist() for column in batch.columns)):
                counts = merge_lists(found)
                counts[0] = size - counts.total()
                rows += [(part, held_by, n) for held_by, n in counts.items()]
            yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.string()),
                                              pa.array([row[1] for row in rows], pa.int32()),
                                              pa.array([row[2] for row in rows], pa.int64())], ["part", "held_by", "n"])

    sets = 1 << len(FILTERS)
    counts = lists.select("part", F.size("doc_ids").alias("size"), "lists").mapInArrow(
        merge, "part string, held_by int, n bigint").groupBy("part", "held_by").agg(F.sum("n").alias("n"))

    def union_sizes(only: int = 0) -> Column:
        """By set of filters, the documents that fail any of them and are in list ``only``."""
        among = F.col("held_by").bitwiseAND(only) == only
        return F.array(*(F.sum(F.when(among & (F.col("held_by").bitwiseAND(s) != 0), F.col("n")).otherwise(0))
                         for s in range(sets)))

    sizes = counts.groupBy("part").agg(
        F.sum("n").alias("documents"), union_sizes().alias("failing"), union_sizes(1 << _GOOD).alias("good"),
        union_sizes(1 << _TOXIC).alias("toxic"))
    steps = F.array(*(F.struct(F.lit(s.filter_order).alias("filter_order"), F.lit(s.step).alias("step"),
                               F.lit(s.before).alias("before"), F.lit(s.own).alias("own")) for s in _steps()))

    def of(name: str, filters: Column) -> Column:
        return F.get(name, filters)

    def removed(name: str, before: Column) -> Column:
        return of(name, before.bitwiseOR(F.col("own"))) - of(name, before)

    before, own = F.col("before"), F.col("own")
    orders = len(FILTERS) - 1
    shapley = sum((F.when(own.bitwiseAND(s) == 0, removed("failing", F.lit(s)) * (
        math.factorial(s.bit_count()) * math.factorial(orders - s.bit_count()))).otherwise(0)
        for s in range(sets) if s.bit_count() <= orders), F.lit(0))
    return sizes.select("*", F.explode(steps).alias("_step")).select("*", "_step.*").select(
        "part", "filter_order", "step", (F.col("documents") - of("failing", before.bitwiseOR(own))).alias("kept"),
        removed("failing", before).alias("removed"),
        (of("failing", own) - removed("failing", before)).alias("redundant"),
        removed("failing", F.lit(sets - 1).bitwiseXOR(own)).alias("unique_fails"),
        removed("good", before).alias("good_lost"), removed("toxic", before).alias("toxic_lost"),
        shapley.cast("bigint").alias("shapley"))


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of all documents, for every language and every order of the filters."""
    judged = judge_documents(spark.read.parquet(table_path(tables, "documents")))
    lists = posting_lists(judged, spark.read.parquet(table_path(tables, "labels")))
    return audit_filters(lists.checkpoint())
