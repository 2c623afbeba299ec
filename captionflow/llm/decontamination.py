"""Benchmark decontamination: find documents that hold a benchmark's passages, also in another order.

Runs of five words that a document shares with a benchmark item are seeds.
Greedy string tiling then covers the item: the longest match that overlaps no
earlier one is marked, again and again, until none of five words is left.  Runs
are compared by running Karp-Rabin hashes of falling length and confirmed word by
word.  A document counts as contaminated if the tiles cover enough of an item, or
enough words of a long one, in whatever order the passages stand.

The benchmark is a query set: it is read in blocks of bounded size, and each
block goes to the documents, whose texts are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionflow.session import table_path

SEED_WORDS = 5
MIN_COVERAGE = 0.8
# Words of an item, in passages of at least so many each, that count whatever its length.
COPIED_WORDS = 100
COPIED_PASSAGE = 20
# Words of benchmark text that are sent to the documents at once.
BLOCK_WORDS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
# ASCII punctuation and control characters part words like white space does.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_FOUND_SCHEMA = "doc_id bigint, item_id bigint, coverage double, tiles array<struct<doc_word:int,item_word:int,words:int>>"


# Scripts that put no space between words; each of their characters counts as one.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff])")


def words_of(text: str | None) -> list[bytes]:
    return _UNSPACED.sub(r" \1 ", (text or "").lower()).encode().translate(_WORD_BYTES).split()


class RunHashes:
    """Karp-Rabin hashes, modulo 2**64, of the runs of any length in a sequence of numbers."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.numbers = numbers
        powers = np.concatenate([[np.uint64(1)], np.full(len(numbers), _BASE)]).cumprod(dtype=np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], (numbers * powers[:-1]).cumsum(dtype=np.uint64)])
        # The base is odd, so it has an inverse, which moves every run to the same powers.
        self.back = np.full(len(numbers) + 1, np.uint64(pow(int(_BASE), -1, 1 << 64)))
        self.back[0] = 1
        self.back = self.back.cumprod(dtype=np.uint64)

    def of_length(self, width: int) -> np.ndarray:
        n = max(0, len(self.numbers) - width + 1)
        return (self.sums[width:width + n] - self.sums[:n]) * self.back[:n]


def _free_runs(marked: np.ndarray, width: int) -> np.ndarray:
    """Where runs of ``width`` without a marked word start."""
    before = np.concatenate([[0], np.cumsum(marked)])
    return np.flatnonzero(before[width:] == before[:max(0, len(before) - width)])


def greedy_tiles(doc: np.ndarray, item: np.ndarray) -> list[tuple[int, int, int]]:
    """Tiles (place in doc, place in item, length), longest first, that overlap neither in doc nor in item.

    A zero in ``doc`` is a word that matches nothing.
    """
    hashes, marked, tiles = (RunHashes(doc), RunHashes(item)), (doc == 0, np.zeros(len(item), bool)), []

    def common_run(width: int) -> tuple[int, int] | None:
        places = [_free_runs(m, width) for m in marked]
        runs = [h.of_length(width)[p] for h, p in zip(hashes, places)]
        _, in_doc, in_item = np.intersect1d(*runs, return_indices=True)
        for i, j in sorted(zip(places[0][in_doc].tolist(), places[1][in_item].tolist())):
            if np.array_equal(doc[i:i + width], item[j:j + width]):
                return i, j
        return None

    longest = min(len(doc), len(item))
    while True:
        # Every part of a common run is common too, so the longest one is found by halving.
        low, found = SEED_WORDS - 1, None
        while low < longest:
            width = (low + longest + 1) // 2
            run = common_run(width)
            low, longest, found = (width, longest, run) if run else (low, width - 1, found)
        if found is None:
            return tiles
        i, j = found
        marked[0][i:i + longest] = marked[1][j:j + longest] = True
        tiles.append((i, j, longest))


class SeedIndex:
    """A block of benchmark items, as numbers per word, with the hashes of their runs.

    An item with fewer words than a seed is one run of its own length.
    """

    def __init__(self, items: list[tuple[int | None, list[bytes]]]) -> None:
        self.numbers: dict[bytes, int] = {}
        self.items = [(item_id, np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint64))
                      for item_id, words in items]
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for k, (_, item) in enumerate(self.items):
            width = min(SEED_WORDS, len(item))
            for j, run in enumerate(RunHashes(item).of_length(width).tolist()):
                self.places[width][run].append((k, j))
        self.hashes = {width: np.array(sorted(places), np.uint64) for width, places in self.places.items()}
        # Plain dictionaries, as the index is sent to the tasks.
        self.places = {width: dict(places) for width, places in self.places.items()}

    def matches(self, words: list[bytes], min_coverage: float) -> Iterator[tuple[int | None, float, list]]:
        """Items that ``words`` cover well enough: (item ID, coverage, tiles)."""
        doc = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        hashes = RunHashes(doc)
        # By item, the places in it and in the document that seeds cover.
        covered: dict[int, tuple[set[int], set[int]]] = defaultdict(lambda: (set(), set()))
        for width, known in self.hashes.items():
            runs = hashes.of_length(width)
            if not len(runs):
                continue
            at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
            for i in np.flatnonzero(known[at] == runs).tolist():
                for k, j in self.places[width][int(runs[i])]:
                    item = self.items[k][1]
                    if width < SEED_WORDS:
                        if k not in covered and np.array_equal(doc[i:i + width], item):
                            covered[k] = set(), set()
                            yield self.items[k][0], 1.0, [(i, 0, width)]
                    else:
                        covered[k][0].update(range(j, j + width))
                        covered[k][1].update(range(i, i + width))
        for k, (in_item, in_doc) in covered.items():
            item_id, item = self.items[k]
            # Tiles cover no more than the words that some seed covers.
            if not in_item or len(in_item) < min(min_coverage * len(item), COPIED_WORDS):
                continue
            # Of the document, only these words can match; a zero parts them where others were left out.
            places = np.array(sorted(in_doc))
            gaps = np.flatnonzero(np.diff(places) > 1) + 1
            tiles = [(int(np.insert(places, gaps, -1)[i]), j, n)
                     for i, j, n in greedy_tiles(np.insert(doc[places], gaps, 0), item)]
            coverage = sum(n for *_, n in tiles) / len(item)
            if coverage >= min_coverage or sum(n for *_, n in tiles if n >= COPIED_PASSAGE) >= COPIED_WORDS:
                yield item_id, coverage, tiles


def _blocks(benchmark: DataFrame) -> Iterator[SeedIndex]:
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        words = words_of(text)
        if block and size + len(words) > BLOCK_WORDS:
            yield SeedIndex(block)
            block, size = [], 0
        if words:
            block.append((item_id, words))
            size += len(words)
    yield SeedIndex(block)


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``(doc_id, item_id, coverage, tiles)`` for each document and item that it covers to ``min_coverage`` or more.

    So is an item of which it holds 100 words in passages of 20 or more.  An item
    of fewer than five words must stand there as a whole.  Case and ASCII
    punctuation don't count.  NULL texts match nothing; repeated rows give
    repeated results.
    """
    def search(index: SeedIndex) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [{"doc_id": doc_id, "item_id": item_id, "coverage": coverage,
                         "tiles": [{"doc_word": i, "item_word": j, "words": n} for i, j, n in tiles]}
                        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for item_id, coverage, tiles in index.matches(words_of(text.as_py()), min_coverage)]
                yield pa.RecordBatch.from_pylist(rows, schema)

        return docs.select("doc_id", "text").mapInArrow(scan, _FOUND_SCHEMA)

    tile = pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                        ("tiles", pa.list_(tile))])
    return reduce(DataFrame.union, map(search, _blocks(benchmark)))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its coverage and the matching passages."""
    return find_contamination(spark.read.parquet(table_path(tables, "documents")),
                              spark.read.parquet(table_path(tables, "benchmark")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without those that hold a benchmark item; rows without an ID stay.

    Items of fewer than five words don't count here, since ordinary text holds
    them by chance.
    """
    found = find_contamination(docs, spark.read.parquet(table_path(tables, "benchmark"))).filter(
        F.aggregate("tiles", F.lit(0), lambda words, tile: words + tile["words"]) >= SEED_WORDS).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
