"""BPE encoding that reuses chunks of text which documents share.

A rolling hash over the last characters cuts every text where the text itself
says so: a passage that occurs in many documents is cut alike in all of them,
whatever stands before it.  A Python worker encodes each chunk once and looks it
up from then on.  No text is shuffled for that: at any size of the corpus, a
lookup is cheaper than bringing equal chunks together.

Chunks are encoded as if each were a text of its own, so the ids at a join may be
wrong.  The join is repaired by encoding a window around it again, which grows
until it ends on both sides at a place that no token can cross.  From there on
its ids and those of the chunks agree.

This holds for tokenizers whose tokens never span white space, such as those
with a mark at the end of each word.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from captionflow.llm.batches import slices_by_text
from captionflow.session import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
# Chunks have 256 characters on average, and between 64 and 4,096.
_SHORTEST, _MEAN_BITS, _LONGEST = 64, 8, 4096
# The hash covers 16 characters, summed up in steps of 1, 2, 4 and 8.
_HASH_STEPS = (1, 2, 4, 8)
_HASHED = 16
_BASE = 0x9E3779B1
_BLOCK = 1 << 20
# A cut moves on to white space up to this many characters away, where a join needs no repair.
_NEAR = 32
_SPACE = re.compile(r"[ \t\n\r]")
# Places that no token crosses: at white space, and between an East Asian letter and a punctuation mark.
_LETTER, _MARK = "[ぁ-ゖァ-ヺ一-龥]", "[、。，！？：；]"
_BORDER_BEFORE = re.compile(rf"(?<=[ \t\n\r])|(?<={_LETTER})(?={_MARK})")
_BORDER_AFTER = re.compile(rf"(?=[ \t\n\r])|(?<={_LETTER})(?={_MARK})")


def _hash_cuts(text: str) -> Iterator[int]:
    """Places after whose last 16 characters the rolling hash ends in zeros."""
    for at in range(0, len(text), _BLOCK):
        first = max(at - _HASHED + 1, 0)
        codes = np.frombuffer(text[first:at + _BLOCK].encode("utf-32-le"), "<u4")
        hashes = codes * np.uint32(_BASE)
        for step in _HASH_STEPS:
            longer = hashes.copy()
            longer[step:] += hashes[:-step] * np.uint32(pow(_BASE, step, 1 << 32))
            hashes = longer
        hits = np.flatnonzero(hashes >> np.uint32(32 - _MEAN_BITS) == 0) + first + 1
        yield from hits[hits > at].tolist()


def chunk_ends(text: str) -> list[int]:
    """Where the chunks of a text end."""
    ends, last = [], 0
    for cut in _hash_cuts(text):
        space = _SPACE.search(text, cut, cut + _NEAR)
        cut = space.start() if space else cut
        if cut - last >= _SHORTEST:
            ends += range(last + _LONGEST, cut, _LONGEST)
            ends.append(cut)
            last = cut
    return [*ends, *range(last + _LONGEST, len(text), _LONGEST), len(text)] if last < len(text) else ends


def _window(text: str, cut: int) -> tuple[int, int]:
    """The smallest stretch around ``cut`` whose ends no token crosses."""
    reach, before = 64, None
    while before is None:
        first = max(cut - reach, 0)
        before = max((m.start() for m in _BORDER_BEFORE.finditer(text, first, cut)), default=None if first else 0)
        reach *= 4
    after = _BORDER_AFTER.search(text, cut)
    return before, after.start() if after else len(text)


def _repairs(text: str, ends: list[int]) -> dict[int, tuple[int, int]]:
    """The window of every join that needs one; joins inside one window share it."""
    windows, last = {}, (0, 0)
    for cut in ends[:-1]:
        if cut >= last[1]:
            last = _window(text, cut)
        if last[0] < cut < last[1]:
            windows[cut] = last
    return windows


class _Recent(dict):
    """What ``make`` gives for a text, kept while it is in use.

    Two generations bound the memory: when the young one holds ``size`` texts it
    becomes the old one, from which texts still in use come back.  Texts longer
    than ``longest`` are not kept.
    """

    def __init__(self, make: Callable[[str], bytes], size: int, longest: int) -> None:
        super().__init__()
        self.make, self.size, self.longest, self.old = make, size, longest, {}

    def __missing__(self, text: str) -> bytes:
        value = self.old.get(text)
        if value is None:
            value = self.make(text)
        if len(text) <= self.longest:
            if len(self) >= self.size:
                self.old = dict(self)
                self.clear()
            self[text] = value
        return value


class ChunkEncoder:
    """Encoder for a file of the tokenizers library that encodes recurring chunks once, and in new chunks recurring words."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = _Recent(self._encode_word, 300_000, 64)
        self.chunks = _Recent(self._encode_chunk, 20_000, _LONGEST)

    def _encode_word(self, word: str) -> bytes:
        return array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.words.__getitem__, chunk.split(" ")))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, equal to those of encoding it in one go."""
        ends = chunk_ends(text)
        windows = _repairs(text, ends)
        ids, start = [], 0
        for end in ends:
            # The windows of the chunk's joins take ids from its start and from its end.
            head = min(windows[start][1], end) if start in windows else start
            tail = max(windows[end][0], start) if end in windows else end
            if head < tail:
                chunk = self.chunks[text[start:end]]
                dropped = len(self._encode_chunk(text[tail:end])) if tail < end else 0
                ids.append(chunk[len(self._encode_chunk(text[start:head])):len(chunk) - dropped])
            if end in windows and windows[end][0] >= start:
                ids.append(self._encode_chunk(text[slice(*windows[end])]))
            start = end
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    """One encoder per Python worker and file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids: str = "ids",
                     decoded: str = "decoded") -> DataFrame:
    """All columns but the text, and its ids (array of INT) and the text that these decode to.

    NULL texts count as empty, and an empty text has no ids.  Columns named like
    the new ones are replaced.  Rows are handled one by one, so repeated and NULL
    IDs don't matter.
    """
    kept = docs.drop(ids, decoded).withColumnRenamed(text_col, "_text")
    schema = kept.drop("_text").withColumn(ids, F.array(F.lit(0))).withColumn(decoded, F.lit("")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in slices_by_text(batches, "_text"):
            found = [encoder.encode(text.as_py() or "") for text in batch.column("_text")]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *found]))
            texts = pa.array(map(encoder.decode, found), pa.string())
            columns = [batch.column(f.name) for f in schema[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, lists, texts], schema.names)

    return kept.mapInArrow(encode, schema)


def word_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: token count, a digest of its decimal ids and a digest of the text decoded from them.

    The tokenizer file is read from the folder TOKENIZER_DIR.
    """
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
