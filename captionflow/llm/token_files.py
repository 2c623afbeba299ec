"""Token-id files: concatenated ids of many documents with Elias-Fano coded boundaries.

The files are a Parquet table of segments, so that any store Spark can write to
will do and a lost task is simply run again.  A segment holds

    part, first_id   the write task, and the number of ids that it wrote before
    ids              the documents' ids, concatenated, little-endian, in ``id_bytes`` bytes each
    n_ids, doc_ids   the number of ids, and the documents in order
    low, high        where the documents end, as an Elias-Fano sequence
    samples          places of every 256th set bit of ``high``, to start a search from

Segments in order of (part, first_id) hold the documents in ascending ID order.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from captionflow.session import scratch_path, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# A segment is closed when it has this many ids; a longer document fills one alone.
SEGMENT_IDS = 1 << 21
_SAMPLE_EVERY = 256
_SEGMENT_SCHEMA = ("part int, first_id bigint, id_bytes int, ids binary, n_ids bigint, doc_ids array<bigint>, "
                   "low binary, high binary, samples binary")


class EliasFano:
    """A non-decreasing sequence in about 2 + log2(universe / length) bits per value."""

    def __init__(self, length: int, universe: int, low: bytes, high: bytes, samples: bytes) -> None:
        self.length, self.low_bits = length, self._low_bits(length, universe)
        self.low, self.high = low, np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")
        self.raw = (low, high, samples)

    @staticmethod
    def _low_bits(length: int, universe: int) -> int:
        return max(0, (universe // max(length, 1)).bit_length() - 1)

    @classmethod
    def encode(cls, values: np.ndarray, universe: int) -> EliasFano:
        bits = cls._low_bits(len(values), universe)
        low = (values[:, None] >> np.arange(bits)) & 1
        ones = (values >> bits) + np.arange(len(values))
        high = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
        high[ones] = 1
        return cls(len(values), universe, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::_SAMPLE_EVERY].astype("<u4").tobytes())

    def __getitem__(self, i: int) -> int:
        """The i-th value: select the i-th set bit, scanning on from the sample before it."""
        if not 0 <= i < self.length:
            raise IndexError(i)
        at, left = int(self.samples[i // _SAMPLE_EVERY]), i % _SAMPLE_EVERY
        byte, before = divmod(at, 8)
        word = int(self.high[byte]) >> before << before
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = int(self.high[byte])
        for _ in range(left):
            word &= word - 1
        one = 8 * byte + (word & -word).bit_length() - 1
        start = i * self.low_bits
        chunk = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8], "little")
        return (one - i << self.low_bits) | (chunk >> start % 8) & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.length * self.low_bits, bitorder="little")
        low = low.reshape(self.length, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (ones - np.arange(self.length) << self.low_bits) | low.astype(np.int64)


class _WordIds(dict):
    """Encoded words, each with the space before it.

    Two generations bound the memory: when the young one is full it becomes the
    old one, from which words still in use come back.
    """

    def __init__(self, tokenizer: Tokenizer, typecode: str, size: int = 600_000) -> None:
        super().__init__()
        self.tokenizer, self.typecode, self.size, self.old = tokenizer, typecode, size, {}

    def encode(self, text: str) -> bytes:
        return array(self.typecode, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.old.get(word) or self.encode(" " + word)
        if len(word) <= 64:
            if len(self) >= self.size:
                self.old = dict(self)
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Such a tokenizer never merges across the border between a word and the space
    after it, so words are encoded once and looked up when they come again.
    Texts with white space on both sides of a space are encoded in one go.
    """

    _JOINED_SPACES = re.compile(r"\s \s|\s \Z")

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self.id_bytes = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.words = _WordIds(tokenizer, "H" if self.id_bytes == 2 else "I")

    def encode(self, text: str) -> bytes:
        if self._JOINED_SPACES.search(text):
            return self.words.encode(text)
        first, *words = text.split(" ")
        return self.words.encode(first) + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file."""
    return TextEncoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending ID order, NULL IDs first.

    ``end_id`` follows each document; a NULL text counts as empty.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first_id = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        width = encoder.id_bytes
        end = end_id.to_bytes(width, "little")
        doc_ids, texts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // width for t in texts], dtype=np.int64)
            bounds = EliasFano.encode(ends, size)
            row = (part, first_id, width, b"".join(texts), size, doc_ids, *bounds.raw)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                if doc_ids and size + len(ids) // width > SEGMENT_IDS:
                    yield segment()
                    first_id, doc_ids, texts, size = first_id + size, [], [], 0
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids) // width
        if doc_ids:
            yield segment()

    types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 3]
    names = [field.split()[0] for field in _SEGMENT_SCHEMA.split(", ")]
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, _SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before, ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    # One row per write task: small enough to sum up in one window and to broadcast.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("part_start"))
    placed = segments.join(F.broadcast(parts), "part").select(
        (F.col("part_start") + F.col("first_id")).alias("start"), "id_bytes", "ids", "n_ids", "doc_ids", "low", "high",
        "samples")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ends = EliasFano(len(row["doc_ids"]), row["n_ids"], row["low"], row["high"], row["samples"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                     pa.array(ends - starts, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token-id files and return what the files hold: place, length and checksum of each.

    The files stay in a new folder under the session's checkpoint folder, since
    the result reads them.  The tokenizer comes from the folder TOKENIZER_DIR.
    """
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(tables, "documents")), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
