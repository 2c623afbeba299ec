"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

A long text is encoded in halves, recursively.  Two encoded neighbours are
joined by encoding again only a window around their border.  The window grows
on each side until it ends where every encoding of the text has a token
boundary, so that no token outside it can change: between a character and the
white space after it.  Decoding concatenates pieces up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from captionflow.llm.batches import slices_by_text
from captionflow.session import table_path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# No match of the split pattern goes on from a character to white space.
_SURE_BOUNDARY = re.compile(r"\S(?=[ \n])")


class BytePairCodec:
    """Encoder and decoder for a file of merge ranks; ``leaf`` is the longest text encoded in one go."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN, leaf: int = 16_384) -> None:
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.leaf = leaf

    def _direct(self, text: str) -> np.ndarray:
        return np.asarray(self.encoding.encode_ordinary(text), dtype="<u4")

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf:
            return self._direct(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = 64
        while True:
            first, last = max(start, middle - reach), min(end, middle + reach)
            from_ = _SURE_BOUNDARY.search(text, first, middle)
            to = _SURE_BOUNDARY.search(text, middle, last)
            if (from_ or first == start) and (to or last == end):
                break
            reach *= 2
        window_start = from_.end() if from_ else start
        window_end = to.end() if to else end
        kept_left = len(left) - len(self._direct(text[window_start:middle]))
        dropped_right = len(self._direct(text[middle:window_end]))
        return np.concatenate([left[:kept_left], self._direct(text[window_start:window_end]), right[dropped_right:]])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _codec(ranks_path: str) -> BytePairCodec:
    """One codec per Python worker and file."""
    return BytePairCodec(ranks_path)


def encode_documents(docs: DataFrame, ranks_path: str, text_col: str = "text", out: str = "ids",
                     decoded: str | None = None) -> DataFrame:
    """All columns but the text, which becomes ``out``: its ids as little-endian unsigned 32-bit integers.

    NULL texts count as empty.  With ``decoded``, a column of that name holds the
    bytes that the ids decode to.  Columns named like the new ones are replaced.
    """
    added = [out] if decoded is None else [out, decoded]
    kept = docs.drop(*added).withColumnRenamed(text_col, "_text")
    schema = kept.drop("_text").withColumns({name: F.lit(b"") for name in added}).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_path)
        for batch in slices_by_text(batches, "_text"):
            ids = [codec.encode(text.as_py() or "") for text in batch.column("_text")]
            columns = [batch.column(f.name) for f in schema[:-len(added)]]
            columns.append(pa.array((x.tobytes() for x in ids), pa.binary()))
            if decoded is not None:
                columns.append(pa.array(map(codec.decode, ids), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return kept.mapInArrow(encode, schema)


def decode_column(ids: str | Column, ranks_path: str) -> Column:
    """The bytes that a column of little-endian unsigned 32-bit ids stands for."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks_path)
        for batch in batches:
            yield pd.Series([codec.decode(np.frombuffer(ids, "<u4")) for ids in batch], dtype=object)

    return decode(ids)


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document its ``ids``, their number and digest, and a digest of the bytes decoded from them.

    One Python worker per task encodes and decodes, so that a task holds one codec.
    """
    coded = encode_documents(docs.select("doc_id", "text"), ranks_path, decoded="decoded")
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode all documents with the ranks file in the folder TOKENIZER_DIR."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return round_trip(spark.read.parquet(table_path(tables, "documents")), ranks_path).drop("ids")
