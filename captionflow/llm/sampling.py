"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 40


def hashed_sample(docs: DataFrame, size: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``size`` rows, about that many if there are more, chosen by a hash of their ID on the executors."""
    share = min(1.0, size / max(docs.count(), 1))
    return docs.filter(F.pmod(F.xxhash64(id_col), F.lit(_HASH_RANGE)) < int(share * _HASH_RANGE)).limit(size)
