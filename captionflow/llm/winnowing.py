"""Document fingerprints by winnowing: a few hashes per text that copies of a passage have in common.

Every run of k words has a polynomial hash.  Of each window of w neighbouring
hashes the smallest is kept, the rightmost if several are equal, with its
position.  Texts that share w + k - 1 words in a row share a fingerprint hash.
The runs at the start of a text may have fewer than k words, so short texts
have comparable fingerprints too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW = 8
# A Mersenne prime and a base below it: products stay within a BIGINT.
_PRIME = (1 << 31) - 1
_BASE = 1_000_003
_POSITIONS = 1 << 32


def add_fingerprint(docs: DataFrame, text_col: str, out: str, gram_words: int = GRAM_WORDS,
                    window: int = WINDOW) -> DataFrame:
    """Add ``out``: array of (hash, position), the position being that of the run's last word, from 0.

    A NULL text counts as empty, and an empty text has one fingerprint.  A
    column named ``out`` is replaced.
    """
    def gram(i: Column) -> Column:
        value = F.lit(0).cast("bigint")
        for back in range(gram_words - 1, -1, -1):
            value = (value * _BASE + F.coalesce(F.get(F.col("_words"), i - back), F.lit(0))) % _PRIME
        return value

    words = F.split(F.coalesce(text_col, F.lit("")), r"\s+", -1)
    # Hash and position in one number: the smallest has the smallest hash, and of equal ones the last position.
    hashed = (docs.withColumn("_words", F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(_PRIME - 1)) + 1))
              .withColumn("_grams", F.transform("_words", lambda _, i: gram(i) * _POSITIONS + (_POSITIONS - 1 - i))))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_grams") - window, F.lit(0)))
    # The first place stands twice, since least() wants two values or more.
    smallest = F.transform(starts, lambda i: F.least(*(F.get(F.col("_grams"), i + k) for k in (0, *range(window)))))
    return (hashed.withColumn("_kept", F.array_distinct(smallest))
            .withColumn(out, F.transform("_kept", lambda code: F.struct(
                F.shiftright(code, 32).alias("hash"),
                (_POSITIONS - 1 - code.bitwiseAND(F.lit(_POSITIONS - 1))).cast("int").alias("position"))))
            .drop("_words", "_grams", "_kept"))


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda f: f["hash"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of hashes in common, 0 to 1, of two arrays of distinct hashes: twice the common ones over all."""
    return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def render(fingerprint: Column) -> Column:
    """A fingerprint as text: ``hash@position`` in hex and decimal, separated by spaces."""
    return F.array_join(F.transform(fingerprint, lambda f: F.concat(
        F.lower(F.hex(f["hash"])), F.lit("@"), f["position"].cast("string"))), " ")
