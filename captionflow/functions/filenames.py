"""Column functions for uploaded file names: admission by type and safe storage names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .text import ASCII_WHITESPACE

# Lower-case extensions the upload form admits.  gif is refused on this path.
UPLOAD_EXTENSIONS = ("png", "jpg", "jpeg")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_allowed_extension(filename, extensions=UPLOAD_EXTENSIONS) -> Column:
    """The raw name holds a dot and its last extension, lower-cased, is allowed."""
    name = _col(filename)
    ext = F.lower(F.substring_index(name, ".", -1))
    return (F.instr(name, ".") > 0) & ext.isin(*extensions)


def upload_outcome(filename, content=None, extensions=UPLOAD_EXTENSIONS, size=None) -> Column:
    """Admission outcome of one uploaded file, tested in the web form's order.

    The emptiness test uses ``size`` (bytes) when given, else the length of ``content``.
    """
    name = _col(filename)
    n_bytes = _col(size) if size is not None else F.length(_col(content))
    return (F.when(name.isNull() | (name == F.lit("")), F.lit("ignored"))
            .when(~has_allowed_extension(name, extensions), F.lit("bad_type"))
            .when(F.coalesce(n_bytes, F.lit(0)) == 0, F.lit("empty"))
            .otherwise(F.lit("accepted")))


def _fold_ascii(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(StringType())
def fold_to_ascii(names: pd.Series) -> pd.Series:
    """NFKD-decompose and drop every non-ASCII character (Spark has no NFKD)."""
    return names.map(_fold_ascii)


def safe_filename(filename) -> Column:
    """A storage-safe file name: ASCII only, no directories, no white space, no outer dots.

    Only the Unicode fold runs in Python; the rest are JVM string functions.
    """
    ws_class = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in ASCII_WHITESPACE) + "]+"
    s = fold_to_ascii(_col(filename))
    s = F.translate(s, "/", " ")
    s = F.btrim(s, F.lit(ASCII_WHITESPACE))
    s = F.regexp_replace(s, ws_class, "_")
    s = F.regexp_replace(s, r"[^A-Za-z0-9_.\-]", "")
    return F.btrim(s, F.lit("._"))
