"""String column functions: stripping, blank tests, image IDs, cache keys, captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters Python's str.strip() removes, which the manifest
# writer and the workers use: U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The ASCII white space that str.split() breaks on for an ASCII-only string.
ASCII_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "

# File extensions (lower case) that mark an image file name in a URL.
IMAGE_ID_EXTENSIONS = ("jpg", "jpeg", "png", "gif")

# Suffix of every cache file name, whatever the real image format.
CACHE_SUFFIX = ".jpg"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Strip Unicode white space from both ends, like Python's ``str.strip()``."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def is_blank(c) -> Column:
    """NULL, empty, or white space only."""
    c = _col(c)
    return c.isNull() | (strip_text(c) == F.lit(""))


def is_not_blank(c) -> Column:
    c = _col(c)
    return c.isNotNull() & (strip_text(c) != F.lit(""))


def image_id(url) -> Column:
    """Image ID of an (already stripped) URL.

    If the URL ends, in any case, in ``/name.<jpg|jpeg|png|gif>`` the ID is
    ``name``; otherwise it is the last path segment cut before its first dot.
    The query string is not removed.  The result may be empty.
    """
    url = _col(url)
    exts = "|".join(IMAGE_ID_EXTENSIONS)
    by_extension = F.regexp_extract(url, rf"(?i)/([^/]+)\.(?:{exts})\z", 1)
    last_segment = F.substring_index(F.substring_index(url, "/", -1), ".", 1)
    return F.coalesce(F.nullif(by_extension, F.lit("")), last_segment)


def id_cache_key(image_id_col) -> Column:
    """Cache file name derived from the image ID; NULL when the ID is empty."""
    c = _col(image_id_col)
    return F.when(c != F.lit(""), F.concat(c, F.lit(CACHE_SUFFIX)))


def url_cache_key(stripped_url) -> Column:
    """Collision-free cache key: lower-case hex SHA-256 of the URL's UTF-8 bytes."""
    return F.sha2(_col(stripped_url), 256)


def clean_caption(c) -> Column:
    """Line feeds to spaces, commas to semicolons, then strip."""
    return strip_text(F.translate(_col(c), "\n,", " ;"))


def url_form(stripped_url) -> Column:
    """URL with its scheme and host lower-cased; a URL without ``://`` stays as it is."""
    u = _col(stripped_url)
    pos = F.instr(u, "://")
    rest = F.substring(u, pos + F.lit(3), F.lit(1 << 30))
    slash = F.instr(rest, "/")
    host = F.when(slash > 0, F.substring(rest, F.lit(1), slash - F.lit(1))).otherwise(rest)
    path = F.when(slash > 0, F.substring(rest, slash, F.lit(1 << 30))).otherwise(F.lit(""))
    scheme = F.substring(u, F.lit(1), pos - F.lit(1))
    return F.when(pos > 0, F.concat(F.lower(scheme), F.lit("://"), F.lower(host), path)).otherwise(u)


def url_extension(url) -> Column:
    """Lower-cased extension of the URL's last segment, query cut off; '' without a dot."""
    seg = F.substring_index(_col(url), "/", -1)
    seg = F.substring_index(seg, "?", 1)
    return F.when(F.instr(seg, ".") > 0, F.lower(F.substring_index(seg, ".", -1))).otherwise(F.lit(""))
