"""Hand-written cases for the column functions."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from captionflow.functions import (classify_outcome, clean_caption, image_id, is_blank, parse_batch_result,
                                   parse_upload_result, render_upload_text, result_state, safe_filename, strip_text,
                                   upload_outcome, url_extension, url_form)
from captionflow.functions.text import PY_WHITESPACE

IMAGE_IDS = [
    ("https://h.example/a/123_o.jpg", "123_o"),
    ("https://h.example/a/b.c.JPEG", "b.c"),
    ("https://h.example/a/b.c.jpg?x=1", "b"),
    ("https://h.example/a/pic.webp", "pic"),
    ("https://h.example/a/825?page=2", "825?page=2"),
    ("https://h.example/get?f=/x/y.png", "y"),
    ("https://h.example/a,b.gif", "a,b"),
    ("https://h.example", "h"),
    ("b.c.jpg", "b"),
    ("https://h.example/a/", ""),
    ("https://h.example/.jpg", ""),
    ("https://h.example/a/x.v2.jpg", "x.v2"),
]


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_image_id_cases(spark):
    got = _one(spark, image_id("url"), [(u,) for u, _ in IMAGE_IDS], "url string")
    assert got == [i for _, i in IMAGE_IDS]


def test_whitespace_set_is_pythons():
    every = {chr(i) for i in range(0x110000) if chr(i).isspace()}
    assert set(PY_WHITESPACE) == every


def test_strip_matches_python(spark):
    # Made-up strings mixing every white-space character with ones that are not white space.
    samples = ["  a b  ", "　x ", "​z﻿", "\t\n", "", " y ", "\x1cq\x1f", "\x85w\x85"]
    got = _one(spark, strip_text("s"), [(s,) for s in samples], "s string")
    assert got == [s.strip() for s in samples]
    blank = _one(spark, is_blank("s"), [(s,) for s in samples] + [(None,)], "s string")
    assert blank == [s.strip() == "" for s in samples] + [True]


def test_clean_caption(spark):
    raw = [" a cat,\nasleep ", "x\r\ny", "a，b،", None, "\n,\n"]
    got = _one(spark, clean_caption("c"), [(r,) for r in raw], "c string")
    assert got == ["a cat; asleep", "x\r y", "a，b،", None, ";"]
    twice = _one(spark, clean_caption(clean_caption("c")), [(r,) for r in raw], "c string")
    assert twice == got


def _secure_name(name: str) -> str:
    name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    name = name.replace("/", " ")
    name = "_".join(name.split())
    name = "".join(ch for ch in name if ch.isalnum() and ch.isascii() or ch in "_.-")
    return name.strip("._")


NAMES = ["My cat.JPG", "../../x.png", "café.jpeg", ".png", "a b\tc.png", "日本 語.png", "ﬁle x.png", "x..png",
         "__init__.py", "a/b/c.jpg", "résumé final (2).JPG", "...", "", "a" * 250 + ".png"]


def test_safe_filename_cases(spark):
    got = _one(spark, safe_filename("f"), [(n,) for n in NAMES], "f string")
    assert got == [_secure_name(n) for n in NAMES]
    assert got[:4] == ["My_cat.JPG", "x.png", "cafe.jpeg", "png"]


def test_safe_filename_matches_python_on_uploads(spark, sf001, odd):
    for base in (sf001, odd):
        names = [r.filename for r in spark.read.parquet(f"{base}/upload_files.parquet").select("filename").collect()]
        got = _one(spark, safe_filename("f"), [(n,) for n in names], "f string")
        assert got == [_secure_name(n) for n in names]


def test_upload_outcomes(spark):
    rows = [("My cat.JPG", b"x"), (".png", b"x"), ("a.gif", b""), ("a.png.exe", b"x"), ("png", b"x"),
            ("empty.jpg", b""), ("x.JpEg", b"x"), ("x.jpg ", b"x"), ("", b"x")]
    got = _one(spark, upload_outcome("f", "c"), rows, "f string, c binary")
    assert got == ["accepted", "accepted", "bad_type", "bad_type", "bad_type", "empty", "accepted", "bad_type",
                   "ignored"]


def test_classify_outcome(spark):
    rows = [("a cat", "t"), ("URL Unavailable", "t"), ("a sign that says ERROR", "t"), ("", "t"), (None, "t"),
            (None, None), ("ERROR_CAPTION_FAILED_X", "t")]
    got = _one(spark, classify_outcome("r", F.col("f").cast("timestamp")),
               [(r, "2026-01-01 00:00:00" if f else None) for r, f in rows], "r string, f string")
    assert got == ["success", "unavailable", "error", "success", "error", "pending", "error"]


def test_parse_and_render(spark):
    batch = ["ERROR_EMPTY_URL", "ERROR_ID_EXTRACTION_FAILED", "URL Unavailable", "ERROR_DOWNLOAD_HTTP_404",
             "ERROR_CAPTION_FAILED_OSError", "ERROR_PROCESS_WRAPPER_KeyError", "ERROR_CAPTION_FAILED_", "a dog"]
    df = spark.createDataFrame([(b,) for b in batch], "r string")
    code, detail = parse_batch_result("r")
    got = [(r.c, r.d, r.u) for r in df.select(code.alias("c"), detail.alias("d"),
                                                render_upload_text("r").alias("u")).collect()]
    assert got == [("empty_url", None, "ERROR_EMPTY_URL"), ("no_id", None, "ERROR_ID_EXTRACTION_FAILED"),
                   ("unavailable", None, "URL Unavailable"), ("http", "404", "ERROR_DOWNLOAD_HTTP_404"),
                   ("caption", "OSError", "ERROR: Caption generation failed (OSError)"),
                   ("wrapper", "KeyError", "ERROR: Processing wrapper failed (KeyError)"),
                   (None, None, "ERROR_CAPTION_FAILED_"), (None, None, "a dog")]
    upload = ["ERROR: Empty image data received", "ERROR: Caption generation failed (OSError)",
              "ERROR: Processing wrapper failed (NameError)", "ERROR: Task failed - boom", "ERROR: other", "a cat"]
    df = spark.createDataFrame([(u,) for u in upload], "r string")
    code, detail = parse_upload_result("r")
    got = [(r.c, r.d, r.s) for r in df.select(code.alias("c"), detail.alias("d"),
                                                result_state("r").alias("s")).collect()]
    assert got == [("empty_image", None, "error"), ("caption", "OSError", "error"),
                   ("wrapper", "NameError", "error"), ("task", "boom", "error"), (None, None, "error"),
                   (None, None, "caption")]


def test_url_form_and_extension(spark):
    rows = ["HTTPS://Img.Example.COM/A/B.JPG?x=1", "no-scheme/Path.PNG", "http://HOST", "https://h/a.b/c"]
    forms = _one(spark, url_form("u"), [(r,) for r in rows], "u string")
    assert forms == ["https://img.example.com/A/B.JPG?x=1", "no-scheme/Path.PNG", "http://host", "https://h/a.b/c"]
    exts = _one(spark, url_extension("u"), [(r,) for r in rows], "u string")
    assert exts == ["jpg", "png", "", ""]


@pytest.mark.parametrize("n", [-1])
def test_negative_manifest_size_is_an_error(spark, n):
    from captionflow.operators.manifest import build_manifest
    df = spark.createDataFrame([(0, "a")], "ord bigint, url string")
    with pytest.raises(ValueError):
        build_manifest(df, n)


def test_clean_caption_laws_on_documents(spark, sf001):
    from captionflow.plans.captioning import clean_caption_query
    cleaned = clean_caption_query(spark, sf001)
    assert cleaned.filter(F.col("caption").contains("\n") | F.col("caption").contains(",")).count() == 0
    again = cleaned.select("doc_id", clean_caption("caption").alias("twice"))
    assert again.join(cleaned, "doc_id").filter(~F.col("twice").eqNullSafe(F.col("caption"))).count() == 0
