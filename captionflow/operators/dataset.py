"""What the captioning runs are for: images with their captions, what is still to caption, and search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import image_id, parse_batch_result, strip_text
from .manifest import first_occurrences
from .ordering import assign_positions, block_of

# BM25 weights: how soon further occurrences of a word stop counting, and how much long captions are marked down.
BM25_K1 = 1.2
BM25_B = 0.75


def latest_captions(tasks: DataFrame) -> DataFrame:
    """Per stripped URL the caption of its latest captioned task: ``url, caption, run_id, captioned_at``.

    An empty text is a caption, and a later failure doesn't remove an earlier
    caption.  The choice is a ``max`` over a struct, so a URL that many runs
    share is collapsed before the shuffle.
    """
    error_code, _ = parse_batch_result("result")
    captioned = tasks.filter(F.col("finished_at").isNotNull() & F.col("result").isNotNull() & error_code.isNull())
    latest = (captioned.withColumn("url", strip_text("url")).filter(F.col("url") != "")
              .groupBy("url").agg(F.max(F.struct("finished_at", "run_id", "ord", "result")).alias("_latest")))
    return latest.select("url", F.col("_latest.result").alias("caption"), "_latest.run_id",
                         F.col("_latest.finished_at").alias("captioned_at"))


def captioned_dataset(images: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every image record with its URL stripped and its latest caption, or NULLs where it has none."""
    return (images.withColumn("url", strip_text("url")).join(latest_captions(tasks), "url", "left")
            .select("image_key", "url", "title", "author", "license", "caption", "run_id", "captioned_at"))


def next_run_manifest(images: DataFrame, tasks: DataFrame) -> DataFrame:
    """URLs without a caption from any run, in input order: ``ord, url, attempts``.

    URLs that can't be captioned, being blank or without an image ID, are left
    out.  ``attempts`` counts the finished tasks that failed so far.
    """
    candidates = first_occurrences(images, strip_first=True).filter(image_id("url") != "")
    attempts = (tasks.filter(F.col("finished_at").isNotNull()).groupBy(strip_text("url").alias("url"))
                .agg(F.count(F.lit(1)).alias("attempts")))
    todo = candidates.join(latest_captions(tasks).select("url"), "url", "left_anti").join(attempts, "url", "left")
    placed = assign_positions(todo, ["shard", block_of("shard_row")], ["shard_row", "image_key"], "ord")
    return placed.select("ord", "url", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))


def words_of(text: str | Column) -> Column:
    """The runs of ASCII letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), F.lit(0)), F.lower)


def search_captions(documents: DataFrame, phrases: Sequence[str], k: int) -> DataFrame:
    """The ``k`` best captions for each phrase by BM25: ``phrase, rank, url, caption, score``.

    ``documents`` has a row per URL (``url, caption``) and is read twice: for the
    word counts of the whole collection, and to rank the captions that hold a
    word of a phrase.  Of each partition, only the ``k`` best go on to the ranking.
    """
    words_by_phrase = {phrase: sorted({word.lower() for word in _ascii_words(phrase)}) for phrase in phrases}
    words = sorted(set().union(*words_by_phrase.values()))
    docs = documents.select("url", "caption", words_of("caption").alias("_words"))
    totals = docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("_words")).alias("length"),
                      *(F.count_if(F.array_contains("_words", word)).alias(f"has_{word}") for word in words)).first()

    def part(word: str) -> Column:
        found = totals[f"has_{word}"]
        rarity = F.log(F.lit(1 + (totals["n"] - found + 0.5) / (found + 0.5)))
        times = F.size(F.filter("_words", lambda w: w == word))
        relative = F.size("_words") / F.lit(totals["length"] or 1.0)
        return rarity * (BM25_K1 + 1) * times / (times + BM25_K1 * (1 - BM25_B) + BM25_K1 * BM25_B * relative)

    def score(found: list[str]) -> Column:
        return F.when(F.arrays_overlap("_words", F.array(*map(F.lit, found))), F.round(sum(map(part, found), F.lit(0.0)), 6))

    entries = F.array(*(F.struct(F.lit(phrase).alias("phrase"), score(found).alias("score"))
                        for phrase, found in words_by_phrase.items() if found))
    scored = docs.filter(F.arrays_overlap("_words", F.array(*map(F.lit, words)))).select(
        "url", "caption", F.explode(entries).alias("_e")).select("_e.*", "url", "caption").filter("score IS NOT NULL")
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "url")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("phrase", "rank", "url", "caption", "score"))


def _ascii_words(phrase: str) -> list[str]:
    return "".join(c if c.isascii() and c.isalnum() else " " for c in phrase).split()
