"""Chat formatting: turn rows become one training text per conversation, with a loss mask.

The turns of a conversation are collected and sorted, adjacent turns of one
role are merged into a block, and blocks are written as

    <|role|>first text<|next|>second text<|end|>

A bar inside a role or text is written ``\\p`` and a backslash ``\\b``, so no text
can form a control mark and everything can be read back.  The output is a list
of pieces, each with a flag that says whether the loss covers it; the formatted
text is their concatenation.  Only the assistant's texts carry loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, END = "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """Text without bars, from which :func:`unescape` gives the original."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))


def _piece(text: Column, loss: bool | Column) -> Column:
    return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))


def _block_pieces(turns: Column) -> Column:
    """A block's pieces: role mark, its texts with marks between them, end mark."""
    role = turns[0]["role"]
    texts = F.flatten(F.transform(turns, lambda turn, i: F.array(
        _piece(F.when(i == 0, F.concat(F.lit("<|"), escape(role), F.lit("|>"))).otherwise(F.lit(NEXT)), False),
        _piece(escape(turn["text"]), role == "assistant"))))
    return F.concat(texts, F.array(_piece(F.lit(END), False)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``pieces``, an array of (text, loss).

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn
    number, NULL first; ties are ordered by role and text.  A NULL role or text
    counts as empty, a NULL conv_id is a conversation of its own, and repeated
    rows are repeated turns.
    """
    filled = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    talks = filled.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    # Places where the role changes, and one past the end, cut the turns into blocks.
    talks = talks.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("turns")),
        lambda i: (i == 0) | (i == F.size("turns"))
        | ~F.get(F.col("turns"), i)["role"].eqNullSafe(F.get(F.col("turns"), i - 1)["role"])))
    blocks = F.transform(F.slice("starts", F.lit(1), F.size("starts") - 1), lambda start, k: F.slice(
        F.col("turns"), start + 1, F.get(F.col("starts"), k + 1) - start))
    return talks.select("conv_id", F.flatten(F.transform(blocks, _block_pieces)).alias("pieces"))


def formatted_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def loss_text(pieces: Column) -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text: array of (role, text), merged turns apart again."""
    blocks = F.split(formatted, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), _parse_block))


def _parse_block(block: Column) -> Column:
    role = F.substring_index(F.substring(block, 3, 2**31 - 1), "|", 1)
    texts = F.split(F.substring(block, F.length(role) + 5, F.lit(2**31 - 1)), r"<\|next\|>", -1)
    return F.transform(texts, lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text holds when read back: turns, loss text and length."""
    read = (format_conversations(turns)
            .select("conv_id", formatted_text(F.col("pieces")).alias("formatted"),
                    loss_text(F.col("pieces")).alias("loss_text"))
            .withColumn("turns", parse_turns(F.col("formatted"))))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                            ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
