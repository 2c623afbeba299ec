"""Encoding by shared chunks, against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from captionflow.llm import chunked_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], chunked_bpe.TOKENIZER_FILE)
# Pieces whose ids depend on what stands next to them.
PIECES = ["a", "word", "'s", "'", "don't", "é", "e", "́", "日本語", "。", "、", "'。", "が", "か", "゙", "!!", "12", "٣",
          "ᄀ", "ᅡ", "İ", "ไทย", "😀", "<|endoftext|>", "<|endof", "text|>", " ", "\n", "\x1c", "\x85", "　"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


@pytest.mark.parametrize("pieces", [PIECES, PIECES[:-5], ["日本語", "。", "が"], ["ab ", "'s"]])
def test_ids_equal_those_of_whole_texts(tokenizer, pieces):
    pick, encoder = random.Random(1), chunked_bpe.ChunkEncoder(PATH)
    for _ in range(300):
        text = "".join(pick.choices(pieces, k=pick.randrange(1500)))
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_passage_is_cut_alike_in_every_text():
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(3000)]
    passage = " ".join(words[:2000])

    def chunks(text):
        ends = chunked_bpe.chunk_ends(text)
        return {text[a:b] for a, b in zip([0, *ends], ends)}

    alone = chunks(passage)
    assert len(alone) > 20
    assert len(alone & chunks(" ".join(words[2000:2347]) + " " + passage)) >= len(alone) - 4


def test_round_trip_of_odd_rows(spark, tokenizer):
    texts = [None, "", " \n ", "same text", "same text", "A long line of words that goes on " * 6000, "無" * 20_000]
    # The extra columns bear the names of the new ones and of columns used inside.
    rows = [(None if i == 3 else i // 2, text, "x", "y", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, decoded string, _at int")
    coded = chunked_bpe.encode_documents(docs, PATH)
    assert sorted(coded.columns) == ["_at", "decoded", "doc_id", "ids"]
    found = sorted(coded.collect(), key=lambda r: r["_at"])
    assert [r.doc_id for r in found] == [row[0] for row in rows]
    for r, text in zip(found, texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False))
    assert chunked_bpe.encode_documents(docs.limit(0), PATH).count() == 0
