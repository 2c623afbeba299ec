"""Greedy string tiling against its definition, and which documents count as contaminated."""

from __future__ import annotations

import random

import numpy as np

from captionflow.llm import decontamination as dc


def _longest_common_run(doc, item, doc_free, item_free):
    longest = 0
    for i in range(len(doc)):
        for j in range(len(item)):
            n = 0
            while i + n < len(doc) and j + n < len(item) and doc_free[i + n] and item_free[j + n] and doc[i + n] == item[j + n]:
                n += 1
            longest = max(longest, n)
    return longest


def test_each_tile_is_the_longest_match_left():
    pick = random.Random(9)
    for _ in range(120):
        item = np.array(pick.choices(range(1, pick.choice([2, 3, 30])), k=pick.randrange(1, 40)), np.uint64)
        pieces = [item[a:a + pick.randrange(12)] for a in pick.choices(range(len(item)), k=5)]
        doc = np.concatenate([x for piece in pieces for x in (piece, np.array(pick.choices(range(3), k=2), np.uint64))])
        free = np.array(doc != 0), np.ones(len(item), bool)
        for i, j, n in dc.greedy_tiles(doc, item):
            assert n == _longest_common_run(doc, item, *free)
            assert np.array_equal(doc[i:i + n], item[j:j + n]) and free[0][i:i + n].all() and free[1][j:j + n].all()
            free[0][i:i + n] = free[1][j:j + n] = False
        assert _longest_common_run(doc, item, *free) < dc.SEED_WORDS


def _found(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {(r.doc_id, r.item_id): r for r in dc.find_contamination(docs, benchmark).collect()}


def test_long_copies_short_items_and_unspaced_scripts(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefgh", k=4)) for _ in range(1500)]
    long_item, chinese = " ".join(words[:1000]), "".join(chr(pick.randrange(0x4e00, 0x9000)) for _ in range(60))
    items = [long_item, "Two words", chinese, "", None]
    texts = ["x " + " ".join(words[200:320]) + " y",  # 120 words of a thousand
             "x " + " ".join(words[200:290]) + " y",
             " ".join(" ".join(words[i:i + 10]) + " x" for i in range(0, 500, 10)),  # short passages only
             "these are two words.", "these are two other words", f"前言{chinese[30:]}，{chinese[:30]}。", chinese[:20], None, ""]
    found = _found(spark, items, texts)
    assert set(found) == {(0, 0), (3, 1), (5, 2)}
    assert found[5, 2].coverage == 1 and found[3, 1].coverage == 1
    assert sorted(tile["words"] for tile in found[5, 2].tiles) == [30, 30]


def test_places_of_tiles_are_those_in_the_document(spark):
    words = [f"w{i}" for i in range(40)]
    text = " ".join(["other"] * 7 + words[20:] + ["other"] * 50 + words[:20])
    [row] = _found(spark, [" ".join(words)], [text]).values()
    assert sorted(map(tuple, row.tiles)) == [(7, 20, 20), (77, 0, 20)]


def test_repetitive_text_is_tiled_at_once():
    index = dc.SeedIndex([(1, [b"word"] * 200)])
    [(item_id, coverage, tiles)] = index.matches([b"word"] * 4000, 0.8)
    assert (item_id, coverage, len(tiles)) == (1, 1, 1)
