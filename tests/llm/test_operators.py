"""The language-model data operators on small made-up rows, against brute force and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from captionflow.llm import bpe, chat, decontamination, licenses, near_dedup, quality, secrets, sharding, token_files
from captionflow.llm import winnowing

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, bpe.RANKS_FILE)
# Made-up texts: NULL, empty, white space only, repeated, control characters and a long one.
ODD_TEXTS = [None, "", "  \n ", "same text here", "same text here", "tab\tand \x1c and no-break  two  spaces ",
             "it's <|endoftext|> 日本語 é " * 3, "a long line of words that goes on " * 4000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Documents with odd texts, a NULL and a repeated ID, and columns whose names operators use themselves."""
    rows = [(i, text, "en", None if i % 2 else "src", None if text is None else len(text), "x", "y", 1)
            for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", None, None, None, "x", "y", 1), rows[3]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                       "secrets string, ids string, shard int")


def _secrets_of(text):
    assign = re.compile(secrets.BASE_RULES[0].pattern, re.ASCII)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
    for order, kind, pattern, size in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[0]) >= size]
    return sorted(found)


def test_secret_spans_equal_a_full_scan(spark):
    # Made-up credentials, some too short to count and some inside each other.
    parts = ["password", "PassWD", "token", "api_key", "secret", "=", ": ", " = ", '"', "'", " ", "\n", "é", "😀", "abc",
             "abcdef1", "AKIA" + "Z9" * 9, "AKIA", "0a" * 12, "0a" * 5]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randrange(25))) for _ in range(1500)] + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.scan_secrets(docs, secrets.BASE_RULES).collect()}
    assert got == {i: _secrets_of(text) for i, text in enumerate(texts)}
    assert sum(map(len, got.values())) > 500


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z]+") == [["aki", "kia"]]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("(abcd|xyz?)+") == []
    assert secrets.trigram_query("x?(?i:ABC|def)") == [["abc"], ["def"]]


def test_redaction_removes_every_secret_and_nothing_else(spark, odd_docs):
    text = 'say token = "0123456789abcdef0123456789abcdef" now'  # made up
    docs = odd_docs.unionByName(odd_docs.limit(1).withColumn("text", F.lit(text)).withColumn("doc_id", F.lit(99)))
    clean = secrets.redact_documents(spark, docs, "")
    assert clean.columns == docs.columns
    assert clean.filter("doc_id = 99").first().text == 'say [assign]" now'
    others = "doc_id IS NULL OR doc_id <> 99"
    assert Counter(clean.filter(others).collect()) == Counter(odd_docs.collect())


def test_redaction_leaves_no_line_of_a_private_key(spark):
    # Made-up keys: random letters between the marks of a key file.
    pick = random.Random(8)
    lines = ["".join(pick.choices("ABCXYZabcxyz0189+/", k=64)) for _ in range(2000)] + ["Qw3+x/9="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n"
    body, short = "\n".join(lines), lines[-3:]
    texts = {
        f"before\n{begin}\n{body}\n{end}\nafter it": "before\n[private_key]\nafter it",
        f"before\n{begin}\n{body}\nafter it": "before\n[private_key]\nafter it",
        f"{begin}\n{fields}\n{body}\n\nafter it": "[private_key]\n\nafter it",
        f'secret: "{begin}\\n' + "\\n".join(short) + f'\\n{end}\\n"': '[private_key]\\n"',
        f'{{"key": "{begin}\\n' + "\\n".join(short) + '\\n"}': '{"key": "[private_key]\\n"}',
        "\n".join(f"-{line}" for line in (begin, *short, end)): "-[private_key]",
        f"{begin}\n{lines[0]}\nthen words\n{begin}\n{lines[1]}\n{end}": "[private_key]\nthen words\n[private_key]",
        f"A key starts with {begin} and has lines.": "A key starts with [private_key] and has lines.",
        f"{begin}\n{lines[0]}\n{'ab' * 12}\n{lines[1][:30]}": "[private_key]",
    }
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)],
                                 "doc_id bigint, text string, n_chars bigint")
    clean = {r.doc_id: r.text for r in secrets.redact_documents(spark, docs, "").collect()}
    assert clean == dict(enumerate(texts.values()))


def test_redaction_leaves_no_character_of_secrets_that_overlap(spark):
    # Made-up credentials that begin inside each other.
    parts = ["password=", "token: ", "AKIA" + "Z9" * 9, "AKIA" + "12345678" * 2, "0a" * 12, "ghp_" + "b1" * 20, "xoxb-",
             "0123456789", "é", "😀", " ", "\n", "\ufeff", "word "]
    pick = random.Random(3)
    texts = ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(1000)]
    texts += ["é token=" + "x" * 8 + "0" * 24, "AKIA" + "A" * 16 + "0a" * 12]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = secrets.redact(secrets.scan_secrets(docs)).collect()
    overlapping = 0
    for row in rows:
        text = texts[row.doc_id]
        expected, end = [], 0
        for span in row.secrets:
            if span.start >= end:
                expected += [text[end:span.start], span]
            else:
                overlapping += 1
                expected[-1] = min(expected[-1], span, key=lambda s: s.order)
            end = max(end, span.end)
        expected.append(text[end:])
        assert row.text == "".join(e if isinstance(e, str) else f"[{e.kind}]" for e in expected)
    assert overlapping > 100


def test_secret_scan_of_a_text_with_very_many_matches(spark):
    # Made-up keys, more than two levels of blocks hold.
    count = 20_000
    docs = spark.createDataFrame([(1, ("0a" * 12 + " é") * count)], "doc_id bigint, text string")
    row = secrets.redact(secrets.scan_secrets(docs, secrets.BASE_RULES), secrets.BASE_RULES).first()
    assert [(s.start, s.end) for s in row.secrets] == [(i * 26, i * 26 + 24) for i in range(count)]
    assert row.text == "[hex] é" * count


def _components(prints):
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    return {frozenset(p for p in prints if group[p] == g) for g in set(group.values())}


def test_near_links_connect_what_two_bits_part(spark):
    pick = random.Random(3)
    prints = {pick.getrandbits(63) for _ in range(60)}
    # Chains of small steps, and a crowd around one fingerprint that is too large to compare in pairs.
    for p in list(prints)[:20]:
        for _ in range(4):
            p ^= 1 << pick.randrange(63) | 1 << pick.randrange(63)
            prints.add(p)
    centre = pick.getrandbits(63)
    prints |= {centre ^ (1 << a) for a in range(63)} | {centre ^ 0b111 << a for a in range(60)}
    links = near_dedup.near_links(spark.createDataFrame([(p,) for p in prints], "fp bigint"))
    found = near_dedup.connected_components(links).collect()
    assert len(found) == len({r.node for r in found})
    groups = {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.node)
    assert {frozenset(g) for g in groups.values()} == {g for g in _components(sorted(prints)) if len(g) > 1}


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    got = {(r.doc_id, r.fingerprint): r.component_id for r in near_dedup.near_duplicates(odd_docs).collect()}
    by_id = {i: c for (i, _), c in got.items()}
    assert by_id[0] == by_id[1] == by_id[2] == 0 and by_id[4] == by_id[3] == 3
    kept = near_dedup.drop_near_duplicates(spark, odd_docs, "")
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({0: 1, 3: 2, 5: 1, 6: 1, 7: 1, None: 1})
    assert near_dedup.near_duplicates(odd_docs.limit(0)).count() == 0


def test_winnowing_keeps_the_rightmost_smallest_hash(spark):
    texts = ["a b c d e f g h i j k l m n o p q r s t", "x " * 30 + "y", "one", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    every = winnowing.add_fingerprint(docs, "text", "all", window=1)
    for row in winnowing.add_fingerprint(every, "text", "print").collect():
        grams = [tuple(g) for g in row["all"]]
        windows = [grams[i:i + winnowing.WINDOW] for i in range(max(1, len(grams) - winnowing.WINDOW + 1))]
        expected = dict.fromkeys(min(w, key=lambda g: (g[0], -g[1])) for w in windows)
        assert [tuple(g) for g in row["print"]] == list(expected)


def test_elias_fano_selects_every_value():
    pick = np.random.default_rng(2)
    for size, top in ((1, 0), (1, 9), (300, 5), (1000, 10**9), (700, 700)):
        values = np.sort(pick.integers(0, top + 1, size))
        stored = token_files.EliasFano.encode(values, int(values[-1]))
        assert stored.values().tolist() == [stored[i] for i in range(size)] == values.tolist()


def test_token_files_hold_the_librarys_ids(spark, odd_docs, tmp_path):
    path = os.path.join(TOKENIZERS, token_files.TOKENIZER_FILE)
    docs = odd_docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    token_files.write_token_files(docs, str(tmp_path / "files"), path)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist())
           for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert got[i] == (start, ids)
        start += len(ids)


def test_tree_encoding_equals_direct_encoding():
    codec, pick = bpe.BytePairCodec(RANKS, leaf=5), random.Random(1)
    parts = ["a", "'", "re", "ll", " ", "  ", "\n", "é", "1", ".", " the", "\x1c", " ", "日", "x" * 9]
    assert isinstance(codec.encoding, tiktoken.Encoding)
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randrange(60)))
        ids = codec.encode(text)
        assert ids.tolist() == codec.encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_bpe_round_trip_of_odd_rows(odd_docs):
    got = Counter(r.decoded_sha256 for r in bpe.round_trip(odd_docs, RANKS).collect())
    texts = [r.text or "" for r in odd_docs.collect()]
    assert got == Counter(hashlib.sha256(text.encode()).hexdigest() for text in texts)
    assert bpe.encode_documents(odd_docs, RANKS).columns.count("ids") == 1


def test_tiling_catches_reordered_passages(spark):
    item = "the quick brown fox jumps over a lazy dog while seven grey geese cross the frozen lake at dawn"
    words = item.split()
    swapped = " ".join(["Before,", *words[9:], "and", *words[:9], "after"]).upper()
    docs = spark.createDataFrame([(1, f"intro {item}. end"), (2, swapped), (3, " ".join(words[:9])), (4, None), (5, "")],
                                 "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id bigint, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert set(found) == {1, 2} and found[1].coverage == found[2].coverage == 1.0
    assert [(t.item_word, t.words) for t in found[2].tiles] == [(9, len(words) - 9), (0, 9)]
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_chat_texts_read_back(spark):
    # Made-up turns: out of order, one role twice in a row, NULLs and control marks inside texts.
    turns = [(1, 2, "assistant", "b|\\p<|end|>"), (1, 0, "user", "<|next|>"), (1, 1, "user", "\\b\\\\"), (1, 3, None, None),
             (1, 4, "assistant", "c"), (2, None, "a|>b", ""), (None, 0, "assistant", "x\n")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(rows).select(
        "conv_id", chat.parse_turns(chat.formatted_text(F.col("pieces"))).alias("turns"),
        chat.loss_text(F.col("pieces")).alias("loss"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in formatted.collect()}
    assert got == {1: ([("user", "<|next|>"), ("user", "\\b\\\\"), ("assistant", "b|\\p<|end|>"), ("", ""),
                        ("assistant", "c")], "b|\\p<|end|>c"),
                   2: ([("a|>b", "")], ""), None: ([("assistant", "x\n")], "x\n")}


def test_shards_have_the_mixture(spark, odd_docs):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(
        F.lit("s"), F.floor(F.sqrt("id") / 8))).alias("source"))
    placed = sharding.interleave(rows, 8).toPandas()
    sizes = placed.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 8
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    mixture = placed.fillna("none").groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2
    assert sharding.interleave(odd_docs, 3).count() == odd_docs.count()
    assert sharding.interleave(odd_docs.limit(0), 3).count() == 0


def test_licences_are_told_from_prose(spark):
    prose = ["Ordinary words about the weather and the sea.", "The general met the public under a tree.",
             "This file is on the table, as is the software."] * 40
    model = licenses.train_license_model(prose)
    lines = {"Released under the MIT License.": "mit", "Licensed under the Apache License, Version 2.0.": "apache",
             "# Licensed under CC BY-NC 4.0": "cc", "A driving license costs more than a dog.": None, "": None,
             prose[0]: None}
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, None)], "doc_id bigint, text string")
    found = {(r.doc_id, r.paragraph): r.family for r in licenses.find_licenses(docs, model).collect()}
    assert found == {(1, i): family for i, family in enumerate(lines.values()) if family}


def test_short_and_other_licences_are_found(spark):
    lines = {
        "SPDX-License-Identifier: MIT": {"mit"}, "MIT License": {"mit"}, "The MIT License (MIT)": {"mit"},
        "Licensed under GPLv3": {"gpl"}, "# SPDX-License-Identifier: GPL-2.0-or-later": {"gpl"},
        "license: apache-2.0": {"apache"}, '  "license": "ISC",': {"isc"}, "BSD 3-Clause License": {"bsd"},
        "GNU GENERAL PUBLIC LICENSE": {"gpl"}, "Photo: A. Person, CC BY-SA 4.0": {"cc"}, "License: CC0-1.0": {"public_domain"},
        "Released under MPL 2.0.": {"mpl"}, "SPDX-License-Identifier: MIT OR Apache-2.0": {"mit", "apache"},
        "Licensed under the Eclipse Public License, Version 2.0": {"unknown"}, "SPDX-License-Identifier: Zlib": {"unknown"},
        "Boost Software License - Version 1.0 - August 17th, 2003": {"unknown"}, "zlib License": {"unknown"},
        "Permission is granted to anyone to use this software for any purpose": {"unknown"},
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation": {"unknown"},
        "Mit.": set(), "ER GEHT MIT DER KATZE": set(), "The film was released under a new title.": set(),
        "Driving license: required": set(), "She was released under strict conditions": set(),
        "The license fee is due each year": set(), "The data are available under the table": set(),
    }
    model = licenses.train_license_model(["Ordinary words about the weather and the sea.", "Mit und ohne Wind."] * 60)
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id bigint, text string")
    found = {line: set() for line in lines}
    for r in licenses.find_licenses(docs, model).collect():
        found[list(lines)[r.paragraph]].add(r.family)
    assert found == lines


def test_wrapped_licences_are_found():
    model = licenses.train_license_model(["Ordinary words about the weather and the sea.", "The cat sat on the table."] * 60)
    notices = {
        "apache": "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                  "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "bsd": "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
               "following disclaimer.",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
               "hereby granted, provided that the above copyright notice appear in all copies.",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
               "documentation files (the \"Software\"), to deal in the Software without restriction.",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
               "Public License as published by the Free Software Foundation, either version 3 of the License.",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
               "not distributed with this file, You can obtain one at the address below.",
    }
    prose = ["The cat sat on the table and the weather was fine."] * 7
    for family, notice in notices.items():
        for width in (50, 80):
            for mark in ("", "# ", " * "):
                lines = [mark + line for line in textwrap.wrap(notice, width)]
                for around in ([], prose):
                    found = list(licenses.licenses_of_text("\n".join([*around, *lines, *around]), model))
                    assert {f[1] for f in found} - {"unknown"} == {family}, (family, width, mark, len(around), found)
    assert not list(licenses.licenses_of_text("\n".join(prose * 3), model))


def test_quality_model_on_held_out_documents(spark, sf001, odd_docs):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    tested = F.col("doc_id") % 4 == 0
    model = quality.train_quality_model(docs.join(labels.filter(tested), "doc_id", "left_anti"), labels.filter(~tested))
    scored = quality.score_quality(docs, model).select("doc_id", F.col("quality.both").alias("score"))
    rows = scored.join(labels.filter(tested), "doc_id").toPandas()
    right = (rows["score"] >= quality.KEEP_FROM) == (rows["quality"] == 1)
    assert right.mean() > 0.93 and right[rows["quality"] == 1].mean() > 0.97
    assert quality.score_quality(odd_docs, model).filter("quality.both IS NULL").count() == 0
    assert quality.train_quality_model(docs, labels.limit(0)) is None
