"""Licence scans: name the licence family of every paragraph that states or grants one.

A softmax regression over word unigrams and bigrams, trained on variations of
known licence texts against ordinary prose, proposes a family.  A paragraph is
unknown if the family's probability is below a threshold that is calibrated on
prose held out from training.  A proposal counts only if enough of one of the
family's templates is found in the paragraph.

Notices are read line by line and, where a paragraph has several lines, in
runs of lines too, since most are wrapped.

Short statements have too few words for that.  They are read by the licence's
name or SPDX identifier, which decides the family by itself.  A paragraph that
states a licence of none of the families is reported as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionflow.llm.logistic import fit_softmax, softmax
from captionflow.llm.sampling import hashed_sample
from captionflow.session import table_path

UNKNOWN = "unknown"
# Notices are often wrapped.  Lines are also read this many together, which holds each template at 40 columns or more.
WRAPPED_LINES = 6
MIN_TEMPLATE_SHARE = 0.6
# Documents whose paragraphs serve as examples of ordinary prose.
PROSE_DOCUMENTS = 300
# Notices and characteristic sentences of common licences.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    "bsd": (
        "Released under the BSD License",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice",
    ),
    "cc": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution International License",
    ),
    "gpl": (
        "licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation",
        "licensed under the GNU Lesser General Public License",
    ),
    "isc": (
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    "mpl": (
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "public_domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain under CC0 1.0 Universal",
    ),
}
# Sentences that speak of rights or licences without granting one.
NEAR_MISSES = (
    "All rights reserved by the author of this work",
    "A driving license is required to rent a car under the age of 25",
    "The license fee is due each year and the version of the contract is final",
    "This software is provided to the general public free of charge",
    "You may not use this service without permission of the company",
    "The book was released under a new title and copyright was renewed",
)
_WORDS = re.compile(r"\w+(?:\.\d+)*")
# Indentation and comment marks before a line's text.
_MARGIN = re.compile(r"^[\s#*/;%>-]+")
# Repeats are bounded, so that time doesn't grow with the square of a line's length.
# Per family its short names and identifiers, which count where a licence is stated, and what names it anywhere.
NAMES = {
    "apache": (r"apache", r"apache(?: software)? licen[sc]e"),
    "bsd": (r"0?bsd", r"0?bsd(?:[ -]\w{1,30}){0,3} licen[sc]e"),
    "cc": (r"cc[ -]by|creative[ -]commons(?!\W+(?:cc0|zero))", r"cc[ -]by(?:-[a-z]{2}){0,2}[ -]\d"),
    "gpl": (r"[al]?gpl|gnu (?:\w+ )?general public", r"general public licen[sc]e"),
    "isc": (r"isc\b", r"isc licen[sc]e"),
    # In German, "mit" is a common word.
    "mit": (r"mit\b|expat\b", r"(?-i:MIT) licen[sc]e|any person obtaining a copy"),
    "mpl": (r"mpl|mozilla public", r"mozilla public licen[sc]e"),
    "public_domain": (r"cc0|unlicense|(?:the )?public domain", r"cc0 1\.0|(?:in|)to the public domain"),
}
_SHORT = {family: re.compile(rf"\b(?:{short})", re.I) for family, (short, _) in NAMES.items()}
_FULL = {family: re.compile(rf"\b(?:{full})", re.I) for family, (_, full) in NAMES.items()}
_ANY_SHORT = re.compile("|".join(short.pattern for short in _SHORT.values()), re.I)
_IDENTIFIER = re.compile(r"SPDX-License-Identifier:\s*(\S.*)", re.I)
# "License: X", also as a field of a file, and "licensed under X", up to the end of the sentence.
_STATED = re.compile(r"""(?:\blicen[sc]es?["']?\s*(?:::?|=)[\s"'\[({]*|\b(?:licen[sc]ed|released|distributed|available)\s+under\s+"""
                     r"""(?:(?:the|an?|either|both|terms|of|gnu)\s+)*)((?:[^.;]|\.(?=\S)){1,100})""", re.I)
# Licences of other families: well-known names, identifiers with a version, and titles.
_OTHER = re.compile(r"(?i:zlib|boost software|bsl-1|eclipse public|epl\b|eupl|cddl|wtfpl|ofl\b|artistic-|postgresql|psf\b|ncsa)"
                    r"|[A-Z][A-Za-z]*(?:-[A-Za-z]+)*-\d+(?:\.\d+)*\b|(?:[A-Z][\w.+/-]*,? ){1,6}(?:Licen[sc]e|LICEN[SC]E)\b")
_OTHER_TITLE = re.compile(r"(?i:\b(?:zlib(?:/libpng)?|postgresql|artistic|ncsa|wtfpl) licen[sc]e\b|person or organization obtaining a copy)"
                          r"|\b[A-Z][\w.+/-]{0,30} (?:[A-Z][\w.+/-]{0,30} ){0,4}?(?i:public|software|source|font|documentation) "
                          r"(?:Licen[sc]e|LICEN[SC]E)\b")
_GRANT = re.compile(r"\bpermission is (?:hereby )?granted\b.{0,200}?\b(?:use|copy|modify|distribute)\b", re.I)

# What every name, statement or grant above holds.
_TELLING = re.compile(r"licen[cs]e|(?:released|distributed|available)\s+under|cc[ -]by|cc0|creative[ -]commons|public domain|"
                      r"obtaining a copy|permission is", re.I)


def features_of(paragraph: str) -> list[str]:
    """Words and pairs of neighbouring words."""
    words = _WORDS.findall(paragraph.lower())
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def named_licenses(paragraph: str) -> list[str]:
    """Families of the licences that the paragraph states by name; unknown stands for any other licence."""
    lower = paragraph.lower()
    if not any(hint in lower for hint in ("licen", "under", "cc", "public domain", "obtaining a copy")):
        return []
    identifier = _IDENTIFIER.search(paragraph)
    stated = [identifier[1]] if identifier else [
        m[1] for m in _STATED.finditer(paragraph) if _ANY_SHORT.match(m[1]) or _OTHER.match(m[1])]
    found = [family for family in NAMES
             if any(_SHORT[family].search(s) for s in stated) or not identifier and _FULL[family].search(paragraph)]
    return found or [UNKNOWN] * bool(stated or _OTHER_TITLE.search(paragraph))


@dataclass(frozen=True)
class LicenseModel:
    """Weights per feature, and per template its family and word pairs."""

    families: list[str]
    columns: dict[str, int]
    weights: np.ndarray
    threshold: float
    templates: list[tuple[str, frozenset[str]]]

    def probabilities(self, paragraphs: list[list[str]]) -> np.ndarray:
        return softmax(_matrix(paragraphs, self.columns) @ self.weights[:-1] + self.weights[-1])

    def classify(self, paragraph: str) -> tuple[str, float, float]:
        """Family or unknown, its probability, and the share of its nearest template that the paragraph holds."""
        features = features_of(paragraph)
        known = set(features) & self.columns.keys()
        if not known:
            return UNKNOWN, 1.0, 0.0
        chances = self.probabilities([features])[0]
        best = int(chances[:-1].argmax())
        family = self.families[best]
        share = max(len(pairs & known) / len(pairs) for name, pairs in self.templates if name == family)
        if chances[best] < self.threshold or share < MIN_TEMPLATE_SHARE:
            return UNKNOWN, float(1 - chances[best]), share
        return family, float(chances[best]), share

    def may_tell(self, text: str) -> bool:
        """Whether :meth:`licenses` can find anything; much faster than that, and False only if it finds nothing."""
        if _TELLING.search(text):
            return True
        words = _WORDS.findall(text.lower())
        fewest = min(len(pairs) for _, pairs in self.templates) * MIN_TEMPLATE_SHARE
        return len(self.columns.keys() & set(map(" ".join, zip(words, words[1:])))) >= fewest

    def licenses(self, paragraph: str) -> list[tuple[str, float, float]]:
        """What :meth:`classify` gives, for each licence that the paragraph states; a name is certain."""
        family, chance, share = self.classify(paragraph)
        named = named_licenses(paragraph)
        if not named:
            return [(family, chance, share)] if family != UNKNOWN or _GRANT.search(paragraph) else []
        pairs = _pairs(paragraph)
        return [(name, chance, share) if name == family else
                (name, 1.0, max((len(t & pairs) / len(t) for other, t in self.templates if other == name), default=0.0))
                for name in named]


def _matrix(paragraphs: list[list[str]], columns: dict[str, int]) -> np.ndarray:
    """One row per paragraph: which known features it has, divided by the root of their number."""
    rows = np.zeros((len(paragraphs), len(columns)))
    for row, features in zip(rows, paragraphs):
        known = [columns[f] for f in set(features) if f in columns]
        row[known] = 1 / np.sqrt(max(len(known), 1))
    return rows


def _pairs(text: str) -> frozenset[str]:
    return frozenset(f for f in features_of(text) if " " in f)


def train_license_model(prose: list[str], seed: int = 42) -> LicenseModel:
    """Train on varied templates against ``prose``, of which every third paragraph calibrates the threshold."""
    random = np.random.default_rng(seed)
    templates = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    columns = {f: i for i, f in enumerate(sorted({f for _, text in templates for f in features_of(text)}))}
    pairs = [(family, _pairs(text)) for family, text in templates]
    # Prose that holds a template is no example of prose.
    plain = [features_of(p) for p in prose]
    plain = [p for p in plain if not any(len(t & set(p)) >= MIN_TEMPLATE_SHARE * len(t) for _, t in pairs)]
    held_out, plain = plain[::3], [p for i, p in enumerate(plain) if i % 3] + [features_of(t) for t in NEAR_MISSES] * 5
    examples, classes, families = list(plain), [len(TEMPLATES)] * len(plain), list(TEMPLATES)
    for family, text in templates:
        words = text.split()
        for _ in range(40):
            around = plain[random.integers(len(plain))][:random.integers(0, 12)]
            kept = [w for w in words if random.random() > 0.1]
            examples.append(features_of(" ".join([*(w for w in around if " " not in w), *kept])))
            classes.append(families.index(family))
    weights = fit_softmax(_matrix(examples, columns), np.array(classes), len(TEMPLATES) + 1)
    model = LicenseModel(families, columns, weights, 0.5, pairs)
    highest = model.probabilities(held_out)[:, :-1].max(axis=1) if held_out else np.zeros(1)
    # Prose passes in one case of a thousand at most.
    return LicenseModel(families, columns, weights, max(0.5, float(np.quantile(highest, 0.999))), pairs)


def _has_letters(line: str) -> bool:
    return any(map(str.isalpha, line))


def licenses_of_text(text: str, model: LicenseModel) -> Iterator[tuple[int, str, float, float]]:
    """``(line, family, probability, template_share)`` of each licence in a text, lines numbered from 0.

    Each line is read by itself.  A paragraph of several lines, which ends at a
    line without letters, is also read in runs of lines that overlap by half,
    for what its lines don't tell one by one; such a licence is reported once,
    at the first line of the run.
    """
    lines = text.split("\n")
    for filled, group in groupby(range(len(lines)), lambda i: _has_letters(lines[i])):
        if not filled:
            continue
        paragraph, told = list(group), set()
        for i in paragraph:
            for found in model.licenses(lines[i]):
                told.add(found[0])
                yield i, *found
        if len(paragraph) == 1:
            continue
        step = WRAPPED_LINES // 2
        for i in range(paragraph[0], max(paragraph[-1] + 1 - step, paragraph[0] + 1), step):
            run = " ".join(_MARGIN.sub("", line) for line in lines[i:min(i + WRAPPED_LINES, paragraph[-1] + 1)])
            for found in model.licenses(run) if model.may_tell(run) else ():
                if found[0] not in told and (found[0] != UNKNOWN or not told):
                    told.add(found[0])
                    yield i, *found


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """``(doc_id, paragraph, family, probability, template_share)`` for each licence that a text names or grants.

    ``paragraph`` is the number, from 0, of the line where it stands or, if it
    is wrapped, of the first line read with it.  Several families at one line
    have a row each; the family of any other licence is ``unknown``.  NULL and
    empty texts have none; repeated rows give repeated results.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("paragraph", pa.int32()), ("family", pa.string()),
                        ("probability", pa.float64()), ("template_share", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [dict(zip(schema.names, (doc_id, *found)))
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for found in licenses_of_text(text.as_py() or "", model)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, paragraph int, family string, probability double, template_share double")


def sample_prose(docs: DataFrame, documents: int = PROSE_DOCUMENTS) -> list[str]:
    """Lines of up to ``documents`` texts, chosen by a hash of their ID, at most 20 of each."""
    picked = hashed_sample(docs.select("doc_id", "text").filter("text IS NOT NULL"), documents)
    rows = picked.select(F.slice(F.split("text", "\n"), 1, 20).alias("lines")).collect()
    return [line for lines in sorted(row["lines"] for row in rows) for line in lines]


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence statements in all documents, with their family."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return find_licenses(docs, train_license_model(sample_prose(docs)))
