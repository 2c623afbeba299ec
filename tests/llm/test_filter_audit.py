"""The filter audit against applying every order of the filters to every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from captionflow.llm import filter_audit

WORD = r"[^\x20\x09-\x0D]+"


def _documents():
    pick = random.Random(7)
    texts = [None, "", " \t", "Short One", "a b $", "x " * 300 + "|", "Ü" * 20]
    for _ in range(150):
        kinds = ["w%d " % i for i in range(pick.choice([30, 400]))] + pick.choice([[], ["ABC "], ["#\x0b"]])
        texts.append("".join(pick.choices(kinds, k=pick.choice([20, 199, 200, 260]))))
    texts += pick.choices(texts, k=60)
    langs = ["en", "de", None, ""]
    rows = [(i * 3 % 1000, text, pick.choice(langs), "x", 1) for i, text in enumerate(texts)]
    # Rows that share an ID or have none.
    return [*rows, rows[9], (rows[9][0], rows[3][1], "en", "x", 1), (None, rows[5][1], "de", "x", 1), (None, None, "de", "x", 1)]


def _expected(rows, good, toxic):
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    documents = []
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(WORD, text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and first[text] < doc_id}
        documents.append((lang or "", {f for f in fails if fails[f]}, doc_id in good, doc_id in toxic))
    result, shapley = {}, Counter()
    for part in {d[0] for d in documents}:
        for order in permutations("ABCDE"):
            left, gone = [d for d in documents if d[0] == part], []
            unique = Counter(next(iter(d[1])) for d in left if len(d[1]) == 1)
            for step, f in enumerate(order, 1):
                redundant = sum(f in d[1] for d in gone)
                removed = [d for d in left if f in d[1]]
                left, gone = [d for d in left if f not in d[1]], gone + removed
                shapley[part, f] += len(removed)
                result[part, "".join(order), step] = [len(left), len(removed), redundant, unique[f],
                                                      sum(d[2] for d in removed), sum(d[3] for d in removed)]
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in result.items()}


def test_every_order_gives_what_applying_it_gives(spark):
    rows = _documents()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, lists string, failed int")
    marks = [(i, i % 5 % 2, i % 7 // 6) for i in range(0, 400, 2)] + [(6, 0, 0), (None, 1, 1), (9, None, 1)]
    labels = spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")
    good, toxic = ({i for i, *m in marks if i is not None and m[k] == 1} for k in (0, 1))
    lists = filter_audit.posting_lists(filter_audit.judge_documents(docs), labels)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(lists).collect()}
    assert found == _expected(rows, good, toxic)
    assert filter_audit.audit_filters(lists.limit(0)).count() == 0


def test_merged_lists_count_each_document_once():
    pick = random.Random(4)
    for _ in range(200):
        lists = [sorted(pick.sample(range(300), pick.choice([0, 1, 5, 250]))) for _ in range(4)]
        held_by = Counter(sum(1 << i for i, places in enumerate(lists) if x in places) for x in set().union(*lists))
        assert filter_audit.merge_lists(lists) == held_by


def test_galloping_finds_the_first_place_at_or_after_a_bound():
    places = list(range(0, 600, 3))
    for start in (0, 7, 199):
        for bound in range(places[start] + 1, 610):
            after = next((i for i in range(start, 200) if places[i] >= bound), 200)
            assert filter_audit.gallop(places, start, bound) == after
