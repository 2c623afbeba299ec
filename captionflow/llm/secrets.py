"""Secret scans: find credentials in texts through a trigram inverted index.

Every rule is a regular expression.  From it a Boolean query over trigrams is
derived that any matching text must satisfy.  An inverted index (one row per
trigram and document) answers these queries, and only the documents left are
verified with the expression itself.  A rule without mandatory trigrams, such
as a run of hex digits, scans every text.

The index is case-folded and keeps only trigrams that some rule asks for, so
its size is bounded by the rules and not by the vocabulary of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from captionflow.session import table_path

# Literal alternatives followed through one expression before it is cut into separate conditions.
_MAX_STRINGS = 64
# Array elements that are combined one after the other.
_BLOCK = 64


@dataclass(frozen=True)
class SecretRule:
    """One kind of secret.

    Matches are leftmost and do not overlap.  With ``value_group`` set, a match
    counts only if that group has ``min_value`` characters or more.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_value: int = 0


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               value_group=2, min_value=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Token formats that carry their issuer's prefix.
PREFIX_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
)
_KEY_LABEL = r"[A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
# What stands between the lines of a key: white space, also escaped, and the marks of quotes, comments and strings.
_KEY_GAP = r"""(?:\\[nrt]|[\s"'`,;+>#*|\\])*+"""
# A private key from its BEGIN line through its END line.  If that is missing, the key ends with its header fields,
# its long base64 lines and one shorter line.  Possessive repeats keep Java's stack small on keys of any length.
KEY_RULES = (
    SecretRule("private_key", "-----BEGIN " + _KEY_LABEL
               + r"(?:(?:[^-]++|-(?!----))*+-{5,}END " + _KEY_LABEL
               + "|(?:" + _KEY_GAP + r"(?:Proc-Type|DEK-Info|Version|Comment): [^\n\\]*+)*+"
               + "(?:" + _KEY_GAP + "[A-Za-z0-9+/=]{16,}+)*+"
               + "(?:" + _KEY_GAP + r"""[A-Za-z0-9+/=]++(?=["'`,; \t\r]*(?:[\n\\]|$)))?+)"""),
)
# Keys come first: where secrets overlap, the first rule names them, and other rules match pieces of a key.
ALL_RULES = KEY_RULES + BASE_RULES + PREFIX_RULES


# --- trigram queries -------------------------------------------------------------------------------------------------
# A query is a set of alternatives, each a set of trigrams that must all occur.  The alternative
# with no trigrams is always true, and so is a query that holds it.

def _strings(op, arg) -> set[str] | None:
    """All strings that a node matches, lower-cased, or None if they are many."""
    if op is sre.LITERAL:
        return {chr(arg).lower()}
    if op is sre.IN:
        if len(arg) > 8 or any(kind is not sre.LITERAL for kind, _ in arg):
            return None
        return {chr(value).lower() for _, value in arg}
    if op is sre.SUBPATTERN:
        return _sequence_strings(arg[3])
    if op is sre.BRANCH:
        branches = [_sequence_strings(branch) for branch in arg[1]]
        return None if None in branches else set().union(*branches)
    if op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[:2] == (0, 1):
        inner = _sequence_strings(arg[2])
        return None if inner is None else inner | {""}
    return None


def _sequence_strings(nodes) -> set[str] | None:
    found = {""}
    for op, arg in nodes:
        tails = _strings(op, arg)
        if tails is None or len(found) * len(tails) > _MAX_STRINGS:
            return None
        found = {head + tail for head in found for tail in tails}
    return found


def _query_of_strings(strings: set[str]) -> set[frozenset[str]]:
    options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    return {o for o in options if not any(other < o for other in options)}


def _both(a: set[frozenset[str]], b: set[frozenset[str]]) -> set[frozenset[str]]:
    return a if frozenset() in b else b if frozenset() in a else {x | y for x in a for y in b}


def _query(nodes) -> set[frozenset[str]]:
    query, run = {frozenset()}, {""}
    for op, arg in nodes:
        tails = _strings(op, arg)
        if tails is not None and len(run) * len(tails) <= _MAX_STRINGS:
            run = {head + tail for head in run for tail in tails}
            continue
        query, run = _both(query, _query_of_strings(run)), {""}
        if tails is not None:
            run = tails
        elif op is sre.SUBPATTERN:
            query = _both(query, _query(arg[3]))
        elif op is sre.BRANCH:
            query = _both(query, set().union(*(_query(branch) for branch in arg[1])))
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[0] > 0:
            query = _both(query, _query(arg[2]))
    return _both(query, _query_of_strings(run))


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams, one of which every match of ``pattern`` holds completely.

    An empty list means that the pattern has no mandatory trigrams.
    """
    query = _query(sre_parser.parse(pattern))
    return [] if frozenset() in query else sorted(sorted(option) for option in query)


# --- index and candidates --------------------------------------------------------------------------------------------

def trigram_index(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index ``(trigram, <id_col>)`` of the given lower-case trigrams."""
    folded = docs.select(id_col, F.lower(text_col).alias("_folded"))
    present = F.array_compact(F.array(*(F.when(F.contains("_folded", F.lit(t)), F.lit(t)) for t in trigrams)))
    return folded.select(F.explode(present).alias("trigram"), id_col)


def candidates(index: DataFrame, queries: dict[str, list[list[str]]], id_col: str = "doc_id") -> DataFrame:
    """Documents whose postings satisfy a query: one Boolean column per query name."""
    has = {t: F.bool_or(F.col("trigram") == t) for query in queries.values() for option in query for t in option}
    hits = {name: reduce(Column.__or__, (reduce(Column.__and__, (has[t] for t in option)) for option in query))
            for name, query in queries.items()}
    found = index.groupBy(id_col).agg(*(hit.alias(name) for name, hit in hits.items()))
    return found.filter(reduce(Column.__or__, (F.col(name) for name in hits)))


# --- spans -----------------------------------------------------------------------------------------------------------

def _counts(match: Column, rule: SecretRule) -> Column:
    if not rule.value_group:
        return match.isNotNull()
    return F.length(F.regexp_extract(match, rule.pattern, rule.value_group)) >= rule.min_value


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _before(values: Column, combine: Callable[[Column, Column], Column], start: Column | None = None,
            levels: int = 2) -> Column:
    """For each value the combination of ``start`` (or 0) and all values before it; 0 must be neutral.

    Appending to an array copies it.  So values are combined in blocks, and the
    blocks' totals in blocks again: the work grows with the number of values.
    """
    zero = F.lit(0).cast("bigint")
    start = zero if start is None else start
    if not levels:
        seen = F.aggregate(values, F.array(start), lambda seen, value: F.concat(
            seen, F.array(combine(F.element_at(seen, -1), value))))
        return F.slice(seen, F.lit(1), F.size(values))

    def block_by_block(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, combine))
        return F.flatten(F.zip_with(blocks, _before(totals, combine, start, levels - 1),
                                    lambda block, at: _before(block, combine, at, 0)))

    def blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(0), (F.size(values) / _BLOCK).cast("int"))
        return F.transform(starts, lambda i: F.slice(values, i * _BLOCK + 1, F.lit(_BLOCK)))

    return _let(_let(values, blocks), block_by_block)


def _pieces(text: Column, rule: SecretRule, length: Callable[[Column], Column]) -> Column:
    """Per match the length of the text before it, its own length, and whether it counts; at last the text's end."""
    gaps, matches = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return F.zip_with(gaps, matches, lambda gap, match: F.struct(
        length(gap).cast("bigint").alias("gap"), F.coalesce(length(match), F.lit(0)).cast("bigint").alias("size"),
        F.coalesce(_counts(match, rule), F.lit(False)).alias("counts")))


def secret_spans(text: Column, rules: tuple[SecretRule, ...], searched: list[Column],
                 length: Callable[[Column], Column] = F.length) -> Column:
    """Spans of all secrets, sorted: array of (start, order, kind, end), end exclusive, counted by ``length``.

    ``searched`` tells for each rule whether to search the text at all.
    """
    none = F.array().cast("array<struct<gap:bigint,size:bigint,counts:boolean>>")
    found = F.array(*(F.when(wanted, _pieces(text, rule, length)).otherwise(none)
                      for rule, wanted in zip(rules, searched)))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))

    def spans(pieces: Column, order: Column) -> Column:
        def span(piece: Column, at: Column) -> Column:
            start = at + piece["gap"]
            return F.when(piece["counts"], F.struct(
                start.alias("start"), order.alias("order"), F.get(kinds, order).alias("kind"),
                (start + piece["size"]).alias("end")))
        sizes = F.transform(pieces, lambda piece: piece["gap"] + piece["size"])
        return F.array_compact(F.zip_with(pieces, _before(sizes, Column.__add__), span))

    return F.array_sort(F.flatten(F.transform(found, spans)))


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES, id_col: str = "doc_id",
                 text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Every document with a column ``out``: its spans over all rules, ordered by start, then by rule.

    A column of that name is replaced.  A span is (start, order, kind, end) in code points.  NULL texts have none.
    Rows may repeat and IDs may be NULL or repeated: candidates are looked up by
    ID, and each row is verified on its own text.
    """
    queries = {f"_may_{r.kind}": trigram_query(r.pattern) for r in rules}
    queries = {name: query for name, query in queries.items() if query}
    found = docs
    if queries:
        trigrams = sorted({t for query in queries.values() for option in query for t in option})
        by_id = candidates(trigram_index(docs, trigrams, id_col, text_col), queries, id_col)
        by_id = by_id.withColumnRenamed(id_col, "_candidate")
        found = docs.join(by_id, docs[id_col].eqNullSafe(by_id["_candidate"]), "left").drop("_candidate")
    searched = []
    for rule in rules:
        matches = F.rlike(F.col(text_col), F.lit(rule.pattern))
        may = f"_may_{rule.kind}"
        searched.append(F.col(may) & matches if may in queries else matches)
    return found.withColumn(out, secret_spans(F.col(text_col), rules, searched)).drop(*queries)


def _regions(spans: Column) -> Column:
    """Spans in order of their start, those that overlap made one: array of (start, end, kind).

    The kind is that of the first rule among them.
    """
    def merged(spans: Column, firsts: Column) -> Column:
        def region(first: Column, i: Column) -> Column:
            size = F.coalesce(F.get(firsts, i + 1), F.size(spans)) - first
            return _let(F.slice(spans, first + 1, size), lambda group: F.struct(
                F.get(group, F.lit(0))["start"].alias("start"),
                F.array_max(F.transform(group, lambda s: s["end"])).alias("end"),
                F.array_min(F.transform(group, lambda s: F.struct(s["order"], s["kind"])))["kind"].alias("kind")))
        return F.transform(firsts, region)

    def firsts(spans: Column) -> Column:
        ends = _before(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        return F.array_compact(F.transform(F.zip_with(spans, ends, lambda s, end: s["start"] >= end),
                                           lambda new, i: F.when(new, i)))

    return _let(spans, lambda spans: _let(firsts(spans), lambda first: merged(spans, first)))


def redact(docs: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES, text_col: str = "text",
           spans_col: str = "secrets") -> DataFrame:
    """Replace each secret in ``text_col`` by its kind in brackets; secrets that overlap are replaced as one.

    ``spans_col`` holds what :func:`scan_secrets` found with these rules.
    Texts are cut by bytes, since reaching the n-th character of a text takes n
    steps; so the spans of the kinds found are measured again, in bytes.
    """
    text = F.col(text_col)
    held = [F.array_contains(F.col(spans_col)["kind"], rule.kind) for rule in rules]
    spans = secret_spans(text, rules, held, F.octet_length)

    def cut(data: Column, start: Column, end: Column) -> Column:
        return F.substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast("string")

    def cleaned(data: Column, regions: Column) -> Column:
        def end_before(i: Column) -> Column:
            return F.when(i > 0, F.get(regions, i - 1)["end"]).otherwise(F.lit(0).cast("bigint"))
        kept = F.transform(regions, lambda r, i: F.concat(
            cut(data, end_before(i), r["start"]), F.lit("["), r["kind"], F.lit("]")))
        return F.concat(F.array_join(kept, ""), cut(data, end_before(F.size(regions)), F.octet_length(data)))

    redacted = _let(text.cast("binary"), lambda data: _let(_regions(spans), lambda regions: cleaned(data, regions)))
    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, redacted).otherwise(text))


def _of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def _render(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts per basic kind, a digest of their spans, and all spans."""
    found = scan_secrets(spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text"))
    kinds = [r.kind for r in BASE_RULES]
    spans = F.col("secrets")
    return found.select(
        "doc_id",
        *(F.size(_of_kinds(spans, [kind])).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        F.sha2(_render(_of_kinds(spans, kinds)), 256).alias("base_sha256"), _render(spans).alias("spans"))


def redact_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their secrets replaced; texts without any stay as they are."""
    found = scan_secrets(docs, out="_secrets").withColumn("_found", F.size("_secrets") > 0)
    found = redact(found, spans_col="_secrets")
    n_chars = F.when(F.col("_found"), F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", n_chars).select(*docs.columns)
