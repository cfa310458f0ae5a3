"""Secrets in documents, found through a trigram inverted index.

Every rule is a regular expression. From it follows which three-letter sequences
a text must hold to match at all. The index lists, for each such trigram, the
documents that hold it. Intersecting those lists leaves few documents on which
the expression itself has to run. A rule without mandatory trigrams runs on all.

All work on texts is done by Spark's own functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.steps import StepTables


class Rule(NamedTuple):
    """A kind of secret. A match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: What every scan reports.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Credentials with a published fixed prefix.
PREFIX_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 1),
)

#: Literal strings that one place of a pattern may stand for before the analysis moves on.
MOST_STRINGS = 64


def _literals(nodes) -> list[set[str] | None]:
    """A pattern as consecutive places: each a set of possible strings, or None where anything may stand."""
    places: list[set[str] | None] = []
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            places.append({chr(value)})
        elif name == "SUBPATTERN":
            places += _literals(value[-1])
        elif name == "BRANCH":
            options = [_join(_literals(x)) for x in value[1]]
            exact = all(len(x) == 1 and x[0] is not None for x in options)
            places.append(set().union(*(x[0] for x in options)) if exact else None)
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, inner = value
            once = _join(_literals(inner))
            if (least, most) == (0, 1) and len(once) == 1 and once[0] is not None:
                places.append(once[0] | {""})
            else:
                places += (once if least else []) + [None]
        elif name != "AT":
            places.append(None)
    return places


def _join(places: list[set[str] | None]) -> list[set[str] | None]:
    """Join neighbouring places with known strings into one."""
    out: list[set[str] | None] = []
    for place in places or [{""}]:
        last = out[-1] if out else None
        if place is not None and last is not None and len(place) * len(last) <= MOST_STRINGS:
            out[-1] = {a + b for a, b in product(last, place)}
        else:
            out.append(place)
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams that a text must hold, in lower case, to match ``pattern``.

    All clauses must hold; a clause holds if the text has every trigram of one of
    its sets. An empty result means that the pattern has no mandatory trigram.
    """
    clauses = []
    for place in _join(_literals(re._parser.parse(pattern))):
        options = {frozenset(s.lower()[i : i + 3] for i in range(len(s) - 2)) for s in place or {""}}
        if all(options):
            clauses.append(sorted(options, key=sorted))
    return clauses


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings of the given trigrams: one row (trigram, doc_id) for each document that holds one in any case."""
    held = [F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams] or [F.lit(None).cast("string")]
    found = docs.select("doc_id", F.lower("text").alias("text")).select("doc_id", F.array_compact(F.array(*held)).alias("found"))
    return found.select(F.explode("found").alias("trigram"), "doc_id")


def candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Documents that hold the mandatory trigrams of some rule: doc_id, kinds (the rules to run)."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    has = lambda t: F.size(F.array_except(F.array(*map(F.lit, sorted(t))), "held")) == 0
    kinds = []
    for rule in rules:
        passed = F.lit(True)
        for clause in trigram_query(rule.pattern):
            passed &= F.greatest(has(clause[0]), F.lit(False), *map(has, clause[1:]))
        kinds.append(F.when(passed, F.lit(rule.kind)))
    return held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).filter(F.size("kinds") > 0)


SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping matches of a rule in ``text``, in characters.

    The pieces between the matches and the matches themselves, in turn, make up
    the text, so positions are running sums of their lengths.
    """
    match = F.zip_with(
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)),
        lambda whole, value: F.struct(F.length(whole).alias("length"), F.length(value).alias("value")),
    )
    parts = F.zip_with(
        F.split(text, rule.pattern, -1), match, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("match"))
    )

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        end = start + F.coalesce(part["match"]["length"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        keep = F.coalesce(part["match"]["value"] >= rule.least, F.lit(False))
        spans = F.when(keep, F.concat(seen["spans"], F.array(span).cast(SPANS))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, nothing, add, lambda seen: seen["spans"])).otherwise(
        F.array().cast(SPANS)
    )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + PREFIX_RULES) -> DataFrame:
    """All secrets in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has no secrets. Repeated rows each get a result row; rows that share
    a ``doc_id``, null included, are each checked for the rules that any of them
    may match, which changes no result. An empty table gives an empty result.

    Result: doc_id, spans (start, rank of the rule, end, kind; in that order).
    """
    steps = StepTables(docs.sparkSession, "secret-scan")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = [r for r in rules if trigram_query(r.pattern)]
    trigrams = sorted({t for r in indexed for clause in trigram_query(r.pattern) for option in clause for t in option})
    postings = steps.write(trigram_index(docs, trigrams), "postings")
    chosen = steps.write(candidates(postings, indexed).withColumnRenamed("doc_id", "id"), "candidates")
    found = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    spans = []
    for rank, rule in enumerate(rules):
        run = rule_spans(F.col("text"), rule, rank)
        if rule in indexed:
            run = F.when(F.array_contains("kinds", rule.kind), run).otherwise(F.array().cast(SPANS))
        spans.append(run)
    return found.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts of the base kinds, a digest of their places, and all spans."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(rule.kind) for rule in BASE_RULES),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
