"""Recurring lines, found through a tree of line templates.

Lines that say the same with other numbers or names follow one template. A tree of
fixed depth sorts them: first by their number of words, then by their leading
words and the places of their numbers. In a leaf, lines with equal words in most places
form a template. A template that several documents use is boilerplate or copied text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.llm.steps import StepTables

#: Leading words that the tree branches on.
LEADING_WORDS = 3
#: Share of equal words among lines of one template; numbers don't count.
SIMILARITY = 0.8
#: A line with fewer words and characters than these is brief: two documents may share it by chance.
BRIEF_WORDS, BRIEF_CHARS = 3, 12
#: Documents that may share a brief line by chance.
CHANCE_DOCS = 2
#: Documents whose lines a task collapses before sending them on.
COLLAPSED_DOCS = 20_000
#: Lines that are sorted into templates together, about.
GROUP_LINES = 5_000
#: Larger leaves are sorted by many tasks, so many lines at a time giving the next templates.
LEAF_LINES = 2_000
#: Bits that tell which leaves are worth a second look. More leaves only mean more lines to look at.
LEAF_BITS = 1 << 26

_DIGIT = re.compile(r"\d")


def masked(line: str) -> str:
    """A line with single spaces and ``0`` for every word with digits, which is variable.

    A line without other words keeps its numbers, since they are all it says.
    """
    words = line.split()
    if _DIGIT.search(line):
        constant = ["0" if not w.isalpha() and _DIGIT.search(w) else w for w in words]
        if any(w != "0" for w in constant):
            words = constant
    return " ".join(words)


def is_brief(line: str) -> bool:
    """Whether two documents may share a masked line by chance."""
    return len(line) < BRIEF_CHARS and line.count(" ") < BRIEF_WORDS - 1


def leaf_of(line: str) -> int | None:
    """The leaf of a masked line; None if it is too short to resemble any but equal lines."""
    words = line.split(" ")
    numbers = [i for i, w in enumerate(words) if w == "0"] if "0" in words else []
    if not open_places(len(words) - len(numbers)):
        return None
    return xxhash.xxh64_intdigest(f"{len(words)} {numbers} {words[:LEADING_WORDS]}".encode(), 42) - (1 << 63)


def open_places(constant: int) -> int:
    """In how many places lines of one template may differ, of those that hold no number."""
    return int(constant * (1 - SIMILARITY) + 1e-9)


class Templates:
    """The templates of one leaf, each named by its first line."""

    def __init__(self, width: int):
        self.numbers: dict[str, int] = {}
        self.rows = np.empty((0, width), np.int32)

    def find(self, line: str) -> int | None:
        """The number of the first template that a masked line follows."""
        words = line.split(" ")
        row = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int32)
        most = open_places(len(words) - words.count("0"))
        like = np.flatnonzero((self.rows != row).sum(axis=1) <= most)
        return int(like[0]) if len(like) else None

    def add(self, line: str) -> None:
        self.rows = np.vstack([self.rows, [self.numbers.setdefault(w, len(self.numbers)) for w in line.split(" ")]]).astype(np.int32)


def assign_templates(lines: list[str]) -> np.ndarray:
    """For each masked line of a leaf, the place in ``lines`` of the first line of its template.

    Lines are taken in the given order; one that follows no template yet starts its own.
    """
    numbers: dict[str, int] = {}
    places = np.array([[numbers.setdefault(w, len(numbers)) for w in line.split(" ")] for line in lines], np.int32)
    most = open_places(len(places[0]) - lines[0].split(" ").count("0"))
    template, free = np.arange(len(lines)), np.arange(len(lines))
    while len(free):
        like = (places[free] != places[free[0]]).sum(axis=1) <= most
        template[free[like]] = free[0]
        free = free[~like]
    return template


def line_places(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: id (its document), body (key of the text), at, line (key of the masked line), leaf, brief."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, at, keys, leaves, brief = [], [], [], [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                for place, line in enumerate(map(masked, text.split("\n"))):
                    if line:
                        doc.append(i)
                        at.append(place)
                        keys.append(xxhash.xxh64_intdigest(line.encode(), 42))
                        leaves.append(leaf_of(line))
                        brief.append(is_brief(line))
            doc = pa.array(doc, pa.int64())
            keys = np.array(keys, np.uint64).view(np.int64)
            columns = [batch.column(0).take(doc), batch.column(1).take(doc), pa.array(at, pa.int32()), pa.array(keys), pa.array(leaves, pa.int64()), pa.array(brief, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "body", "at", "line", "leaf", "brief"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("body"), "text")
    return rows.mapInArrow(places, f"id {kind}, body long, at int, line long, leaf long, brief boolean")


def _bits(leaves: DataFrame) -> np.ndarray:
    """One bit for each leaf, by the remainder of its key; ``LEAF_BITS`` bits in all."""
    at = F.pmod("leaf", F.lit(LEAF_BITS))
    words = leaves.groupBy(F.floor(at / 64).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(leaf, {LEAF_BITS}) % 64 as int))")).alias("bits"))
    found = words.toArrow()
    bits = np.zeros(LEAF_BITS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits


def lines_of_leaves(docs: DataFrame, leaves: DataFrame) -> DataFrame:
    """The distinct masked lines of ``leaves`` and some others: line (key), said."""
    bits = docs.sparkSession.sparkContext.broadcast(_bits(leaves))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), COLLAPSED_DOCS):
                texts = batch.column(0).slice(start, COLLAPSED_DOCS).to_pylist()
                said = [x for x in {masked(line) for text in texts for line in text.split("\n")} if x]
                placed = [(x, leaf) for x in said if (leaf := leaf_of(x)) is not None]
                at = np.array([leaf for _, leaf in placed], np.int64) % LEAF_BITS
                wanted = np.flatnonzero(bits.value[at // 64] >> (at % 64) & 1)
                said = [placed[i][0] for i in wanted]
                keys = np.array([xxhash.xxh64_intdigest(x.encode(), 42) for x in said], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(said, pa.string())], names=["line", "said"])

    return docs.select("text").mapInArrow(lines, "line long, said string").distinct()


def sort_large_leaves(steps: StepTables, lines: DataFrame, level: int, kind: str) -> tuple[DataFrame, DataFrame]:
    """Find the next templates of leaves that are too large for one task, and all lines that follow them.

    The first lines in order give the templates, as they would if the whole leaf were
    sorted at once. Then every line is compared with them, many tasks to a leaf.
    Results: lines with their template (the first that they follow), and the lines left over.
    """
    columns = lines.columns
    first = lines.withColumn("no", F.row_number().over(Window.partitionBy("leaf").orderBy("said"))).filter(F.col("no") <= LEAF_LINES)

    def start(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("said", ignore_index=True)
        return rows.loc[np.unique(assign_templates(rows["said"].tolist())), columns]

    starts = steps.write(first.groupBy("leaf").applyInPandas(start, lines.schema), f"starts-{level}")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))
    own = F.pmod(F.xxhash64("line"), F.col("tasks"))
    rows = lines.select("*", own.alias("task"), F.lit(True).alias("is_line")).unionByName(starts.select("*", every.alias("task"), F.lit(False).alias("is_line")))

    def follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaf, known = None, None
        for frame in frames:
            template = []
            for at, said, is_line in zip(frame["leaf"], frame["said"], frame["is_line"]):
                if at != leaf:
                    leaf, known = at, Templates(said.count(" ") + 1)
                if not is_line:
                    known.add(said)
                template.append(known.find(said) if is_line else None)
            yield frame.assign(template=pd.array(template, "Int64"))[frame["is_line"]][[*columns, "template"]]

    dealt = rows.repartition("leaf", "task").sortWithinPartitions("leaf", "task", "is_line", "said")
    types = {"first": kind, "last": kind, "said": "string"}
    schema = ", ".join(f"{c} {types.get(c, 'long')}" for c in [*columns, "template"])
    done = steps.write(dealt.mapInPandas(follow, schema), f"sorted-{level}")
    return done.filter("template is not null"), done.filter("template is null").drop("template")


def recurring_lines(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Lines whose template several documents use: line (key of the masked line), keeper (the smallest doc_id that uses it).

    ``docs`` has doc_id (not null) and text (not null), ``places`` its ``line_places``.
    """
    steps = StepTables(docs.sparkSession, "line-leaves")
    kind = docs.schema["doc_id"].dataType.simpleString()
    brief = places.filter("brief").groupBy("line").agg(F.min("id").alias("first"), F.countDistinct("id").alias("n"))
    found = brief.filter(F.col("n") > CHANCE_DOCS).select("line", "first")
    users = [F.min("id").alias("first"), F.max("id").alias("last")]
    lines = steps.write(places.filter("not brief").groupBy("line", "leaf").agg(*users), "lines")
    found = found.union(lines.filter("first != last").select("line", "first"))

    # Only leaves with several lines and several users can hold more than equal lines.
    leaves = lines.filter("leaf is not null").groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("least"), F.max("last").alias("most"))
    leaves = steps.write(leaves.filter("n > 1 and least != most").select("leaf", "n", (1 + F.floor(F.col("n") / GROUP_LINES)).alias("tasks")), "leaves")
    said = lines_of_leaves(docs, leaves).join(lines.join(leaves, "leaf"), "line")

    def templates(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["leaf", "said"], ignore_index=True)
        template = np.concatenate([at.index[0] + assign_templates(at.tolist()) for _, at in rows.groupby("leaf")["said"]])
        users = rows.groupby(template)
        keeper, last = users["first"].transform("min"), users["last"].transform("max")
        return pd.DataFrame({"line": rows["line"], "keeper": keeper})[keeper != last]

    def in_groups(rows: DataFrame, n: int) -> DataFrame:
        part = F.pmod("leaf", F.lit(1 + n // GROUP_LINES)).alias("part")
        return rows.select("leaf", "line", "said", "first", "last", part).groupBy("part").applyInPandas(templates, f"line long, keeper {kind}")

    is_large = F.col("n") > LEAF_LINES
    n = leaves.agg(F.sum(F.when(~is_large, F.col("n"))), F.max(is_large)).first()
    if n[1]:
        said = steps.write(said, "said")
    found = found.union(in_groups(said.filter(~is_large), n[0] or 0))
    large, level = said.filter(is_large).drop("n"), 0
    while n[1]:
        done, rest = sort_large_leaves(steps, large, level, kind)
        shared = done.groupBy("leaf", "template").agg(F.min("first").alias("keeper"), F.max("last").alias("most")).filter("keeper != most")
        found = found.union(done.join(shared, ["leaf", "template"]).select("line", "keeper"))
        left = steps.write(rest.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")), f"left-{level}")
        n = left.agg(F.sum(F.when(~is_large, F.col("n"))), F.max(is_large)).first()
        rest = rest.join(left, "leaf")
        found = found.union(in_groups(rest.filter(~is_large), n[0] or 0))
        large, level = rest.filter(is_large).drop("n"), level + 1
    return found.groupBy("line").agg(F.min("first").alias("keeper"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Drop the lines of each whole document whose template an earlier document uses.

    The document with the smallest doc_id among a template's users keeps its
    lines, so text that exists only in copies is not lost. Blank lines stay, and so
    do lines of a word or two that no more than two documents share.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty. Documents without an id don't count as users, but their lines
    are dropped if others use them. Rows that repeat one ``doc_id`` are one user.
    An empty table gives an empty result.

    Result, one row per input row: doc_id, n_lines, n_recurring (lines that several
    documents use), n_dropped, text.
    """
    steps = StepTables(docs.sparkSession, "line-templates")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # A text that repeats under one id has the same lines, so the pair of id and body names the row's lines.
    lines = steps.write(line_places(docs), "places")
    recurring = recurring_lines(docs.filter(F.col("doc_id").isNotNull()), lines.filter(F.col("id").isNotNull()))
    recurring = steps.write(recurring, "recurring")
    dropped = F.when(~F.col("id").eqNullSafe(F.col("keeper")), F.col("at"))
    marks = lines.join(recurring, "line").groupBy("id", "body").agg(
        F.collect_set("at").alias("recurring"), F.collect_set(dropped).alias("dropped")
    )
    marks = steps.write(marks, "marks")
    said = F.split("text", "\n", -1)
    none = F.array().cast("array<int>")
    return (
        docs.withColumn("text_key", F.xxhash64("text"))
        .join(marks, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("body")), "left")
        .withColumns({"recurring": F.coalesce("recurring", none), "dropped": F.coalesce("dropped", none)})
        .select(
            "doc_id",
            F.size(said).alias("n_lines"),
            F.size("recurring").alias("n_recurring"),
            F.size("dropped").alias("n_dropped"),
            F.when(F.size("dropped") == 0, F.col("text"))
            .otherwise(F.array_join(F.filter(said, lambda line, at: ~F.array_contains("dropped", at)), "\n"))
            .alias("text"),
        )
    )


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without the lines that they share with earlier ones."""
    return drop_recurring_lines(spark.read.parquet(f"{root}/documents.parquet"))
