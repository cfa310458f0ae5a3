"""Where the lines of every file version come from, through all parents of merges.

A version is a text file as some commit set it. It is matched once with the version it
continues in each parent. Lines that keep together are handled as one piece, so a version takes
a row for each stretch between edits and not for each line. Pieces are then followed back by doubling:
each step joins what a version takes from an earlier one with what that one takes from
earlier ones still, so the number of steps grows with the logarithm of a file's history.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.functions.columns import MODE_EXECUTABLE, MODE_FILE, content_lines
from treeline.functions.lines import first_longest_match, split_lines
from treeline.operators.forest import CommitFiles, numbered_positions
from treeline.operators.graph import materialize
from treeline.operators.trees import file_touches

_RUNS = "array<struct<old:int,own:int,n:int>>"
_PREVIOUS = "commit_no long, version long, parent_no int, blob_id string, n_lines int, old_version long, old_blob_id string, old_n_lines int"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
_PREVIOUS_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in _PREVIOUS.split(", "))])

#: What happens to a path at a position, in this order: its file in the first parent is asked for, it is removed or set, its file in the commit itself is asked for.
_ASK_BEFORE, _REMOVE, _SET, _ASK = range(4)


def _previous(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text file that each change replaces, and the one that each question finds.

    Rows come by path and position. Ranges of changes lie inside each other or apart, so those
    that hold at a position are a stack, and what a change replaces lies right below it.
    """
    key, stack = None, []
    for batch in batches:
        out = []
        for tree, path, first, last, event, commit, version, parent_no, blob_id, n_lines in zip(*(c.to_pylist() for c in batch.columns)):
            if (tree, path) != key:
                key = (tree, path)
                stack.clear()
            while stack and stack[-1][1] < first:
                stack.pop()
            changes = event in (_REMOVE, _SET)
            if changes and stack and stack[-1][0] == first:
                stack.pop()
            if stack and stack[-1][2]:
                out.append((commit, version if parent_no is not None else None, parent_no, blob_id, n_lines, *stack[-1][2]))
            if changes:
                stack.append((first, last, (version, blob_id, n_lines) if version is not None else None))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _PREVIOUS_SCHEMA)], schema=_PREVIOUS_SCHEMA)


def _match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        runs = [
            [{"old": i, "own": j, "n": n} for i, j, n in first_longest_match(split_lines(old), split_lines(own))]
            for old, own in zip(batch["old_text"], batch["text"])
        ]
        yield batch[["old_blob_id", "blob_id"]].assign(runs=pd.Series(runs, dtype=object, index=batch.index))


class LineHistory:
    """Lines of text files followed back to the commits that introduced them.

    ``commits`` holds one row per commit_id as ``forest_positions`` takes them; ``changes``
    (commit_id, path, old_path, change_type, new_blob_id, new_mode) and ``texts``, the content of each
    blob_id, may hold copies of rows. Only plain and executable
    files with a known text have lines. A file continues that of each parent at the same path
    or, for the first parent and a renamed file, at the old one. Lines are numbered from 0.
    With ``first_parents_only`` a line that a merge brought in counts as introduced by the merge.

    Versions and commits have numbers, and all steps go by these instead of commit ids and paths.
    """

    def __init__(self, commits: DataFrame, changes: DataFrame, texts: DataFrame, first_parents_only: bool = False):
        self.commits, self.changes = commits, changes
        self.first_parents_only = first_parents_only
        self._copies = texts
        self.texts = texts.select("blob_id", "content").dropDuplicates(["blob_id"])

    @cached_property
    def places(self) -> DataFrame:
        """Every commit with its number and its place in the first-parent forest.

        commit_id, commit_no, tree_no, first, last, others (parent_no, tree_no and first of the parents that
        its lines are looked for in besides the first; null without any).
        """
        positions = numbered_positions(self.commits).select("commit_id", "tree_no", "first", "last")
        others = self.commits.filter(F.size("parent_ids") > 1)
        others = others.select("commit_id", F.posexplode("parent_ids").alias("parent_no", "parent_id")).filter("parent_no > 0")
        if self.first_parents_only:
            others = others.limit(0)
        other = F.struct("parent_no", "tree_no", "first")
        others = others.join(positions.withColumnRenamed("commit_id", "parent_id"), "parent_id").groupBy("commit_id").agg(F.collect_list(other).alias("others"))
        return materialize(positions.join(others, "commit_id", "left").withColumn("commit_no", F.monotonically_increasing_id()))

    @cached_property
    def numbered(self) -> DataFrame:
        """Every change of a known commit, with the number of the version that it sets, its blob_id and n_lines; no number if that is no text."""
        is_file = F.col("change_type").isin("A", "M", "R", "T") & F.col("new_mode").isin(MODE_EXECUTABLE, MODE_FILE)
        rows = self.changes.select("commit_id", "path", "old_path", "change_type", F.when(is_file, F.col("new_blob_id")).alias("blob_id"))
        # Copies are dropped where their commit's place is looked up, so that changes are dealt out only once for both.
        rows = rows.join(self.places, "commit_id").dropDuplicates(["commit_id", "path"]).drop("commit_id")
        # Other changes have a key of their own that matches nothing, so that they don't all meet in one task.
        rows = rows.withColumn("blob_id", F.coalesce("blob_id", F.concat(F.lit("none "), "commit_no")))
        sizes = self._copies.select("blob_id", F.size(content_lines("content")).alias("n_lines")).groupBy("blob_id").agg(F.min("n_lines").alias("n_lines"))
        rows = rows.join(sizes, "blob_id", "left")
        return materialize(rows.withColumn("version", F.when(F.col("n_lines").isNotNull(), F.monotonically_increasing_id())))

    @cached_property
    def versions(self) -> DataFrame:
        """Every version: version, path, blob_id, n_lines, commit_id."""
        return self.versions_of(self.places.select("commit_id"))

    def versions_of(self, commits: DataFrame) -> DataFrame:
        """The versions that the commits in ``commits`` set, with the columns of these: version, path, blob_id, n_lines, commit_id, ..."""
        numbers = self.places.select("commit_id", "commit_no").join(commits, "commit_id")
        return self.numbered.filter("version is not null").select("version", "path", "blob_id", "n_lines", "commit_no").join(numbers, "commit_no").drop("commit_no")

    @cached_property
    def files(self) -> CommitFiles:
        """The files of every commit, with the number of the version in place of the blob id; null for what is no text."""
        none = F.lit(None).cast("string")
        named = self.numbered.withColumns({"commit_id": none, "new_blob_id": F.col("version").cast("string"), "new_mode": none})
        return CommitFiles(self.commits, file_touches(named, "tree_no", "first", "last"), self.places)

    def trees_of(self, heads: DataFrame) -> DataFrame:
        """Each row of ``heads`` with every text file of its commit_id: the columns of ``heads``, path, version."""
        found = self.files.trees_of(heads).filter("blob_id is not null")
        return found.select(*heads.columns, "path", F.col("blob_id").cast("long").alias("version"))

    @cached_property
    def previous(self) -> DataFrame:
        """The text files that commits found at the paths they changed, and what their versions continue.

        commit_no, old_version, old_blob_id, old_n_lines (of the file found); for a version that continues it
        also version, parent_no, blob_id and n_lines, otherwise nulls.
        """
        renamed = (F.col("change_type") == "R") & F.col("old_path").isNotNull()
        is_text = F.col("version").isNotNull()

        def event(kind: int, path: str = "path", parent_no: Column | None = None, place: str = "") -> Column:
            return F.struct(
                F.col(f"{place}tree_no").alias("tree_no"), F.col(path).alias("path"), F.col(f"{place}first").alias("first"),
                F.lit(kind).alias("event"), (F.lit(None) if parent_no is None else parent_no).cast("int").alias("parent_no"),
            )

        others = F.transform("others", lambda p: F.struct(
            p["tree_no"].alias("tree_no"), F.col("path").alias("path"), p["first"].alias("first"), F.lit(_ASK).alias("event"), p["parent_no"].cast("int").alias("parent_no")
        ))
        events = F.concat(
            F.array_compact(F.array(
                F.when(F.col("change_type") == "D", event(_REMOVE)),
                F.when(F.col("change_type").isin("A", "M", "T", "R"), event(_SET, parent_no=F.when(is_text & ~renamed, 0))),
                F.when(renamed, event(_REMOVE, "old_path")),
                F.when(renamed & is_text, event(_ASK_BEFORE, "old_path", F.lit(0))),
            )),
            F.coalesce(F.when(is_text, others), F.array()),
        )
        rows = self.numbered.withColumn("is", F.explode(events))
        # A removal leaves no version, whatever the same change sets elsewhere.
        own = lambda c: F.when((F.col("is.event") != _REMOVE) & is_text, F.col(c)).alias(c)
        rows = rows.select("is.tree_no", "is.path", "is.first", "last", "is.event", "commit_no", own("version"), "is.parent_no", own("blob_id"), own("n_lines"))
        rows = rows.repartition("tree_no", "path").sortWithinPartitions("tree_no", "path", "first", "event")
        return materialize(rows.mapInArrow(_previous, _PREVIOUS))

    @cached_property
    def matches(self) -> DataFrame:
        """What a version has in common with that of a parent.

        commit_no, version, parent_no, old_version (the parent's), runs (old, own, n: lines in common,
        by their first numbers).
        """
        found = self.previous.filter("version is not null")
        # Contents are compared once, however many commits change one into the other.
        pairs = found.filter("old_blob_id != blob_id").select("old_blob_id", "blob_id").repartition("blob_id").distinct()
        old = self.texts.select(F.col("blob_id").alias("old_blob_id"), F.col("content").alias("old_text"))
        matched = pairs.join(self.texts.withColumnRenamed("content", "text"), "blob_id").join(old, "old_blob_id")
        matched = materialize(matched.mapInPandas(_match, f"old_blob_id string, blob_id string, runs {_RUNS}"))
        whole = F.array(F.struct(F.lit(0).alias("old"), F.lit(0).alias("own"), F.col("n_lines").alias("n")))
        runs = F.when(F.col("old_blob_id") == F.col("blob_id"), whole).otherwise(F.col("runs")).cast(_RUNS)
        return materialize(found.join(matched, ["old_blob_id", "blob_id"], "left").select("commit_no", "version", "parent_no", "old_version", runs.alias("runs")))

    def _pieces(self) -> DataFrame:
        """Each version cut into stretches of lines that come from one place: the first parent that has them."""

        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for version, size, sources in zip(batch["version"], batch["n_lines"], batch["sources"]):
                    free = [(0, size)]
                    for source in sorted(sources if sources is not None else [], key=lambda s: s["parent_no"]):
                        rest = []
                        runs = iter([(r["own"], r["own"] + r["n"], r["old"]) for r in source["runs"]])
                        run = next(runs, None)
                        for start, end in free:
                            while start < end:
                                while run and run[1] <= start:
                                    run = next(runs, None)
                                if not run or run[0] >= end:
                                    rest.append((start, end))
                                    break
                                if run[0] > start:
                                    rest.append((start, run[0]))
                                    start = run[0]
                                upto = min(end, run[1])
                                rows.append((version, start, upto - start, None, source["old_version"], run[2] + start - run[0]))
                                start = upto
                        free = rest
                    rows += [(version, start, end - start, version, None, None) for start, end in free if end > start]
                yield pd.DataFrame(rows, columns=["version", "start", "n", "origin", "to_version", "to_start"], dtype="Int64")

        source = F.struct("parent_no", "old_version", "runs")
        sources = self.matches.groupBy("version").agg(F.collect_list(source).alias("sources"))
        rows = self.numbered.filter("version is not null").select("version", "n_lines").join(sources, "version", "left")
        return rows.mapInPandas(cut, "version long, start long, n long, origin long, to_version long, to_start long")

    @cached_property
    def origins(self) -> DataFrame:
        """The version that introduced each stretch of lines of every version: version, start, n, origin."""
        pieces = materialize(self._pieces())
        done = pieces.filter("origin is not null")
        # Open stretches are a table of their own, so that Spark sees when they are few and sends them to the others.
        while not (open_ := materialize(pieces.filter("origin is null"))).isEmpty():
            there = pieces.select(
                F.col("version").alias("to_version"),
                F.struct("start", "n", "origin", "to_version", "to_start").alias("next"),
            )
            low = F.greatest("to_start", "next.start")
            high = F.least(F.col("to_start") + F.col("n"), F.col("next.start") + F.col("next.n"))
            moved = open_.join(there, "to_version").filter(low < high).select(
                "version",
                (F.col("start") + low - F.col("to_start")).alias("start"),
                (high - low).alias("n"),
                F.col("next.origin").alias("origin"),
                F.col("next.to_version").alias("to_version"),
                (F.col("next.to_start") + low - F.col("next.start")).alias("to_start"),
            )
            # Stretches that have reached their origin stay where they were written.
            moved = materialize(moved)
            done, pieces = done.unionByName(moved.filter("origin is not null")), done.unionByName(moved)
        return pieces.select("version", "start", "n", "origin")

    def introduced_by(self, rows: DataFrame) -> DataFrame:
        """Replace ``origin`` by the commit that set this version: origin_id."""
        numbers = self.numbered.select(F.col("version").alias("origin"), F.col("commit_no").alias("origin_no"))
        return rows.join(numbers, "origin").join(self.places.select(F.col("commit_no").alias("origin_no"), F.col("commit_id").alias("origin_id")), "origin_no").drop("origin", "origin_no")
