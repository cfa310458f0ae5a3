"""Ancestry of many commits at once, measured against each repository's main line.

Most commits that people compare lie on the longest line of first parents or close
to it. So each commit is labelled once with its *entry*: the earliest position of this
main line from which it is reached. The
ancestry of a main-line commit at position ``p`` is then all commits with an
entry up to ``p``, and needs no walk. Any other commit is walked back only to
where it meets the main line. The work for a set of comparisons grows with the
history plus the side commits that they meet, not with history times comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.functions.columns import first_parent
from treeline.operators.forest import forest_positions
from treeline.operators.graph import CommitGraph, materialize

KEY = ["repo_id", "commit_id"]
#: Positions whose commits are counted up together.
POSITIONS = 10_000
#: Positions whose commits are listed together, for all ancestries that reach them.
LISTED = 1_000


def smallest_labels(graph: CommitGraph, starts: DataFrame) -> DataFrame:
    """The smallest ``label`` among the starts that each commit is reached from.

    ``starts`` has the graph's key and ``label``. Labels move along first parents
    by doubling and then through the other parents of merges, until none changes.
    """
    smallest = lambda df: materialize(df.groupBy(*graph.key).agg(F.min("label").alias("label")))
    merges = graph.links.filter((F.col("pos") >= 1) & F.col("known")).select(*graph.key, "parent_id")
    found = smallest(starts)
    while True:
        level = 0
        while (jump := graph.jump(level)) is not None:
            back = found.join(jump, graph.key).select(*graph.scope, F.col("anc").alias("commit_id"), "label")
            found = smallest(found.unionByName(back))
            level += 1
        onward = found.join(merges, graph.key).select(*graph.scope, F.col("parent_id").alias("commit_id"), "label")
        changed = smallest(found.unionByName(onward))
        if changed.join(found, [*graph.key, "label"], "left_anti").isEmpty():
            return found
        found = changed


def first_parent_positions(commits: DataFrame) -> DataFrame:
    """Positions in the first-parent trees of each repository by itself: repo_id, commit_id, root_id, depth, first, last."""
    named = lambda c: F.concat("repo_id", F.lit("/"), c)
    positions = forest_positions(
        commits.withColumn("parent_ids", F.array(named(first_parent()))).withColumn("commit_id", named("commit_id"))
    )
    slash = F.locate("/", "commit_id")
    return positions.select(
        F.substring("commit_id", F.lit(1), slash - 1).cast(commits.schema["repo_id"].dataType).alias("repo_id"),
        F.substring("commit_id", slash + 1, F.length("commit_id")).alias("commit_id"),
        "root_id",
        "depth",
        "first",
        "last",
    )


class MainLine:
    """Compares the ancestries of pairs of commits.

    ``commits`` holds one row per (repo_id, commit_id) with ``parent_ids``, and with
    ``committed_at`` if commits are to be read near their parents. A parent
    without a row is a commit without parents. The main line of a repository ends in its
    commit in ``heads``, by default that with the longest line of first parents: a named
    branch may have been left behind early, and then every ancestry is walked, as in a
    repository without a head.

    Pairs have the ``qid`` columns, repo_id, first_id and second_id.
    """

    def __init__(self, commits: DataFrame, heads: DataFrame | None = None):
        known = commits.select(*KEY, "parent_ids", *(c for c in ["committed_at"] if c in commits.columns))
        missing = (
            known.select("repo_id", F.explode("parent_ids").alias("commit_id"))
            .filter(F.col("commit_id").isNotNull())
            .distinct()
            .join(known.select(*KEY), KEY, "left_anti")
            .withColumn("parent_ids", F.array().cast("array<string>"))
        )
        nodes = materialize(known.unionByName(missing, allowMissingColumns=True))
        self.parents = nodes.select(*KEY, F.posexplode("parent_ids").alias("pos", "parent_id"))
        placed = first_parent_positions(nodes)
        if heads is None:
            heads = placed.groupBy("repo_id").agg(F.min(F.struct(-F.col("depth"), "commit_id")).alias("end")).select("repo_id", "end.commit_id")
        heads = heads.groupBy("repo_id").agg(F.min("commit_id").alias("commit_id"))
        ends = placed.join(heads, KEY).select("repo_id", "root_id", F.col("first").alias("end"), F.col("depth").alias("length"))
        line = placed.join(ends, ["repo_id", "root_id"]).filter(F.col("end").between(F.col("first"), F.col("last")))
        line = materialize(line.select(*KEY, (F.col("depth") - F.col("length")).alias("position")))
        self.side = CommitGraph(materialize(nodes.join(line, KEY, "left_anti")), scope=("repo_id",))
        merged = (
            line.join(self.parents.filter(F.col("pos") >= 1), KEY)
            .select("repo_id", F.col("parent_id").alias("commit_id"), F.col("position").alias("label"))
            .join(line.select(*KEY), KEY, "left_anti")
        )
        beside = smallest_labels(self.side, merged).withColumnRenamed("label", "position")
        #: Every commit that the main line reaches: repo_id, commit_id, position (its entry), on_line.
        self.entries = materialize(
            line.withColumn("on_line", F.lit(True)).unionByName(beside.withColumn("on_line", F.lit(False)))
        )

    def compare(self, pairs: DataFrame, qid: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """What the two commits of each pair reach.

        Results: how far up the main line each reaches (qid..., repo_id, first_top,
        second_top; null: not at all), and the side commits on the way there with
        whether each ancestry holds them (in_first, in_second).
        """
        ids = [*qid, "repo_id"]
        end = lambda is_first, c: F.struct(F.lit(is_first).alias("is_first"), F.col(c).alias("commit_id"))
        ends = pairs.select(*ids, F.explode(F.array(end(True, "first_id"), end(False, "second_id"))).alias("end"))
        met = self.side.ancestors(ends.select(*ids, "end.*"), qid=[*qid, "is_first"])
        met = materialize(met.join(self.entries, KEY, "left"))
        on_line = F.coalesce("on_line", F.lit(False))
        top = lambda chosen: F.max(F.when(on_line & chosen, F.col("position")))
        tops = met.groupBy(*ids).agg(
            top(F.col("is_first")).alias("first_top"), top(~F.col("is_first")).alias("second_top")
        )
        beside = met.filter(~on_line).groupBy(*ids, "commit_id").agg(
            F.bool_or("is_first").alias("by_first"), F.bool_or(~F.col("is_first")).alias("by_second"), F.max("position").alias("position")
        )
        beside = beside.join(tops, ids).select(
            *ids,
            "commit_id",
            "position",
            "first_top",
            "second_top",
            (F.col("by_first") | _up_to("first_top")).alias("in_first"),
            (F.col("by_second") | _up_to("second_top")).alias("in_second"),
        )
        return materialize(tops), materialize(beside)

    def count_differences(self, pairs: DataFrame, qid: Sequence[str]) -> DataFrame:
        """How many commits only one of the two ancestries holds: qid..., repo_id, first_only, second_only."""
        ids = [*qid, "repo_id"]
        tops, beside = self.compare(pairs, qid)
        by_first, by_second = _up_to("first_top"), _up_to("second_top")
        # Side commits are judged one by one, so they are taken out of the main line's total.
        one = lambda yes, no, line_yes, line_no: F.sum((yes & ~no).cast("long") - (line_yes & ~line_no).cast("long"))
        single = beside.groupBy(*ids).agg(
            one(F.col("in_first"), F.col("in_second"), by_first, by_second).alias("first_beside"),
            one(F.col("in_second"), F.col("in_first"), by_second, by_first).alias("second_beside"),
        )
        held = self._held()
        for side in ("first", "second"):
            tops = tops.join(
                held.select("repo_id", F.col("position").alias(f"{side}_top"), F.col("held").alias(f"{side}_held")),
                ["repo_id", f"{side}_top"],
                "left",
            )
        more = F.coalesce("first_held", F.lit(0)) - F.coalesce("second_held", F.lit(0))
        return tops.join(single, ids, "left").select(
            *ids,
            (F.greatest(more, F.lit(0)) + F.coalesce("first_beside", F.lit(0))).alias("first_only"),
            (F.greatest(-more, F.lit(0)) + F.coalesce("second_beside", F.lit(0))).alias("second_only"),
        )

    def _held(self) -> DataFrame:
        """How many commits each main-line position reaches, added up in stretches so that no task sees a whole line."""
        n = self.entries.groupBy("repo_id", "position").agg(F.count(F.lit(1)).alias("n"))
        n = n.withColumn("stretch", F.floor(F.col("position") / POSITIONS))
        inside = F.sum("n").over(Window.partitionBy("repo_id", "stretch").orderBy("position"))
        before = F.sum("total").over(Window.partitionBy("repo_id").orderBy("stretch")) - F.col("total")
        stretches = n.groupBy("repo_id", "stretch").agg(F.sum("n").alias("total")).select("repo_id", "stretch", before.alias("before"))
        return n.withColumn("inside", inside).join(stretches, ["repo_id", "stretch"]).select(
            "repo_id", "position", (F.col("before") + F.col("inside")).alias("held")
        )

    def only_in_first(self, pairs: DataFrame, qid: Sequence[str]) -> DataFrame:
        """The commits that only the first ancestry of each pair holds: qid..., repo_id, commit_id."""
        ids = [*qid, "repo_id"]
        tops, beside = self.compare(pairs, qid)
        lowest = self.entries.groupBy("repo_id").agg(F.min("position").alias("lowest"))
        after = F.coalesce(F.col("second_top") + 1, F.col("lowest"))
        stretch = tops.join(lowest, "repo_id").filter(F.col("first_top") >= after)
        along = (
            stretch.select(*ids, F.explode(F.sequence(after, "first_top")).alias("position"))
            .join(self.entries, ["repo_id", "position"])
            .select(*ids, "commit_id")
            .join(beside.select(*ids, "commit_id"), [*ids, "commit_id"], "left_anti")
        )
        return along.unionByName(beside.filter(F.col("in_first") & ~F.col("in_second")).select(*ids, "commit_id"))

    def ancestries(self, starts: DataFrame, qid: Sequence[str]) -> DataFrame:
        """Every commit that the starts of each ``qid`` reach, themselves included: qid..., repo_id, commit_id.

        ``starts`` has the ``qid`` columns, repo_id and commit_id. What lies along the main
        line is listed by the join that finds it, so the members aren't shuffled.
        """
        ids = [*qid, "repo_id"]
        met = materialize(self.side.ancestors(starts, qid).join(self.entries, KEY, "left"))
        tops = materialize(met.filter("on_line").groupBy(*ids).agg(F.max("position").alias("top")))
        stretch = lambda position: F.floor(F.col(position) / LISTED)
        lowest = self.entries.groupBy("repo_id").agg(F.min("position").alias("lowest"))
        wanted = tops.join(lowest, "repo_id").withColumn("stretch", F.explode(F.sequence(stretch("lowest"), stretch("top"))))
        listed = self.entries.select(*KEY, "position", stretch("position").alias("stretch"))
        along = wanted.join(listed, ["repo_id", "stretch"]).filter("position <= top")
        beside = met.filter(~F.coalesce("on_line", F.lit(False))).join(tops, ids, "left").filter(~_up_to("top"))
        return along.select(*ids, "commit_id").unionByName(beside.select(*ids, "commit_id"))

    def best_common(self, pairs: DataFrame, qid: Sequence[str]) -> DataFrame:
        """The common ancestors of each pair that no other common ancestor descends from: qid..., repo_id, commit_id."""
        ids = [*qid, "repo_id"]
        tops, beside = self.compare(pairs, qid)
        # Both ancestries hold the main line up to here; of that part only its last commit can be a best one.
        shared = F.when(F.col("first_top") <= F.col("second_top"), F.col("first_top")).when(
            F.col("first_top") > F.col("second_top"), F.col("second_top")
        )
        line = self.entries.filter("on_line").select(*KEY, "position")
        meeting = tops.withColumn("position", shared).join(line, ["repo_id", "position"]).select(*ids, "commit_id")
        below = F.coalesce(F.col("position") <= shared, F.lit(False))
        common = materialize(
            meeting.unionByName(beside.filter(F.col("in_first") & F.col("in_second") & ~below).select(*ids, "commit_id"))
        )
        parents = common.join(self.parents, KEY).select(*ids, F.col("parent_id").alias("commit_id"))
        return common.join(parents, [*ids, "commit_id"], "left_anti")


def _up_to(top: str) -> F.Column:
    """Whether the main line up to ``top`` reaches a commit."""
    return F.coalesce(F.col("position") <= F.col(top), F.lit(False))
