"""Longest ancestry chains of all commits of a history.

A commit with one parent lies on a chain as long as its parent's and one more, so
whole runs of such commits are skipped at once, and only merges are left. Most of
these turn into commits with one parent as well:

* when both sides of a merge start from the same commit, the longer one counts;
* when a side branch started further back on the line that it was merged into, and is
  no longer than that line has grown since, it can't lie on a longest chain.

Taking them out again and again leaves what branches do that overlap and outgrow the line
that they join. These few are solved in rounds. So the number of Spark jobs follows the
nesting of branches and the logarithm of the history's length, not the number of merges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.operators.graph import materialize


def _renamed(df: DataFrame, **names: str) -> DataFrame:
    """The named columns of ``df`` under new names."""
    return df.select(*(F.col(old).alias(new) for new, old in names.items()))


def _twice(steps: DataFrame) -> DataFrame:
    """Each step followed by the step that starts where it ends, if any: v, up, dist, hops, moved."""
    onward = _renamed(steps, up="v", up2="up", dist2="dist", hops2="hops")
    return materialize(
        steps.join(onward, "up", "left").select(
            "v",
            F.coalesce("up2", "up").alias("up"),
            (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist"),
            (F.col("hops") + F.coalesce("hops2", F.lit(0))).alias("hops"),
            F.col("up2").isNotNull().alias("moved"),
        )
    )


def _doubled(links: DataFrame) -> list[DataFrame]:
    """Steps of 1, 2, 4, ... links up from each ``v``; those that pass the end stop there. The last lead to the end."""
    levels = [materialize(links.select("v", "up", "dist", F.lit(1).cast("long").alias("hops")))]
    while True:
        further = _twice(levels[-1])
        if further.filter("moved").isEmpty():
            return levels
        levels.append(further.drop("moved"))


def _without_overtaken(links: DataFrame) -> DataFrame:
    """Drop side links that lead to a place on the main links' way up which that way reaches over as many commits."""
    if links.filter(~F.col("is_main")).isEmpty():
        return links
    levels = _doubled(links.filter("is_main"))
    ends = levels[-1]
    side = (
        links.filter(~F.col("is_main"))
        .join(_renamed(ends, v="v", end="up", height="hops"), "v")
        .join(_renamed(ends, up="v", up_end="up", up_height="hops"), "up", "left")
        # A commit without links is its own end.
        .filter(F.col("end") == F.coalesce("up_end", "up"))
        .select("v", "up", "dist", (F.col("height") - F.coalesce("up_height", F.lit(0))).alias("left"))
        .filter(F.col("left") > 0)
        .select("*", F.col("v").alias("at"), F.lit(0).cast("long").alias("way"))
    )
    for k, level in enumerate(levels):
        step = _renamed(level, at="v", next="up", more="dist")
        takes = F.col("left").bitwiseAND(F.lit(1 << k)) != 0
        side = materialize(
            side.join(step, "at", "left").select(
                "v",
                "up",
                "dist",
                "left",
                F.when(takes, F.col("next")).otherwise(F.col("at")).alias("at"),
                F.when(takes, F.col("way") + F.col("more")).otherwise(F.col("way")).alias("way"),
            )
        )
    overtaken = side.filter((F.col("at") == F.col("up")) & (F.col("way") >= F.col("dist")))
    return links.join(overtaken.select("v", "up"), ["v", "up"], "left_anti")


def _solve(links: DataFrame) -> DataFrame:
    """Longest chains of commits that all have several links: raise them along main and side links until none changes."""
    levels, longest = _doubled(links.filter("is_main")), None
    while True:
        if longest is None:
            above = links.withColumn("length", F.lit(1).cast("long"))
        else:
            above = links.join(_renamed(longest, up="v", length="length"), "up", "left").fillna(1, ["length"])
        now = materialize(above.groupBy("v").agg(F.max(F.col("length") + F.col("dist")).alias("length")))
        for level in levels:
            far = level.join(_renamed(now, up="v", far="length"), "up", "left")
            now = materialize(
                now.join(far.select("v", (F.coalesce("far", F.lit(1)) + F.col("dist")).alias("far")), "v").select(
                    "v", F.greatest("length", "far").alias("length")
                )
            )
        if longest is not None and now.join(longest, ["v", "length"], "left_anti").isEmpty():
            return now
        longest = now


def _with_main(links: DataFrame) -> DataFrame:
    """Mark the link to each commit's first remaining parent, and count its links."""
    firsts = links.groupBy("v").agg(F.min("pos").alias("main"), F.count("*").alias("n"))
    return materialize(links.join(firsts, "v").withColumn("is_main", F.col("pos") == F.col("main")).drop("main"))


def longest_chains(commits: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The number of commits on the longest ancestry chain of every commit, itself included.

    ``commits`` has one row per commit_id, with parent_ids; parents without a row don't
    count. With ``scope=("repo_id",)`` each repository's commits are a history of their own.
    Result: scope..., commit_id, length.
    """
    node = lambda commit_id: F.struct(*scope, F.col(commit_id).alias("commit_id"))
    parents = commits.select(*scope, "commit_id", F.posexplode("parent_ids").alias("pos", "parent_id"))
    parents = parents.select(node("commit_id").alias("v"), "pos", node("parent_id").alias("up"))
    ids = commits.select(node("commit_id").alias("v"))
    known = parents.join(_renamed(ids, up="v"), "up", "left_semi")
    links = known.groupBy("v", "up").agg(F.min("pos").alias("pos")).withColumn("dist", F.lit(1).cast("long"))
    skipped: list[DataFrame] = []
    longest = None
    while True:
        links = _with_main(links)
        single, merges = links.filter("n = 1"), links.filter("n > 1")
        if single.isEmpty():
            # Nothing can be taken out any more. Without merges, nothing is left either.
            longest = None if merges.isEmpty() else _solve(merges)
            break
        skipped.append(_doubled(single)[-1].select("v", "up", "dist"))
        if merges.isEmpty():
            break
        onward = _renamed(skipped[-1], up="v", end="up", more="dist")
        links = _with_main(
            merges.join(onward, "up", "left")
            .select(
                "v",
                F.coalesce("end", "up").alias("up"),
                "pos",
                (F.col("dist") + F.coalesce("more", F.lit(0))).alias("dist"),
            )
            .groupBy("v", "up")
            .agg(F.min("pos").alias("pos"), F.max("dist").alias("dist"))
        )
        links = _without_overtaken(links).select("v", "up", "pos", "dist")
    # Lengths follow from the last commits taken out to the first.
    for steps in reversed(skipped):
        if longest is None:
            found = steps.select("v", (F.col("dist") + 1).alias("length"))
        else:
            above = steps.join(_renamed(longest, up="v", length="length"), "up", "left")
            found = above.select("v", (F.coalesce("length", F.lit(1)) + F.col("dist")).alias("length")).unionByName(longest)
        longest = materialize(found)
    if longest is None:
        return ids.select("v.*", F.lit(1).cast("long").alias("length"))
    return ids.join(longest, "v", "left").select("v.*", F.coalesce("length", F.lit(1).cast("long")).alias("length"))
