"""Splitting repositories into the histories of their top-level directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.operators.forest import CommitFiles
from treeline.operators.graph import materialize, resolve_pointer_chains
from treeline.plans.trees import commit_files
from treeline.session import run_folder
from treeline.sources.store import write_version
from treeline.sources.tables import Tables


def _directory(path: str) -> Column:
    """The text before the first '/'; null for a path without one."""
    return F.when(F.instr(path, "/") > 0, F.substring_index(path, "/", 1))


def directory_states(files: CommitFiles) -> CommitFiles:
    """The state of each top-level directory at each commit, as if directories were files.

    A directory's state is the sum of the hashes of its files, so a commit changes it by
    what it adds less what it takes away, and the state at a commit is the sum of the
    changes above it. Each change is added where the range of its descendants begins and taken back
    where it ends; sums up to a position then give the states there. Two sums of 64-bit hashes
    and the number of files stand for the directory's contents.
    """
    parents = files.commits.select("commit_id", F.get("parent_ids", F.lit(0)).alias("parent_id"))
    touched = files.touches.select("commit_id", "path").distinct().withColumn("directory", _directory("path")).filter("directory is not null")
    touched = touched.join(parents, "commit_id")
    side = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign"))
    sides = touched.select("commit_id", "directory", "path", F.explode(F.array(side("commit_id", 1), side("parent_id", -1))).alias("side"))
    found = files.states(sides.select("commit_id", "directory", "path", "side.*"), "at")
    hashed = lambda seed: F.sum(F.xxhash64(F.lit(seed), "path", "blob_id", "mode").cast("decimal(38,0)") * F.col("sign"))
    changes = found.groupBy("commit_id", "directory").agg(hashed(1).alias("a"), hashed(2).alias("b"), F.sum("sign").alias("n"))
    changes = materialize(changes.filter("a != 0 or b != 0 or n != 0").join(files.positions, "commit_id"))

    parts = ["a", "b", "n"]
    begin = changes.select("root_id", "directory", F.col("first").alias("at"), "commit_id", *parts)
    end = changes.select("root_id", "directory", (F.col("last") + 1).alias("at"), F.lit(None).cast("string").alias("commit_id"), *((-F.col(c)).alias(c) for c in parts))
    # What ends at a position is taken back before the next change begins there.
    upto = Window.partitionBy("root_id", "directory").orderBy("at", F.col("commit_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    sums = begin.unionByName(end).withColumns({f"total_{c}": F.sum(c).over(upto) for c in parts}).filter("commit_id is not null")
    state = F.concat_ws(" ", *(F.col(f"total_{c}").cast("string") for c in parts))
    touches = sums.select("commit_id", F.col("directory").alias("path"), (F.col("total_n") > 0).alias("is_set"), state.alias("blob_id"), F.lit(None).cast("string").alias("mode"))
    return CommitFiles(files.commits, materialize(touches), files.positions)


def split_directories(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split every top-level directory out of its repository into a history of its own.

    A commit is kept if it leaves the directory in a state that none of its parents
    has. Any other stands for the kept commit that its first parent in the same state
    stands for. Parents of kept commits are replaced by what they stand for. Written as
    tables: the split commits, and their file changes against their new first parents.
    """
    t = Tables(spark, root)
    files = commit_files(t)
    states = directory_states(files)
    parents = files.commits.select("commit_id", F.posexplode("parent_ids").alias("no", "parent_id"))

    # Between changes along first parents a directory stays as the last one left it.
    changed = states.touches.filter("is_set").select("commit_id", F.col("path").alias("directory"), F.col("blob_id").alias("state"))
    asked = changed.join(parents, "commit_id").filter("parent_id is not null")
    above = materialize(states.states(asked, "parent_id", "directory"))
    same = above.filter("blob_id = state").groupBy("commit_id", "directory").agg(F.min_by("set_by", "no").alias("stands_for"))
    node = lambda c: F.struct(F.col(c).alias("commit_id"), "directory")
    links = changed.join(same, ["commit_id", "directory"], "left").select(
        node("commit_id").alias("v"), F.when(F.col("stands_for").isNotNull(), node("stands_for")).alias("next")
    )
    images = resolve_pointer_chains(links).select(F.col("v.commit_id").alias("set_by"), F.col("v.directory").alias("directory"), F.col("root.commit_id").alias("image"))
    images = materialize(images)
    kept = images.filter("image = set_by").select(F.col("image").alias("commit_id"), "directory")
    ordered = F.sort_array(F.collect_list(F.struct("no", "image")))
    new_parents = above.join(images, ["set_by", "directory"]).groupBy("commit_id", "directory").agg(
        F.array_distinct(F.transform(ordered, lambda x: x["image"])).alias("parent_ids")
    )
    kept = kept.join(new_parents, ["commit_id", "directory"], "left").withColumn("parent_ids", F.coalesce("parent_ids", F.array().cast("array<string>")))
    kept = materialize(kept)

    folder = out or run_folder(spark, "split_directories")
    holders = t.commits.select("repo_id", "commit_id").distinct()
    split = write_version(holders.join(kept, "commit_id").select("repo_id", "directory", "commit_id", "parent_ids"), f"{folder}/split_commits")
    write_version(_changes(files, kept), f"{folder}/split_changes")
    return spark.read.parquet(split)


def _changes(files: CommitFiles, kept: DataFrame) -> DataFrame:
    """What each kept commit changes in its directory against its new first parent.

    Result: commit_id, directory, path, old and new (blob_id and mode; null if absent).
    """
    pairs = kept.select("commit_id", "directory", F.get("parent_ids", F.lit(0)).alias("old_id"), F.col("commit_id").alias("new_id"))
    found = files.differences(pairs, ["commit_id", "directory"])
    return found.filter(_directory("path") == F.col("directory"))
