"""Trees at branch and tag heads: materialized trees, breakdowns, search and history."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeline.functions.columns import (
    MODE_EXECUTABLE,
    MODE_FILE,
    MODE_SUBMODULE,
    MODE_SYMLINK,
    blob_object_id,
    content_lines,
    path_extension,
)
from treeline.operators.directories import directory_ids
from treeline.operators.forest import CommitFiles
from treeline.operators.graph import CommitGraph, materialize
from treeline.operators.refs import HEADS_PREFIX, default_branch_heads, live_refs, release_tags
from treeline.operators.trees import file_touches
from treeline.operators.versioned import compare
from treeline.session import run_folder
from treeline.sources.store import write_version
from treeline.sources.tables import Tables


def commit_files(t: Tables) -> CommitFiles:
    """The files of every commit, commits matched by id alone."""
    # Copies of a change touch the same paths in the same way, so they need not be collapsed.
    return CommitFiles(t.commits_in_order(), file_touches(t.file_changes))


def trees_of(t: Tables, heads: DataFrame, files: CommitFiles | None = None) -> DataFrame:
    """Trees of the ``commit_id`` of each row of ``heads``, joined back to the rows."""
    return (files or commit_files(t)).trees_of(heads)


def blob_contents(t: Tables) -> DataFrame:
    """One text content per blob id (the copy of the smallest repo_id when copies differ)."""
    text = t.blobs.filter(~F.col("is_binary") & F.col("content").isNotNull())
    return text.groupBy("blob_id").agg(F.min(F.struct("repo_id", "content")).getField("content").alias("content"))


def ref_head_trees(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full tree (path, blob, mode) at the head of every live branch and tag; written as a table."""
    t = Tables(spark, root)
    known = t.commits_by_id().select("commit_id")
    heads = (
        live_refs(t.distinct_events())
        .select("repo_id", "ref_name", F.col("head_commit_id").alias("commit_id"))
        .join(known, "commit_id", "left_semi")
    )
    trees = trees_of(t, heads).select("repo_id", "ref_name", "commit_id", "path", "blob_id", "mode")
    version = write_version(trees, f"{out or run_folder(spark, 'ref_head_trees')}/head_trees")
    return spark.read.parquet(version)


def tree_at_time(spark: SparkSession, root: str, at: str = "2024-01-01 00:00:00") -> DataFrame:
    """Each repository's default branch tree as it was at ``at`` (by push time)."""
    t = Tables(spark, root)
    events = t.distinct_events().filter(F.col("pushed_at") <= F.lit(at).cast("timestamp_ntz"))
    known = t.commits_by_id().select(F.col("commit_id").alias("head_commit_id"))
    heads = (
        default_branch_heads(t.repositories, events)
        .join(known, "head_commit_id", "left_semi")
        .select("repo_id", F.col("head_commit_id").alias("commit_id"))
    )
    return trees_of(t, heads).select("repo_id", "commit_id", "path", "blob_id", "mode")


def default_head_trees(t: Tables, files: CommitFiles | None = None) -> DataFrame:
    """Trees at each repository's default branch head: repo_id, commit_id, path, blob_id, mode."""
    heads = default_branch_heads(t.repositories, t.distinct_events()).select(
        "repo_id", F.col("head_commit_id").alias("commit_id")
    )
    return trees_of(t, heads, files)


def language_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Files at each default branch head by extension, with counts and bytes."""
    t = Tables(spark, root)
    files = default_head_trees(t).filter(F.coalesce(F.col("mode"), F.lit("")) != MODE_SUBMODULE)
    sizes = t.blobs.groupBy("blob_id").agg(F.max("byte_size").alias("byte_size"))
    return (
        files.join(sizes, "blob_id", "left")
        .groupBy("repo_id", path_extension("path").alias("extension"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.coalesce(F.sum("byte_size"), F.lit(0)).cast("long").alias("total_bytes"),
            F.count(F.when(F.col("byte_size").isNull(), 1)).alias("unknown_size"),
        )
    )


# The word TODO, not preceded or followed by a letter, digit or underscore.
DEFAULT_SEARCH = r"(^|[^\p{L}\p{Nd}_])TODO([^\p{L}\p{Nd}_]|$)"


def code_search(spark: SparkSession, root: str, pattern: str = DEFAULT_SEARCH) -> DataFrame:
    """Lines matching a regular expression in every file at every default branch head."""
    t = Tables(spark, root)
    files = default_head_trees(t).filter(F.col("mode").isin(MODE_FILE, MODE_EXECUTABLE))
    with_text = files.join(blob_contents(t), "blob_id")
    lines = with_text.select("repo_id", "path", F.posexplode(content_lines("content", strip_cr=True)).alias("pos", "line"))
    return lines.filter(F.col("line").rlike(pattern)).select(
        "repo_id", "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC normalization."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


# A maximal run of letters, marks, decimal digits and underscores.
WORD = r"[\p{L}\p{M}\p{Nd}_]+"


def code_search_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """For every word, the files at default branch heads that contain it, with its lines and number of hits.

    Letter case and the way accents are composed don't matter. Each distinct
    content is split into words once, however many repositories hold it. The
    index is written in order of words, so that a lookup reads few row groups;
    a very common word spreads over several files.
    """
    t = Tables(spark, root)
    files = materialize(default_head_trees(t).filter(F.col("mode").isin(MODE_FILE, MODE_EXECUTABLE)).select("repo_id", "path", "blob_id"))
    texts = t.blobs.filter(~F.col("is_binary") & (F.col("blob_id") == blob_object_id("content"))).select("blob_id", "content")
    # Only texts with characters beyond ASCII can change, so only they go through Python. That comes
    # before copies are collapsed: from there on, all steps up to the index keep to that distribution.
    composed = F.coalesce(nfc(F.when(F.col("content").rlike(r"[^\x00-\x7F]"), F.col("content"))), F.col("content"))
    texts = texts.select("blob_id", composed.alias("content")).join(files.select("blob_id"), "blob_id", "left_semi").dropDuplicates(["blob_id"])
    lines = texts.select("blob_id", F.posexplode(content_lines("content")).alias("pos", "line"))
    words = lines.select("blob_id", (F.col("pos") + 1).alias("line_no"), F.explode(F.regexp_extract_all("line", F.lit(WORD), 0)).alias("word"))
    hits = words.groupBy("blob_id", F.lower("word").alias("word")).agg(
        F.array_sort(F.collect_set("line_no")).alias("line_nos"), F.count(F.lit(1)).alias("n_hits")
    )
    index = files.join(hits, "blob_id").select("word", "repo_id", "path", "line_nos", "n_hits")
    ordered = index.repartitionByRange("word", "repo_id", "path").sortWithinPartitions("word", "repo_id", "path")
    return spark.read.parquet(write_version(ordered, f"{out or run_folder(spark, 'code_search_index')}/index"))


def directory_objects(spark: SparkSession, root: str) -> DataFrame:
    """Content-addressed id of every directory at each default branch head.

    Equal ids mean equal directories, so copies are found across repositories
    without comparing files. Heads that several repositories share are worked off once.
    """
    t = Tables(spark, root)
    heads = default_branch_heads(t.repositories, t.distinct_events()).select("repo_id", F.col("head_commit_id").alias("tree_commit_id"))
    trees = commit_files(t).trees(heads.select(F.col("tree_commit_id").alias("commit_id")))
    return heads.join(directory_ids(trees, ["tree_commit_id"]), "tree_commit_id").select("repo_id", "directory", "tree_id", "n_entries")


def _resolve_link(directory: F.Column, target: F.Column) -> F.Column:
    """Join a link target to its directory, dropping '.', '' and resolving '..'; null when it leaves the root."""
    joined = F.when(directory == "", target).otherwise(F.concat(directory, F.lit("/"), target))
    parts = F.split(joined, "/", -1)
    empty = F.array().cast("array<string>")

    def step(acc, seg):
        return (
            F.when(acc.isNull(), acc)
            .when((seg == "") | (seg == "."), acc)
            .when(seg == "..", F.when(F.size(acc) == 0, F.lit(None).cast("array<string>")).otherwise(F.slice(acc, 1, F.size(acc) - 1)))
            .otherwise(F.concat(acc, F.array(seg)))
        )

    resolved = F.aggregate(parts, empty, step)
    return F.when(resolved.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(resolved, "/"))


def link_and_submodule_report(spark: SparkSession, root: str) -> DataFrame:
    """Symbolic links and submodules at each default branch head, with resolved link targets."""
    t = Tables(spark, root)
    tree = materialize(default_head_trees(t).select("repo_id", "path", "blob_id", "mode"))
    special = tree.filter(F.col("mode").isin(MODE_SYMLINK, MODE_SUBMODULE))
    links = special.filter(F.col("mode") == MODE_SYMLINK).join(blob_contents(t), "blob_id", "left")
    target = F.regexp_replace(F.col("content"), r"\n\z", "")
    links = links.select("repo_id", "path", F.lit("symlink").alias("kind"), target.alias("target"))
    links = links.withColumn(
        "resolved", F.when(F.col("target").isNull(), F.lit(None).cast("string")).otherwise(_resolve_link(F.regexp_extract(F.col("path"), r"(?s)^(.*)/[^/]*$", 1), F.col("target")))
    )
    present = tree.select("repo_id", F.col("path").alias("resolved"), F.lit(True).alias("exists"))
    links = links.join(present, ["repo_id", "resolved"], "left").select(
        "repo_id", "path", "kind", "target", "resolved", (F.col("resolved").isNull() | F.col("exists").isNull()).alias("dangling")
    )
    subs = special.filter(F.col("mode") == MODE_SUBMODULE).select(
        "repo_id",
        "path",
        F.lit("submodule").alias("kind"),
        F.col("blob_id").alias("target"),
        F.lit(None).cast("string").alias("resolved"),
        F.lit(None).cast("boolean").alias("dangling"),
    )
    return links.unionByName(subs)


@F.pandas_udf(T.StringType())
def nfc_casefold(paths: pd.Series) -> pd.Series:
    """Unicode NFC normalization followed by full case folding."""
    return paths.map(lambda p: None if p is None else unicodedata.normalize("NFC", p).casefold())


def path_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Paths of a live branch tree that collide on case-insensitive or normalizing file systems."""
    t = Tables(spark, root)
    heads = live_refs(t.distinct_events(), HEADS_PREFIX).select("repo_id", "ref_name", F.col("head_commit_id").alias("commit_id"))
    tree = trees_of(t, heads).select("repo_id", "ref_name", "path")
    # Fold each distinct path once, then join the folded form back.
    folded = tree.select("path").distinct().withColumn("folded_path", nfc_casefold("path"))
    grouped = tree.join(folded, "path").groupBy("repo_id", "ref_name", "folded_path").agg(F.collect_set("path").alias("paths"))
    return grouped.filter(F.size("paths") >= 2).select("repo_id", "ref_name", "folded_path", F.array_sort("paths").alias("paths"))


def release_tree_diff(spark: SparkSession, root: str) -> DataFrame:
    """File-level change set between consecutive release tags of each repository."""
    t = Tables(spark, root)
    tags = release_tags(t.distinct_events()).filter(F.col("prev_commit_id").isNotNull())
    files = commit_files(t)
    commits = tags.select(F.col("tag_commit_id").alias("commit_id")).unionByName(tags.select(F.col("prev_commit_id").alias("commit_id")))
    trees = materialize(files.trees(commits.distinct()))
    pair = ["repo_id", "from_tag", "to_tag"]
    pairs = tags.select("repo_id", F.col("prev_tag").alias("from_tag"), F.col("tag").alias("to_tag"), "prev_commit_id", "tag_commit_id")
    old = pairs.join(trees.withColumnRenamed("tree_commit_id", "prev_commit_id"), "prev_commit_id").select(*pair, "path", "blob_id", "mode")
    new = pairs.join(trees.withColumnRenamed("tree_commit_id", "tag_commit_id"), "tag_commit_id").select(*pair, "path", "blob_id", "mode")
    return compare(old, new, [*pair, "path"])


def file_history(spark: SparkSession, root: str) -> DataFrame:
    """Commits on the default branch's first-parent line that changed each head file, following renames."""
    return file_versions(Tables(spark, root)).select(
        "repo_id", "head_path", "commit_id", "path_at_commit", "change_type", "committed_at"
    )


def file_versions(t: Tables) -> DataFrame:
    """The changes behind each head file along the first-parent line, with ``dist`` from the head.

    One row per (repo_id, head_path, commit) that changed the file under
    its name at that commit (``path_at_commit``), back to the commit that
    added it; ``dist`` orders them (0 = the head commit).
    """
    commits = t.distinct_commits("parent_ids", "committed_at")
    heads = default_branch_heads(t.repositories, t.distinct_events()).select(
        "repo_id", F.col("head_commit_id").alias("commit_id")
    )
    graph = CommitGraph(commits.select("repo_id", "commit_id", "parent_ids"), scope=("repo_id",))
    walk = materialize(graph.first_parent_chains(heads, qid=[]).join(commits.select("repo_id", "commit_id"), ["repo_id", "commit_id"], "left_semi"))
    changes = t.distinct_file_changes("old_path", "change_type", "new_blob_id", "new_mode")
    rows = materialize(walk.join(changes.select("commit_id", "path", "old_path", "change_type"), "commit_id"))
    touches = walk.join(file_touches(changes), "commit_id")
    head_paths = (
        touches.groupBy("repo_id", "path")
        .agg(F.min(F.struct(F.col("dist"), (~F.col("is_set")).alias("removed"))).alias("w"))
        .filter(~F.col("w.removed"))
        .select("repo_id", F.col("path").alias("head_path"))
    )
    # Follow each head path back one rename at a time; a trail ends at an A row.
    state = materialize(head_paths.select("repo_id", "head_path", F.col("head_path").alias("name"), F.lit(0).cast("long").alias("from_dist")))
    listed = None
    while not state.isEmpty():
        cand = state.join(rows.withColumnRenamed("path", "name"), ["repo_id", "name"]).filter(F.col("dist") >= F.col("from_dist"))
        stop = cand.filter(F.col("change_type").isin("R", "A")).groupBy("repo_id", "head_path").agg(
            F.min(F.struct("dist", "change_type", "old_path")).alias("s")
        )
        hit = cand.join(stop, ["repo_id", "head_path"], "left").filter(F.col("s").isNull() | (F.col("dist") <= F.col("s.dist")))
        step = hit.select("repo_id", "head_path", "commit_id", F.col("name").alias("path_at_commit"), "change_type", "dist")
        listed = step if listed is None else listed.unionByName(step)
        listed = materialize(listed)
        state = materialize(
            stop.filter((F.col("s.change_type") == "R") & F.col("s.old_path").isNotNull()).select(
                "repo_id", "head_path", F.col("s.old_path").alias("name"), (F.col("s.dist") + 1).alias("from_dist")
            )
        )
    return listed.join(commits.select("repo_id", "commit_id", "committed_at"), ["repo_id", "commit_id"], "left").select(
        "repo_id", "head_path", "commit_id", "path_at_commit", "change_type", "committed_at", "dist"
    )
