"""Stored file contents: integrity, de-duplication, growth and references.

A blob's id is the SHA-1 of ``'blob ' + <UTF-8 byte length> + '\\0' +
content``; verification computes it with Spark's built-in ``sha1`` on the
encoded bytes, inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.functions.columns import MODE_SUBMODULE, ZERO_OID, blob_object_id
from treeline.session import run_folder
from treeline.sources.store import write_version
from treeline.sources.tables import Tables


def blob_dedup_savings(spark: SparkSession, root: str) -> DataFrame:
    """Contents stored by several repositories and the bytes storing each once would save."""
    t = Tables(spark, root)
    per_blob = t.blobs.groupBy("blob_id").agg(
        F.countDistinct("repo_id").alias("n_repos"), F.max("byte_size").alias("byte_size")
    )
    return per_blob.filter(F.col("n_repos") >= 2).select(
        "blob_id", "n_repos", "byte_size", ((F.col("n_repos") - 1) * F.col("byte_size")).alias("saved_bytes")
    )


def blob_references(t: Tables) -> DataFrame:
    """(repo_id, blob_id) pairs referred to by a change of a commit the repository holds, or by a staged entry."""
    holders = t.commits.select("commit_id", "repo_id").distinct()
    changes = t.file_changes.select("commit_id", F.explode(F.array("old_blob_id", "new_blob_id")).alias("blob_id")).filter(
        F.col("blob_id").isNotNull()
    ).distinct()
    by_change = changes.join(holders, "commit_id").select("repo_id", "blob_id")
    staged = t.index_entries.filter(F.col("blob_id").isNotNull()).select("repo_id", "blob_id")
    return by_change.unionByName(staged).distinct()


def dangling_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Stored contents that no change or staged entry of their repository refers to."""
    t = Tables(spark, root)
    stored = t.blobs.groupBy("repo_id", "blob_id").agg(F.max("byte_size").alias("byte_size"))
    return stored.join(blob_references(t), ["repo_id", "blob_id"], "left_anti")


def large_blob_report(spark: SparkSession, root: str, min_bytes: int = 1048576) -> DataFrame:
    """Large stored contents with the commit and path that first introduced them into each repository."""
    t = Tables(spark, root)
    large = t.blobs.filter(F.col("byte_size") >= min_bytes).groupBy("repo_id", "blob_id").agg(F.max("byte_size").alias("byte_size"))
    holders = t.distinct_commits("committed_at").select("repo_id", "commit_id", "committed_at")
    intro = (
        t.distinct_file_changes("new_blob_id")
        .select("commit_id", "path", F.col("new_blob_id").alias("blob_id"))
        .join(large.select("repo_id", "blob_id"), "blob_id")
        .join(holders, ["repo_id", "commit_id"])
    )
    first = intro.groupBy("repo_id", "blob_id").agg(
        F.min(F.struct("committed_at", "commit_id", "path")).alias("f"), F.countDistinct("path").alias("n_paths")
    )
    return large.join(first, ["repo_id", "blob_id"], "left").select(
        "repo_id",
        "blob_id",
        "byte_size",
        F.col("f.commit_id").alias("first_commit_id"),
        F.col("f.path").alias("first_path"),
        F.col("f.committed_at").alias("first_committed_at"),
        F.coalesce("n_paths", F.lit(0)).cast("long").alias("n_paths"),
    )


def repo_storage_growth(spark: SparkSession, root: str) -> DataFrame:
    """New contents and bytes per repository and month, with the running total of stored bytes."""
    t = Tables(spark, root)
    holders = t.distinct_commits("committed_at").select("repo_id", "commit_id", "committed_at")
    intro = (
        t.distinct_file_changes("new_blob_id", "new_mode")
        .filter(F.col("new_blob_id").isNotNull() & (F.coalesce("new_mode", F.lit("")) != MODE_SUBMODULE))
        .select("commit_id", F.col("new_blob_id").alias("blob_id"))
        .join(holders, "commit_id")
        .groupBy("repo_id", "blob_id")
        .agg(F.min("committed_at").alias("at"))
    )
    sizes = t.blobs.groupBy("blob_id").agg(F.max("byte_size").alias("byte_size"))
    monthly = (
        intro.join(sizes, "blob_id", "left")
        .groupBy("repo_id", F.trunc(F.to_date("at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_blobs"), F.coalesce(F.sum("byte_size"), F.lit(0)).cast("long").alias("new_bytes"))
    )
    # One row per repository and month enters this window, so even the
    # largest repository is a few hundred rows.
    w = Window.partitionBy("repo_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_bytes", F.sum("new_bytes").over(w).cast("long"))


def blob_status(blobs: DataFrame) -> DataFrame:
    """Verification status of each distinct (repo_id, blob_id): ok, corrupt or unverified."""
    rows = blobs.dropDuplicates(["repo_id", "blob_id"])
    text = (~F.col("is_binary")) & F.col("content").isNotNull()
    size = F.octet_length("content").cast("long")
    ok = (F.col("blob_id") == blob_object_id("content")) & (F.col("byte_size") == size)
    return rows.select(
        "repo_id",
        "blob_id",
        "byte_size",
        F.when(F.col("content").isNotNull(), size).alias("computed_size"),
        F.when(~text, F.lit("unverified")).when(ok, F.lit("ok")).otherwise(F.lit("corrupt")).alias("status"),
        "is_binary",
        "content",
    )


def verify_blob_objects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check every stored content against its id and size; write quarantine and verified tables.

    Corrupt rows go to ``<out>/quarantine``, ok and unverified rows to
    ``<out>/verified``. Returns the status of every (repo_id, blob_id).
    """
    t = Tables(spark, root)
    out = out or run_folder(spark, "verify_blob_objects")
    status = blob_status(t.blobs)
    bad = write_version(status.filter(F.col("status") == "corrupt"), f"{out}/quarantine")
    good = write_version(status.filter(F.col("status") != "corrupt"), f"{out}/verified")
    return spark.read.parquet(bad, good).select("repo_id", "blob_id", "byte_size", "computed_size", "status")


def object_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """References to objects that do not exist: parents, commits of changes, blobs and heads."""
    t = Tables(spark, root)
    held = t.commits.select("repo_id", "commit_id").distinct()
    known_ids = t.commits.select("commit_id").distinct()
    missing_parent = (
        t.commits.select("repo_id", F.col("commit_id").alias("child"), F.explode("parent_ids").alias("commit_id"))
        .join(held, ["repo_id", "commit_id"], "left_anti")
        .select(F.lit("missing_parent").alias("check"), "repo_id", F.col("commit_id").alias("object_id"), F.col("child").alias("referenced_by"))
    )
    unknown_commit = (
        t.file_changes.select("repo_id", "commit_id", "path")
        .join(known_ids, "commit_id", "left_anti")
        .select(F.lit("unknown_commit").alias("check"), "repo_id", F.col("commit_id").alias("object_id"), F.col("path").alias("referenced_by"))
    )
    sides = t.file_changes.select(
        "repo_id",
        "commit_id",
        F.explode(
            F.array(
                F.struct(F.col("old_blob_id").alias("b"), F.col("old_mode").alias("m")),
                F.struct(F.col("new_blob_id").alias("b"), F.col("new_mode").alias("m")),
            )
        ).alias("s"),
    ).filter(F.col("s.b").isNotNull() & (F.coalesce(F.col("s.m"), F.lit("")) != MODE_SUBMODULE))
    stored = t.blobs.select(F.col("blob_id").alias("b")).distinct()
    missing_blob = (
        sides.select("repo_id", "commit_id", F.col("s.b").alias("b"))
        .join(stored, "b", "left_anti")
        .select(F.lit("missing_blob").alias("check"), "repo_id", F.col("b").alias("object_id"), F.col("commit_id").alias("referenced_by"))
    )
    ref_heads = t.ref_updates.filter(F.col("new_commit_id") != ZERO_OID).select(
        "repo_id", F.col("new_commit_id").alias("commit_id"), F.col("ref_name").alias("referenced_by")
    )
    mr_heads = t.merge_requests.select(
        "repo_id",
        F.explode(F.array("source_commit_id", "target_commit_id")).alias("commit_id"),
        F.col("mr_id").cast("string").alias("referenced_by"),
    )
    unknown_head = (
        ref_heads.unionByName(mr_heads)
        .join(held, ["repo_id", "commit_id"], "left_anti")
        .select(F.lit("unknown_head").alias("check"), "repo_id", F.col("commit_id").alias("object_id"), "referenced_by")
    )
    return missing_parent.unionByName(unknown_commit).unionByName(missing_blob).unionByName(unknown_head).distinct()
