"""Commit and change activity: daily figures, hotspots, coupling, searches and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.functions.columns import author_identity, parent_count, strip_ws
from treeline.operators.graph import materialize
from treeline.sources.tables import Tables


def repo_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Commits, merges, distinct authors and changed lines per repository and day.

    Line counts come from the changes of non-merge commits; a fork counts the
    commits it holds.
    """
    t = Tables(spark, root)
    commits = t.distinct_commits("parent_ids", "author_email", "author_name", "committed_at").select(
        "repo_id",
        "commit_id",
        F.to_date("committed_at").alias("day"),
        (parent_count() >= 2).alias("is_merge"),
        author_identity().alias("identity"),
    )
    per_commit = t.distinct_file_changes("lines_added", "lines_deleted").groupBy("commit_id").agg(
        F.sum(F.coalesce("lines_added", F.lit(0))).alias("a"), F.sum(F.coalesce("lines_deleted", F.lit(0))).alias("d")
    )
    joined = commits.join(per_commit, "commit_id", "left")
    return joined.groupBy("repo_id", "day").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.count(F.when(F.col("is_merge"), 1)).alias("n_merges"),
        F.countDistinct("identity").alias("n_authors"),
        F.coalesce(F.sum(F.when(~F.col("is_merge"), F.col("a"))), F.lit(0)).cast("long").alias("lines_added"),
        F.coalesce(F.sum(F.when(~F.col("is_merge"), F.col("d"))), F.lit(0)).cast("long").alias("lines_deleted"),
    )


def _non_merge_changes(t: Tables, *cols: str) -> DataFrame:
    """Distinct change rows whose commit has at most one parent (no commit row counts as non-merge)."""
    merges = t.commits_by_id("parent_ids").filter(parent_count() >= 2).select("commit_id")
    return t.distinct_file_changes(*cols).join(merges, "commit_id", "left_anti")


def file_churn_top(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Each repository's most frequently changed paths, with changed line totals."""
    t = Tables(spark, root)
    changes = _non_merge_changes(t, "repo_id", "lines_added", "lines_deleted")
    per_path = changes.groupBy("repo_id", "path").agg(
        F.countDistinct("commit_id").alias("n_commits"),
        F.sum(F.coalesce("lines_added", F.lit(0)) + F.coalesce("lines_deleted", F.lit(0))).cast("long").alias("lines_changed"),
    )
    w = Window.partitionBy("repo_id").orderBy(F.desc("n_commits"), F.desc("lines_changed"), F.asc("path"))
    # Top-k per repository: Spark plans a per-partition group limit below the
    # window, so only k rows per repository and task reach the final sort.
    ranked = per_path.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("repo_id", "rank", "path", "n_commits", "lines_changed")


def co_change_pairs(spark: SparkSession, root: str, min_commits: int = 3) -> DataFrame:
    """Pairs of paths of a repository changed together in at least ``min_commits`` commits.

    A pair can only reach the threshold when both paths are changed in that many
    commits, so paths changed fewer times are dropped first. The smallest commit of
    such a pair is not among the ``min_commits - 1`` largest of either path. So
    pairs are formed without each path's largest commits, which keeps out a
    repository's first commit and other mass changes, and the pairs found are then
    looked up in those.
    """
    t = Tables(spark, root)
    changes = _non_merge_changes(t, "repo_id").select("repo_id", "commit_id", "path").distinct()
    path_counts = changes.groupBy("repo_id", "path").agg(F.count(F.lit(1)).alias("n_path"))
    frequent = materialize(changes.join(path_counts.filter(F.col("n_path") >= min_commits), ["repo_id", "path"]))
    change = ["repo_id", "commit_id", "path"]
    sizes = frequent.groupBy("repo_id", "commit_id").agg(F.count(F.lit(1)).alias("size"))
    by_size = Window.partitionBy("repo_id", "path").orderBy(F.desc("size"), "commit_id")
    largest = materialize(
        frequent.join(sizes, ["repo_id", "commit_id"])
        .withColumn("place", F.row_number().over(by_size))
        .filter(F.col("place") < min_commits)
        .select(*change)
    )
    others = materialize(frequent.join(largest, change, "left_anti"))

    pair = ["repo_id", "path_a", "path_b"]
    a = others.select("repo_id", "commit_id", F.col("path").alias("path_a"), F.col("n_path").alias("n_a"))
    b = others.select("repo_id", "commit_id", F.col("path").alias("path_b"), F.col("n_path").alias("n_b"))
    found = materialize(
        a.join(b, ["repo_id", "commit_id"])
        .filter(F.col("path_a") < F.col("path_b"))
        .groupBy(*pair)
        .agg(F.count(F.lit(1)).alias("n"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    )

    def together(path: str, other: str, rest: DataFrame) -> DataFrame:
        """The pairs found, once for each of the largest commits of ``path`` in which ``rest`` has the other path."""
        commits = largest.withColumnRenamed("path", path)
        return found.select(*pair).join(commits, ["repo_id", path]).join(
            rest.select("repo_id", "commit_id", F.col("path").alias(other)), ["repo_id", "commit_id", other], "left_semi"
        ).select(*pair)

    more = together("path_a", "path_b", frequent).unionByName(together("path_b", "path_a", others))
    counted = found.join(more.groupBy(*pair).agg(F.count(F.lit(1)).alias("more")), pair, "left").withColumn(
        "n_commits", F.col("n") + F.coalesce("more", F.lit(0))
    )
    return counted.filter(F.col("n_commits") >= min_commits).select(
        "repo_id",
        "path_a",
        "path_b",
        "n_commits",
        (F.col("n_commits") / F.col("n_a")).alias("confidence_ab"),
        (F.col("n_commits") / F.col("n_b")).alias("confidence_ba"),
    )


def empty_commits(spark: SparkSession, root: str) -> DataFrame:
    """Non-merge commits that change no file."""
    t = Tables(spark, root)
    commits = t.distinct_commits("parent_ids", "committed_at", "message").filter(parent_count() <= 1)
    return commits.join(t.file_changes.select("commit_id"), "commit_id", "left_anti").select(
        "repo_id", "commit_id", "committed_at", "message"
    )


def commit_message_search(spark: SparkSession, root: str, term: str = "fix") -> DataFrame:
    """Commits whose message contains ``term``, ignoring case, with the message subject."""
    t = Tables(spark, root)
    commits = t.distinct_commits("committed_at", "message")
    hit = F.contains(F.lower(F.col("message")), F.lower(F.lit(term)))
    return commits.filter(F.col("message").isNotNull() & hit).select(
        "repo_id",
        "commit_id",
        strip_ws(F.substring_index(F.col("message"), "\n", 1)).alias("subject"),
        "committed_at",
    )


# The standard revert note: 'This reverts commit <40 hex digits>.'
REVERT_NOTE = r"This reverts commit ([0-9a-fA-F]{40})\."


def revert_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Revert commits linked to the commits they revert, and whether those exist in the repository."""
    t = Tables(spark, root)
    commits = t.distinct_commits("message")
    reverts = (
        commits.filter(F.col("message").isNotNull())
        .select("repo_id", F.col("commit_id").alias("revert_commit_id"), F.explode(F.regexp_extract_all("message", F.lit(REVERT_NOTE), 1)).alias("x"))
        .select("repo_id", "revert_commit_id", F.lower("x").alias("reverted_commit_id"))
        .distinct()
    )
    known = commits.select("repo_id", F.col("commit_id").alias("reverted_commit_id"), F.lit(True).alias("reverted_exists"))
    return reverts.join(known, ["repo_id", "reverted_commit_id"], "left").select(
        "repo_id", "revert_commit_id", "reverted_commit_id", F.coalesce("reverted_exists", F.lit(False)).alias("reverted_exists")
    )


EPOCH_LIMIT = "1971-01-01 00:00:00"
DATA_END = "2026-12-01 00:00:00"


def commit_clock_anomalies(spark: SparkSession, root: str, data_end: str = DATA_END) -> DataFrame:
    """Commits with epoch dates, dates after the data's end, or commit times before a parent's."""
    t = Tables(spark, root)
    commits = t.distinct_commits("parent_ids", "authored_at", "committed_at")
    end = F.lit(data_end).cast("timestamp_ntz")
    epoch = commits.filter(F.col("authored_at") < F.lit(EPOCH_LIMIT).cast("timestamp_ntz")).select(
        "repo_id", "commit_id", F.lit("epoch").alias("anomaly"), F.col("authored_at").alias("value"), F.lit(None).cast("timestamp_ntz").alias("reference_at")
    )
    future = commits.filter((F.col("authored_at") > end) | (F.col("committed_at") > end)).select(
        "repo_id",
        "commit_id",
        F.lit("future").alias("anomaly"),
        F.when(F.col("committed_at") > end, F.col("committed_at")).otherwise(F.col("authored_at")).alias("value"),
        F.lit(None).cast("timestamp_ntz").alias("reference_at"),
    )
    parents = commits.select("repo_id", F.col("commit_id").alias("parent_id"), F.col("committed_at").alias("parent_at"))
    links = commits.select("repo_id", "commit_id", "committed_at", F.explode("parent_ids").alias("parent_id"))
    before = (
        links.join(parents, ["repo_id", "parent_id"])
        .filter(F.col("committed_at") < F.col("parent_at"))
        .groupBy("repo_id", "commit_id")
        .agg(F.first("committed_at").alias("value"), F.max("parent_at").alias("reference_at"))
        .select("repo_id", "commit_id", F.lit("before_parent").alias("anomaly"), "value", "reference_at")
    )
    return epoch.unionByName(future).unionByName(before)


def commit_size_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of files changed per non-merge commit, per repository.

    ``percentile_approx`` keeps a bounded-size quantile sketch per group and
    task; its rank error is ``n / accuracy``.
    """
    t = Tables(spark, root)
    commits = t.distinct_commits("parent_ids").filter(parent_count() <= 1).select("repo_id", "commit_id")
    sizes = t.file_changes.select("commit_id", "path").distinct().groupBy("commit_id").agg(F.count(F.lit(1)).alias("size"))
    per_commit = commits.join(sizes, "commit_id", "left").select("repo_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return per_commit.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "repo_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# A (repository, path) pair is a heavy hitter when it holds at least this share of all changes.
HEAVY_HITTER_SHARE = 0.0005


def heavy_hitter_paths(spark: SparkSession, root: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """(repository, path) pairs changed in at least ``share`` of all distinct change rows.

    Counting is exact: the per-pair count is a partial aggregation that
    combines on the map side, so it costs one shuffle of (pair, count) rows
    however hot a pair is, and the reported count has no error at all.
    Only the total row count, a single number, reaches the driver.
    """
    changes = Tables(spark, root).distinct_file_changes("repo_id", "path")
    counts = materialize(changes.groupBy("repo_id", "path").agg(F.count(F.lit(1)).alias("approx_count")))
    total = counts.agg(F.sum("approx_count")).first()[0] or 0
    return counts.filter(F.col("approx_count") >= F.lit(share * total))
