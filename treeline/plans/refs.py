"""Branches, tags and pushes: live refs, staleness, chains of pushes and reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.columns import ZERO_OID
from treeline.operators.graph import CommitGraph
from treeline.operators.mainline import MainLine
from treeline.operators.ordered import previous_in_group
from treeline.operators.refs import HEADS_PREFIX, default_branch_heads, latest_ref_events, live_refs, release_tags
from treeline.sources.tables import Tables


def repo_graph(t: Tables) -> CommitGraph:
    """Each repository's commits as its own graph (parents without a row there are leaves)."""
    return CommitGraph(t.distinct_commits("parent_ids"), scope=("repo_id",))


def main_line(t: Tables) -> MainLine:
    """Each repository's commits, measured against its longest line of first parents."""
    return MainLine(t.distinct_commits("parent_ids", "committed_at"))


def branch_staleness(spark: SparkSession, root: str, idle_days: int = 90) -> DataFrame:
    """Live branches with their last push, whole idle days up to the data's end, and a stale flag."""
    t = Tables(spark, root)
    events = t.distinct_events()
    data_end = events.agg(F.max("pushed_at")).scalar()
    branches = live_refs(events, HEADS_PREFIX)
    # Times carry no zone, so days are taken from their difference, which no session setting shifts.
    idle = F.extract(F.lit("DAY"), data_end - F.col("pushed_at")).cast("long")
    return branches.select(
        "repo_id", "ref_name", F.col("pushed_at").alias("last_pushed_at"), idle.alias("idle_days_now")
    ).withColumn("stale", F.col("idle_days_now") >= idle_days)


def push_chain_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Push events whose old commit is not the previous event's new commit on the same ref."""
    t = Tables(spark, root)
    events = t.distinct_events().select("event_id", "repo_id", "ref_name", "pushed_at", "old_commit_id", "new_commit_id")
    with_prev = previous_in_group(
        events, ["repo_id", "ref_name"], ["pushed_at", "event_id"], ["new_commit_id"], F.to_date("pushed_at")
    )
    expected = F.coalesce(F.col("prev_new_commit_id"), F.lit(ZERO_OID))
    return with_prev.filter(F.col("old_commit_id") != expected).select(
        "event_id", "repo_id", "ref_name", "pushed_at", "old_commit_id", expected.alias("expected_old")
    )


def branch_membership(spark: SparkSession, root: str) -> DataFrame:
    """Every commit reachable from each live branch or tag head."""
    t = Tables(spark, root)
    heads = live_refs(t.distinct_events()).select("repo_id", "ref_name", F.col("head_commit_id").alias("commit_id"))
    return main_line(t).ancestries(heads, qid=["ref_name"]).select("repo_id", "ref_name", "commit_id")


def unreachable_commits(spark: SparkSession, root: str) -> DataFrame:
    """Commits a repository holds that no live branch or tag reaches."""
    t = Tables(spark, root)
    heads = live_refs(t.distinct_events()).select("repo_id", F.col("head_commit_id").alias("commit_id"))
    reachable = repo_graph(t).ancestors(heads, qid=[])
    return (
        t.distinct_commits("committed_at")
        .join(reachable, ["repo_id", "commit_id"], "left_anti")
        .select("repo_id", "commit_id", "committed_at")
    )


def forced_pushes(spark: SparkSession, root: str) -> DataFrame:
    """Branch pushes whose new head does not contain the old one, with the number of commits dropped."""
    t = Tables(spark, root)
    moves = t.distinct_events().filter(
        F.col("ref_name").startswith(HEADS_PREFIX) & (F.col("old_commit_id") != ZERO_OID) & (F.col("new_commit_id") != ZERO_OID)
    ).select("event_id", "repo_id", "ref_name", "old_commit_id", "new_commit_id", "pushed_at")
    pairs = moves.select("event_id", "repo_id", F.col("old_commit_id").alias("first_id"), F.col("new_commit_id").alias("second_id"))
    # The new head holds the old one exactly if it holds all that the old one reaches.
    dropped = main_line(t).count_differences(pairs, qid=["event_id"]).filter(F.col("first_only") > 0)
    return moves.join(dropped, ["event_id", "repo_id"]).select(
        "event_id",
        "repo_id",
        "ref_name",
        "old_commit_id",
        "new_commit_id",
        "pushed_at",
        F.col("first_only").cast("long").alias("dropped_commits"),
    )


def release_commits(spark: SparkSession, root: str) -> DataFrame:
    """Commits each release tag adds over the previous release tag of the repository."""
    t = Tables(spark, root)
    tags = release_tags(t.distinct_events())
    pairs = tags.select(
        "tag_order", "repo_id", F.col("tag_commit_id").alias("first_id"), F.col("prev_commit_id").alias("second_id")
    )
    added = main_line(t).only_in_first(pairs, qid=["tag_order"])
    named = added.join(tags.select("repo_id", "tag_order", "tag"), ["repo_id", "tag_order"])
    times = t.distinct_commits("committed_at").select("repo_id", "commit_id", "committed_at")
    return (
        named.join(times, ["repo_id", "commit_id"], "left")
        .select("repo_id", "tag", "commit_id", "committed_at")
        .dropDuplicates(["repo_id", "tag", "commit_id"])
    )


def first_parent_history(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's default branch along first parents, head at position 0."""
    t = Tables(spark, root)
    commits = t.distinct_commits("parent_ids", "committed_at")
    heads = default_branch_heads(t.repositories, t.distinct_events()).select(
        "repo_id", F.col("head_commit_id").alias("commit_id")
    )
    g = CommitGraph(commits.select("repo_id", "commit_id", "parent_ids"), scope=("repo_id",))
    chain = g.first_parent_chains(heads, qid=[])
    return chain.join(commits.select("repo_id", "commit_id", "committed_at"), ["repo_id", "commit_id"]).select(
        "repo_id", F.col("dist").alias("position"), "commit_id", "committed_at"
    )


def target_heads(t: Tables, requests: DataFrame) -> DataFrame:
    """Head of each request's target branch: its latest event, null when missing or deleted."""
    latest = latest_ref_events(
        t.distinct_events().join(
            requests.select("repo_id", F.col("target_ref").alias("ref_name")).distinct(), ["repo_id", "ref_name"], "left_semi"
        )
    ).select("repo_id", F.col("ref_name").alias("target_ref"), "new_commit_id")
    return requests.join(latest, ["repo_id", "target_ref"], "left").withColumn(
        "target_head_id", F.when(F.col("new_commit_id") != ZERO_OID, F.col("new_commit_id"))
    ).drop("new_commit_id")


def outdated_merge_requests(spark: SparkSession, root: str) -> DataFrame:
    """Open merge requests whose target commit is no longer the target branch head."""
    t = Tables(spark, root)
    mrs = target_heads(t, t.merge_requests.filter(F.col("state") == "open")).withColumn(
        "outdated", F.col("target_head_id").isNull() | (F.col("target_head_id") != F.col("target_commit_id"))
    )
    moved = mrs.filter(F.col("outdated") & F.col("target_head_id").isNotNull())
    pairs = moved.select(
        "mr_id", "repo_id", F.col("target_head_id").alias("first_id"), F.col("target_commit_id").alias("second_id")
    )
    counts = main_line(t).count_differences(pairs, qid=["mr_id"]).groupBy("mr_id").agg(F.sum("first_only").alias("n"))
    return mrs.join(counts, "mr_id", "left").select(
        "mr_id",
        "repo_id",
        "target_head_id",
        "outdated",
        F.when(F.col("target_head_id").isNull(), F.lit(None).cast("long"))
        .when(~F.col("outdated"), F.lit(0).cast("long"))
        .otherwise(F.coalesce(F.col("n"), F.lit(0)).cast("long"))
        .alias("new_target_commits"),
    )


def merged_request_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Checks that each merged request's merge commit exists and joins target and source in order."""
    t = Tables(spark, root)
    merged = t.merge_requests.filter(F.col("state") == "merged")
    commits = t.distinct_commits("parent_ids", "committed_at").select(
        "repo_id", F.col("commit_id").alias("merge_commit_id"), "parent_ids", "committed_at", F.lit(True).alias("found")
    )
    j = merged.join(commits, ["repo_id", "merge_commit_id"], "left")
    has = F.coalesce(F.col("found"), F.lit(False))
    parents = has & (F.size("parent_ids") == 2) & (F.get("parent_ids", 0) == F.col("target_commit_id")) & (
        F.get("parent_ids", 1) == F.col("source_commit_id")
    )
    timely = has & F.col("merged_at").isNotNull() & (F.col("merged_at") >= F.col("committed_at"))
    out = j.select(
        "mr_id",
        "repo_id",
        has.alias("has_commit"),
        F.coalesce(parents, F.lit(False)).alias("parents_match"),
        F.coalesce(timely, F.lit(False)).alias("time_match"),
    )
    return out.withColumn("ok", F.col("has_commit") & F.col("parents_match") & F.col("time_match"))
