"""Resolving refs from the push event log.

A ref's state is decided by its latest event: the one with the largest
``pushed_at``, ties broken by the larger ``event_id``. Arrival order plays no
part, so late and redelivered events resolve the same way. The resolution is
one hash aggregation on (repo_id, ref_name) with map-side partial
aggregation, so a hot ref adds one partial row per task, not one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.functions.columns import ZERO_OID

HEADS_PREFIX = "refs/heads/"
TAGS_PREFIX = "refs/tags/"


def latest_ref_events(events: DataFrame, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (repo_id, ref_name) with its latest event.

    ``events`` must hold one row per event_id. The result carries
    ``event_id``, ``new_commit_id``, ``pushed_at`` and any ``extra`` columns
    of the latest event, and ``n_events``, the number of events of the ref.
    """
    fields = ["pushed_at", "event_id", "new_commit_id", *extra]
    latest = F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest")
    agg = events.groupBy("repo_id", "ref_name").agg(latest, F.count(F.lit(1)).alias("n_events"))
    return agg.select("repo_id", "ref_name", *[F.col(f"_latest.{c}").alias(c) for c in fields], "n_events")


def live_refs(events: DataFrame, prefix: str | None = None) -> DataFrame:
    """Refs whose latest event does not delete them, with their head commit.

    Columns: repo_id, ref_name, head_commit_id, pushed_at, event_id, n_events.
    ``prefix`` restricts to branches (``refs/heads/``) or tags.
    """
    if prefix is not None:
        events = events.filter(F.col("ref_name").startswith(prefix))
    latest = latest_ref_events(events)
    return latest.filter(F.col("new_commit_id") != ZERO_OID).withColumnRenamed("new_commit_id", "head_commit_id")


def default_branch_heads(repositories: DataFrame, events: DataFrame) -> DataFrame:
    """Head commit of each repository's default branch.

    Repositories without a default branch, or whose branch ref is missing or
    deleted, are absent. Columns: repo_id, ref_name, head_commit_id, pushed_at.
    """
    wanted = repositories.filter(F.col("default_branch").isNotNull()).select(
        "repo_id", F.concat(F.lit(HEADS_PREFIX), F.col("default_branch")).alias("ref_name")
    )
    # Only events of default-branch refs take part; the semi join keeps the
    # aggregation to those refs.
    relevant = events.join(wanted, ["repo_id", "ref_name"], "left_semi")
    return live_refs(relevant).select("repo_id", "ref_name", "head_commit_id", "pushed_at")


def release_tags(events: DataFrame) -> DataFrame:
    """Tag creations ordered per repository, with the previous tag.

    A tag is an event on ``refs/tags/`` whose old commit is 40 zeros; its
    time is ``pushed_at`` and its commit ``new_commit_id``; later deletion
    does not matter. Columns: repo_id, tag, tag_commit_id, tagged_at,
    tag_order, prev_tag, prev_commit_id.
    """
    from pyspark.sql import Window

    tags = events.filter(F.col("ref_name").startswith(TAGS_PREFIX) & (F.col("old_commit_id") == ZERO_OID)).select(
        "repo_id",
        F.col("ref_name").alias("tag"),
        F.col("new_commit_id").alias("tag_commit_id"),
        F.col("pushed_at").alias("tagged_at"),
        "event_id",
    )
    # Per-repository ordering of tags: a repository has few tags compared to
    # its commits, so the window partition stays small.
    w = Window.partitionBy("repo_id").orderBy("tagged_at", "tag", "event_id")
    return (
        tags.withColumn("tag_order", F.row_number().over(w))
        .withColumn("prev_tag", F.lag("tag").over(w))
        .withColumn("prev_commit_id", F.lag("tag_commit_id").over(w))
        .drop("event_id")
    )
