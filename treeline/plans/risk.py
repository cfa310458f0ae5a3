"""Which changes are risky: learned from the commits whose lines bug fixes removed later."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.functions.columns import author_identity, parent_count
from treeline.operators.graph import materialize
from treeline.plans.contents import bug_introducing_commits
from treeline.plans.refs import main_line
from treeline.sources.tables import Tables

#: What is known of a commit on the day that it is made.
MEASURES = ["n_files", "n_directories", "lines_added", "lines_deleted", "earlier_changes", "earlier_fixes", "earlier_commits", "is_fix", "is_merge"]


def _before(daily: DataFrame, key: list[str], totals: dict[str, str]) -> DataFrame:
    """Running totals up to the day before: key..., day and a column for each of ``totals`` (new name: summed column).

    Only one row per key and day is ordered, however much happened on it.
    """
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = daily.groupBy(*key, "day").agg(*(F.sum(c).alias(name) for name, c in totals.items()))
    return days.select(*key, "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in totals))


def commit_measures(t: Tables) -> DataFrame:
    """``MEASURES`` of every commit, with commit_id and committed_at.

    ``earlier_changes`` and ``earlier_fixes`` add up, over the files of a commit, the
    commits and the bug fixes that had changed them on earlier days; ``earlier_commits`` counts
    those of its author.
    """
    commits = t.commits_by_id("parent_ids", "author_name", "author_email", "committed_at", "message").select(
        "commit_id",
        "committed_at",
        F.to_date("committed_at").alias("day"),
        author_identity().alias("author"),
        F.coalesce(F.lower("message").contains("fix"), F.lit(False)).cast("int").alias("is_fix"),
        (parent_count() > 1).cast("int").alias("is_merge"),
        F.lit(1).alias("one"),
    )
    commits = materialize(commits.withColumn("commit_no", F.monotonically_increasing_id()))
    # Copies are dropped where commits are looked up, so that changes are dealt out only once for both.
    changes = t.file_changes.select("commit_id", "repo_id", "path", "lines_added", "lines_deleted")
    changes = changes.join(commits.select("commit_id", "commit_no", F.unix_date("day").alias("day"), "is_fix", "one"), "commit_id")
    changes = changes.dropDuplicates(["commit_id", "path"]).drop("commit_id")
    earlier = Window.partitionBy("repo_id", "path").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    files = changes.withColumns({name: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for name, c in {"earlier_changes": "one", "earlier_fixes": "is_fix"}.items()})
    directory = F.when(F.instr("path", "/") > 0, F.regexp_replace("path", "/[^/]*$", "")).otherwise("")
    summed = ["lines_added", "lines_deleted", "earlier_changes", "earlier_fixes"]
    files = files.groupBy("commit_no").agg(
        F.count(F.lit(1)).alias("n_files"), F.countDistinct(directory).alias("n_directories"), *(F.sum(c).alias(c) for c in summed)
    )
    authors = _before(commits, ["author"], {"earlier_commits": "one"})
    measured = commits.join(authors, ["author", "day"]).join(files, "commit_no", "left")
    return measured.select("commit_id", "committed_at", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES))


def _inputs(measures: DataFrame) -> DataFrame:
    """Counts on a logarithmic scale, since a few commits are thousands of times larger than most."""
    return measures.withColumns({f"log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")) for c in MEASURES})


def learn_risk(measures: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on ``MEASURES`` and ``is_risky`` (0 or 1); None without rows."""
    if measures.isEmpty():
        return None
    gathered = VectorAssembler(inputCols=[f"log_{c}" for c in MEASURES], outputCol="features")
    regression = LogisticRegression(labelCol="is_risky", regParam=1e-3, maxIter=50)
    return Pipeline(stages=[gathered, regression]).fit(_inputs(measures))


def with_risk(measures: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``risk``: the probability that a commit introduces a bug; null without a model."""
    if model is None:
        return measures.withColumn("risk", F.lit(None).cast("double"))
    scored = model.transform(_inputs(measures))
    return scored.select(*measures.columns, vector_to_array("probability").getItem(1).alias("risk"))


def labelled_measures(t: Tables, measures: DataFrame, settled: float = 0.9) -> DataFrame:
    """The ``measures`` of commits with ``is_risky``: whether a later bug fix removed lines that they introduced.

    Only the oldest share ``settled`` of all commits is labelled, because the bugs of the
    newest may not have been found yet.
    """
    second = F.unix_micros(F.col("committed_at").cast("timestamp"))
    newest = measures.agg(F.percentile_approx(second, settled, 10000).alias("end"))
    risky = bug_introducing_commits(t.spark, t.root).select(F.col("origin_commit_id").alias("commit_id"), F.lit(1).alias("found")).distinct()
    settled_rows = measures.join(newest, second <= F.col("end")).drop("end")
    return settled_rows.join(risky, "commit_id", "left").withColumn("is_risky", F.coalesce("found", F.lit(0)).cast("double")).drop("found")


def commit_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Score the commits of every open merge request by how likely they introduce a bug.

    The model learns from all settled commits. One row per request and commit that its
    target lacks, with what the score rests on; a commit without a row of its own has nulls.
    """
    t = Tables(spark, root)
    measures = materialize(commit_measures(t))
    labelled = materialize(labelled_measures(t, measures))
    requests = t.merge_requests.filter("state = 'open'").select(
        "mr_id", "repo_id", F.col("source_commit_id").alias("first_id"), F.col("target_commit_id").alias("second_id")
    )
    own = main_line(t).only_in_first(requests, ["mr_id"]).select("mr_id", "repo_id", "commit_id")
    scored = with_risk(measures, learn_risk(labelled)).select("commit_id", "risk", *MEASURES)
    return own.join(scored, "commit_id", "left").select("mr_id", "repo_id", "commit_id", "risk", *MEASURES)
