"""How long code lives: lines at the end of each year by the year they were written in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.operators.forest import CommitFiles
from treeline.operators.graph import materialize
from treeline.operators.refs import default_branch_heads
from treeline.plans.contents import line_history
from treeline.sources.tables import Tables


def code_survival(spark: SparkSession, root: str) -> DataFrame:
    """How much of the code written in each year is still alive in each later year of a repository.

    A year is seen through its last commit on the default branch's first-parent line. Lines
    are followed along first parents, so what a merge brought in was born with the merge.
    Repositories that share a head, as forks do, share the work.
    """
    t = Tables(spark, root)
    history = line_history(t, first_parents_only=True)
    heads = default_branch_heads(t.repositories, t.distinct_events()).select("repo_id", F.col("head_commit_id").alias("head_id"))
    heads = materialize(heads)
    years = materialize(t.commits_by_id("committed_at").select("commit_id", F.year("committed_at").alias("year")))

    # Each commit sets the newest one of its year, like a file, so a head's line of first parents need not be walked.
    newest = years.select(
        "commit_id", F.col("year").cast("string").alias("path"), F.lit(True).alias("is_set"), F.col("commit_id").alias("blob_id"), F.lit(None).cast("string").alias("mode")
    )
    starts = heads.select("head_id", F.col("head_id").alias("commit_id")).distinct()
    snapshots = CommitFiles(history.commits, newest, history.places).trees_of(starts)
    snapshots = snapshots.select("head_id", F.col("path").cast("int").alias("year"), F.col("blob_id").alias("tree_commit_id"))
    snapshots = materialize(snapshots)
    trees = materialize(snapshots.select("tree_commit_id").distinct().withColumn("tree", F.monotonically_increasing_id()))

    # Each file version is summed up by birth year once, however many snapshots hold it.
    born = materialize(history.versions_of(years).select(F.col("version").alias("origin"), F.col("year").alias("birth_year")))
    ages = history.origins.join(born, "origin").groupBy("version", "birth_year").agg(F.sum("n").alias("n"))
    files = history.trees_of(trees.withColumnRenamed("tree_commit_id", "commit_id")).select("tree", "version")
    alive = files.join(ages, "version").groupBy("tree", "birth_year").agg(F.sum("n").alias("n_lines"))
    return heads.join(snapshots, "head_id").join(trees, "tree_commit_id").join(alive, "tree").select("repo_id", "year", "birth_year", "n_lines")
