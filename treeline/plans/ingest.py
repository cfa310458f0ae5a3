"""Ingest jobs: validate raw rows, quarantine bad ones, collapse repeats, write clean tables.

Every job writes a new committed version of its output tables (see
``treeline.sources.store``), so a rerun, or a restart after a stop, leaves
the current table identical and without repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.columns import OID_PATTERN, is_oid
from treeline.operators.versioned import apply_changes
from treeline.session import run_folder
from treeline.sources.store import read_latest, write_version
from treeline.sources.tables import SCHEMAS, Tables, read_table


def _first_failure(rules: list[tuple[str, F.Column]]) -> F.Column:
    """Name of the first rule whose check is not true, else null."""
    out = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def commit_rules() -> list[tuple[str, F.Column]]:
    parents = F.col("parent_ids")
    return [
        ("bad_commit_id", is_oid("commit_id")),
        ("bad_parent_id", F.forall(parents, lambda p: p.rlike(OID_PATTERN))),
        ("repeated_parent", F.size(F.array_distinct(parents)) == F.size(parents)),
        ("self_parent", ~F.array_contains(parents, F.col("commit_id"))),
        ("no_commit_time", F.col("committed_at").isNotNull()),
    ]


def validate_commits(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean commit rows (one per repo_id, commit_id, with n_parents) and quarantined rows with a reason."""
    checked = raw.withColumn("reason", _first_failure(commit_rules()))
    quarantine = checked.filter(F.col("reason").isNotNull())
    clean = (
        checked.filter(F.col("reason").isNull())
        .drop("reason")
        .dropDuplicates(["repo_id", "commit_id"])
        .withColumn("n_parents", F.size("parent_ids"))
        .select(
            "repo_id", "commit_id", "parent_ids", "n_parents", "author_name", "author_email", "authored_at",
            "author_tz_offset", "committer_name", "committer_email", "committed_at", "message",
        )
    )
    return clean, quarantine


def ingest_commits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read raw commits with the declared schema, validate, quarantine, de-duplicate and write."""
    raw = read_table(spark, root, "commits")
    clean, quarantine = validate_commits(raw)
    folder = out or run_folder(spark, "ingest_commits")
    write_version(quarantine, f"{folder}/quarantine")
    return spark.read.parquet(write_version(clean, f"{folder}/commits"))


def file_change_rules(commit_ids: DataFrame | None = None) -> list[tuple[str, F.Column]]:
    t = F.col("change_type")
    old_none = F.col("old_blob_id").isNull() & F.col("old_mode").isNull()
    old_all = F.col("old_blob_id").isNotNull() & F.col("old_mode").isNotNull()
    new_none = F.col("new_blob_id").isNull() & F.col("new_mode").isNull()
    new_all = F.col("new_blob_id").isNotNull() & F.col("new_mode").isNotNull()
    sides = (
        F.when(t == "A", old_none & new_all)
        .when(t == "D", old_all & new_none)
        .otherwise(old_all & new_all)
    )
    old_path = F.when(t == "R", F.col("old_path").isNotNull() & (F.col("old_path") != F.col("path"))).otherwise(
        F.col("old_path").isNull()
    )
    blob_ok = (F.col("old_blob_id").isNull() | is_oid("old_blob_id")) & (F.col("new_blob_id").isNull() | is_oid("new_blob_id"))
    return [
        ("bad_change_type", t.isin("A", "M", "D", "R", "T")),
        ("sides_do_not_match_type", sides),
        ("bad_old_path", old_path),
        ("bad_blob_id", blob_ok),
        ("unknown_commit", F.col("_known")),
    ]


def validate_file_changes(raw: DataFrame, commits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean change rows (one per commit_id, path) and quarantined rows with the first failed rule."""
    known = commits.select("commit_id").distinct().withColumn("_known", F.lit(True))
    checked = raw.join(known, "commit_id", "left").withColumn("reason", _first_failure(file_change_rules())).drop("_known")
    quarantine = checked.filter(F.col("reason").isNotNull())
    clean = checked.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["commit_id", "path"]).select(
        *[f.name for f in SCHEMAS["file_changes"].fields]
    )
    return clean, quarantine


def ingest_file_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read raw file changes, check each against its change type, quarantine bad rows and write."""
    t = Tables(spark, root)
    clean, quarantine = validate_file_changes(t.file_changes, t.commits)
    folder = out or run_folder(spark, "ingest_file_changes")
    write_version(quarantine, f"{folder}/quarantine")
    return spark.read.parquet(write_version(clean, f"{folder}/file_changes"))


COMMIT_KEY = ["repo_id", "commit_id"]
UPSERT_COLUMNS = ["repo_id", "commit_id", "committed_at", "parent_ids", "author_email", "message"]


def upsert_commit_batch(spark: SparkSession, table: str, batch: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Upsert a batch of commit rows into the commit table at ``table`` by (repo_id, commit_id).

    A key in the batch takes the batch row; other rows stay. When the table
    has no committed version yet, ``initial`` (or an empty table) is its
    start. The new state is written as a new version, so applying the same
    batch again, or rerunning after a stop, gives an identical table.
    """
    current = read_latest(spark, table)
    if current is None:
        empty = spark.createDataFrame([], batch.select(*UPSERT_COLUMNS).schema)
        start = (initial if initial is not None else empty).select(*UPSERT_COLUMNS).dropDuplicates(COMMIT_KEY)
        current = spark.read.parquet(write_version(start, table))
    changes = batch.select(*UPSERT_COLUMNS).dropDuplicates(COMMIT_KEY).withColumn("_op", F.lit("update"))
    merged = apply_changes(current.select(*UPSERT_COLUMNS), changes, COMMIT_KEY)
    return spark.read.parquet(write_version(merged, table))
