"""Declared schemas of the repository tables and a lazy reader.

Every table is read with its declared schema, so a file whose types drift
fails at read time instead of producing silently different results, and the
parquet scan only reads the columns a job selects.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "repositories": T.StructType([
        T.StructField("repo_id", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("default_branch", T.StringType()),
        T.StructField("created_at", _TS),
        T.StructField("forked_from", T.LongType()),
        T.StructField("visibility", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    "commits": T.StructType([
        T.StructField("commit_id", T.StringType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("parent_ids", T.ArrayType(T.StringType())),
        T.StructField("author_name", T.StringType()),
        T.StructField("author_email", T.StringType()),
        T.StructField("authored_at", _TS),
        T.StructField("author_tz_offset", T.IntegerType()),
        T.StructField("committer_name", T.StringType()),
        T.StructField("committer_email", T.StringType()),
        T.StructField("committed_at", _TS),
        T.StructField("message", T.StringType()),
    ]),
    "file_changes": T.StructType([
        T.StructField("commit_id", T.StringType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("old_path", T.StringType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("old_blob_id", T.StringType()),
        T.StructField("new_blob_id", T.StringType()),
        T.StructField("old_mode", T.StringType()),
        T.StructField("new_mode", T.StringType()),
        T.StructField("lines_added", T.IntegerType()),
        T.StructField("lines_deleted", T.IntegerType()),
    ]),
    "blobs": T.StructType([
        T.StructField("blob_id", T.StringType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("is_binary", T.BooleanType()),
        T.StructField("content", T.StringType()),
    ]),
    "ref_updates": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("ref_name", T.StringType()),
        T.StructField("old_commit_id", T.StringType()),
        T.StructField("new_commit_id", T.StringType()),
        T.StructField("pusher", T.StringType()),
        T.StructField("pushed_at", _TS),
        T.StructField("received_at", _TS),
    ]),
    "index_entries": T.StructType([
        T.StructField("workspace_id", T.LongType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("base_commit_id", T.StringType()),
        T.StructField("merge_head_id", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("stage", T.ByteType()),
        T.StructField("blob_id", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("staged_at", _TS),
    ]),
    "merge_requests": T.StructType([
        T.StructField("mr_id", T.LongType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("source_ref", T.StringType()),
        T.StructField("target_ref", T.StringType()),
        T.StructField("source_commit_id", T.StringType()),
        T.StructField("target_commit_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("merged_at", _TS),
        T.StructField("merge_commit_id", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of a table under a data folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one data folder.

    The ``distinct_*`` views collapse rows that the source delivers more than
    once; each view states the key on which copies are equal, so Spark
    shuffles on that key alone.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def repositories(self) -> DataFrame:
        return self.read("repositories")

    @cached_property
    def commits(self) -> DataFrame:
        return self.read("commits")

    @cached_property
    def file_changes(self) -> DataFrame:
        return self.read("file_changes")

    @cached_property
    def blobs(self) -> DataFrame:
        return self.read("blobs")

    @cached_property
    def ref_updates(self) -> DataFrame:
        return self.read("ref_updates")

    @cached_property
    def index_entries(self) -> DataFrame:
        return self.read("index_entries")

    @cached_property
    def merge_requests(self) -> DataFrame:
        return self.read("merge_requests")

    # Copies of a commit row agree on every column, so one row per
    # (repo_id, commit_id) is the commit as the repository holds it.
    def distinct_commits(self, *cols: str) -> DataFrame:
        df = self.commits
        if cols:
            df = df.select("repo_id", "commit_id", *[c for c in cols if c not in ("repo_id", "commit_id")])
        return df.dropDuplicates(["repo_id", "commit_id"])

    # A commit's content does not depend on the repository that holds it,
    # so one row per commit_id serves jobs that match commits by id alone.
    def commits_by_id(self, *cols: str) -> DataFrame:
        df = self.commits.select("commit_id", *[c for c in cols if c != "commit_id"])
        return df.dropDuplicates(["commit_id"])

    def commits_in_order(self) -> DataFrame:
        """One row per commit_id with its parents, its time and the smallest repo_id that holds it.

        Ordered by the last two, most commits come close to their parents.
        """
        one = F.min(F.struct("repo_id", "committed_at", "parent_ids")).alias("one")
        return self.commits.groupBy("commit_id").agg(one).select("commit_id", "one.*")

    def distinct_file_changes(self, *cols: str) -> DataFrame:
        df = self.file_changes
        if cols:
            df = df.select("commit_id", "path", *[c for c in cols if c not in ("commit_id", "path")])
        return df.dropDuplicates(["commit_id", "path"])

    def distinct_events(self) -> DataFrame:
        """The first delivery of each push event; ties go to the smallest other fields, as in the stream jobs."""
        fields = ["received_at", "pushed_at", "repo_id", "ref_name", "new_commit_id", "old_commit_id", "pusher"]
        first = self.ref_updates.groupBy("event_id").agg(F.min(F.struct(*fields)).alias("first"))
        return first.select("event_id", "first.*")
