"""Business tables under version control: a change log with branches, and merges between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.operators.graph import materialize
from treeline.operators.versioned import diff, merge, snapshot_at
from treeline.sources.store import committed_versions, write_version


def record_changes(log: str, changes: DataFrame, branch: str, version: int) -> None:
    """Append a change set to the change log in folder ``log`` as ``version`` of ``branch``."""
    write_version(changes.withColumns({"_branch": F.lit(branch), "_version": F.lit(version)}), log)


def read_branch(spark: SparkSession, log: str, keys: Sequence[str], lineage: Sequence[tuple[str, int]]) -> DataFrame:
    """The table as a branch has it; ``lineage`` lists the branch and its ancestors with their last version."""
    return snapshot_at(spark.read.parquet(*committed_versions(spark, log)), keys, lineage)


def merge_two_branches(
    spark: SparkSession, table: str, base: DataFrame, main: DataFrame, dev: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Record a table and its changes on two branches, then merge ``dev`` into ``main``.

    The change log gets ``base`` as version 1, the changes to ``main`` as
    version 2 and those to ``dev``, branched from version 1, as version 3.
    Both branches are read back from the log and merged row by row. The merge
    becomes version 4, on ``main``: rows in conflict keep the value of
    ``main``, and their keys are listed.

    Writes under the folder ``table``: ``log``, ``main`` (the merged table) and
    ``conflicts``. Returns the merge: one row per key with ``_status``,
    ``_op`` and the merged row (null in conflicts and deleted rows).
    """
    log = f"{table.rstrip('/')}/log"
    record_changes(log, base.withColumn("_op", F.lit("insert")), "main", 1)
    record_changes(log, diff(base, main, keys), "main", 2)
    record_changes(log, diff(base, dev, keys), "dev", 3)
    merged = materialize(
        merge(
            read_branch(spark, log, keys, [("main", 1)]),
            read_branch(spark, log, keys, [("main", 2)]),
            read_branch(spark, log, keys, [("dev", 3), ("main", 1)]),
            keys,
        )
    )
    # Where only dev changed a row, main still holds the base row, so the change from base is the change to main.
    record_changes(log, merged.filter(F.col("_status") == "theirs").drop("_status"), "main", 4)
    write_version(read_branch(spark, log, keys, [("main", 4)]), f"{table.rstrip('/')}/main")
    write_version(merged.filter(F.col("_status") == "conflict").select(*keys), f"{table.rstrip('/')}/conflicts")
    return merged
