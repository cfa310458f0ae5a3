"""What change rows do to the paths of a tree.

The tree of a commit is the tree of its first parent with the commit's file
changes applied (removals before sets), starting empty at a root commit or a
commit whose first parent is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_touches(changes: DataFrame, *kept: str) -> DataFrame:
    """What each change row does to paths.

    ``changes`` holds one row per (commit_id, path). A, M and T set ``path``,
    D removes ``path``, R removes ``old_path`` and sets ``path``.
    Result: commit_id, path, is_set, blob_id, mode, and the columns in ``kept``.
    """
    sets = changes.filter(F.col("change_type").isin("A", "M", "T", "R")).select(
        "commit_id", "path", F.lit(True).alias("is_set"), F.col("new_blob_id").alias("blob_id"), F.col("new_mode").alias("mode"), *kept
    )
    removed = changes.filter(F.col("change_type") == "D").select(
        "commit_id", "path", F.lit(False).alias("is_set"), F.lit(None).cast("string").alias("blob_id"), F.lit(None).cast("string").alias("mode"), *kept
    )
    moved = changes.filter((F.col("change_type") == "R") & F.col("old_path").isNotNull()).select(
        "commit_id", F.col("old_path").alias("path"), F.lit(False).alias("is_set"), F.lit(None).cast("string").alias("blob_id"), F.lit(None).cast("string").alias("mode"), *kept
    )
    return sets.unionByName(removed).unionByName(moved)
