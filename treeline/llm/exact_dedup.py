"""Exact de-duplication of documents by a 128-bit content hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of ASCII white space, which count as one space.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Find documents with equal text and choose the one that stays.

    Texts are equal when they are identical after each run of ASCII white space
    is replaced by one space. Rows are grouped by ``content_hash`` and then by
    the text itself, so two texts whose hashes collide stay apart. The grouping
    combines copies inside each task before the shuffle, and a group of any size
    therefore sends one row per task.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty, and all empty texts are equal. A null ``doc_id`` stays
    only if no copy of its text has an id. Rows that repeat one ``doc_id`` with
    one text are the same document and share its result. An empty table gives an
    empty result.

    Result, one row per input row: doc_id, keep_id (the smallest doc_id with that
    text), group_size, kept, text_sha256 (of the normalised text).
    """
    rows = docs.select(
        "doc_id", F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), SPACE_RUN, " ").alias("body")
    ).select("doc_id", "body", content_hash(F.col("body")).alias("content_hash"))
    text_sha256 = F.sha2(F.col("body"), 256).alias("text_sha256")
    # Both digests together name the text that the grouping has compared in full.
    shared = (
        rows.groupBy("content_hash", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select("content_hash", text_sha256, "keep_id", "group_size")
    )
    return (
        rows.select("doc_id", "content_hash", text_sha256)
        .join(shared, ["content_hash", "text_sha256"], "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which rows of ``documents`` repeat an earlier text, and which row stays."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
