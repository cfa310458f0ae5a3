"""The corpus pipeline: from raw documents to token files, in five stages.

Each stage works on everything that the stage before it kept. Its result is
written as Parquet and read back as the documents of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.cotraining import classify_documents
from treeline.llm.decontamination import find_benchmark_passages
from treeline.llm.simhash_trees import near_duplicates
from treeline.llm.source_mix import mix_sources, words_taken
from treeline.llm.steps import StepTables
from treeline.llm.token_files import encode_documents


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, which tells rows apart by all they hold.

    Documents without an id, or with one id, are then documents of their own. Only
    rows that repeat entirely share a key, and they are all treated alike.
    """
    return docs.withColumn("row_key", F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64(*docs.columns).cast("string")))


def _by_key(keyed: DataFrame) -> DataFrame:
    """The same rows with their key in place of the id, for operators that name documents by id."""
    return keyed.withColumn("doc_id", F.col("row_key"))


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the quality classifier accepts.

    A label holds for every document with its id. Without documents or labels of both
    kinds nothing is rejected.
    """
    docs = _keyed(docs)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality", "toxic")
    labels = docs.select("doc_id", "row_key").join(labels, "doc_id").select(F.col("row_key").alias("doc_id"), "quality", "toxic")
    kept = classify_documents(_by_key(docs), labels).filter("kept").select(F.col("doc_id").alias("row_key"))
    return docs.join(kept, "row_key", "left_semi").drop("row_key")


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so different texts without an id, or under
    one id, are documents of their own. Rows that repeat both count once.
    """
    body = F.xxhash64("text").alias("body")
    # Ordered by id; a document without one comes last.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", body)
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=4, distance=4)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id.doc_id").alias("kept_id"), F.col("doc_id.body").alias("kept_body"))
    same = docs["doc_id"].eqNullSafe(first["kept_id"]) & (F.xxhash64(docs["text"]) == first["kept_body"])
    return docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])


def benchmark_free(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; null and empty texts hold none."""
    docs = _keyed(docs)
    found = find_benchmark_passages(_by_key(docs), spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(found.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").drop("row_key")


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as many times as the mix of sources does, to the nearest whole number.

    Rows that repeat entirely are taken equally often. Documents without words are in no mix.
    """
    docs = _keyed(docs)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = words_taken(*mix_sources(_by_key(docs))).groupBy(F.col("doc_id").alias("row_key")).agg(F.max(times).alias("times"))
    taken = taken.filter("times > 0").select("row_key", F.explode(F.sequence(F.lit(1), "times")))
    return docs.join(taken.select("row_key"), "row_key").drop("row_key")


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents to a token table and list what it holds."""
    return encode_documents(spark, docs)


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmark_free),
    ("source mix", mixed),
    ("token table", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on ``documents`` and return the index of the token table."""
    steps = StepTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = steps.write(stage(spark, docs, root), f"stage-{number}")
    return docs
