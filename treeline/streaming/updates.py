"""A restart-safe sink for streaming aggregations in update mode.

Each micro-batch writes the keys it changed into its own folder, named by
batch id plus a fresh attempt id, and the folder counts only once Spark's
job commit wrote ``_SUCCESS``. A batch replayed after a stop writes an
identical second attempt, so readers take, per key, the row of the newest
committed batch and drop exact repeats. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BATCH = re.compile(r"/batch-(\d+)-[0-9a-f]+/?$")


def update_log_writer(folder: str):
    """A ``foreachBatch`` function appending each batch's updated rows to ``folder``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}")

    return write


def _committed(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        p = st.getPath().toString()
        m = _BATCH.search(p)
        if st.isDirectory() and m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append((int(m.group(1)), p))
    return sorted(out)


def read_update_log(spark: SparkSession, folder: str, keys: list[str], schema) -> DataFrame:
    """Current state of every key: its row from the newest committed batch."""
    parts = _committed(spark, folder)
    if not parts:
        return spark.createDataFrame([], schema)
    # One scan of all batches: a long log needs no longer plan than a short one.
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch-(\d+)-[0-9a-f]+/[^/]*$", 1).cast("long")
    rows = spark.read.schema(schema).parquet(*(p for _, p in parts)).withColumn("_batch", batch)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "_batch")


def run_update_stream(agg: DataFrame, folder: str, checkpoint: str, once: bool = True):
    """Run a streaming aggregation in update mode into an update log.

    With ``once`` the query processes everything available and stops; the
    checkpoint keeps source offsets and aggregation state, so a later run
    continues where this one stopped.
    """
    writer = agg.writeStream.outputMode("update").foreachBatch(update_log_writer(folder)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
