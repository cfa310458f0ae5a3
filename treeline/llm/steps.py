"""Step tables: results that a job writes to the shared checkpoint folder and reads back.

A written table cuts the lineage of everything built on it, so a lost executor
costs only the tasks it was running. The folder is the one the session names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeline.session import run_folder


class StepTables:
    """The tables of one run, in a new folder of its own."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and return it read back."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete a table of this run that no later step reads."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
