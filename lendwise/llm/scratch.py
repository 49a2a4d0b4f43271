"""Intermediate tables in the shared folder, so lost executors cost no recomputation.

``spark.checkpoint.dir`` names the folder.  Where it is unset (a local run) the
session's warehouse folder is used, which every process of the session sees.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


class Scratch:
    """Tables that one run writes, reads again and may drop once they are used up."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self.tables = 0

    def write(self, df: DataFrame, large_rows: bool = False) -> tuple[DataFrame, str]:
        """Write ``df`` as a new Parquet table; returns it reread, and its path.

        Spark reads up to 4096 rows of a row group at once.  ``large_rows`` keeps the
        groups small, for tables whose rows hold whole blocks of data.
        """
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        writer = df.write
        if large_rows:
            writer = writer.options(**{"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1})
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def drop(self, path: str) -> None:
        """Delete a table that this run wrote and no later step reads."""
        if not path.startswith(f"{self.folder}/"):
            raise ValueError(f"{path} was not written by this run")
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
