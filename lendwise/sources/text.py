"""Text and CSV files: bags of lines, lines numbered by file position, CSV tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.operators.positions import ordered_positions


def scan_lines(spark: SparkSession, *paths: str, line_end: str | None = None) -> DataFrame:
    """Read text files into ``line`` rows, line endings removed.

    Several paths are concatenated with repeats kept; blank lines and
    trailing spaces stay.  ``file_name`` names the source file.  Lines end at
    ``line_end``, by default at any of the usual line endings.
    """
    return (spark.read.text(list(paths), lineSep=line_end)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")))


def scan_numbered_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """``file_path, line_id, line``: each line with its 0-based position in its file.

    Spark reads large files in splits, in parallel and in no fixed order, so
    a global row number would be wrong and a window over a whole file would
    put the file in one task.  Instead each split is numbered on its own (the
    reader keeps the order within a split), and a split's first number is
    the count of lines in the earlier splits of the same file: one small
    table with a row per split.
    """
    raw = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"))
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = (raw.groupBy("file_path", "_split").agg(F.count(F.lit(1)).alias("_n"))
              .select("file_path", "_split",
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0).cast("long")).alias("_start")))
    within = Window.partitionBy("file_path", "_split").orderBy("_seq")
    return (raw.join(starts, ["file_path", "_split"])
            .select("file_path", (F.col("_start") + F.row_number().over(within) - 1).alias("line_id"), "line"))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV files; types are inferred (an extra pass) only when no schema is given."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def with_file_positions(lines: DataFrame, order: str = "line_id", by: str = "file_name",
                        out: str = "position") -> DataFrame:
    """Add the 0-based position of each line within its file, in ``order`` order."""
    return ordered_positions(lines, order, by=(by,), out=out)
