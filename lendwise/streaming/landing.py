"""Append landed application records to a table, exactly once.

The file sink logs every committed file in the table's ``_spark_metadata``
folder; batch readers of the table see only committed files, so a
micro-batch interrupted half-way is neither lost (it is replayed from the
checkpoint) nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendwise.functions.columns import utc_date
from lendwise.streaming.sources import application_stream, drain


def append_writer(stream: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Append every streamed row to a parquet table; repeated rows stay repeated."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", checkpoint))


def land_applications(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append all application files landed in ``source`` so far to ``table``."""
    stream = application_stream(spark, source, max_files_per_trigger)
    return drain(append_writer(stream, table, checkpoint), whole_rows=True)


def rows_per_applied_day(spark: SparkSession, table: str) -> DataFrame:
    """``applied_date, n``: rows of the landed table per UTC day of submission."""
    return (spark.read.parquet(table).groupBy(utc_date("APPLIED_AT").alias("applied_date"))
            .agg(F.count(F.lit(1)).alias("n")))
