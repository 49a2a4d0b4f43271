"""Daily counts of streamed applications with a fixed delay for late records.

All records received on one UTC day are one delivery.  The stream only keeps,
per delivery and submission day, the number of records and the latest
submission time.  Which of them came too late follows from that small table:
a submission day is closed for a delivery once the latest submission of all
earlier deliveries, less the delay, has passed its end.  The result therefore
depends neither on how the stream was cut into micro-batches nor on restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendwise.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from lendwise.streaming.counts import write_changes


def delivery_counts_writer(stream: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Add each micro-batch's records per delivery and submission day to ``out``, once."""
    write = write_changes(out)

    def count(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy(utc_date("RECEIVED_AT").alias("delivered"), utc_date("APPLIED_AT").alias("applied_date"))
              .agg(F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("APPLIED_AT")).alias("latest")), batch_id)

    return stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)


def late_rows_per_day(spark: SparkSession, out: str, delay_hours: int = 72) -> DataFrame:
    """``applied_date, n, dropped``: all records of a day and those that came after the delay."""
    counts = spark.read.parquet(out)
    # One row per delivery day, so a single task orders them.
    earlier = Window.orderBy("delivered").rowsBetween(Window.unboundedPreceding, -1)
    closed = counts.groupBy("delivered").agg(F.max("latest").alias("latest")).select(
        "delivered", (F.max("latest").over(earlier) - F.lit(delay_hours * MICROS_PER_HOUR)).alias("watermark"))
    day_end = (F.unix_date("applied_date") + 1) * F.lit(MICROS_PER_DAY)
    return counts.join(closed, "delivered").groupBy("applied_date").agg(
        F.sum("n").alias("n"), F.sum(F.when(day_end <= F.col("watermark"), F.col("n")).otherwise(0)).alias("dropped"))


def counts_within_delay(spark: SparkSession, out: str, delay_hours: int = 72) -> DataFrame:
    """``applied_date, n``: records per submission day that came within the delay."""
    return (late_rows_per_day(spark, out, delay_hours)
            .select("applied_date", (F.col("n") - F.col("dropped")).alias("n")).where("n > 0"))
