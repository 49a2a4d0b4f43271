"""Alerts for applications whose amounts are corrected again and again.

Versions of an application that follow each other within the quiet time form a
chain; from the second correction of a chain on, each raises an alert.  Each
micro-batch joins the versions still remembered and judges all applications at
once.  Two versions of an application are remembered at most, until it has been
silent for the quiet time.  Records must land in order of receipt, within
``DISORDER_HOURS`` at most across applications.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendwise.functions.columns import MICROS_PER_HOUR
from lendwise.streaming.counts import BATCH

QUIET_HOURS = 720
DISORDER_HOURS = 1
FIRST_ALERT = 2  # corrections in a chain
_QUIET = QUIET_HOURS * MICROS_PER_HOUR
_KEY = "SK_ID_CURR"
_AMOUNTS = "struct<income:double,credit:double>"
# ``known``: the amounts that an application's newest version had before; ``settled``: the version before it, whose outcome stays.
_VERSIONS = (f"{_KEY} long, received long, amounts {_AMOUNTS}, known {_AMOUNTS}, settled boolean, "
             "chain_start long, corrections int")
_JUDGED = f"{_VERSIONS}, corrected boolean, later int, last long"
_ALERTS = f"{_KEY} long, alerted_at long, chain_start long, corrections int"


def _amount(column: str, name: str) -> Column:
    """A missing amount ranks below all others and equals only another missing one."""
    return F.coalesce(F.col(column), F.lit(float("-inf"))).alias(name)


def _remembered(judged: DataFrame, since: int) -> DataFrame:
    """The two newest versions of each application not silent since ``since``."""
    newest = F.col("later") == 0
    return judged.where((F.col("later") <= 1) & (F.col("last") >= since)).select(
        _KEY, "received", "amounts", F.when(newest, F.col("amounts")).alias("known"), (~newest).alias("settled"),
        F.when(~newest, F.col("chain_start")).alias("chain_start"), F.when(~newest, F.col("corrections")).alias("corrections"))


def judge_versions(records: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """New versions, and those remembered from ``judged``, with their chain's start and corrections so far.

    The newest known version is judged again, as a record received at the same
    moment may replace it; records older than it change nothing.
    """
    rows = records.select(
        _KEY, F.unix_micros("RECEIVED_AT").alias("received"),
        F.struct(_amount("AMT_INCOME_TOTAL", "income"), _amount("AMT_CREDIT", "credit")).alias("amounts"),
        F.lit(None).cast(_AMOUNTS).alias("known"), F.lit(False).alias("settled"),
        F.lit(None).cast("long").alias("chain_start"), F.lit(None).cast("int").alias("corrections"))
    if judged is not None:
        since = (judged.agg(F.max("last")).first()[0] or 0) - _QUIET - DISORDER_HOURS * MICROS_PER_HOUR
        rows = rows.where(F.col("received") >= since).unionByName(_remembered(judged, since))
    versions = rows.groupBy(_KEY, "received", "settled").agg(
        *[F.max(c).alias(c) for c in ("amounts", "known", "chain_start", "corrections")])
    application = Window.partitionBy(_KEY)
    known_at = F.max(F.when(F.col("known").isNotNull(), F.col("received"))).over(application)
    versions = versions.withColumn("_known_at", known_at).where(
        F.col("settled") | F.col("_known_at").isNull() | (F.col("received") >= F.col("_known_at")))
    in_time = application.orderBy("received")
    before = F.lag("received").over(in_time)
    starts = ~F.col("settled") & (before.isNull() | (F.col("received") - before > _QUIET))
    versions = (versions.withColumn("_starts", starts)
                .withColumn("corrected", ~F.col("settled") & ~F.col("_starts") & (F.col("amounts") != F.lag("amounts").over(in_time)))
                .withColumn("later", F.row_number().over(application.orderBy(F.desc("received"))) - 1)
                .withColumn("last", F.max("received").over(application))
                .withColumn("_chain", F.sum(F.col("_starts").cast("int")).over(in_time)))
    chain = Window.partitionBy(_KEY, "_chain").orderBy("received")
    return versions.select(
        _KEY, "received", "amounts", "known", "settled",
        F.first(F.coalesce("chain_start", "received")).over(chain).alias("chain_start"),
        F.sum(F.coalesce(F.col("corrections"), F.col("corrected").cast("int"))).over(chain).cast("int").alias("corrections"),
        F.coalesce("corrected", F.lit(False)).alias("corrected"), "later", "last")


def correction_alerts_writer(stream: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Write each micro-batch's outcomes to ``out``; a replayed batch replaces its own.

    The judged versions lie beside the stream's progress in two folders in turn:
    a micro-batch reads those of the one before and leaves them for a replay.
    """
    def write(records: DataFrame, batch_id: int) -> None:
        reader = records.sparkSession.read.schema(_JUDGED)
        folders = [f"{checkpoint}/versions/{(batch_id + i) % 2}" for i in range(2)]
        judge_versions(records, reader.parquet(folders[1]) if batch_id else None).write.mode("overwrite").parquet(folders[0])
        alert = F.col("corrected") & (F.col("corrections") >= FIRST_ALERT)
        outcomes = reader.parquet(folders[0]).where(
            F.when(F.col("known").isNull(), alert).otherwise(F.col("known") != F.col("amounts")))
        (outcomes.select(_KEY, F.col("received").alias("alerted_at"), "chain_start",
                         F.when(F.col("corrected"), F.col("corrections")).otherwise(0).alias("corrections"))
         .withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(out))

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def correction_alerts(spark: SparkSession, out: str) -> DataFrame:
    """``SK_ID_CURR, alerted_at, chain_start, corrections`` of every alert, by its latest outcome."""
    latest = (spark.read.schema(f"{_ALERTS}, {BATCH} long").parquet(out).groupBy(_KEY, "alerted_at")
              .agg(F.max_by(F.struct("chain_start", "corrections"), BATCH).alias("_last")))
    return latest.where(F.col("_last.corrections") >= FIRST_ALERT).select(
        _KEY, F.timestamp_micros("alerted_at").alias("alerted_at"),
        F.timestamp_micros("_last.chain_start").alias("chain_start"), "_last.corrections")
