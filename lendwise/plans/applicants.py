"""Distinct applicants over any period, from small stored summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.columns import utc_date
from lendwise.session import written
from lendwise.sources.tables import applications

# 2 ** 14 registers: a standard error of 0.8%, in 16 kB a day at most.
SKETCH_BITS = 14


def daily_applicants(apps: DataFrame) -> DataFrame:
    """``day, records, sketch``: the applications of each UTC day and a mergeable summary of their ids."""
    return apps.groupBy(utc_date("APPLIED_AT").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_agg("SK_ID_CURR", SKETCH_BITS).alias("sketch"))


def write_daily_applicants(spark: SparkSession, folder: str, out: str) -> None:
    """Store the summaries of all days as a new table."""
    daily_applicants(applications(spark, folder)).write.mode("errorifexists").parquet(out)


def applicants_by_period(days: DataFrame) -> DataFrame:
    """Records and estimated distinct applicants per week, month and overall, from stored days alone."""
    records = F.coalesce(F.sum("records"), F.lit(0)).alias("records")
    applicants = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("applicants")
    periods = F.array(*[F.struct(F.lit(level).alias("level"), F.date_trunc(level, "day").cast("date").alias("period_start"))
                        for level in ("week", "month")])
    return (days.select(F.inline(periods), "records", "sketch").groupBy("level", "period_start").agg(records, applicants)
            .union(days.agg(records, applicants).select(F.lit("all"), F.lit(None).cast("date"), "records", "applicants")))


def distinct_applicants_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct applicants per week, month and overall; the table is read once, for the daily summaries."""
    return applicants_by_period(written(daily_applicants(applications(spark, folder)), "daily-applicants"))
