"""Data-quality reports on the application table: missing values, schema
against the data dictionary, and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.columns import MICROS_PER_DAY, hours_between, utc_date
from lendwise.operators.aggregates import null_profile
from lendwise.sources.tables import (APPLICATION_SCHEMA, APPLICATIONS, DATA_DICTIONARY, applications,
                                     read_table)


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share for every column, computed in one scan."""
    return null_profile(applications(spark, folder))


def dictionary_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each column name in the table or its dictionary entries, with a status.

    ``ok`` when in both, ``missing`` when only documented, ``undocumented``
    when only in the table.  Names compare exactly.
    """
    table_columns = spark.createDataFrame(
        [(c,) for c in applications(spark, folder).columns],
        T.StructType([T.StructField("column_name", T.StringType(), False)])
    ).withColumn("_in_table", F.lit(True))
    entries = (read_table(spark, folder, DATA_DICTIONARY)
               .where(F.col("table_name") == F.lit(APPLICATIONS))
               .select("column_name", "entry_no"))
    both = table_columns.join(entries, "column_name", "full_outer")
    status = (F.when(F.col("_in_table") & F.col("entry_no").isNotNull(), F.lit("ok"))
              .when(F.col("_in_table"), F.lit("undocumented"))
              .otherwise(F.lit("missing")))
    return both.select("column_name", status.alias("status"), "entry_no")


def check_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The schema report; fails the job when any documented column is missing."""
    report = dictionary_schema_check(spark, folder)
    # At most one row per dictionary entry.
    missing = [r.column_name for r in report.where(F.col("status") == "missing").collect()]
    if missing:
        raise ValueError(f"columns documented but missing from {APPLICATIONS}: {missing}")
    return report


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC submission day: rows, rows received over 24 hours late, and the largest delay."""
    apps = applications(spark, folder)
    delay_micros = F.unix_micros("RECEIVED_AT") - F.unix_micros("APPLIED_AT")
    return (apps.groupBy(utc_date("APPLIED_AT").alias("applied_date"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(delay_micros > F.lit(MICROS_PER_DAY), 1)).alias("late"),
                 F.max(hours_between("APPLIED_AT", "RECEIVED_AT")).alias("max_delay_hours")))


MISSING_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS nulls, "
    f"(count(*) FILTER (WHERE \"{c}\" IS NULL))::DOUBLE / count(*) AS null_share FROM loan_applications"
    for c in APPLICATION_SCHEMA.fieldNames())
DICTIONARY_SCHEMA_CHECK_SQL = (
    "WITH t AS (SELECT column_name FROM (DESCRIBE loan_applications)), "
    "d AS (SELECT column_name, entry_no FROM data_dictionary WHERE table_name = 'loan_applications') "
    "SELECT coalesce(t.column_name, d.column_name) AS column_name, "
    "CASE WHEN t.column_name IS NOT NULL AND d.column_name IS NOT NULL THEN 'ok' "
    "WHEN t.column_name IS NOT NULL THEN 'undocumented' ELSE 'missing' END AS status, d.entry_no "
    "FROM t FULL OUTER JOIN d ON t.column_name = d.column_name")
LATE_ARRIVAL_REPORT_SQL = (
    "SELECT CAST(APPLIED_AT AT TIME ZONE 'UTC' AS DATE) AS applied_date, count(*)::BIGINT AS n, "
    "count(*) FILTER (WHERE epoch_us(RECEIVED_AT) - epoch_us(APPLIED_AT) > 86400000000)::BIGINT AS late, "
    "max((epoch_us(RECEIVED_AT) - epoch_us(APPLIED_AT)) / 3600000000.0)::DOUBLE AS max_delay_hours "
    "FROM loan_applications GROUP BY 1")
