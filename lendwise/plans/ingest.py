"""Landing-file ingest: read application CSV files with a declared schema,
validate each row, write the valid rows to a table and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.columns import utc_date
from lendwise.sources.tables import APPLICATION_SCHEMA

VALID = "valid"
# Timestamp text of the landing files: UTC wall time with microseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Stands for null in the landing files, so that empty text stays empty text.
NULL_MARK = r"\N"
# Raw text of a row with a value that its column's type can't hold.
RAW_ROW = "_unreadable_row"
UNREADABLE = "unreadable_value"
# Files with line breaks inside values load as a whole, so their size sets the parallelism.
ROWS_PER_FILE = 200_000
_CSV_OPTIONS = {"header": True, "nullValue": NULL_MARK, "escape": '"'}


def read_application_csv(spark: SparkSession, path: str, schema: T.StructType = APPLICATION_SCHEMA,
                         timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> DataFrame:
    """Headed CSV files read with a fixed schema (no inference pass).

    The header must name the schema's columns (``enforceSchema`` off), so a
    file with shifted or renamed columns fails instead of loading garbage.
    A field that does not parse as its declared type becomes null, and the
    row's text is then kept in ``RAW_ROW``.  Quoted values may hold line breaks.
    """
    with_raw = T.StructType([*schema.fields, T.StructField(RAW_ROW, T.StringType())])
    return (spark.read.schema(with_raw).options(**_CSV_OPTIONS).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", RAW_ROW).option("multiLine", True)
            .option("enforceSchema", False).option("timestampFormat", timestamp_format).csv(path))


def write_application_csv(df: DataFrame, path: str, timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> None:
    """Write applications as headed CSV that :func:`read_application_csv` reads back.

    Leading and trailing spaces are kept (the CSV writer trims them by
    default), so values such as ``' M'`` survive the round trip.
    """
    (df.write.mode("errorifexists").options(**_CSV_OPTIONS).option("timestampFormat", timestamp_format)
     .option("maxRecordsPerFile", ROWS_PER_FILE).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def rejection_reason() -> Column:
    """The first failing rule, or ``'valid'``, checked in a fixed order."""
    return (F.when(F.col("SK_ID_CURR").isNull(), F.lit("missing_id"))
            .when(~F.coalesce(F.col("TARGET").isin(0, 1), F.lit(False)), F.lit("bad_target"))
            .when(F.col("AMT_CREDIT").isNull(), F.lit("missing_credit"))
            .when(~(F.col("AMT_CREDIT") > 0), F.lit("bad_credit"))
            .when(F.col("DAYS_BIRTH").isNull() | ~(F.col("DAYS_BIRTH") < 0), F.lit("bad_age"))
            .when(F.col(RAW_ROW).isNotNull(), F.lit(UNREADABLE))
            .otherwise(F.lit(VALID)))


def ingest_application_csv(spark: SparkSession, csv_path: str, table_out: str, quarantine_out: str,
                           schema: T.StructType = APPLICATION_SCHEMA,
                           timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> DataFrame:
    """Validate landing CSV files into a clean table and a quarantine folder.

    The files are read once for each of the two outputs; nothing is kept on
    the executors.  Quarantined rows with an unreadable value keep their raw
    text.  Returns ``status, n`` counted from what was written.
    """
    checked = (read_application_csv(spark, csv_path, schema, timestamp_format)
               .withColumn("status", rejection_reason()))
    checked.where(F.col("status") == VALID).drop("status", RAW_ROW).write.mode("errorifexists").parquet(table_out)
    (checked.where(F.col("status") != VALID).withColumnRenamed("status", "reason")
     .write.mode("errorifexists").parquet(quarantine_out))
    return status_counts(spark, table_out, quarantine_out)


def status_counts(spark: SparkSession, table_out: str, quarantine_out: str) -> DataFrame:
    """``status, n`` over a written table (``valid``) and its quarantine (by reason)."""
    valid = spark.read.parquet(table_out).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(VALID).alias("status"), "n").where(F.col("n") > 0)
    rejected = spark.read.parquet(quarantine_out).groupBy(F.col("reason").alias("status")).agg(
        F.count(F.lit(1)).alias("n"))
    return valid.unionByName(rejected)


def quarantine_report(spark: SparkSession, quarantine_out: str) -> DataFrame:
    """``reason, applied_date, n``: quarantined rows per reason and UTC submission day.

    A row whose submission time did not parse counts under a null day.
    """
    return (spark.read.parquet(quarantine_out)
            .groupBy("reason", utc_date("APPLIED_AT").alias("applied_date"))
            .agg(F.count(F.lit(1)).alias("n")))
