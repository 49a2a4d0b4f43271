"""Deduplication and versioning of delivered application records.

Records are re-delivered as identical copies, and corrected by later
deliveries that reuse an id with new values.  These jobs fold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators.positions import ordered_positions
from lendwise.operators.versions import (counted_versions, distinct_rows, latest_versions, newest_first_key,
                                         newest_rows, repeated_keys)
from lendwise.session import written
from lendwise.sources.tables import applications

KEY = "SK_ID_CURR"
NEWEST_BY = ["RECEIVED_AT", "AMT_INCOME_TOTAL", "AMT_CREDIT"]
SURVIVOR_COLUMNS = [*NEWEST_BY, "TARGET"]


def newest_version_order():
    """Latest receipt wins, then the larger income, then the larger credit (null lowest)."""
    return newest_first_key(*NEWEST_BY)


def distinct_applications(df: DataFrame) -> DataFrame:
    """Each distinct whole application row once, with ``copies``."""
    return distinct_rows(df)


def application_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct whole row: its id, receipt time and number of copies."""
    return counted_versions(applications(spark, folder), [KEY, "RECEIVED_AT"]).select(KEY, "RECEIVED_AT", "copies")


def write_distinct_applications(spark: SparkSession, folder: str, out: str) -> None:
    """Write the distinct full rows (with their copy counts) as a parquet table."""
    distinct_applications(applications(spark, folder)).write.mode("errorifexists").parquet(out)


def latest_applications(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The surviving row per id (all columns, or ``columns``) with ``copies`` and ``versions``."""
    return latest_versions(df, KEY, newest_version_order(), columns=columns)


def application_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered version of each application id.

    Only the survivor's reported columns and a digest of each row are shuffled.
    """
    latest = latest_applications(applications(spark, folder), SURVIVOR_COLUMNS)
    return latest.select(KEY, *SURVIVOR_COLUMNS, "copies", "versions")


def write_latest_applications(spark: SparkSession, folder: str, out: str) -> None:
    """Write the full surviving row per id as a parquet table."""
    latest_applications(applications(spark, folder)).write.mode("errorifexists").parquet(out)


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once, with copies, versions and receipt span."""
    return repeated_keys(applications(spark, folder), KEY, "RECEIVED_AT")


def version_periods(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every delivered version of each application with its period of validity.

    Rows of one id and receipt time are one version: that with the larger
    income, then credit.  Versions are numbered in blocks of time and the end
    of a period comes from a join with the next version, so an id with very
    many versions is spread over tasks.
    """
    kept = written(newest_rows(df, [KEY, "RECEIVED_AT"], ["AMT_INCOME_TOTAL", "AMT_CREDIT"], columns), "versions")
    numbered = (ordered_positions(kept, "RECEIVED_AT", (KEY,), F.lit(1), "version")
                .withColumn("version", (F.col("version") + 1).cast("int")))
    following = numbered.select(KEY, (F.col("version") - 1).alias("version"), F.col("RECEIVED_AT").alias("valid_to"))
    others = [c for c in columns if c not in (KEY, "RECEIVED_AT")]
    return (numbered.join(following, [KEY, "version"], "left")
            .select(KEY, "version", F.col("RECEIVED_AT").alias("valid_from"), "valid_to", *others))


def application_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Number, period, income and credit of every version of each application."""
    return version_periods(applications(spark, folder), ["AMT_INCOME_TOTAL", "AMT_CREDIT"])


def write_version_history(spark: SparkSession, folder: str, out: str) -> None:
    """Write all columns of every version with its period, to read the table as of any moment."""
    apps = applications(spark, folder)
    version_periods(apps, apps.columns).write.mode("errorifexists").parquet(out)


APPLICATION_EXACT_DEDUP_SQL = (
    "SELECT SK_ID_CURR, RECEIVED_AT, copies FROM "
    "(SELECT *, count(*)::BIGINT AS copies FROM loan_applications GROUP BY ALL)")
APPLICATION_LATEST_VERSION_SQL = (
    "WITH d AS (SELECT *, count(*) AS c FROM loan_applications GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY RECEIVED_AT DESC, "
    "AMT_INCOME_TOTAL DESC NULLS LAST, AMT_CREDIT DESC NULLS LAST) AS rn, "
    "sum(c) OVER (PARTITION BY SK_ID_CURR) AS copies, count(*) OVER (PARTITION BY SK_ID_CURR) AS versions "
    "FROM d) SELECT SK_ID_CURR, RECEIVED_AT, AMT_INCOME_TOTAL, AMT_CREDIT, TARGET, copies::BIGINT AS copies, "
    "versions::BIGINT AS versions FROM r WHERE rn = 1")
DUPLICATE_DELIVERY_REPORT_SQL = (
    "WITH d AS (SELECT *, count(*) AS c FROM loan_applications GROUP BY ALL) "
    "SELECT SK_ID_CURR, sum(c)::BIGINT AS copies, count(*)::BIGINT AS versions, "
    "min(RECEIVED_AT) AS first_received, max(RECEIVED_AT) AS last_received FROM d "
    "GROUP BY SK_ID_CURR HAVING sum(c) >= 2")
APPLICATION_VERSION_HISTORY_SQL = (
    "WITH v AS (SELECT SK_ID_CURR, RECEIVED_AT, AMT_INCOME_TOTAL, AMT_CREDIT FROM loan_applications "
    "QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR, RECEIVED_AT "
    "ORDER BY AMT_INCOME_TOTAL DESC NULLS LAST, AMT_CREDIT DESC NULLS LAST) = 1) "
    "SELECT SK_ID_CURR, (row_number() OVER w)::INT AS version, RECEIVED_AT AS valid_from, "
    "lead(RECEIVED_AT) OVER w AS valid_to, AMT_INCOME_TOTAL, AMT_CREDIT FROM v "
    "WINDOW w AS (PARTITION BY SK_ID_CURR ORDER BY RECEIVED_AT)")
