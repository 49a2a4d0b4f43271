"""Profiles of the application table: default rates, counts and shares.

Each job reads ``loan_applications`` in full (repeated rows count) and is a
single partially-aggregated ``groupBy``; Spark prunes the scan to the two or
three columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.columns import band_lower_bound, clean_weekday, strip_edges
from lendwise.operators.aggregates import (amount_summary, count_by, default_rate_by,
                                           frequency_ranking, with_total_share)
from lendwise.sources.tables import applications


def default_rate_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per weekday of submission, weekday text trimmed and upper-cased."""
    return default_rate_by(applications(spark, folder),
                           clean_weekday("WEEKDAY_APPR_PROCESS_START"), "weekday")


def default_rate_by_education(spark: SparkSession, folder: str) -> DataFrame:
    return default_rate_by(applications(spark, folder), "NAME_EDUCATION_TYPE")


def default_rate_by_income_type(spark: SparkSession, folder: str) -> DataFrame:
    return default_rate_by(applications(spark, folder), "NAME_INCOME_TYPE")


def default_rate_by_contract_type(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per contract type, with case and surrounding spaces folded.

    ``contract_type`` is the lower-cased, trimmed text, so ``Cash loans`` and
    ``cash loans`` are one group.
    """
    folded = F.lower(strip_edges("NAME_CONTRACT_TYPE"))
    return default_rate_by(applications(spark, folder), folded, "contract_type")


def default_rate_by_child_count(spark: SparkSession, folder: str) -> DataFrame:
    return default_rate_by(applications(spark, folder), "CNT_CHILDREN")


def default_rate_by_credit_band(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per 10,000-wide credit band (null credit is one band)."""
    return default_rate_by(applications(spark, folder),
                           band_lower_bound("AMT_CREDIT", 10_000), "bin_lo")


def default_rate_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per employer kind, highest rate first.

    The employer key is heavily skewed (one value holds about a tenth of the
    rows); the partial aggregate collapses it map-side before the shuffle.
    """
    return (default_rate_by(applications(spark, folder), "ORGANIZATION_TYPE")
            .orderBy(F.col("default_rate").desc(), F.col("n").desc(),
                     F.col("ORGANIZATION_TYPE").asc_nulls_last()))


def social_circle_default_rate(spark: SparkSession, folder: str) -> DataFrame:
    return default_rate_by(applications(spark, folder), "DEF_30_CNT_SOCIAL_CIRCLE")


def credit_income_ratio_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and default rate per whole-number band of credit over income."""
    ratio = F.when(F.col("AMT_INCOME_TOTAL") != 0,
                   F.col("AMT_CREDIT") / F.col("AMT_INCOME_TOTAL"))
    return default_rate_by(applications(spark, folder), F.floor(ratio).cast("long"), "band")


def credit_band_by_contract_type(spark: SparkSession, folder: str) -> DataFrame:
    """Two-way count by contract type and 100,000-wide credit band."""
    return count_by(applications(spark, folder), "NAME_CONTRACT_TYPE",
                    band_lower_bound("AMT_CREDIT", 100_000).alias("bin_lo"))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per cleaned weekday and starting hour, with their share of all rows."""
    counts = count_by(applications(spark, folder),
                      clean_weekday("WEEKDAY_APPR_PROCESS_START").alias("weekday"),
                      "HOUR_APPR_PROCESS_START")
    return with_total_share(counts)


def gender_cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw gender value, compared exactly."""
    return count_by(applications(spark, folder), "CODE_GENDER")


def target_count_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per default label and their share of all rows."""
    return with_total_share(count_by(applications(spark, folder), "TARGET"))


def contract_type_share_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each contract type within each raw gender value."""
    counts = count_by(applications(spark, folder), "CODE_GENDER", "NAME_CONTRACT_TYPE")
    return with_total_share(counts, within=("CODE_GENDER",))


def organization_frequency_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return frequency_ranking(applications(spark, folder), "ORGANIZATION_TYPE")


def amount_summary_by_income_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, mean and sample stddev of credit per income type."""
    return amount_summary(applications(spark, folder), "NAME_INCOME_TYPE", "AMT_CREDIT")


def male_children_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of male applicants' rows per number of children.

    The cohort is ``CODE_GENDER = 'M'`` exactly: no trimming or case folding.
    """
    cohort = applications(spark, folder).where(F.col("CODE_GENDER") == F.lit("M"))
    return with_total_share(count_by(cohort, "CNT_CHILDREN"), share="TYPE_RATIO")


# Reference SQL over the same tables, one statement per job above.

_RATE = "count(*)::BIGINT AS n, count(*) FILTER (WHERE TARGET = 1)::BIGINT AS defaults, " \
        "(count(*) FILTER (WHERE TARGET = 1))::DOUBLE / count(*) AS default_rate"
_WEEKDAY = r"upper(regexp_replace(WEEKDAY_APPR_PROCESS_START, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))"

DEFAULT_RATE_BY_WEEKDAY_SQL = f"SELECT {_WEEKDAY} AS weekday, {_RATE} FROM loan_applications GROUP BY 1"
DEFAULT_RATE_BY_EDUCATION_SQL = f"SELECT NAME_EDUCATION_TYPE, {_RATE} FROM loan_applications GROUP BY 1"
DEFAULT_RATE_BY_INCOME_TYPE_SQL = f"SELECT NAME_INCOME_TYPE, {_RATE} FROM loan_applications GROUP BY 1"
DEFAULT_RATE_BY_CONTRACT_TYPE_SQL = (
    r"SELECT lower(regexp_replace(NAME_CONTRACT_TYPE, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS contract_type, "
    f"{_RATE} FROM loan_applications GROUP BY 1")
DEFAULT_RATE_BY_CHILD_COUNT_SQL = f"SELECT CNT_CHILDREN, {_RATE} FROM loan_applications GROUP BY 1"
DEFAULT_RATE_BY_CREDIT_BAND_SQL = (
    f"SELECT CAST(trunc(AMT_CREDIT / 10000) AS BIGINT) * 10000 AS bin_lo, {_RATE} "
    "FROM loan_applications GROUP BY 1")
DEFAULT_RATE_BY_ORGANIZATION_SQL = (
    f"SELECT ORGANIZATION_TYPE, {_RATE} FROM loan_applications GROUP BY 1 "
    "ORDER BY default_rate DESC, n DESC, ORGANIZATION_TYPE ASC NULLS LAST")
SOCIAL_CIRCLE_DEFAULT_RATE_SQL = f"SELECT DEF_30_CNT_SOCIAL_CIRCLE, {_RATE} FROM loan_applications GROUP BY 1"
CREDIT_INCOME_RATIO_BANDS_SQL = (
    "SELECT CAST(floor(AMT_CREDIT / nullif(AMT_INCOME_TOTAL, 0)) AS BIGINT) AS band, "
    f"{_RATE} FROM loan_applications GROUP BY 1")
CREDIT_BAND_BY_CONTRACT_TYPE_SQL = (
    "SELECT NAME_CONTRACT_TYPE, CAST(trunc(AMT_CREDIT / 100000) AS BIGINT) * 100000 AS bin_lo, "
    "count(*)::BIGINT AS n FROM loan_applications GROUP BY 1, 2")
WEEKDAY_HOUR_PROFILE_SQL = (
    f"SELECT {_WEEKDAY} AS weekday, HOUR_APPR_PROCESS_START, count(*)::BIGINT AS n, "
    "count(*)::DOUBLE / sum(count(*)) OVER () AS share FROM loan_applications GROUP BY 1, 2")
GENDER_COHORT_SIZES_SQL = "SELECT CODE_GENDER, count(*)::BIGINT AS n FROM loan_applications GROUP BY 1"
TARGET_COUNT_FROM_TABLE_SQL = (
    "SELECT TARGET, count(*)::BIGINT AS n, count(*)::DOUBLE / sum(count(*)) OVER () AS share "
    "FROM loan_applications GROUP BY 1")
CONTRACT_TYPE_SHARE_BY_GENDER_SQL = (
    "SELECT CODE_GENDER, NAME_CONTRACT_TYPE, count(*)::BIGINT AS n, "
    "count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY CODE_GENDER) AS share "
    "FROM loan_applications GROUP BY 1, 2")
ORGANIZATION_FREQUENCY_RANKING_SQL = (
    "SELECT ORGANIZATION_TYPE, count(*)::BIGINT AS n FROM loan_applications GROUP BY 1 "
    "ORDER BY n DESC, ORGANIZATION_TYPE ASC NULLS LAST")
AMOUNT_SUMMARY_BY_INCOME_TYPE_SQL = (
    "SELECT NAME_INCOME_TYPE, count(*)::BIGINT AS n, count(AMT_CREDIT)::BIGINT AS n_credit, "
    "min(AMT_CREDIT) AS min_credit, max(AMT_CREDIT) AS max_credit, avg(AMT_CREDIT) AS mean_credit, "
    "stddev_samp(AMT_CREDIT) AS stddev_credit FROM loan_applications GROUP BY 1")
MALE_CHILDREN_SHARE_SQL = (
    "SELECT CNT_CHILDREN, count(*)::BIGINT AS n, count(*)::DOUBLE / sum(count(*)) OVER () AS TYPE_RATIO "
    "FROM loan_applications WHERE CODE_GENDER = 'M' GROUP BY 1")
