"""Approximate summaries of the application table, for sizes where exact
quantiles or distinct counts would need a full sort or a full set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.functions.columns import utc_date
from lendwise.operators.sketches import distinct_by, median_by, quantiles
from lendwise.sources.tables import applications

CREDIT_PROBABILITIES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_credit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate credit-amount quantiles over all rows (rank error under 1%)."""
    return quantiles(applications(spark, folder), "AMT_CREDIT", CREDIT_PROBABILITIES)


def approx_income_median_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with income and the approximate median income per education level."""
    return median_by(applications(spark, folder), "NAME_EDUCATION_TYPE", "AMT_INCOME_TOTAL",
                     "median_income")


def approx_distinct_applicants_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximate distinct application ids per UTC submission day."""
    return distinct_by(applications(spark, folder), utc_date("APPLIED_AT").alias("applied_date"),
                       "SK_ID_CURR", "n", "approx_ids")
