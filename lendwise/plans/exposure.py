"""Monthly lending volumes and defaulted credit, as known now and as known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import strip_edges, utc_date
from lendwise.operators.versions import newest_rows
from lendwise.sources.tables import applications


def monthly_credit_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Applications, credit and credit in default per month and contract type, with totals.

    Each application counts once, as last received.  ``level`` tells rows per
    type, per month and overall apart; the totals are rolled up from the sums
    per type.
    """
    apps = applications(spark, folder).withColumn("contract_type", F.lower(strip_edges("NAME_CONTRACT_TYPE")))
    latest = newest_rows(apps, "SK_ID_CURR", ["RECEIVED_AT", "AMT_INCOME_TOTAL", "AMT_CREDIT", "APPLIED_AT",
                                              "contract_type", "TARGET"], [])
    per_type = latest.groupBy(F.trunc(utc_date("APPLIED_AT"), "month").alias("month"), "contract_type").agg(
        F.count(F.lit(1)).alias("applications"),
        F.coalesce(F.sum("AMT_CREDIT"), F.lit(0.0)).alias("credit"),
        F.coalesce(F.sum(F.when(F.col("TARGET") == 1, F.col("AMT_CREDIT"))), F.lit(0.0)).alias("credit_defaulted"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(per_type.schema[c].dataType).alias(c)
            for c in ("applications", "credit", "credit_defaulted")]
    none = [F.lit(None).cast("date").alias("month"), F.lit(None).cast("string").alias("contract_type")]
    per_month = per_type.groupBy("month").agg(*sums).select(F.lit("month").alias("level"), "month", none[1], *per_type.columns[2:])
    total = per_type.agg(*sums).select(F.lit("total").alias("level"), *none, *per_type.columns[2:])  # there without rows too
    return per_type.select(F.lit("type").alias("level"), "*").union(per_month).union(total)


def portfolio_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Applications, amounts and defaults per month of application, as known at the end of every month.

    An application's last version received in a month holds from that month's
    end until the month of its next one.  Versions are summed by the months in
    which they came and were replaced before these sums are spread over the month
    ends between, so no application is copied to every month end.
    """
    apps = applications(spark, folder).select(
        "SK_ID_CURR", F.trunc(utc_date("RECEIVED_AT"), "month").alias("received"), "RECEIVED_AT", "AMT_INCOME_TOTAL",
        "AMT_CREDIT", "APPLIED_AT", "TARGET")
    versions = newest_rows(apps, ["SK_ID_CURR", "received"],
                           ["RECEIVED_AT", "AMT_INCOME_TOTAL", "AMT_CREDIT", "APPLIED_AT", "TARGET"], [])
    replaced = F.lead("received").over(Window.partitionBy("SK_ID_CURR").orderBy("received"))  # a row for each month at most
    spells = versions.withColumn("replaced", replaced).groupBy(
        "received", "replaced", F.trunc(utc_date("APPLIED_AT"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("applications"), F.coalesce(F.sum("AMT_INCOME_TOTAL"), F.lit(0.0)).alias("income"),
        F.coalesce(F.sum("AMT_CREDIT"), F.lit(0.0)).alias("credit"), F.count(F.when(F.col("TARGET") == 1, 1)).alias("defaults"))
    last = apps.select(F.max("received")).scalar()
    until = F.coalesce(F.add_months("replaced", -1), last)
    return (spells.withColumn("as_of", F.explode(F.sequence("received", until, F.expr("interval 1 month"))))
            .groupBy(F.last_day("as_of").alias("as_of"), "month")
            .agg(F.sum("applications").alias("applications"), F.sum("income").alias("income"),
                 F.sum("credit").alias("credit"), F.sum("defaults").alias("defaults")))


PORTFOLIO_AS_KNOWN_SQL = r"""
WITH v AS (SELECT SK_ID_CURR, RECEIVED_AT AT TIME ZONE 'UTC' AS received, AMT_INCOME_TOTAL, AMT_CREDIT, TARGET,
                  date_trunc('month', APPLIED_AT AT TIME ZONE 'UTC')::DATE AS month FROM loan_applications
           QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR, RECEIVED_AT ORDER BY AMT_INCOME_TOTAL DESC NULLS LAST,
                   AMT_CREDIT DESC NULLS LAST, APPLIED_AT DESC, TARGET DESC) = 1),
e AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(received)), max(received), INTERVAL 1 MONTH))::DATE) AS as_of
      FROM v),
known AS (SELECT as_of, v.* FROM e JOIN v ON received < as_of + INTERVAL 1 DAY
          QUALIFY row_number() OVER (PARTITION BY as_of, SK_ID_CURR ORDER BY received DESC) = 1)
SELECT as_of, month, count(*)::BIGINT AS applications, coalesce(sum(AMT_INCOME_TOTAL), 0)::DOUBLE AS income,
       coalesce(sum(AMT_CREDIT), 0)::DOUBLE AS credit, count(*) FILTER (TARGET = 1)::BIGINT AS defaults
FROM known GROUP BY ALL
"""
MONTHLY_CREDIT_EXPOSURE_SQL = r"""
WITH a AS (SELECT *, lower(regexp_replace(NAME_CONTRACT_TYPE, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS contract_type
           FROM loan_applications),
l AS (SELECT *, date_trunc('month', APPLIED_AT AT TIME ZONE 'UTC')::DATE AS month FROM a
      QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY RECEIVED_AT DESC, AMT_INCOME_TOTAL DESC NULLS LAST,
              AMT_CREDIT DESC NULLS LAST, APPLIED_AT DESC, contract_type DESC NULLS LAST, TARGET DESC) = 1)
SELECT CASE grouping(month, contract_type) WHEN 0 THEN 'type' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       month, contract_type, count(*)::BIGINT AS applications, coalesce(sum(AMT_CREDIT), 0)::DOUBLE AS credit,
       coalesce(sum(AMT_CREDIT) FILTER (TARGET = 1), 0)::DOUBLE AS credit_defaulted
FROM l GROUP BY ROLLUP (month, contract_type)
"""
