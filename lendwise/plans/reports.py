"""Reports over the application table: histograms, extremes and rankings,
plus the jobs that publish them as text or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.columns import abs_ratio
from lendwise.operators.aggregates import formatted_histogram, histogram
from lendwise.operators.ranking import extremes, top_k
from lendwise.plans.profiles import male_children_share
from lendwise.sources.sinks import write_csv, write_lines
from lendwise.sources.tables import applications


def credit_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per 10,000-wide credit band with the text line ``((lo,hi) , n)``.

    Ordered by ``bin_lo``; rows with null credit form a last band with null
    bounds and a null line.
    """
    return formatted_histogram(applications(spark, folder), "AMT_CREDIT", 10_000)


def write_credit_histogram(spark: SparkSession, folder: str, out: str) -> None:
    """Write the credit histogram as text, one line per band in band order."""
    h = credit_histogram(spark, folder).where(F.col("line").isNotNull())
    write_lines(h, "line", out)


def income_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return histogram(applications(spark, folder), "AMT_INCOME_TOTAL", 10_000)


def top_credit_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows with the largest credit; ties by id, then receipt time."""
    apps = applications(spark, folder).where(F.col("AMT_CREDIT").isNotNull())
    order = [F.col("AMT_CREDIT").desc(), F.col("SK_ID_CURR").asc(), F.col("RECEIVED_AT").asc(),
             F.col("AMT_INCOME_TOTAL").asc_nulls_first()]
    return (top_k(apps.select("SK_ID_CURR", "AMT_CREDIT", "AMT_INCOME_TOTAL", "RECEIVED_AT"), order, 10)
            .select("rank", "SK_ID_CURR", "AMT_CREDIT", "AMT_INCOME_TOTAL"))


def credit_income_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest and ten smallest credit-minus-income rows."""
    apps = applications(spark, folder).withColumn(
        "diff", F.col("AMT_CREDIT") - F.col("AMT_INCOME_TOTAL"))
    tiebreak = [F.col("SK_ID_CURR").asc(), F.col("AMT_INCOME_TOTAL").asc(),
                F.col("NAME_CONTRACT_TYPE").asc_nulls_first()]
    cols = ["SK_ID_CURR", "NAME_CONTRACT_TYPE", "AMT_CREDIT", "AMT_INCOME_TOTAL", "diff"]
    return (extremes(apps, "diff", tiebreak, 10, cols)
            .select("side", "rank", *cols))


def income_per_age_day_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose yearly income per day of age exceeds one, highest first.

    No limit: the global sort range-partitions the rows across tasks.
    """
    ranked = applications(spark, folder).select(
        "SK_ID_CURR", abs_ratio("AMT_INCOME_TOTAL", "DAYS_BIRTH").alias("avg_income"))
    return (ranked.where(F.col("avg_income") > F.lit(1.0))
            .orderBy(F.col("avg_income").desc(), F.col("SK_ID_CURR").asc()))


def write_income_per_age_day_ranking(spark: SparkSession, folder: str, out: str) -> None:
    """Write the ranking as CSV with header ``SK_ID_CURR,avg_income``, in order."""
    write_csv(income_per_age_day_ranking(spark, folder), out)


def write_male_children_share(spark: SparkSession, folder: str, out: str) -> None:
    """Write the male cohort's child-count shares as one CSV file."""
    shares = male_children_share(spark, folder).select("CNT_CHILDREN", "TYPE_RATIO")
    write_csv(shares, out, single_file=True)


def income_outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose income exceeds their income type's mean by five standard deviations.

    Spark broadcasts the few per-type statistics by their measured size, or
    splits a heavily populated income type over several tasks.
    """
    apps = applications(spark, folder).where(F.col("AMT_INCOME_TOTAL").isNotNull())
    stats = apps.groupBy(F.col("NAME_INCOME_TYPE").alias("_type")).agg(
        F.avg("AMT_INCOME_TOTAL").alias("_mean"), F.stddev_pop("AMT_INCOME_TOTAL").alias("_sd"))
    joined = apps.join(stats, apps["NAME_INCOME_TYPE"].eqNullSafe(stats["_type"]))
    # Equal incomes have no deviation, though their mean may round below them.
    return (joined.where((F.col("_sd") > 0) & (F.col("AMT_INCOME_TOTAL") > F.col("_mean") + F.lit(5.0) * F.col("_sd")))
            .select("SK_ID_CURR", "NAME_INCOME_TYPE", "AMT_INCOME_TOTAL",
                    ((F.col("AMT_INCOME_TOTAL") - F.col("_mean")) / F.col("_sd")).alias("z")))


_BAND = "CAST(trunc({c} / 10000) AS BIGINT) * 10000"

CREDIT_HISTOGRAM_SQL = (
    "SELECT bin_lo, bin_lo + 10000 AS bin_hi, n, "
    "CASE WHEN bin_lo IS NOT NULL THEN printf('((%d,%d) , %d)', bin_lo, bin_lo + 10000, n) END AS line "
    f"FROM (SELECT {_BAND.format(c='AMT_CREDIT')} AS bin_lo, count(*)::BIGINT AS n "
    "FROM loan_applications GROUP BY 1) ORDER BY bin_lo NULLS LAST")
INCOME_HISTOGRAM_SQL = (
    "SELECT bin_lo, bin_lo + 10000 AS bin_hi, n "
    f"FROM (SELECT {_BAND.format(c='AMT_INCOME_TOTAL')} AS bin_lo, count(*)::BIGINT AS n "
    "FROM loan_applications GROUP BY 1) ORDER BY bin_lo NULLS LAST")
TOP_CREDIT_APPLICATIONS_SQL = (
    "SELECT row_number() OVER (ORDER BY AMT_CREDIT DESC, SK_ID_CURR, RECEIVED_AT, "
    "AMT_INCOME_TOTAL NULLS FIRST)::INT AS rank, SK_ID_CURR, AMT_CREDIT, AMT_INCOME_TOTAL "
    "FROM loan_applications WHERE AMT_CREDIT IS NOT NULL ORDER BY rank LIMIT 10")
CREDIT_INCOME_EXTREMES_SQL = (
    "WITH d AS (SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, AMT_CREDIT, AMT_INCOME_TOTAL, "
    "AMT_CREDIT - AMT_INCOME_TOTAL AS diff FROM loan_applications "
    "WHERE AMT_CREDIT - AMT_INCOME_TOTAL IS NOT NULL), "
    "r AS (SELECT *, row_number() OVER (ORDER BY diff DESC, SK_ID_CURR, AMT_INCOME_TOTAL, "
    "NAME_CONTRACT_TYPE NULLS FIRST)::INT AS top_rank, row_number() OVER (ORDER BY diff ASC, "
    "SK_ID_CURR, AMT_INCOME_TOTAL, NAME_CONTRACT_TYPE NULLS FIRST)::INT AS bottom_rank FROM d) "
    "SELECT 'top' AS side, top_rank AS rank, SK_ID_CURR, NAME_CONTRACT_TYPE, AMT_CREDIT, "
    "AMT_INCOME_TOTAL, diff FROM r WHERE top_rank <= 10 UNION ALL "
    "SELECT 'bottom', bottom_rank, SK_ID_CURR, NAME_CONTRACT_TYPE, AMT_CREDIT, AMT_INCOME_TOTAL, diff "
    "FROM r WHERE bottom_rank <= 10")
INCOME_PER_AGE_DAY_RANKING_SQL = (
    "SELECT SK_ID_CURR, avg_income FROM (SELECT SK_ID_CURR, "
    "abs(AMT_INCOME_TOTAL / nullif(DAYS_BIRTH, 0)) AS avg_income FROM loan_applications) "
    "WHERE avg_income > 1 ORDER BY avg_income DESC, SK_ID_CURR")
INCOME_OUTLIER_REPORT_SQL = (
    "WITH a AS (SELECT * FROM loan_applications WHERE AMT_INCOME_TOTAL IS NOT NULL), "
    "s AS (SELECT NAME_INCOME_TYPE AS t, avg(AMT_INCOME_TOTAL) AS m, "
    "stddev_pop(AMT_INCOME_TOTAL) AS sd FROM a GROUP BY 1) "
    "SELECT SK_ID_CURR, NAME_INCOME_TYPE, AMT_INCOME_TOTAL, (AMT_INCOME_TOTAL - m) / sd AS z "
    "FROM a JOIN s ON a.NAME_INCOME_TYPE IS NOT DISTINCT FROM s.t WHERE AMT_INCOME_TOTAL > m + 5 * sd")
