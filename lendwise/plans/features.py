"""How application attributes are distributed: their drift over the months and
how well each one separates defaulting applications from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.columns import utc_date
from lendwise.operators.positions import ordered_positions
from lendwise.plans.models import FEATURES, KEY, LABEL, TEXT_FEATURES
from lendwise.session import written
from lendwise.sources.tables import APPLICATION_SCHEMA, applications

NOT_ATTRIBUTES = (KEY, LABEL, "APPLIED_AT", "RECEIVED_AT")
# Numeric attributes with more distinct values than this are grouped by tenths.
MAX_PLAIN_VALUES = 10


def value_counts(df: DataFrame, columns: list[str], by: str) -> DataFrame:
    """``column_name, by, number, text, n``: rows per value of each column and ``by``.

    A value stands in ``number`` or ``text`` by its column's type; both are
    null for missing values.  One scan and one shuffle serve all columns.
    """
    def value(c: str):
        is_text = isinstance(df.schema[c].dataType, T.StringType)
        return F.struct(F.lit(c).alias("column_name"),
                        (F.lit(None) if is_text else F.col(c)).cast("double").alias("number"),
                        (F.col(c) if is_text else F.lit(None)).cast("string").alias("text"))

    return (df.select(by, F.inline(F.array(*[value(c) for c in columns])))
            .groupBy("column_name", by, "number", "text").agg(F.count(F.lit(1)).alias("n")))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per later month, how far each model feature has moved from the first month.

    ``drift`` is the largest gap between the two cumulative distributions of a
    number, or half the summed share differences of a text's values: 0 for
    equal distributions, 1 for disjoint ones, null where a month has no values.
    """
    apps = applications(spark, folder).withColumn("month", F.trunc(utc_date("APPLIED_AT"), "month"))
    counts = written(value_counts(apps, FEATURES, "month"), "feature-counts")
    first = F.lit(counts.agg(F.min("month")).first()[0]).cast("date")
    later = counts.where(F.col("month") > first)
    baseline = (counts.where(F.col("month") == first).drop("month")
                .join(later.select("column_name", "month").distinct(), "column_name"))
    none = F.lit(0).cast("long")
    both = written(later.withColumn("base_n", none)
                   .unionByName(baseline.withColumnRenamed("n", "base_n").withColumn("n", none))
                   .groupBy("column_name", "month", "number", "text")
                   .agg(F.sum("n").alias("n"), F.sum("base_n").alias("base_n")), "feature-months")

    keys = ["column_name", "month"]
    filled = F.coalesce(F.col("number").isNotNull() | F.col("text").isNotNull(), F.lit(False))
    totals = both.groupBy(*keys).agg(
        F.sum("n").alias("rows"), F.sum("base_n").alias("base_rows"),
        F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"),
        F.sum(F.when(filled, F.col("base_n")).otherwise(0)).alias("base_filled"))

    def gap(n, base_n):
        return F.abs(F.try_divide(n, F.col("filled")) - F.try_divide(base_n, F.col("base_filled")))

    numbers = both.where(F.col("number").isNotNull())
    for n, before in (("n", "_before"), ("base_n", "_base_before")):
        numbers = ordered_positions(numbers, "number", tuple(keys), F.col(n), before)
    moved = (numbers.join(totals, keys).groupBy(*keys)
             .agg(F.max(gap(F.col("_before") + F.col("n"), F.col("_base_before") + F.col("base_n"))).alias("drift"))
             .unionByName(both.where(F.col("text").isNotNull()).join(totals, keys).groupBy(*keys)
                          .agg((F.sum(gap(F.col("n"), F.col("base_n"))) / 2).alias("drift"))))
    return totals.join(moved, keys, "left").select(
        F.col("column_name").alias("feature"), "month", F.col("rows").alias("n"),
        (1 - F.col("filled") / F.col("rows")).alias("null_share"),
        (1 - F.col("base_filled") / F.col("base_rows")).alias("base_null_share"), "drift")


def feature_information_value(spark: SparkSession, folder: str) -> DataFrame:
    """Information value of every attribute for the default label.

    Texts and numbers of few values are grouped by value, other numbers by
    tenths of their rows, and missing values form a group of their own.
    """
    apps = applications(spark, folder).withColumn("bad", F.col(LABEL) == 1)
    columns = [c for c in apps.columns if c not in (*NOT_ATTRIBUTES, "bad")]
    counts = written(value_counts(apps, columns, "bad").groupBy("column_name", "number", "text").agg(
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("d"),
        F.sum(F.when(F.col("bad"), 0).otherwise(F.col("n"))).alias("g")), "attribute-counts")
    n = F.col("d") + F.col("g")
    numbers = counts.where(F.col("number").isNotNull())
    sizes = numbers.groupBy("column_name").agg(F.count(F.lit(1)).alias("_values"), F.sum(n).alias("_filled"))
    tenth = F.ceil(10 * (F.col("_before") + n) / F.col("_filled"))
    numbers = (ordered_positions(numbers, "number", ("column_name",), n, "_before").join(sizes, "column_name")
               .withColumn("value", F.when(F.col("_values") <= MAX_PLAIN_VALUES, F.col("number"))
                           .otherwise(tenth).cast("string")))
    others = counts.where(F.col("number").isNull()).withColumn("value", F.col("text"))
    groups = (numbers.select("column_name", "value", "d", "g").unionByName(
        others.select("column_name", "value", "d", "g"))
        .groupBy("column_name", "value").agg(F.sum("d").alias("d"), F.sum("g").alias("g")))
    # Every column covers all rows, so its groups add up to the table's totals.
    totals = groups.groupBy("column_name").agg(F.sum("d").alias("_d"), F.sum("g").alias("_g"))
    p, q = F.try_divide(F.col("d") + 0.5, F.col("_d")), F.try_divide(F.col("g") + 0.5, F.col("_g"))
    values = groups.join(totals, "column_name").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("groups"), F.sum((p - q) * F.log(p / q)).alias("information_value"))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))  # there without rows too
    return names.join(values, "column_name", "left").fillna(0, ["groups"])


def _values_sql(columns: list[str], texts: list[str], by: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {'NULL' if c in texts else c}::DOUBLE AS number, "
        f"{c if c in texts else 'NULL'}::VARCHAR AS text, {by} FROM loan_applications" for c in columns)


_ATTRIBUTES = [f.name for f in APPLICATION_SCHEMA if f.name not in NOT_ATTRIBUTES]
_TEXTS = [f.name for f in APPLICATION_SCHEMA if isinstance(f.dataType, T.StringType)]
FEATURE_INFORMATION_VALUE_SQL = (
    f"WITH v AS ({_values_sql(_ATTRIBUTES, _TEXTS, 'TARGET')}), "
    "k AS (SELECT column_name, number, text, count(*) AS n, count(*) FILTER (TARGET = 1) AS d FROM v GROUP BY ALL), "
    "w AS (SELECT *, count(number) OVER c AS kinds, sum(n) FILTER (number IS NOT NULL) OVER c AS filled, "
    "sum(n) FILTER (number IS NOT NULL) OVER (PARTITION BY column_name ORDER BY number NULLS FIRST) AS upto FROM k "
    "WINDOW c AS (PARTITION BY column_name)), "
    "b AS (SELECT column_name, CASE WHEN number IS NULL THEN text WHEN kinds <= 10 THEN number::VARCHAR "
    "ELSE ceil(10 * upto / filled)::VARCHAR END AS value, sum(d) AS d, sum(n) - sum(d) AS g FROM w GROUP BY ALL), "
    "r AS (SELECT column_name, (d + 0.5) / nullif(sum(d) OVER c, 0) AS p, (g + 0.5) / nullif(sum(g) OVER c, 0) AS q "
    "FROM b WINDOW c AS (PARTITION BY column_name)) "
    "SELECT column_name, count(*)::BIGINT AS groups, sum((p - q) * ln(p / q)) AS information_value FROM r GROUP BY 1")
FEATURE_DRIFT_REPORT_SQL = (
    f"WITH v AS ({_values_sql(FEATURES, TEXT_FEATURES, 'APPLIED_AT')}), "
    "m AS (SELECT column_name, number, text, date_trunc('month', APPLIED_AT AT TIME ZONE 'UTC')::DATE AS month FROM v), "
    "t AS (SELECT column_name, month, count(*) AS n, count(coalesce(number::VARCHAR, text)) AS filled FROM m GROUP BY ALL), "
    "p AS (SELECT a.*, b.month AS base, b.n AS base_n, b.filled AS base_filled FROM t a JOIN t b USING (column_name) "
    "WHERE b.month = (SELECT min(month) FROM t) AND a.month > b.month), "
    "u AS (SELECT p.column_name, p.month, m.number, m.text, "
    "count(*) FILTER (m.month = p.month) / nullif(any_value(filled), 0) AS s, "
    "count(*) FILTER (m.month = p.base) / nullif(any_value(base_filled), 0) AS base_s "
    "FROM p JOIN m ON m.column_name = p.column_name AND m.month IN (p.month, p.base) "
    "WHERE m.number IS NOT NULL OR m.text IS NOT NULL GROUP BY ALL), "
    "c AS (SELECT *, sum(s - base_s) OVER (PARTITION BY column_name, month ORDER BY number) AS gap FROM u), "
    "d AS (SELECT column_name, month, CASE WHEN count(number) > 0 THEN max(abs(gap)) "
    "ELSE sum(abs(s - base_s)) / 2 END AS drift FROM c GROUP BY ALL) "
    "SELECT column_name AS feature, month, n::BIGINT AS n, 1 - filled / n AS null_share, "
    "1 - base_filled / base_n AS base_null_share, drift FROM p LEFT JOIN d USING (column_name, month)")
