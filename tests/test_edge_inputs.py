"""Inputs that are empty, malformed or constant.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lendwise.plans.ingest import ingest_application_csv, write_application_csv
from lendwise.plans.reports import income_outlier_report
from lendwise.sources.tables import APPLICATION_SCHEMA


def _applications(spark, rows: list[dict]):
    base = {"TARGET": 0, "AMT_CREDIT": 1000.0, "DAYS_BIRTH": -9000, "APPLIED_AT": dt.datetime(2023, 9, 1, 12)}
    return spark.createDataFrame([[(base | row).get(name) for name in APPLICATION_SCHEMA.names] for row in rows],
                                 APPLICATION_SCHEMA)


def test_equal_incomes_are_no_outliers(spark, scratch_dir):
    rows = [{"SK_ID_CURR": i, "AMT_INCOME_TOTAL": 10.21, "NAME_INCOME_TYPE": "Working"} for i in range(7)]
    _applications(spark, rows).write.parquet(f"{scratch_dir}/loan_applications.parquet")
    assert income_outlier_report(spark, scratch_dir).count() == 0


def test_csv_ingest_keeps_line_breaks_and_empty_text_and_sets_unreadable_rows_aside(spark, scratch_dir):
    texts = {1: "two\nlines", 2: "", 3: None, 4: 'a "quoted", \\ value', 5: "plain"}
    written = _applications(spark, [{"SK_ID_CURR": i, "ORGANIZATION_TYPE": text} for i, text in texts.items()])
    # One row in which the income is not a number.
    spoilt = written.where("SK_ID_CURR = 5").withColumn("SK_ID_CURR", F.lit(6)).withColumn("AMT_INCOME_TOTAL", F.lit("much"))
    write_application_csv(written, f"{scratch_dir}/landing/a")
    write_application_csv(spoilt, f"{scratch_dir}/landing/b")
    counts = ingest_application_csv(spark, f"{scratch_dir}/landing/*", f"{scratch_dir}/table", f"{scratch_dir}/quarantine")
    assert dict(map(tuple, counts.collect())) == {"valid": 5, "unreadable_value": 1}
    table = spark.read.parquet(f"{scratch_dir}/table")
    assert {row["SK_ID_CURR"]: row["ORGANIZATION_TYPE"] for row in table.collect()} == texts
    assert "much" in spark.read.parquet(f"{scratch_dir}/quarantine").first()["_unreadable_row"]
