"""Physical plans: no row-at-a-time Python, top-k without a full sort,
partial aggregation before shuffles, and pruned, filtered scans."""

from __future__ import annotations

import inspect

import pytest

from lendwise.plans import ( profiles, reports
                            )


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_top_k_plans_without_a_global_sort(spark, sf0001):
    text = plan_text(reports.credit_income_extremes(spark, sf0001))
    nodes = [ln for ln in text.splitlines() if ln.startswith("(") and "TakeOrderedAndProject" in ln]
    assert len(nodes) == 2
    assert "rangepartitioning" not in text


def test_skewed_key_aggregates_before_the_shuffle(spark, sf0001):
    text = plan_text(profiles.default_rate_by_organization(spark, sf0001))
    # Node details are numbered from the scan upwards.
    blocks = {int(b.split(")", 1)[0]): b for b in text.split("\n(")[1:] if b[:1].isdigit()}
    partial = min(n for n, b in blocks.items() if "partial_count" in b)
    shuffle = min(n for n, b in blocks.items() if "hashpartitioning(ORGANIZATION_TYPE" in b)
    assert partial < shuffle


def test_scans_read_only_needed_columns_and_push_filters(spark, sf0001):
    text = plan_text(reports.income_per_age_day_ranking(spark, sf0001))
    schema = text[text.index("ReadSchema:"):].splitlines()[0]
    assert "AMT_CREDIT" not in schema and "DAYS_BIRTH" in schema and "AMT_INCOME_TOTAL" in schema
    histogram = plan_text(reports.credit_histogram(spark, sf0001))
    assert "ReadSchema: struct<AMT_CREDIT:double>" in histogram
    extremes = plan_text(reports.credit_income_extremes(spark, sf0001))
    assert "PushedFilters: [IsNotNull(AMT_CREDIT), IsNotNull(AMT_INCOME_TOTAL)]" in extremes


def test_share_total_reuses_the_count_shuffle(spark, sf0001):
    df = profiles.male_children_share(spark, sf0001)
    df.collect()
    text = plan_text(df)
    assert "Subquery" in text and "ReusedExchange" in text
    assert sum(1 for ln in text.splitlines() if ln.startswith("(") and "Scan parquet" in ln) >= 1
