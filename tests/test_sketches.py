"""Approximate quantiles and distinct counts checked against exact answers."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from lendwise.plans import sketches, tickers
from tests.compare import duck


def _rank_ok(sorted_values: list[float], value: float, p: float) -> bool:
    """Some 1-based rank of ``value`` lies within 1% of n from ceil(p * n)."""
    n = len(sorted_values)
    lo, hi = bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value)
    target, slack = math.ceil(p * n), 0.01 * n
    return hi >= lo and hi >= target - slack and lo <= target + slack


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root
    return f"{data_root()}/{request.param}"


def test_credit_quantiles_are_within_the_rank_bound(spark, folder):
    values = sorted(r[0] for r in duck(folder).execute(
        "SELECT AMT_CREDIT FROM loan_applications WHERE AMT_CREDIT IS NOT NULL").fetchall())
    got = sketches.approx_credit_quantiles(spark, folder).collect()
    assert [r.p for r in got] == sketches.CREDIT_PROBABILITIES
    assert all(_rank_ok(values, r.value, r.p) for r in got)


def test_income_medians_are_within_the_rank_bound(spark, folder):
    groups = defaultdict(list)
    for key, income in duck(folder).execute(
            "SELECT NAME_EDUCATION_TYPE, AMT_INCOME_TOTAL FROM loan_applications "
            "WHERE AMT_INCOME_TOTAL IS NOT NULL").fetchall():
        groups[key].append(income)
    got = {r.NAME_EDUCATION_TYPE: r for r in sketches.approx_income_median_by_education(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        assert got[key].n == len(values)
        assert _rank_ok(values, got[key].median_income, 0.5)


def test_distinct_ids_per_day_are_within_five_percent(spark, folder):
    exact = {d: (n, ids) for d, n, ids in duck(folder).execute(
        "SELECT CAST(APPLIED_AT AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT SK_ID_CURR) "
        "FROM loan_applications GROUP BY 1").fetchall()}
    got = {r.applied_date: (r.n, r.approx_ids) for r in
           sketches.approx_distinct_applicants_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[d][1] - ids) <= 0.05 * ids for d, (n, ids) in exact.items())
    assert all(got[d][0] == n for d, (n, ids) in exact.items())
    assert close >= 0.95 * len(exact)


def test_distinct_lines_per_file_are_within_five_percent(spark, folder):
    exact = {f: (n, d) for f, n, d in duck(folder).execute(
        "SELECT file_name, count(*), count(DISTINCT line) FROM ticker_lines GROUP BY 1").fetchall()}
    got = {r.file_name: (r.n_lines, r.approx_distinct) for r in tickers.approx_distinct_tickers(spark, folder).collect()}
    assert set(got) == set(exact)
    for f, (n, d) in exact.items():
        assert got[f][0] == n and abs(got[f][1] - d) <= 0.05 * d
