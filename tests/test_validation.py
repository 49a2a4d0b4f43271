"""Backtest, calibration, portfolio history, applicant summaries and misspelt lines on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from lendwise.plans import applicants, exposure, tickers
from tests.rows import applications_frame, base, ts


@pytest.fixture()
def table(spark, scratch_dir):
    numbers = itertools.count()

    def write(rows: list[dict]) -> str:
        folder = f"{scratch_dir}/{next(numbers)}"
        applications_frame(spark, rows).write.parquet(f"{folder}/loan_applications.parquet")
        return folder

    return write


def complete(i: int, month: int, **more) -> dict:
    """A row with all model features."""
    return base(i, APPLIED_AT=ts(f"2023-{month:02}-10 09:00:00"), TARGET=int(i % 7 == 0), NAME_EDUCATION_TYPE="ab"[i % 2],
                FLAG_CONT_MOBILE=1, AMT_CREDIT=1000.0 * (i % 13), NAME_INCOME_TYPE="xyz"[i % 3], CNT_CHILDREN=i % 4,
                FLAG_OWN_CAR="Y", FLAG_OWN_REALTY="N", NAME_HOUSING_TYPE="h", OBS_30_CNT_SOCIAL_CIRCLE=float(i % 5)) | more


def test_month_ends_show_what_was_known_then(spark, table):
    october, november = dict(APPLIED_AT=ts("2023-10-05 00:00:00")), dict(RECEIVED_AT=ts("2023-12-01 00:00:00"))
    folder = table([base(1, AMT_CREDIT=10.0, **october), base(1, AMT_CREDIT=10.0, **october),
                    base(1, AMT_CREDIT=99.0, TARGET=1, **october, **november),
                    base(2, AMT_CREDIT=None, AMT_INCOME_TOTAL=None, APPLIED_AT=ts("2023-11-30 23:59:59"), RECEIVED_AT=ts("2023-11-30 23:59:59"))])
    got = {tuple(row) for row in exposure.portfolio_as_known(spark, folder).collect()}
    first, second = dt.date(2023, 10, 1), dt.date(2023, 11, 1)
    assert got == {(dt.date(2023, 10, 31), first, 1, 50_000.0, 10.0, 0),
                   (dt.date(2023, 11, 30), first, 1, 50_000.0, 10.0, 0), (dt.date(2023, 11, 30), second, 1, 0.0, 0.0, 0),
                   (dt.date(2023, 12, 31), first, 1, 50_000.0, 99.0, 1), (dt.date(2023, 12, 31), second, 1, 0.0, 0.0, 0)}
    assert exposure.portfolio_as_known(spark, table([])).collect() == []
    assert [tuple(row) for row in exposure.monthly_credit_exposure(spark, table([])).collect()] == [("total", None, None, 0, 0.0, 0.0)]


def test_applicants_of_a_period_count_once(spark, table):
    days = ["2023-10-01", "2023-10-02", "2023-10-08", "2023-11-01"]  # a Sunday, Monday, Sunday and Wednesday
    folder = table([base(i, APPLIED_AT=ts(f"{day} 12:00:00")) for day in days for i in (1, 2)] + [base(3, APPLIED_AT=ts("2023-10-08 01:00:00"))])
    got = {(row.level, str(row.period_start)): (row.records, row.applicants)
           for row in applicants.distinct_applicants_by_period(spark, folder).collect()}
    assert got == {("week", "2023-09-25"): (2, 2), ("week", "2023-10-02"): (5, 3), ("week", "2023-10-30"): (2, 2),
                   ("month", "2023-10-01"): (7, 3), ("month", "2023-11-01"): (2, 2), ("all", "None"): (9, 3)}
    assert [tuple(row) for row in applicants.distinct_applicants_by_period(spark, table([])).collect()] == [("all", None, 0, 0)]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, left = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def test_every_pair_one_letter_apart_is_found_once(spark):
    rng = random.Random(5)
    texts = {"".join(rng.choice("abé😀") for _ in range(rng.randint(0, 5))) for _ in range(260)}
    left, right = (sorted(text for text in texts if hash_side(text) == side) for side in (0, 1))
    frames = [spark.createDataFrame([(text, "c") for text in side], "text string, code string") for side in (left, right)]
    got = sorted((row.a.text, row.b.text) for row in tickers.one_letter_apart(*frames, "text", "code").collect())
    assert got == sorted((a, b) for a in left for b in right if a and b and edit_distance(a, b) == 1)


def hash_side(text: str) -> int:
    return sum(map(ord, text)) // 3 % 2
