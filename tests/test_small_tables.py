"""Jobs over a few hand-made applications, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from lendwise.plans import dedup, exposure, features, models
from tests.rows import applications_frame, base, ts


@pytest.fixture()
def table(spark, scratch_dir):
    def write(rows: list[dict]) -> str:
        applications_frame(spark, rows).write.parquet(f"{scratch_dir}/loan_applications.parquet")
        return scratch_dir
    return write


def test_each_version_is_valid_until_the_next(spark, table):
    first, second = ts("2023-10-02 09:05:00"), ts("2023-10-05 00:00:00")
    folder = table([base(1), base(1), base(1, AMT_INCOME_TOTAL=None), base(1, RECEIVED_AT=second, AMT_CREDIT=None), base(2)])
    got = sorted(tuple(r) for r in dedup.application_version_history(spark, folder).collect())
    first, second = (t.replace(tzinfo=None) for t in (first, second))
    assert [(i, v, a, b) for i, v, a, b, _, _ in got] == [(1, 1, first, second), (1, 2, second, None), (2, 1, first, None)]
    assert [r[4:] for r in got] == [(50_000.0, 100_000.0), (50_000.0, None), (50_000.0, 100_000.0)]


def test_exposure_counts_each_application_as_last_received(spark, table):
    november = dict(APPLIED_AT=ts("2023-11-01 00:00:00"), NAME_CONTRACT_TYPE=None, AMT_CREDIT=None)
    folder = table([base(1, NAME_CONTRACT_TYPE="Cash loans"), base(2, NAME_CONTRACT_TYPE=" cash LOANS ", TARGET=1),
                    base(2, NAME_CONTRACT_TYPE="old", RECEIVED_AT=ts("2023-10-02 09:01:00")), base(3, **november)])
    got = {tuple(r) for r in exposure.monthly_credit_exposure(spark, folder).collect()}
    october, november = dt.date(2023, 10, 1), dt.date(2023, 11, 1)
    assert got == {("type", october, "cash loans", 2, 200_000.0, 100_000.0), ("type", november, None, 1, 0.0, 0.0),
                   ("month", october, None, 2, 200_000.0, 100_000.0), ("month", november, None, 1, 0.0, 0.0),
                   ("total", None, None, 3, 200_000.0, 100_000.0)}


def test_drift_is_zero_for_equal_and_one_for_disjoint_months(spark, table):
    later = dict(APPLIED_AT=ts("2023-11-05 00:00:00"))
    folder = table([base(1, FLAG_OWN_CAR="Y"), base(2, FLAG_OWN_CAR="N"),
                    base(3, FLAG_OWN_CAR="Y", AMT_INCOME_TOTAL=60_000.0, **later), base(4, AMT_INCOME_TOTAL=None, **later)])
    got = {r.feature: r for r in features.feature_drift_report(spark, folder).collect()}
    assert len(got) == 10 and {r.month for r in got.values()} == {dt.date(2023, 11, 1)}
    assert got["AMT_CREDIT"].drift == 0.0 and got["AMT_INCOME_TOTAL"].drift == 1.0
    assert (got["FLAG_OWN_CAR"].drift, got["FLAG_OWN_CAR"].null_share, got["FLAG_OWN_CAR"].base_null_share) == (0.5, 0.5, 0.0)
    assert got["CNT_CHILDREN"].drift is None


def test_information_value_by_value_and_by_tenth(spark, table):
    folder = table([base(i, TARGET=i % 2, CODE_GENDER="F" if i % 2 else "M", AMT_CREDIT=float(i)) for i in range(20)])
    got = {r.column_name: r for r in features.feature_information_value(spark, folder).collect()}
    assert got["CODE_GENDER"].groups == 2
    assert got["CODE_GENDER"].information_value == pytest.approx(2 * math.log(10.5 / 0.5))
    assert (got["AMT_CREDIT"].groups, got["AMT_CREDIT"].information_value) == (10, 0.0)
    assert (got["OWN_CAR_AGE"] if "OWN_CAR_AGE" in got else got["CNT_CHILDREN"]).groups == 1


def test_information_value_lists_every_column_of_an_empty_table(spark, table):
    rows = features.feature_information_value(spark, table([])).collect()
    assert len(rows) > 50 and {(row.groups, row.information_value) for row in rows} == {(0, None)}


def test_threshold_table_runs_from_the_highest_score_down(spark):
    scores = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.1)], "TARGET int, score double")
    got = [tuple(r) for r in models.threshold_table(scores).orderBy("step").collect()]
    assert got == [(1, 0.9, 2, 1, 0.5, 0.5), (2, 0.5, 3, 2, 2 / 3, 1.0), (3, 0.1, 5, 2, 0.4, 1.0)]
    assert {r.recall for r in models.threshold_table(scores.where("TARGET = 0")).collect()} == {None}
