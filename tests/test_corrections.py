"""Correction alerts over made-up versions of applications, landed in several runs."""

from __future__ import annotations

from datetime import timedelta

from lendwise.streaming import corrections
from tests.rows import applications_frame, base, ts

START = ts("2023-10-02 09:00:00")


def version(i: int, hours: float, income: float | None = 5.0, credit: float | None = 7.0) -> dict:
    return base(i, RECEIVED_AT=START + timedelta(hours=hours), AMT_INCOME_TOTAL=income, AMT_CREDIT=credit)


def test_silent_applications_are_forgotten_and_none_needs_a_python_call(spark):
    first = corrections.judge_versions(applications_frame(spark, [version(1, 0), version(2, 0), version(2, 800)]))
    # 1 has been silent for too long: its old record, delivered again with another amount, changes nothing.
    found = corrections.judge_versions(applications_frame(spark, [version(1, 0, 9.0), version(2, 801, 6.0)]), first)
    assert "Pandas" not in found._jdf.queryExecution().executedPlan().toString()
    hours = "timestampdiff(HOUR, timestamp'2023-10-02 09:00:00', timestamp_micros(received))"
    assert {tuple(r) for r in found.selectExpr("SK_ID_CURR", hours, "corrections").collect()} == {(2, 0, 0), (2, 800, 0), (2, 801, 1)}
