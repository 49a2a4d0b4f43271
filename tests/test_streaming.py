"""Streaming jobs on small landed files: results, restarts and late data."""

from __future__ import annotations

from pyspark.sql import functions as F
from lendwise.streaming import landing
from tests.rows import applications_frame, base, ts


def _land(spark, rows, folder):
    applications_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_landing_appends_each_row_once_across_restarts(spark, scratch_dir):
    src, table, ck = f"{scratch_dir}/src", f"{scratch_dir}/table", f"{scratch_dir}/ck"
    first = [base(1), base(1), base(2, APPLIED_AT=ts("2023-10-03 23:59:59"))]
    second = [base(3, APPLIED_AT=ts("2023-10-04 00:00:00"))]
    _land(spark, first, src)
    landing.land_applications(spark, src, table, ck)
    landing.land_applications(spark, src, table, ck)     # nothing new: no duplicates
    _land(spark, second, src)
    landing.land_applications(spark, src, table, ck)
    got = {str(r.applied_date): r.n for r in landing.rows_per_applied_day(spark, table).collect()}
    assert got == {"2023-10-02": 2, "2023-10-03": 1, "2023-10-04": 1}


def _state_operators(query):
    return [operator for progress in query.recentProgress for operator in progress["stateOperators"]]
