"""CSV ingest with quarantine, and the versioned application table."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from lendwise.plans.ingest import ingest_application_csv, write_application_csv
from tests.rows import applications_frame, base, ts


def _landing_rows():
    return [
        base(1, CODE_GENDER=" M"),
        base(1, CODE_GENDER=" M"),                 # an identical re-delivery counts twice
        base(None),                                 # missing id
        base(2, TARGET=2),                          # bad target
        base(3, TARGET=None),                       # bad target
        base(4, AMT_CREDIT=None),                   # missing credit
        base(5, AMT_CREDIT=0.0),                    # bad credit
        base(6, DAYS_BIRTH=5),                      # bad age
        base(7, DAYS_BIRTH=None, AMT_CREDIT=-1.0),  # first failing rule wins: bad credit
        base(8, ORGANIZATION_TYPE="a, b"),
    ]


def test_ingest_splits_valid_and_quarantined_rows(spark, scratch_dir):
    write_application_csv(applications_frame(spark, _landing_rows()), f"{scratch_dir}/csv")
    counts = ingest_application_csv(spark, f"{scratch_dir}/csv", f"{scratch_dir}/t", f"{scratch_dir}/q")
    got = {r.status: r.n for r in counts.collect()}
    assert got == {"valid": 3, "missing_id": 1, "bad_target": 2, "missing_credit": 1, "bad_credit": 2,
                   "bad_age": 1}
    table = spark.read.parquet(f"{scratch_dir}/t")
    assert sorted(r.CODE_GENDER or "" for r in table.collect()) == ["", " M", " M"]
    assert table.where(F.col("SK_ID_CURR") == 8).first().ORGANIZATION_TYPE == "a, b"
    assert table.first().RECEIVED_AT == ts("2023-10-02 09:05:00").replace(tzinfo=None)
    quarantine = spark.read.parquet(f"{scratch_dir}/q")
    assert quarantine.where(F.col("SK_ID_CURR") == 7).first().reason == "bad_credit"


def _versions():
    early = [base(1), base(1), base(2), base(3, AMT_INCOME_TOTAL=1.0)]
    late = [base(2, RECEIVED_AT=ts("2023-12-05 00:00:00"), AMT_INCOME_TOTAL=60_000.0),
            base(3, AMT_INCOME_TOTAL=2.0),           # same receipt time: larger income wins
            base(1), base(4)]
    return early, late
