"""Row digests and version folds on made-up rows that differ in little."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendwise.operators.versions import counted_versions, distinct_rows
from lendwise.plans import dedup
from tests.rows import applications_frame, base


def test_digests_tell_rows_apart_as_whole_rows_do(spark):
    rows = [(1, None, "a", 0.0), (1, "a", None, 0.0), (1, "a", None, -0.0), (1, "", "a", 0.0), (1, None, "a", None),
            (1, "ab", "c", float("nan")), (1, "a", "bc", float("nan")), (1, "a", "bc", float("nan")), (None, None, None, None)]
    df = spark.createDataFrame(rows, "id long, x string, y string, z double")
    found = sorted(r.copies for r in counted_versions(df, ["id"]).collect())
    assert found == sorted(r.copies for r in distinct_rows(df).collect()) == [1, 1, 1, 1, 1, 2, 2]


def test_version_folds_shuffle_no_unreported_columns(spark, scratch_dir):
    rows = [base(1), base(1), base(1, CODE_GENDER="F"), base(2)]
    applications_frame(spark, rows).write.parquet(f"{scratch_dir}/loan_applications.parquet")
    for job in (dedup.application_exact_dedup, dedup.application_latest_version, dedup.duplicate_delivery_report):
        found = job(spark, scratch_dir)
        plan = found._jdf.queryExecution().executedPlan().toString()
        keys = [line.split("keys=[")[1].split("functions=")[0] for line in plan.splitlines() if "keys=[" in line]
        assert keys and not any("CODE_GENDER" in line for line in keys)
        assert found.agg(F.sum("copies")).first()[0] == (3 if job is dedup.duplicate_delivery_report else 4)
