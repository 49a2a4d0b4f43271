"""Small application rows for tests: named fields set, every other column null.

All ids, amounts and dates are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from lendwise.sources.tables import APPLICATION_SCHEMA


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def application(**fields) -> tuple:
    names = APPLICATION_SCHEMA.fieldNames()
    unknown = set(fields) - set(names)
    if unknown:
        raise KeyError(sorted(unknown))
    return tuple(fields.get(n) for n in names)


def applications_frame(spark, rows: list[dict]):
    return spark.createDataFrame([application(**r) for r in rows], APPLICATION_SCHEMA)


def base(i: int, **more) -> dict:
    row = dict(SK_ID_CURR=i, TARGET=0, AMT_CREDIT=100_000.0, AMT_INCOME_TOTAL=50_000.0, DAYS_BIRTH=-12_000,
               APPLIED_AT=ts("2023-10-02 09:00:00"), RECEIVED_AT=ts("2023-10-02 09:05:00"),
               WEEKDAY_APPR_PROCESS_START="MONDAY")
    row.update(more)
    return row
