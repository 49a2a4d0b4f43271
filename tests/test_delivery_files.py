"""Delivered files, made up for the tests: complete, cut short, sent again and with bad records."""

from __future__ import annotations

from lendwise.plans.delivery_files import COLUMNS, load_delivery_files
from lendwise.sources.tables import LINE_SCHEMA

HEADER = ",".join(COLUMNS)


def record(key: str, target: str = "0", credit: str = "100.5", kind: str = "Trade 1") -> str:
    return f"{key},{target},Cash loans,,{credit},{kind},2023-09-01 08:00:00,2023-09-01 09:00:00.000001"


def test_files_load_whole_or_not_at_all(spark, scratch_dir):
    bad = [record("x1"), record("3", target="2"), record("3", credit="0.0"), record("3", credit="1e5"), record("3") + ",more",
           record("1" * 19), record("3").rsplit(",", 1)[0], record("3", kind='"open')]
    files = {
        "a": [HEADER, record("1"), "  ", record("01", kind='"Trade, ""fine"" goods"'), "# a remark", record("2"), "#rows=3", ""],
        "b": [HEADER, record("7"), record("8"), "#rows=3"],          # one record got lost
        "c": [HEADER, record("1"), *bad, record("9"), f"#rows={len(bad) + 2}"],
        "again": [HEADER, record("1"), record("2"), "#rows=2"],
        "cut": [HEADER, record("5"), "6,0,Cash"],
        "header only": [HEADER, "#rows=0"],
        "blank": [" ", ""],
    }
    rows = [(i, name, line) for i, (name, line) in enumerate((name, line) for name, lines in files.items() for line in lines)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA).repartition(5)
    report = load_delivery_files(lines, *[f"{scratch_dir}/{part}" for part in ("table", "quarantine", "incomplete")])
    assert {tuple(r) for r in report.collect()} == {
        ("a", True, 3, 3, 2), ("b", False, 2, 0, 0), ("c", True, 10, 2, 1), ("again", True, 2, 2, 0),
        ("cut", False, 2, 0, 0), ("header only", True, 0, 0, 0), ("blank", False, 0, 0, 0)}
    table = spark.read.parquet(f"{scratch_dir}/table")
    assert {r.ORGANIZATION_TYPE for r in table.where("file_name = 'a'").collect()} == {"Trade 1", 'Trade, "fine" goods'}
    assert sorted(r.line for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()) == sorted(bad)
    aside = spark.read.parquet(f"{scratch_dir}/incomplete")
    assert {r.file_name: r["count"] for r in aside.groupBy("file_name").count().collect()} == {"b": 4, "cut": 3, "blank": 2}
