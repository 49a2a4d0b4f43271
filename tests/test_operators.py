"""Hand-made edge cases for the operators: ties, nulls, dirty text, bands.

All inputs are made up for the tests, the dirty text deliberately so.
"""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.columns import canonical_int, euclidean
from lendwise.operators.aggregates import frequency_ranking, group_share, histogram
from lendwise.operators.ranking import top_k
from lendwise.operators.sets import union_distinct


def test_frequency_ranking_breaks_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in "bacbcac"], "v string")
    got = [tuple(r) for r in frequency_ranking(df, "v").collect()]
    assert got == [("c", 3), ("a", 2), ("b", 2)]


def test_histogram_truncates_toward_zero_and_keeps_null_band(spark):
    values = [-10000.0, -1.0, 0.0, 9999.99, 10000.0, 30000.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.bin_lo: r.n for r in histogram(df, "x", 10_000).collect()}
    assert got == {-10000: 1, 0: 3, 10000: 1, 30000: 1, None: 1}


def test_group_share_counts_the_filtered_cohort(spark):
    rows = [("M", 0), ("M", 0), ("M", 1), ("M", None), ("F", 0), ("m", 0)]
    df = spark.createDataFrame(rows, "g string, c int")
    got = {r.c: r.share for r in group_share(df, "c", F.col("g") == "M").collect()}
    assert got == {0: 0.5, 1: 0.25, None: 0.25}


def test_top_and_bottom_k_break_ties_and_skip_nothing(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, -2), (5, None)], "id int, s int")
    top = [r.id for r in top_k(df, [F.col("s").desc_nulls_last(), F.col("id")], 2).collect()]
    bottom = [r.id for r in top_k(df, [F.col("s").asc_nulls_last(), F.col("id")], 2).collect()]
    nulls_first = [r.id for r in top_k(df, [F.col("s").asc_nulls_first(), F.col("id")], 2).collect()]
    assert (top, bottom, nulls_first) == ([1, 2], [4, 1], [5, 4])


def test_union_distinct_is_exact_and_binary_ordered(spark):
    a = spark.createDataFrame([("2 X",), ("10 X",), ("2 X",)], "line string")
    b = spark.createDataFrame([("2 X",), ("2 x",)], "line string")
    assert [r.line for r in union_distinct(a, b).collect()] == ["10 X", "2 X", "2 x"]
    again = union_distinct(union_distinct(a, b), b, a)
    assert [r.line for r in again.collect()] == ["10 X", "2 X", "2 x"]


@pytest.mark.parametrize("text,want", [("+007", "7"), ("-0", "0"), (" 1", None), ("1.0", None),
                                       ("", None), ("2147483648", None), ("1\r", None)])
def test_canonical_int(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(canonical_int("t").alias("c")).first().c
    assert got == want


def test_canonical_int_strict_fails_the_job(spark):
    df = spark.createDataFrame([("1",), ("x",)], "t string")
    with pytest.raises(Exception, match="not an integer"):
        df.select(canonical_int("t", strict=True)).collect()


def test_euclidean_on_all_and_on_some_dimensions(spark):
    df = spark.createDataFrame([([12.0, 3.0, 4.0, 0.0, 0.0, 0.0, 0.0],)], "v array<double>")
    a = [F.get("v", i) for i in range(7)]
    zero = [F.lit(0.0)] * 7
    row = df.select(euclidean(a, zero).alias("all"), euclidean(a[1:], zero[1:]).alias("tail")).first()
    assert (row.all, row.tail) == (13.0, 5.0)


def _points(spark):
    train = spark.createDataFrame([(i, [float(x)], lab) for i, (x, lab) in
                                   enumerate([(1, "b"), (2, "a"), (3, "b"), (8, "a"), (9, "a")])],
                                  "train_id long, features array<double>, label string")
    queries = spark.createDataFrame([(0, [0.0])], "row_id long, features array<double>")
    return train, queries


def test_lines_keep_blanks_and_trailing_spaces(spark, scratch_dir):
    from lendwise.sources.text import scan_lines
    path = f"{scratch_dir}/a.txt"
    with open(path, "wb") as fh:
        fh.write(b"1 X\r\n1 X \r\n\r\n2 Y")
    got = [r.line for r in scan_lines(spark, path).collect()]
    assert got == ["1 X", "1 X ", "", "2 Y"]


def test_key_value_lines_keep_the_tab(spark, scratch_dir):
    from lendwise.sources.sinks import write_key_value
    df = spark.createDataFrame([("1 X ",)], "k string")
    write_key_value(df, "k", None, f"{scratch_dir}/out", single_file=True)
    text = "".join(r.value + "\n" for r in spark.read.text(f"{scratch_dir}/out").collect())
    assert text == "1 X \t\n"
