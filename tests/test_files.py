"""Reading text and CSV files: line numbering across splits, vectors, CSV."""

from __future__ import annotations

from pyspark.sql import types as T
from lendwise.sources.text import scan_csv, scan_numbered_lines


def _small_splits(spark):
    """Make Spark cut files into many small splits for the duration of a test."""
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    return old


def test_lines_are_numbered_by_file_position_across_splits(spark, scratch_dir):
    lines = [f"line {i}" + (" " if i % 7 == 0 else "") for i in range(3000)] + ["", "last"]
    for name in ("a.txt", "b.txt"):
        with open(f"{scratch_dir}/{name}", "w", newline="") as fh:
            fh.write("\r\n".join(lines))
    old = _small_splits(spark)
    try:
        assert spark.read.text(f"{scratch_dir}/a.txt").rdd.getNumPartitions() > 4
        rows = scan_numbered_lines(spark, f"{scratch_dir}/a.txt", f"{scratch_dir}/b.txt").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for name in ("a.txt", "b.txt"):
        mine = sorted((r.line_id, r.line) for r in rows if r.file_path.endswith(name))
        assert mine == list(enumerate(lines))


def test_csv_infers_types_only_without_a_schema(spark, scratch_dir):
    with open(f"{scratch_dir}/t.csv", "w") as fh:
        fh.write("id,amount,kind\n1,2.5,x\n2,,y\n")
    inferred = scan_csv(spark, f"{scratch_dir}/t.csv")
    assert [f.dataType for f in inferred.schema] == [T.IntegerType(), T.DoubleType(), T.StringType()]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.StringType()),
                           T.StructField("kind", T.StringType())])
    declared = scan_csv(spark, f"{scratch_dir}/t.csv", schema)
    assert [tuple(r) for r in declared.collect()] == [(1, "2.5", "x"), (2, None, "y")]
