"""Jobs over the one-column extracts: ``Target.txt`` labels and
``Weekday.txt`` weekday names, one value per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.columns import canonical_int, clean_weekday
from lendwise.operators.aggregates import frequency_ranking
from lendwise.sources.sinks import write_key_value
from lendwise.sources.tables import EXTRACT_LINES, read_table
from lendwise.sources.text import scan_lines, scan_numbered_lines

TARGET_FILE, WEEKDAY_FILE = "Target.txt", "Weekday.txt"


def _file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, EXTRACT_LINES).where(F.col("file_name") == F.lit(name))


def canonical_labels(lines: DataFrame) -> DataFrame:
    """``line_id, line, valid, label`` of label lines.

    A line is valid when it is an optional sign and ASCII digits whose value
    fits a signed 32-bit integer; its label then drops the plus sign and
    leading zeros (``'-0'`` gives ``'0'``).
    """
    label = canonical_int("line")
    return lines.select("line_id", "line", label.isNotNull().alias("valid"), label.alias("label"))


def count_labels(labelled: DataFrame) -> DataFrame:
    """Lines per label in text order, with the null label of invalid lines last."""
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("label").asc_nulls_last())


def _write_label_count(labelled: DataFrame, out: str, quarantine: str) -> None:
    labelled.where(~F.col("valid")).select("line_id", "line").write.mode("errorifexists").parquet(quarantine)
    write_key_value(count_labels(labelled.where("valid")), "label", "n", out)


def target_line_canonicalization(spark: SparkSession, folder: str) -> DataFrame:
    """Each label line with its validity and canonical integer text."""
    return canonical_labels(_file(spark, folder, TARGET_FILE))


def target_label_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per canonical label, invalid lines counted under a null label."""
    return count_labels(target_line_canonicalization(spark, folder))


def write_target_label_count(spark: SparkSession, folder: str, out: str, quarantine: str) -> None:
    """Write ``label<TAB>count`` lines and set invalid lines aside with their ids."""
    _write_label_count(target_line_canonicalization(spark, folder), out, quarantine)


def count_label_file(spark: SparkSession, labels: str, out: str, quarantine: str) -> None:
    """:func:`write_target_label_count` of a text file with one label per line."""
    _write_label_count(canonical_labels(scan_numbered_lines(spark, labels)), out, quarantine)


def weekday_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per raw weekday value, busiest first, ties in binary order."""
    return frequency_ranking(_file(spark, folder, WEEKDAY_FILE), "line", "value")


def write_weekday_count(spark: SparkSession, folder: str, out: str) -> None:
    """Write ``value<TAB>count`` lines in ranking order."""
    write_key_value(weekday_count(spark, folder), "value", "n", out)


def count_weekday_file(spark: SparkSession, weekdays: str, out: str) -> None:
    """:func:`write_weekday_count` of a text file with one weekday per line."""
    write_key_value(frequency_ranking(scan_lines(spark, weekdays), "line", "value"), "value", "n", out)


def reconcile_extracts(labels: DataFrame, weekdays: DataFrame, apps: DataFrame) -> DataFrame:
    """Lines of the label and weekday extracts against the application table's rows, per value.

    ``labels`` and ``weekdays`` have a ``line`` column; header lines are
    ignored.  Shares are of the column's lines or rows.
    """
    def tally(rows: DataFrame, column: str, value, side: str) -> DataFrame:
        return (rows.groupBy(F.lit(column).alias("column_name"), value.alias("value"))
                .agg(F.count(F.lit(1)).alias(side)))

    target, weekday = "TARGET", "WEEKDAY_APPR_PROCESS_START"
    in_files = (tally(labels.where(F.col("line") != target), target, canonical_int("line"), "n_file")
                .unionByName(tally(weekdays.where(F.col("line") != weekday), weekday, clean_weekday("line"), "n_file")))
    in_table = (tally(apps, target, F.col(target).cast("string"), "n_table")
                .unionByName(tally(apps, weekday, clean_weekday(weekday), "n_table")))
    both = (in_files.unionByName(in_table, allowMissingColumns=True).groupBy("column_name", "value")
            .agg(*[F.coalesce(F.sum(n), F.lit(0).cast("long")).alias(n) for n in ("n_file", "n_table")]))
    totals = both.groupBy("column_name").agg(F.sum("n_file").alias("_file"), F.sum("n_table").alias("_table"))
    return both.join(totals, "column_name").select(
        "column_name", "value", "n_file", "n_table", F.try_divide("n_file", "_file").alias("share_file"),
        F.try_divide("n_table", "_table").alias("share_table"))


def reconcile_extract_files(spark: SparkSession, labels: str, weekdays: str, apps: DataFrame) -> DataFrame:
    """:func:`reconcile_extracts` of two text files with one value per line."""
    return reconcile_extracts(scan_lines(spark, labels, line_end="\n"), scan_lines(spark, weekdays, line_end="\n"), apps)


_VALID = "regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL"

TARGET_LINE_CANONICALIZATION_SQL = (
    f"SELECT line_id, line, coalesce({_VALID}, false) AS valid, "
    f"CASE WHEN {_VALID} THEN CAST(TRY_CAST(line AS INTEGER) AS VARCHAR) END AS label "
    "FROM extract_lines WHERE file_name = 'Target.txt'")
TARGET_LABEL_COUNT_SQL = (
    f"SELECT CASE WHEN {_VALID} THEN CAST(TRY_CAST(line AS INTEGER) AS VARCHAR) END AS label, "
    "count(*)::BIGINT AS n FROM extract_lines WHERE file_name = 'Target.txt' GROUP BY 1 "
    "ORDER BY label NULLS LAST")
WEEKDAY_COUNT_SQL = (
    "SELECT line AS value, count(*)::BIGINT AS n FROM extract_lines WHERE file_name = 'Weekday.txt' "
    "GROUP BY 1 ORDER BY n DESC, value")
