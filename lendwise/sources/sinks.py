"""Writers for text lines, key/value lines and CSV files.

Ordered results keep their order on disk: Spark's global sort range-
partitions the rows, and part files are numbered in that order.  Only a
result of bounded size should be written as one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import col_


def write_lines(df: DataFrame, line: str | Column, path: str, single_file: bool = False,
                mode: str = "errorifexists") -> None:
    """Write one text line per row; refuses an existing folder by default."""
    out = df.select(col_(line).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def write_key_value(df: DataFrame, key: str | Column, value: str | Column | None, path: str,
                    single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines; an empty or missing value leaves the tab.

    Uses the text writer, not CSV, so spaces and empty values stay as they are.
    """
    v = F.lit("") if value is None else F.coalesce(col_(value).cast("string"), F.lit(""))
    line = F.concat(F.coalesce(col_(key).cast("string"), F.lit("")), F.lit("\t"), v)
    write_lines(df, line, path, single_file=single_file, mode=mode)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write CSV with a header line and no index column."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", True).csv(path)
