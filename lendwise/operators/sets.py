"""Set operations on bags of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_distinct(*frames: DataFrame, ordered: bool = True) -> DataFrame:
    """Set union of the given frames, compared as exact values.

    ``distinct`` aggregates partially before its shuffle, so a line repeated
    many times costs one row per partition.  With ``ordered`` the result is
    sorted in binary (code point) order.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out = out.distinct()
    if ordered:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in out.columns])
    return out


def counts_per_source(df: DataFrame, value: str, source: str, sources: list[str]) -> DataFrame:
    """Occurrences of each value in each named source, as ``n_<i>`` columns."""
    return df.groupBy(value).agg(*[
        F.count(F.when(F.col(source) == F.lit(s), 1)).alias(f"n_{i}") for i, s in enumerate(sources)])
