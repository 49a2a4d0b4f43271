"""Versions of keyed records: exact copies, distinct versions, latest version.

All three start from the distinct whole rows with their copy counts.  Where
only a few columns are wanted, a 128-bit digest stands for the rest of the row,
so that wide rows are neither held in memory nor moved.  That first aggregate
shuffles on every distinct row, which spreads even a key holding a third of all
rows evenly, and identical copies collapse in the map-side partial aggregate.  The per-key step then aggregates at most one
row per distinct version, again partially before its shuffle; no step
gathers a key's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct whole row (nulls equal to nulls) with its count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


DIGEST = ["digest_1", "digest_2"]


def row_digest(df: DataFrame) -> list[Column]:
    """A 128-bit digest of each whole row as two long columns: equal rows, nulls equal to nulls, have equal digests.

    For columns of plain values, not arrays or structs.
    """
    # The hash passes over nulls, so their places are hashed too.
    values = [*(F.col(c) for c in df.columns), F.array(*[F.col(c).isNull() for c in df.columns])]
    return [F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in enumerate(DIGEST)]


def counted_versions(df: DataFrame, columns: list[str], copies: str = "copies") -> DataFrame:
    """``columns`` of each distinct whole row, its digest and its count; other columns don't move."""
    return df.groupBy(*columns, *row_digest(df)).agg(F.count(F.lit(1)).alias(copies))


def newest_first_key(received: str, *larger_first: str) -> Column:
    """An orderable struct: later ``received`` wins, then larger values, null lowest."""
    parts = [F.col(received)]
    for c in larger_first:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*parts)


def newest_rows(df: DataFrame, key: str | list[str], order: list[str], columns: list[str]) -> DataFrame:
    """``columns`` of each key's row that is greatest in ``order`` (nulls lowest).

    Remaining ties go to the greater other columns, so the result is
    repeatable.  One aggregate with a map-side part; only ``columns`` move.
    """
    keys = [key] if isinstance(key, str) else key
    rest = [c for c in columns if c not in (*keys, *order)]
    return df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_row")).select(*keys, "_row.*")


def latest_versions(df: DataFrame, key: str, order: Column, copies: str = "copies",
                    versions: str = "versions", columns: list[str] | None = None) -> DataFrame:
    """The version of each ``key`` with the greatest ``order``, its columns,
    plus ``copies`` (rows with the key) and ``versions`` (distinct rows).

    ``columns`` limits the survivor's columns (all by default) and must hold
    those of ``order``.  Only they are carried through the shuffles, beside a
    digest of the whole row.
    """
    keep = [c for c in (columns or df.columns) if c != key]
    counted = counted_versions(df, [key, *keep], "_copies") if columns else distinct_rows(df, "_copies")
    folded = counted.groupBy(key).agg(
        F.sum("_copies").alias(copies),
        F.count(F.lit(1)).alias(versions),
        F.max_by(F.struct(*[F.col(c) for c in keep]), order).alias("_row"))
    return folded.select(key, "_row.*", copies, versions)


def fold_counted_versions(counted: DataFrame, key: str, order: Column, copies_in: str = "copies",
                          copies: str = "copies", versions: str = "versions",
                          columns: list[str] | None = None) -> DataFrame:
    """``latest_versions`` over rows that are already distinct and carry counts."""
    cols = [c for c in (columns or counted.columns) if c not in (key, copies_in)]
    folded = counted.groupBy(key).agg(
        F.sum(copies_in).alias("_copies_total"),
        F.count(F.lit(1)).alias("_versions"),
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
    return folded.select(key, "_row.*", F.col("_copies_total").alias(copies),
                         F.col("_versions").alias(versions))


def repeated_keys(df: DataFrame, key: str, received: str) -> DataFrame:
    """Keys with two or more rows: copies, distinct versions, first and last receipt."""
    counted = counted_versions(df, [key, received], "_copies")
    return (counted.groupBy(key).agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min(received).alias("first_received"),
        F.max(received).alias("last_received"))
        .where(F.col("copies") >= 2))
