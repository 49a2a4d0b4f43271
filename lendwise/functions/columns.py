"""Scalar column expressions shared by the jobs.

Everything here returns a ``Column`` made of built-in expressions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode separators (no-break space) included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+\z"
# Regular expressions end in \z, not $: Java's $ also matches before a final
# line terminator, which would accept a trailing carriage return.
# An optionally signed run of ASCII digits: the only accepted integer text.
_INT_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal number, optionally with an exponent (no NaN or Infinity words).
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_lower_bound(c: str | Column, width: int) -> Column:
    """``c / width`` truncated toward zero, times ``width``; null for null.

    Truncation puts all of (-width, width) in band 0, and every negative band
    is labelled by its upper end.
    """
    return col_(c).__truediv__(F.lit(width)).try_cast("long") * F.lit(width).cast("long")


def canonical_int(c: str | Column, strict: bool = False) -> Column:
    """Canonical text of a 32-bit integer written as text, else null.

    Accepts only an optional sign followed by ASCII digits whose value fits
    a signed 32-bit integer: ``'+007'`` gives ``'7'`` and ``'-0'`` gives ``'0'``.
    With ``strict`` an invalid value fails the job instead.
    """
    c = col_(c)
    value = F.when(c.rlike(_INT_TEXT), c.try_cast("int")).cast("string")
    if strict:
        return F.when(value.isNull(), F.raise_error(F.concat(F.lit("not an integer: "), c))) \
            .otherwise(value)
    return value


def clean_weekday(c: str | Column) -> Column:
    """Weekday text with surrounding white space removed and upper-cased."""
    return F.upper(F.regexp_replace(col_(c), _EDGE_SPACE, ""))


def is_blank(c: str | Column) -> Column:
    return F.regexp_replace(col_(c), r"[\s\p{Z}]", "") == F.lit("")


def strip_edges(c: str | Column) -> Column:
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def abs_ratio(num: str | Column, den: str | Column) -> Column:
    """``abs(num / den)``; null when the divisor is zero or either side is null."""
    return F.abs(F.try_divide(col_(num), col_(den)))


def rate(part: str | Column, whole: str | Column) -> Column:
    return col_(part).cast("double") / col_(whole).cast("double")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(start: str | Column, end: str | Column) -> Column:
    return (F.unix_micros(col_(end)) - F.unix_micros(col_(start))).cast("double") / F.lit(float(MICROS_PER_HOUR))


def before_utc(ts: str | Column, iso_instant: str) -> Column:
    """``ts`` earlier than a UTC instant written ``YYYY-MM-DD HH:MM:SS``."""
    from datetime import datetime, timezone
    when = datetime.fromisoformat(iso_instant).replace(tzinfo=timezone.utc)
    micros = int(when.timestamp()) * 1_000_000
    return F.unix_micros(col_(ts)) < F.lit(micros)


def keyed_bucket(key: str | Column, salt: str, buckets: int = 100) -> Column:
    """Stable bucket 0..buckets-1 from the first 8 hex digits of md5(salt:key)."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), col_(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)).cast("int")


def euclidean(left: list[Column], right: list[Column]) -> Column:
    """Square root of the summed squared differences, added left to right.

    The dimensions are unrolled so that the expression compiles to plain
    arithmetic instead of an interpreted higher-order array function.
    """
    total = None
    for a, b in zip(left, right):
        term = (a - b) * (a - b)
        total = term if total is None else total + term
    return F.sqrt(total)


def format_band(lo: str | Column, hi: str | Column, n: str | Column) -> Column:
    """``((lo,hi) , n)`` with plain decimal integers; null for the null band."""
    lo, hi, n = col_(lo), col_(hi), col_(n)
    return F.when(lo.isNotNull() & hi.isNotNull(),
                  F.format_string("((%d,%d) , %d)", lo, hi, n))
