"""Grouped counts, rates, shares and histograms.

Every aggregate here is a single ``groupBy`` whose partial aggregation runs
before the shuffle, so a key holding a large share of the rows is reduced
to one row per partition before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import band_lower_bound, col_, format_band, rate


def default_rate_by(df: DataFrame, key: str | Column, name: str | None = None,
                    label: str = "TARGET", positive: int = 1) -> DataFrame:
    """Rows, positive-label rows and their ratio per value of ``key``.

    Null is a group of its own.  Output: ``key, n, defaults, default_rate``.
    """
    k = col_(key)
    if name is not None:
        k = k.alias(name)
    return (df.groupBy(k)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col(label) == F.lit(positive), 1)).alias("defaults"))
            .withColumn("default_rate", rate("defaults", "n")))


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Row count ``n`` per combination of ``keys``; nulls form groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def with_total_share(counts: DataFrame, n: str = "n", share: str = "share",
                     within: tuple[str, ...] = ()) -> DataFrame:
    """Divide each group's count by the total of its ``within`` partition.

    The totals come from a second, tiny aggregate over the grouped result:
    joined back on ``within``, or read as a scalar subquery when there is no
    partition, so no window ever pulls all groups into a single task.
    """
    if within:
        totals = counts.groupBy(*within).agg(F.sum(n).alias("_total"))
        totals = totals.select(*[F.col(c).alias(f"_t_{c}") for c in within], "_total")
        cond = [counts[c].eqNullSafe(totals[f"_t_{c}"]) for c in within]
        return (counts.join(totals, cond).withColumn(share, rate(n, "_total"))
                .drop("_total", *[f"_t_{c}" for c in within]))
    total = counts.select(F.sum(n)).scalar()
    return counts.withColumn(share, rate(n, total))


def histogram(df: DataFrame, value: str | Column, width: int) -> DataFrame:
    """Rows per ``width``-wide band; ``bin_lo`` truncates toward zero.

    Null values form one band with null bounds.  Empty bands are absent.
    Output: ``bin_lo, bin_hi, n`` ordered by ``bin_lo`` with the null band last.
    """
    lo = band_lower_bound(value, width).alias("bin_lo")
    return (df.groupBy(lo).agg(F.count(F.lit(1)).alias("n"))
            .select("bin_lo", (F.col("bin_lo") + F.lit(width)).alias("bin_hi"), "n")
            .orderBy(F.col("bin_lo").asc_nulls_last()))


def formatted_histogram(df: DataFrame, value: str | Column, width: int) -> DataFrame:
    """``histogram`` plus the text line ``((bin_lo,bin_hi) , n)``."""
    h = histogram(df, value, width)
    return h.withColumn("line", format_band("bin_lo", "bin_hi", "n"))


def frequency_ranking(df: DataFrame, key: str | Column, name: str | None = None) -> DataFrame:
    """Rows per raw value, most frequent first, ties by value, null last."""
    k = col_(key) if name is None else col_(key).alias(name)
    counts = df.groupBy(k).agg(F.count(F.lit(1)).alias("n"))
    value = counts.columns[0]
    return counts.orderBy(F.col("n").desc(), F.col(value).asc_nulls_last())


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and null share of every column, in one pass over the data.

    Output: ``column_name, nulls, null_share``, one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, c in enumerate(df.columns)])
    return (wide.select("_rows", F.inline(pairs))
            .select("column_name", "nulls",
                    F.when(F.col("_rows") > 0, rate("nulls", "_rows")).alias("null_share")))


def amount_summary(df: DataFrame, key: str, amount: str) -> DataFrame:
    """Count, non-null count, min, max, mean and sample stddev per group."""
    a = F.col(amount)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(a).alias(f"n_{_short(amount)}"),
        F.min(a).alias(f"min_{_short(amount)}"),
        F.max(a).alias(f"max_{_short(amount)}"),
        F.avg(a).alias(f"mean_{_short(amount)}"),
        F.stddev_samp(a).alias(f"stddev_{_short(amount)}"),
    )


def _short(amount: str) -> str:
    return amount.lower().removeprefix("amt_")


def group_share(df: DataFrame, by: str | Column, where: Column | None = None,
                n: str = "n", share: str = "share") -> DataFrame:
    """Each group's row count over the number of (filtered) rows."""
    if where is not None:
        df = df.where(where)
    return with_total_share(count_by(df, by), n=n, share=share)


def rank_in_partition(df: DataFrame, partition: list[str], order: list[Column],
                      name: str = "rank") -> DataFrame:
    """1-based ``row_number`` within each partition in the given order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))
