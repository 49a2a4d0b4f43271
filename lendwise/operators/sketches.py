"""Approximate aggregates: quantiles and distinct counts.

``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per group
and ``approx_count_distinct`` a HyperLogLog++ sketch; both merge partial
results before the shuffle, so their memory stays fixed however many rows
a group holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Summary accuracy: rank error is at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (about 4% at 95%).
DISTINCT_RSD = 0.02


def quantiles(df: DataFrame, value: str, probabilities: list[float]) -> DataFrame:
    """One row per probability ``p`` with an approximate quantile ``value``."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    summary = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(value, probs, QUANTILE_ACCURACY).alias("_q"))
    pairs = F.arrays_zip(probs.alias("p"), F.col("_q").alias("value"))
    return summary.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("value").cast("double"))


def median_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Exact row count and approximate median of ``value`` per ``key``."""
    return (df.where(F.col(value).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(value, F.lit(0.5), QUANTILE_ACCURACY).cast("double").alias(name)))


def distinct_by(df: DataFrame, key: Column | str, value: str, n: str, approx: str) -> DataFrame:
    """Exact row count and approximate distinct count of ``value`` per ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(n),
                               F.approx_count_distinct(value, DISTINCT_RSD).alias(approx))
