"""Top-k, bottom-k and full rankings.

A ``limit`` directly after ``orderBy`` plans as ``TakeOrderedAndProject``:
each partition keeps its own best k rows and only those reach the final
merge, so a top-k never sorts or shuffles the whole table.  Ranks are
numbered afterwards over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    ``order`` must end in enough tie-breakers to make the ranking total;
    ties never extend the result beyond ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def extremes(df: DataFrame, score: str, tiebreak: list[Column], k: int = 10,
             columns: list[str] | None = None) -> DataFrame:
    """The k largest and k smallest ``score`` rows, labelled ``side`` and ``rank``.

    Rows with a null score are excluded.  A row can appear on both sides.
    """
    scored = df.where(F.col(score).isNotNull())
    if columns is not None:
        scored = scored.select(*columns)
    top = top_k(scored, [F.col(score).desc()] + tiebreak, k).withColumn("side", F.lit("top"))
    bottom = top_k(scored, [F.col(score).asc()] + tiebreak, k).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom)
