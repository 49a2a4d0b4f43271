"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.scratch import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node, as (node, root); the root is the smallest node.

    ``links`` has two columns of one type, ``a`` and ``b``.  Each pass hangs the
    larger neighbours of every node, and then the smaller ones, under the
    smallest neighbour, until every node points straight at its root.  A pass
    halves the longest path or better, and its result is a written table, so
    plans stay short and a lost executor costs one pass at most.
    """
    scratch = Scratch(links.sparkSession, "components")
    current, path = scratch.write(_downward(links.select("a", "b")))
    state = _fingerprint(current)
    while state[0]:
        both = current.union(current.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = _downward(both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        nearest = hung.groupBy("a").agg(F.min("b").alias("low"))
        joined = hung.join(nearest, "a")
        hung = _downward(joined.select("a", F.col("low").alias("b")).union(joined.select("b", "low")))
        following, next_path = scratch.write(hung)
        next_state = _fingerprint(following)
        scratch.drop(path)
        current, path = following, next_path
        if next_state == state:
            break
        state = next_state
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end; links of a node to itself go."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
