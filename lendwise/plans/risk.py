"""Readable rules for lending decisions: credit bands, risky segments and a scorecard."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.columns import band_lower_bound, rate
from lendwise.operators.aggregates import default_rate_by
from lendwise.operators.models import CodeBook, assemble, drop_incomplete
from lendwise.plans.models import FEATURES, LABEL, TEXT_FEATURES
from lendwise.session import written
from lendwise.sources.tables import applications

MAX_BANDS = 5
FINE_BAND = 10_000
# Attributes that describe a segment, in the order of its conditions.
SEGMENT_ATTRIBUTES = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_INCOME_TYPE",
                      "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "ORGANIZATION_TYPE"]
MAX_CONDITIONS = 3
# A segment holds at least one in this many rows.
SEGMENT_SHARE = 100
# MLlib halves this factor before it multiplies the sum of squared weights.
SCORECARD_PENALTY = 0.01


def rising_bands(counts: list[tuple[int, int]], most: int = MAX_BANDS) -> list[int]:
    """First positions of the best one to ``most`` runs of neighbours whose rate strictly rises.

    ``counts`` holds ``(rows, defaults)`` in order.  The best cut has the largest
    sum of defaults squared by rows, then the fewest runs, then the earliest cuts.
    Neighbours whose rate doesn't rise are pooled first: the best cut never
    separates them, and any runs of pooled blocks rise by themselves.
    """
    blocks: list[tuple[int, int, int]] = []  # first position, rows, defaults
    for start, (n, bad) in enumerate(counts):
        while blocks and blocks[-1][2] * n >= bad * blocks[-1][1]:
            start, n, bad = blocks[-1][0], n + blocks[-1][1], bad + blocks[-1][2]
            blocks.pop()
        blocks.append((start, n, bad))
    if not blocks:
        return []
    rows, defaults = [0], [0]
    for _, n, bad in blocks:
        rows.append(rows[-1] + n)
        defaults.append(defaults[-1] + bad)

    def gain(i: int, j: int) -> Fraction:
        return Fraction((defaults[j] - defaults[i]) ** 2, rows[j] - rows[i])

    def better(a: tuple[Fraction, list[int]], b: tuple[Fraction, list[int]]) -> bool:
        return (-a[0], len(a[1]), a[1]) < (-b[0], len(b[1]), b[1])

    # For each end, the best cut of the blocks before it into the present number of runs.
    best = {0: (Fraction(0), [])}
    found = None
    for _ in range(min(most, len(blocks))):
        longer: dict[int, tuple[Fraction, list[int]]] = {}
        for i, (value, cuts) in best.items():
            for j in range(i + 1, len(blocks) + 1):
                option = (value + gain(i, j), [*cuts, blocks[i][0]])
                if j not in longer or better(option, longer[j]):
                    longer[j] = option
        best = longer
        if len(blocks) in best and (found is None or better(best[len(blocks)], found)):
            found = best[len(blocks)]
    return found[1]


def _join_fine_bands(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    fine = pd.concat(parts).sort_values("credit_from", ignore_index=True)
    starts = rising_bands([(int(n), int(bad)) for n, bad in zip(fine["n"], fine["defaults"])])
    if starts:
        band = fine.index.isin(starts).cumsum()
        yield fine.groupby(band).agg(credit_from=("credit_from", "min"), credit_to=("credit_to", "max"),
                                     n=("n", "sum"), defaults=("defaults", "sum")).rename_axis("band").reset_index()


def credit_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """One to five bands of credit whose default rate rises from band to band.

    Rows are counted per 10,000 of credit; one task joins these counts, whose
    number depends on the range of credit amounts and not on the rows.
    """
    fine = (applications(spark, folder).where(F.col("AMT_CREDIT").isNotNull())
            .groupBy(band_lower_bound("AMT_CREDIT", FINE_BAND).alias("_fine"))
            .agg(F.min("AMT_CREDIT").alias("credit_from"), F.max("AMT_CREDIT").alias("credit_to"),
                 F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("defaults")).drop("_fine"))
    bands = fine.repartition(1).mapInPandas(
        _join_fine_bands, "band int, credit_from double, credit_to double, n long, defaults long")
    return bands.withColumn("default_rate", rate("defaults", "n"))


def _conditions(held: list[Column], most: int) -> Column:
    """Every choice of one to ``most`` of the conditions ``held``, leaving out those with a null."""
    chosen = [F.array(*some) for size in range(1, most + 1) for some in combinations(held, size)]
    return F.filter(F.array(*chosen), lambda some: ~F.exists(some, lambda c: c.isNull()))


def default_risk_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Groups by up to three attributes whose default rate exceeds that of every wider group around them.

    Only values held by at least 1% of all rows can be part of a segment.  There
    are at most 100 of them in a column, so the rows shrink to one for each
    combination of these values before segments are formed.
    """
    apps = applications(spark, folder)
    total = apps.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("defaults")).first()
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in SEGMENT_ATTRIBUTES])
    frequent = (apps.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("name", "value").count()
                .where(F.col("count") * SEGMENT_SHARE >= total.n).collect())
    values = {c: [row.value for row in frequent if row.name == c] for c in SEGMENT_ATTRIBUTES}
    held = [F.when(F.col(c).isin(values[c]), F.concat(F.lit(f"{c}="), F.col(c))).alias(c) for c in SEGMENT_ATTRIBUTES]
    combined = apps.groupBy(*held).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("defaults"))
    segments = written(
        combined.select(F.explode(_conditions([F.col(c) for c in SEGMENT_ATTRIBUTES], MAX_CONDITIONS)).alias("held"),
                        "n", "defaults")
        .groupBy("held").agg(F.sum("n").alias("n"), F.sum("defaults").alias("defaults"))
        .where(F.col("n") * SEGMENT_SHARE >= total.n).withColumn("default_rate", rate("defaults", "n")), "segments")
    # Wider groups: the same conditions less one or two of them.
    fewer = _conditions([F.get("held", F.lit(i)) for i in range(MAX_CONDITIONS)], MAX_CONDITIONS - 1)
    wider = (segments.select("held", F.explode(fewer).alias("_wider")).where(F.size("_wider") < F.size("held"))
             .join(segments.select(F.col("held").alias("_wider"), F.col("default_rate").alias("_rate")), "_wider")
             .groupBy("held").agg(F.max("_rate").alias("_highest")))
    overall = F.try_divide(F.lit(total.defaults), F.lit(total.n))
    return (segments.join(wider, "held", "left")
            .where(F.col("default_rate") > F.greatest(overall, F.coalesce("_highest", F.lit(0.0))))
            .select(F.array_join("held", " & ").alias("segment"), F.size("held").alias("conditions"), "n", "defaults",
                    "default_rate", (F.col("default_rate") / overall).alias("lift")))


def default_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """By what factor each attribute changes the odds of default, from a penalised logistic regression.

    Numeric features count in standard deviations from their mean, text features
    by value.  Rows with a missing feature are left out; without both outcomes
    there is no scorecard.
    """
    rows = written(drop_incomplete(applications(spark, folder).select(LABEL, *FEATURES), FEATURES), "scorecard")
    numeric = [c for c in FEATURES if c not in TEXT_FEATURES]
    if default_rate_by(rows, LABEL).limit(2).count() < 2:
        return spark.createDataFrame([], "feature string, value string, odds_factor double")
    spread = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in numeric for f in (F.avg, F.stddev_samp)]).first()
    book = CodeBook.fit(rows, TEXT_FEATURES)
    scaled = [((F.col(c) - spread[f"avg_{c}"]) / spread[f"stddev_samp_{c}"] if spread[f"stddev_samp_{c}"] else F.lit(0.0)).alias(c)
              for c in numeric]
    coded = book.encode(rows, FEATURES).select((F.col(LABEL) == 1).cast("double").alias("label"), *TEXT_FEATURES, *scaled)
    flags = [f"{c}_flags" for c in TEXT_FEATURES]
    coded = OneHotEncoder(inputCols=TEXT_FEATURES, outputCols=flags, dropLast=False).fit(coded).transform(coded)
    terms = assemble(coded, [*numeric, *flags]).select("label", "features")
    model = LogisticRegression(regParam=SCORECARD_PENALTY, standardization=False, maxIter=1000, tol=1e-12).fit(terms)
    # Weights come in the order of the terms: numeric features, then each text feature's codes.
    names = [(c, None) for c in numeric] + [(c, code) for c in TEXT_FEATURES for code in range(book.sizes[c])]
    weights = [(*name, float(w)) for name, w in zip(names, model.coefficients.toArray())]
    weights.append(("intercept", None, float(model.intercept)))
    table = spark.createDataFrame(weights, "feature string, code int, weight double")
    codes = book.table.select(F.col("column_name").alias("feature"), "code", "value")
    return table.join(codes, ["feature", "code"], "left").select("feature", "value", F.exp("weight").alias("odds_factor"))
