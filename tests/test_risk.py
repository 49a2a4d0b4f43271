"""Credit bands, risky segments and the scorecard against exhaustive search and direct fits on small made-up tables."""

from __future__ import annotations

import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from lendwise.plans import risk
from lendwise.plans.models import FEATURES, TEXT_FEATURES
from tests.rows import applications_frame, base


@pytest.fixture()
def table(spark, scratch_dir):
    numbers = itertools.count()

    def write(rows: list[dict]) -> str:
        folder = f"{scratch_dir}/{next(numbers)}"
        applications_frame(spark, rows).write.parquet(f"{folder}/loan_applications.parquet")
        return folder

    return write


def exhaustive_cut(counts: list[tuple[int, int]], most: int) -> list[int]:
    options = []
    for k in range(min(most, len(counts))):
        for inner in itertools.combinations(range(1, len(counts)), k):
            cuts = [0, *inner]
            runs = [counts[a:b] for a, b in zip(cuts, [*inner, len(counts)])]
            sums = [(sum(n for n, _ in run), sum(d for _, d in run)) for run in runs]
            rates = [Fraction(d, n) for n, d in sums]
            if all(a < b for a, b in zip(rates, rates[1:])):
                options.append((-sum(Fraction(d * d, n) for n, d in sums), len(cuts), cuts))
    return min(options)[2]


def test_rising_bands_equal_exhaustive_search():
    rng = random.Random(3)
    for _ in range(400):
        counts = [(n, rng.randint(0, n)) for n in (rng.randint(1, 4) for _ in range(rng.randint(1, 9)))]
        most = rng.randint(1, 5)
        assert risk.rising_bands(counts, most) == exhaustive_cut(counts, most), counts
    assert risk.rising_bands([]) == []


def test_credit_bands_cover_every_row(spark, table):
    # Rates by 10,000 of credit: 0, 1/2, 1/2, 1; the row without credit stays out.
    rows = [(1_000.0, 0), (9_999.0, 0), (10_000.0, 1), (19_000.0, 0), (20_000.0, 0), (21_000.0, 1), (90_000.0, 1), (None, 1)]
    got = risk.credit_risk_bands(spark, table([base(i, AMT_CREDIT=c, TARGET=t) for i, (c, t) in enumerate(rows)]))
    assert [tuple(r) for r in got.orderBy("band").collect()] == [
        (1, 1_000.0, 9_999.0, 2, 0, 0.0), (2, 10_000.0, 21_000.0, 4, 2, 0.5), (3, 90_000.0, 90_000.0, 1, 1, 1.0)]
    assert risk.credit_risk_bands(spark, table([])).collect() == []


def segments_by_hand(rows: list[dict]) -> set[tuple]:
    def rate_of(held: tuple) -> tuple[int, int]:
        found = [r for r in rows if all(r.get(c) == v for c, v in held)]
        return len(found), sum(r["TARGET"] for r in found)

    wanted = set()
    for size in (1, 2, 3):
        for columns in itertools.combinations(risk.SEGMENT_ATTRIBUTES, size):
            for values in {tuple(r.get(c) for c in columns) for r in rows}:
                held = tuple(zip(columns, values))
                if None in values:
                    continue
                n, bad = rate_of(held)
                wider = [rate_of(some) for k in range(size) for some in itertools.combinations(held, k)]
                if n * 100 >= len(rows) and all(bad * m > worse * n for m, worse in wider):
                    wanted.add((" & ".join(f"{c}={v}" for c, v in held), size, n, bad))
    return wanted


def test_segments_equal_a_count_of_every_combination(spark, table):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        contract, gender, kind = rng.choice("ab"), rng.choice(["F", "M", None]), rng.choice(["x", "y & z", f"rare {i}"])
        risky = 0.7 if (contract, gender) == ("a", "M") else 0.2
        rows.append(base(i, TARGET=int(rng.random() < risky), NAME_CONTRACT_TYPE=contract, CODE_GENDER=gender,
                         ORGANIZATION_TYPE=kind, NAME_HOUSING_TYPE=rng.choice("hk")))
    got = risk.default_risk_segments(spark, table(rows)).collect()
    assert {(r.segment, r.conditions, r.n, r.defaults) for r in got} == segments_by_hand(rows) and got
    overall = sum(r["TARGET"] for r in rows) / len(rows)
    assert all(r.lift == pytest.approx(r.default_rate / overall) for r in got)
    assert risk.default_risk_segments(spark, table([])).collect() == []
    twice = risk.default_risk_segments(spark, table(rows + rows)).collect()
    assert {(r.segment, r.n) for r in twice} == {(r.segment, 2 * r.n) for r in got}


def test_scorecard_is_the_minimum_of_its_penalised_loss(spark, table):
    rng = random.Random(5)
    rows = []
    for i in range(200):
        row = {c: rng.choice("pqr") for c in TEXT_FEATURES} | dict(
            FLAG_CONT_MOBILE=1, AMT_INCOME_TOTAL=rng.uniform(1e4, 1e5), AMT_CREDIT=rng.uniform(1e4, 1e6),
            CNT_CHILDREN=rng.randint(0, 3), OBS_30_CNT_SOCIAL_CIRCLE=float(rng.randint(0, 9)))
        rows.append(base(i, **row, TARGET=int(rng.random() < (0.6 if row["FLAG_OWN_CAR"] == "p" else 0.2))))
    got = {(r.feature, r.value): math.log(r.odds_factor)
           for r in risk.default_scorecard(spark, table(rows + [base(999, TARGET=1)])).collect()}
    terms = [(c, None) for c in FEATURES if c not in TEXT_FEATURES] + [(c, v) for c in TEXT_FEATURES for v in "pqr"]
    assert set(got) == {*terms, ("intercept", None)} and got["FLAG_CONT_MOBILE", None] == 0

    def column(name: str, value: str | None) -> np.ndarray:
        x = np.array([r[name] if value is None else r[name] == value for r in rows], float)
        return x if value is not None else (x - x.mean()) / (x.std(ddof=1) or 1)

    x, y = np.column_stack([column(*t) for t in terms]), np.array([r["TARGET"] for r in rows])
    w = np.array([got[t] for t in terms])
    miss = 1 / (1 + np.exp(-(x @ w + got["intercept", None]))) - y
    # At the minimum every slope of the loss is zero.
    assert abs(miss.mean()) < 1e-6 and np.abs(x.T @ miss / len(y) + 0.01 * w).max() < 1e-6
    assert risk.default_scorecard(spark, table([r | {"TARGET": 0} for r in rows])).collect() == []
