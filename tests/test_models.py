"""Model jobs without a closed-form result: row counts, repeatability,
hold-out accuracy against the majority class, and internal consistency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwise.plans import models
from tests.compare import duck

_TEST_ROWS = f"SELECT count(*) FROM loan_applications WHERE {models._complete()} AND {models._SPLIT} = 'test'"


@pytest.fixture(scope="module")
def comparison(spark, sf001):
    return {r.model: r for r in models.model_accuracy_comparison(spark, sf001).collect()}


def test_tree_scores_every_test_row_repeatably(spark, sf001):
    first = sorted(map(tuple, models.decision_tree_holdout(spark, sf001).collect()))
    again = sorted(map(tuple, models.decision_tree_holdout(spark, sf001).collect()))
    assert first == again
    assert len(first) == duck(sf001).execute(_TEST_ROWS).fetchone()[0]
    assert {p for _, _, p in first} <= {0, 1}


def test_tree_is_no_worse_than_the_majority_class(comparison):
    tree = comparison["decision_tree"]
    assert tree.accuracy >= tree.majority_share - 0.02


def test_naive_bayes_accuracy_matches_its_closed_form(comparison, sf001):
    rows = duck(sf001).execute(models.NAIVE_BAYES_HOLDOUT_SQL).fetchall()
    want = sum(1 for _, t, p in rows if t == p) / len(rows)
    assert comparison["naive_bayes"].n_test == len(rows)
    assert comparison["naive_bayes"].accuracy == pytest.approx(want, abs=1e-12)


def test_tree_metrics_agree_with_its_accuracy(spark, sf001, comparison):
    m = models.tree_binary_metrics(spark, sf001).first()
    assert m.tp + m.fp + m.tn + m.fn == comparison["decision_tree"].n_test
    assert m.accuracy == pytest.approx(comparison["decision_tree"].accuracy, abs=1e-12)


def test_scoring_follows_the_probability_cut(spark, sf001):
    scores = models.default_scoring_new_applications(spark, sf001)
    rows = scores.collect()
    assert len(rows) == len({r.SK_ID_CURR for r in rows})
    assert all(r.prediction == int(r.probability > 0.5) and 0.0 <= r.probability <= 1.0 for r in rows)
    want = duck(sf001).execute(
        "WITH d AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR "
        "ORDER BY RECEIVED_AT DESC, AMT_INCOME_TOTAL DESC NULLS LAST, AMT_CREDIT DESC NULLS LAST) = 1) "
        f"SELECT count(*) FROM d WHERE {models._complete()} "
        "AND RECEIVED_AT >= TIMESTAMPTZ '2023-12-01 00:00:00+00'").fetchone()[0]
    assert len(rows) == want


def test_model_export_lists_importances_and_rules(spark, sf001):
    out = models.decision_tree_model_export(spark, sf001)
    importances = out.where(F.col("kind") == "importance").collect()
    assert [r.feature for r in sorted(importances, key=lambda r: r.position)] == models.FEATURES
    assert sum(r.importance for r in importances) == pytest.approx(1.0)
    assert out.where(F.col("kind") == "rule").count() > 0
