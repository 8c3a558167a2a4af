"""Model jobs on the smallest stored tables, checked against the laws their scores must obey."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.operators import evaluation as ev
from reviewlake.plans import features, models
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def _test_ids(spark, tables):
    split = features.train_test_split(spark, tables)
    return sorted(r.review_id for r in split.where("split = 'test'").select("review_id").collect())


def _first_argmax(values):
    return float(int(np.argmax(np.asarray(values))))


@pytest.mark.parametrize("job", ["logistic_regression", "decision_tree", "random_forest",
                                 "naive_bayes", "gbt_one_vs_rest"])
def test_spec_scores_obey_their_laws(spark, tables, job):
    rows = getattr(models, job)(spark, tables).collect()
    assert sorted(r.review_id for r in rows) == _test_ids(spark, tables)
    for r in rows:
        assert len(r.raw_prediction) == 5
        if job == "gbt_one_vs_rest":
            assert r.probability is None
            assert r.prediction == _first_argmax(r.raw_prediction)
            continue
        assert sum(r.probability) == pytest.approx(1.0)
        assert r.prediction == _first_argmax(r.probability)
        if job in ("decision_tree", "random_forest"):
            assert min(r.raw_prediction) >= 0
            total = sum(r.raw_prediction)
            assert [p for p in r.probability] == pytest.approx([x / total for x in r.raw_prediction])
        if job == "random_forest":
            assert sum(r.raw_prediction) == pytest.approx(80.0)


def test_selection_agrees_with_stored_predictions(spark, tables):
    results = {r.model_name: r for r in models.train_and_select(spark, tables).collect()}
    assert sum(r.is_best for r in results.values()) == 1
    scored = models.score_holdout(spark, tables)
    test_ids = _test_ids(spark, tables)
    assert scored.count() == 5 * len(test_ids)
    metrics = {r.model_name: r for r in ev.classification_metrics(scored, "model_name").collect()}
    for name, r in results.items():
        assert r.test_rows == len(test_ids)
        assert r.accuracy == pytest.approx(metrics[name].accuracy)
        assert r.f1_score == pytest.approx(metrics[name].f1_score)
    best = sorted(results.values(), key=lambda r: (-r.f1_score, -r.accuracy, -r.auc_roc, r.spec_order))[0]
    assert best.is_best
    reloaded = models.saved_model_scoring(spark, tables)
    assert reloaded.count() == features.training_rows(spark, tables).count()
    assert reloaded.where(F.col("prediction").isNull()).count() == 0


def test_trained_feature_importance(spark, tables):
    rows = models.trained_feature_importance(spark, tables).collect()
    assert len(rows) == 25
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model_name, []).append(r)
    assert set(by_model) == {"logistic_regression", "decision_tree", "random_forest",
                             "gbt_one_vs_rest", "naive_bayes"}
    for name, items in by_model.items():
        assert sorted(r.rank for r in items) == [1, 2, 3, 4, 5]
        assert all(r.importance >= 0 for r in items)
        top = min(items, key=lambda r: r.rank)
        assert top.importance == max(r.importance for r in items)
