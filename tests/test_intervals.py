"""Confidence intervals against resampling the rows by hand, and exchanged feature values."""

from collections import Counter

import numpy as np
import pytest

from reviewlake.operators import training as tm
from reviewlake.operators.evaluation import classification_metrics
from reviewlake.operators.intervals import metric_intervals
from reviewlake.operators.permutation import exchange_values, permutation_importance
from reviewlake.schema import FEATURES


def _f1(labels, predictions):
    total = 0.0
    for c in np.unique(labels):
        hits = np.sum((labels == c) & (predictions == c))
        total += np.sum(labels == c) * 2 * hits / (np.sum(labels == c) + np.sum(predictions == c))
    return total / len(labels)


def test_intervals_match_resampled_rows(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 5, 400).astype(float)
    predictions = np.where(rng.random(400) < 0.6, labels, rng.integers(0, 5, 400)).astype(float)
    rows = [(1, float(a), float(b)) for a, b in zip(labels, predictions)]
    rows += [(2, 1.0, 1.0)] * 7 + [(3, 1.0, 2.0)] * 7 + [(None, 0.0, 0.0), (4, None, 1.0), (4, 1.0, 1.0)]
    scored = spark.createDataFrame(rows, "run_id long, label double, prediction double")
    found = {(r.run_id, r.metric): r for r in metric_intervals(scored).collect()}
    by_hand = {"accuracy": [], "f1_score": []}
    for _ in range(4000):
        drawn = rng.integers(0, 400, 400)
        by_hand["accuracy"].append(np.mean(labels[drawn] == predictions[drawn]))
        by_hand["f1_score"].append(_f1(labels[drawn], predictions[drawn]))
    exact = classification_metrics(scored.where("run_id = 1")).first()
    for metric, values in by_hand.items():
        low, high = np.percentile(values, [2.5, 97.5])
        allowed = (high - low) / 8 + 2 / 400
        assert found[1, metric].low == pytest.approx(low, abs=allowed)
        assert found[1, metric].high == pytest.approx(high, abs=allowed)
        assert found[1, metric].value == pytest.approx(exact[metric])
        assert (found[2, metric].value, found[2, metric].low, found[2, metric].high) == (1, 1, 1)
        assert (found[3, metric].value, found[3, metric].low, found[3, metric].high) == (0, 0, 0)
        assert found[None, metric].rows == found[4, metric].rows == 1
    again = metric_intervals(scored.repartition(5)).collect()
    assert {(r.run_id, r.metric): r for r in again} == found
    assert metric_intervals(scored.limit(0)).count() == 0


def _rows(spark, count):
    """Made-up training rows whose label follows the word count; the headline length never changes."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(count):
        label = i % 5
        rows.append((f"R{i}", float(label), 20 * label + int(rng.integers(0, 9)), float(rng.random()), 7, int(rng.integers(0, 2)), int(rng.integers(0, 2))))
    return spark.createDataFrame(rows, ["review_id", "label", *FEATURES])


@pytest.mark.parametrize("tasks", [1, 4])
def test_exchanged_values_stay_the_same_values(spark, tasks):
    rows = _rows(spark, 300)
    rows = rows.union(rows.limit(20))
    moved = exchange_values(rows, "helpfulness_ratio", tasks=tasks)
    assert moved.columns == rows.columns
    before, after = rows.collect(), moved.collect()
    assert Counter(r.helpfulness_ratio for r in before) == Counter(r.helpfulness_ratio for r in after)
    others = [c for c in rows.columns if c != "helpfulness_ratio"]
    assert Counter(tuple(r[c] for c in others) for r in before) == Counter(tuple(r[c] for c in others) for r in after)
    place = {r.review_id: r.helpfulness_ratio for r in before}
    assert sum(place[r.review_id] == r.helpfulness_ratio for r in after) < 30
    assert sorted(after) == sorted(exchange_values(rows.repartition(7), "helpfulness_ratio", tasks=tasks).collect())


def test_every_family_loses_most_by_the_feature_that_decides(spark):
    rows = _rows(spark, 400)
    models = {spec.name: tm.fit(spec, rows) for spec in tm.MODEL_SPECS}
    found = permutation_importance(models, rows).collect()
    assert len(found) == 25
    for name in models:
        own = {r.feature: r for r in found if r.model_name == name}
        assert sorted(r.rank for r in own.values()) == [1, 2, 3, 4, 5]
        assert own["review_word_count"].rank == 1 and own["review_word_count"].importance > 0.2
        assert own["headline_length"].importance == 0
        assert len({r.f1_score for r in own.values()}) == 1
        assert {r.test_rows for r in own.values()} == {400}
