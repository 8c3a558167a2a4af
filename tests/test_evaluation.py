"""Evaluation operators on fixed inputs, against hand-computed values and brute force."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from reviewlake.operators import evaluation as ev


def _scored(spark, rows):
    """rows: (run_id, label, prediction, probability or None, raw scores)."""
    return spark.createDataFrame(
        rows,
        "run_id long, label double, prediction double, probability array<double>, "
        "raw_prediction array<double>",
    )


def _onehot(c, value=1.0):
    return [value if i == c else 0.0 for i in range(5)]


def test_metrics_example(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1)]
    df = _scored(spark, [(1, float(a), float(p), None, _onehot(p)) for a, p in pairs])
    m = ev.classification_metrics(df).first()
    assert m.rows == 5 and m.accuracy == pytest.approx(0.6)
    assert m.precision == pytest.approx(2 / 3) and m.recall == pytest.approx(0.6)
    assert m.f1_score == pytest.approx(0.58, abs=0.005)
    for name, value in (("f1", m.f1_score), ("weightedPrecision", m.precision),
                        ("weightedRecall", m.recall), ("accuracy", m.accuracy)):
        mllib = MulticlassClassificationEvaluator(metricName=name).evaluate(
            df.select("label", "prediction"))
        assert value == pytest.approx(mllib)


def test_binary_auc_examples(spark):
    scores = [0.1, 0.4, 0.4, 0.8]
    labels = [0, 0, 1, 1]
    rows = [(7, 1.0 if y else 0.0, 0.0, None, [0.0, s, 0.0, 0.0, 0.0]) for s, y in zip(scores, labels)]
    auc = {r.class_index: r for r in ev.binary_auc(_scored(spark, rows)).collect()}
    assert auc[1].auc == pytest.approx(0.875)
    assert auc[1].positives == 2 and auc[1].negatives == 2
    # Class 0 has positives and negatives but every score equal.
    assert auc[0].auc == pytest.approx(0.5)
    assert auc[2].auc is None
    one_class = _scored(spark, [(8, 2.0, 2.0, [0.1, 0.2, 0.3, 0.2, 0.2], [0.0] * 5)] * 3)
    macro = ev.macro_auc(ev.binary_auc(one_class)).first()
    assert macro.classes_used == 0 and macro.auc_roc == 0.0


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 12)), min_size=2, max_size=60),
       st.integers(2, 4))
def test_binary_auc_equals_pair_counting(spark, rows, fanout):
    data = [(1, float(y), 0.0, None, [s / 4.0 * (c + 1) for c in range(5)]) for y, s in rows]
    got = {r.class_index: r.auc for r in ev.binary_auc(_scored(spark, data), fanout=fanout).collect()}
    for c in range(5):
        expected = _brute_auc([d[4][c] for d in data], [d[1] == c for d in data])
        if expected is None:
            assert got[c] is None
        else:
            assert got[c] == pytest.approx(expected)


def test_binned_auc_is_exact_for_few_values_and_close_otherwise(spark):
    rng = random.Random(7)
    rows = []
    for run in (1, 2):
        for _ in range(3000):
            y = rng.randrange(5)
            probs = [rng.random() + (0.5 if c == y else 0.0) for c in range(5)]
            if run == 1:
                probs = [round(p, 1) for p in probs]
            rows.append((run, float(y), 0.0, probs, probs))
    df = _scored(spark, rows)
    exact = {r.run_id: r.auc_roc for r in ev.macro_auc(ev.binary_auc(df)).collect()}
    binned = {r.run_id: r.auc_roc for r in ev.macro_auc(ev.binned_binary_auc(df, bins=100)).collect()}
    assert binned[1] == pytest.approx(exact[1], abs=1e-12)
    assert abs(binned[2] - exact[2]) < 0.01


def test_confusion_matrix(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1), (7, 1), (1.5, 1)]
    df = _scored(spark, [(1, float(a), float(p), None, [0.0] * 5) for a, p in pairs])
    cells = ev.confusion_matrix(df).collect()
    assert len(cells) == 25 and sum(c["count"] for c in cells) == 5
    lookup = {(c.actual_rating, c.predicted_rating): c["count"] for c in cells}
    assert lookup[(1, 1)] == 2 and lookup[(1, 2)] == 1 and lookup[(3, 2)] == 1
    wide = {r.actual_rating: r for r in ev.confusion_matrix_wide(df).collect()}
    assert len(wide) == 5 and wide[1].predicted_1 == 2 and wide[5].predicted_5 == 0


def test_importance_rules_and_ranking(spark):
    rows = []
    # Two classes by three features, stored class by class.
    for cls, weights in enumerate([[1.0, -2.0, 0.0], [3.0, 4.0, 0.0]]):
        for j, w in enumerate(weights):
            rows.append((1, "lr", "coefficient", cls, f"f{j + 1}", j + 1, w))
    for cls, weights in enumerate([[-1.0, -5.0], [-2.0, -1.0], [-4.0, -3.0]]):
        for j, w in enumerate(weights):
            rows.append((2, "nb", "theta", cls, f"f{j + 1}", j + 1, w))
    rows += [(3, "rf", "importance", None, "f1", 1, 0.25), (3, "rf", "importance", None, "f2", 2, 0.25)]
    rows += [(4, "gbt", "importance", c, "f1", 1, float(c)) for c in range(5)]
    rows += [(5, "other", "intercept", None, "f1", 1, 9.0)]
    rows += [(1, "lr", "coefficient", 0, "f1", 1, 1.0)]  # a stored copy of one cell
    weights = spark.createDataFrame(
        rows, "run_id long, model_name string, weight_kind string, class_index int, "
        "feature string, feature_order int, weight double")
    imp = {(r.run_id, r.feature): r.importance for r in ev.importance_from_weights(weights).collect()}
    assert imp[(1, "f1")] == 2.0 and imp[(1, "f2")] == 3.0 and imp[(1, "f3")] == 0.0
    assert imp[(2, "f1")] == 3.0 and imp[(2, "f2")] == 4.0
    assert imp[(3, "f1")] == 0.25 and imp[(4, "f1")] == 2.0 and imp[(5, "f1")] == 0.0
    ranked = {(r.run_id, r.feature): r for r in ev.rank_importance(ev.importance_from_weights(weights)).collect()}
    assert [ranked[(1, f)].rank for f in ("f1", "f2", "f3")] == [2, 1, 3]
    assert [ranked[(1, f)].normalized_importance for f in ("f1", "f2", "f3")] == [0.4, 0.6, 0.0]
    assert [ranked[(3, f)].rank for f in ("f1", "f2")] == [1, 2]


def test_best_model_tie_breaks(spark):
    board = spark.createDataFrame(
        [("c", 11, "a", 2, 0.5, 0.7, 0.9), ("c", 12, "b", 1, 0.5, 0.7, 0.9),
         ("c", 13, "d", 3, 0.5, 0.8, 0.1), ("d", 21, "a", 1, 0.4, 0.1, 0.1),
         ("d", 22, "b", 2, 0.6, 0.1, 0.1)],
        "product_category string, run_id long, model_name string, spec_order int, "
        "f1_score double, accuracy double, auc_roc double")
    best = {r.product_category: r.run_id for r in ev.best_model(board).collect()}
    assert best == {"c": 13, "d": 22}
    tied = board.where("run_id in (11, 12)")
    assert ev.best_model(tied).first().run_id == 12


def test_binary_auc_equals_mllib_exact_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rng = random.Random(5)
    rows = []
    for _ in range(400):
        y = rng.randrange(5)
        scores = [round(rng.random() + (0.3 if c == y else 0.0), 2) for c in range(5)]
        rows.append((1, float(y), 0.0, scores, scores))
    df = _scored(spark, rows)
    ours = {r.class_index: r.auc for r in ev.binary_auc(df).collect()}
    for c in range(5):
        one = df.select((F.col("label") == c).cast("double").alias("y"),
                        F.col("probability")[c].alias("score"))
        mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y",
                                              metricName="areaUnderROC", numBins=0).evaluate(one)
        assert ours[c] == pytest.approx(mllib)
