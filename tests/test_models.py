"""Classifier specs on small made-up data: they learn, explain, validate and reload."""

import os
import random

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import training as tm
from reviewlake.operators import training_rows as tr
from reviewlake.schema import FEATURES

# Small settings so the tests stay quick; the shipped specs use the full settings.
QUICK = [
    tm.ModelSpec("logistic_regression", 1, {"maxIter": 50, "regParam": 0.0, "elasticNetParam": 0.0}),
    tm.ModelSpec("decision_tree", 2, {"maxDepth": 4, "seed": 42}),
    tm.ModelSpec("random_forest", 3, {"numTrees": 5, "maxDepth": 4, "seed": 42}),
    tm.ModelSpec("gbt_one_vs_rest", 4, {"maxIter": 3, "maxDepth": 2, "seed": 42, "parallelism": 2}),
    tm.ModelSpec("naive_bayes", 5, {"smoothing": 1.0}),
]


def _rows(spark, n=600, seed=3):
    """Made-up training rows whose class is planted in the headline length."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        c = i % 5
        rows.append((f"R{i:05d}", float(c), c + 1, rng.randrange(1, 50), rng.random(),
                     c * 20 + rng.randrange(0, 5), rng.randrange(2), rng.randrange(2)))
    return spark.createDataFrame(
        rows, "review_id string, label double, star_rating int, review_word_count int, "
        "helpfulness_ratio double, headline_length int, is_verified int, is_long_review int")


def test_training_rows_validation(spark):
    gold = spark.createDataFrame(
        [("a", 1, 3, 0.5, 2, 1, 0), ("b", None, 3, 0.5, 2, 1, 0), ("c", 2, None, 0.5, 2, 1, 0),
         ("d", 3, 1, float("nan"), 2, 1, 0), ("e", 4, 1, 0.0, 2, 1, 0), ("f", 5, 1, 0.0, 2, 1, 0)],
        "review_id string, star_rating int, review_word_count int, helpfulness_ratio double, "
        "headline_length int, is_verified int, is_long_review int")
    with pytest.raises(ValueError, match="rating"):
        tr.training_rows(gold)
    kept = tr.training_rows(gold, validate=False)
    assert sorted(r.review_id for r in kept.collect()) == ["a", "e", "f"]
    bad = gold.withColumn("star_rating", F.when(F.col("review_id") == "a", 6).otherwise(F.col("star_rating")))
    with pytest.raises(ValueError, match="outside"):
        tr.training_rows(bad)
    with pytest.raises(ValueError, match="No training rows"):
        tr.training_rows(gold.limit(0))


def test_hash_split_is_stable(spark):
    rows = _rows(spark, 200)
    a = tr.train_test_split(rows).select("review_id", "split")
    b = tr.train_test_split(rows.repartition(7)).select("review_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("split = 'test'").count() / 200
    assert 0.1 < share < 0.3


def test_specs_learn_and_explain(spark):
    rows = _rows(spark)
    split = tr.train_test_split(rows)
    train = split.where("split = 'train'").cache()
    test = split.where("split = 'test'")
    for spec in QUICK:
        model = tm.fit(spec, train)
        scored = tm.score(model, test)
        acc = scored.where(F.col("label") == F.col("prediction")).count() / scored.count()
        assert acc > 0.5, spec.name
        importance = {f: v for f, _, v in tm.model_importance(model)}
        assert list(importance) == FEATURES
        if spec.name != "naive_bayes":
            assert max(importance, key=importance.get) == "headline_length", spec.name
        if spec.name == "gbt_one_vs_rest":
            assert scored.where(F.col("probability").isNotNull()).count() == 0
    train.unpersist()


def test_naive_bayes_rejects_negative_features(spark):
    rows = _rows(spark, 100).withColumn("helpfulness_ratio", F.lit(-1.0))
    with pytest.raises(Exception):
        tm.fit(QUICK[4], rows)


def test_train_and_select_saves_a_reloadable_winner(spark, scratch):
    rows = _rows(spark)
    out = os.path.join(scratch, "training")
    outcome = tm.train_and_select(rows, out, specs=QUICK)
    results = outcome.results.collect()
    assert len(results) == 5 and sum(r.is_best for r in results) == 1
    best = [r for r in results if r.is_best][0]
    ordered = sorted(results, key=lambda r: (-r.f1_score, -r.accuracy, -r.auc_roc, r.spec_order))
    assert ordered[0].model_name == best.model_name
    assert {r.train_rows + r.test_rows for r in results} == {600}
    for name in ("confusion_matrix", "feature_importance"):
        assert os.path.isdir(os.path.join(out, "artifacts", best.model_name, name))
    loaded = tm.load_model(outcome.model_path)
    again = tm.load_model(outcome.model_path)
    a = loaded.transform(rows).select("review_id", "prediction")
    b = outcome.models[best.model_name].transform(rows).select("review_id", "prediction")
    c = again.transform(rows).select("review_id", "prediction")
    assert sorted(a.collect()) == sorted(b.collect()) == sorted(c.collect())


def test_train_per_group_skips_groups_missing_a_class(spark, scratch):
    rows = _rows(spark).withColumn(
        "grp", F.when(F.col("review_id") < "R00300", F.lit("a")).otherwise(F.lit("b")))
    rows = rows.where(~((F.col("grp") == "b") & (F.col("label") == 4.0)))
    outcome = tm.train_per_group(rows, "grp", os.path.join(scratch, "per"), specs=QUICK[:2],
                                 parallel=2)
    results = outcome.results.collect()
    assert {r.grp for r in results} == {"a"} and len(results) == 2
    assert sum(r.is_best for r in results) == 1
    assert [tuple(r) for r in outcome.skipped.collect()] == [("b", 5)]


def test_group_fits_have_tasks_by_their_own_rows(spark, scratch, monkeypatch):
    rows = _rows(spark).withColumn("grp", F.when(F.col("review_id") < "R00100", "a").otherwise("b")).repartition(12)
    monkeypatch.setattr(tm, "GROUP_ROWS_PER_TASK", 250)
    fit, seen = tm.fit, {}

    def counting_fit(spec, train):
        seen[train.first().grp] = train.rdd.getNumPartitions()
        return fit(spec, train)

    monkeypatch.setattr(tm, "fit", counting_fit)
    results = tm.train_per_group(rows, "grp", os.path.join(scratch, "per"), specs=QUICK[1:2]).results.collect()
    assert seen == {"a": 1, "b": 2}
    assert {r.grp: r.train_rows + r.test_rows for r in results} == {"a": 100, "b": 500}


def test_fits_get_even_shares_of_sorted_rows(spark, scratch, monkeypatch):
    rows = _rows(spark).coalesce(1)
    monkeypatch.setattr(tm, "MIN_FIT_ROWS", 200)
    fit, shares = tm.fit, []

    def watching_fit(spec, train):
        shares.extend(train.select(*reversed(FEATURES), "label").rdd.glom().collect())
        return fit(spec, train)

    monkeypatch.setattr(tm, "fit", watching_fit)
    tm.train_and_select(rows, os.path.join(scratch, "training"), specs=QUICK[1:2])
    assert len(shares) == 3 and all(share == sorted(share) for share in shares)

    arranged = tm.arrange_for_fits(rows)
    assert {len(share) for share in arranged.rdd.glom().collect()} == {200}
    assert sorted(arranged.collect()) == sorted(rows.collect())
    monkeypatch.setattr(tm, "MAX_FIT_ROWS", 100)
    monkeypatch.setattr(tm, "MIN_FIT_ROWS", 1)
    cores = spark.sparkContext.defaultParallelism
    assert tm.arrange_for_fits(rows).rdd.getNumPartitions() == cores * -(-600 // (cores * 100))


def test_label_range_check(spark):
    rows = _rows(spark, 20)
    tr.check_label_range(rows)
    with pytest.raises(ValueError, match="outside"):
        tr.check_label_range(rows.withColumn("label", F.lit(5.0)))
    with pytest.raises(ValueError, match="No training rows"):
        tr.check_label_range(rows.limit(0))


def test_random_split_mode_keeps_every_row(spark):
    rows = _rows(spark, 300)
    split = tr.train_test_split(rows, mode="random")
    sides = dict(split.groupBy("split").count().collect())
    assert set(sides) == {"train", "test"} and sum(sides.values()) == 300
    with pytest.raises(ValueError):
        tr.train_test_split(rows, mode="other")
