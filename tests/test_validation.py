"""Cross-validation and training rounds, on rows made up for the tests."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import training as tm
from reviewlake.operators.validation import cross_validate
from reviewlake.plans import chain
from reviewlake.schema import FEATURES
from tests.conftest import data_dir

SPECS = [tm.ModelSpec("decision_tree", 2, {"maxDepth": 1}), tm.ModelSpec("decision_tree", 3, {"maxDepth": 4}), tm.ModelSpec("naive_bayes", 5)]
SCHEMA = "review_id string, label double, category string, " + ", ".join(f"{f} double" for f in FEATURES)


def hashed(key):
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)


@pytest.fixture()
def rows():
    """The first feature tells the class; the others are noise."""
    return [(f"r{i}", float(i % 5), "ab"[i % 2], float(i % 5), i % 3 / 3, float(i % 7), float(i % 2), 0.0) for i in range(600)]


def test_folds_and_choice(spark, rows):
    found = cross_validate(spark.createDataFrame(rows, SCHEMA), specs=SPECS).collect()
    train = [h for h in map(hashed, (r[0] for r in rows)) if h / 2**32 >= 0.2]
    assert len(found) == 9
    for row in found:
        inside = sum(h % 3 == row["fold"] for h in train)
        assert (row["fit_rows"], row["validation_rows"]) == (len(train) - inside, inside)
        assert row["is_best"] == (row["spec_order"] == 3) and (row["test_f1"] is not None) == row["is_best"]
    assert {r["test_f1"] for r in found if r["is_best"]} == {1.0}


def test_test_rows_never_change_the_choice(spark, rows):
    flipped = [(k, 4 - label if hashed(k) / 2**32 < 0.2 else label, *rest) for k, label, *rest in rows]
    choice = lambda made: [tuple(r)[:8] for r in cross_validate(spark.createDataFrame(made, SCHEMA), specs=SPECS).collect()]
    assert choice(rows) == choice(flipped)


def test_a_missing_class_is_refused(spark, rows):
    keep = [r for r in rows if r[1] != 3 or hashed(r[0]) % 3 == 1]
    with pytest.raises(ValueError, match=r"outside fold 1 with rating \[4\]"):
        cross_validate(spark.createDataFrame(keep, SCHEMA), specs=SPECS)


def test_a_failed_spec_is_recorded_and_the_others_go_on(spark, scratch, rows):
    made = spark.createDataFrame(rows, SCHEMA).withColumn(FEATURES[1], F.lit(-1.0))  # naive Bayes refuses negative features
    outcome = tm.train_and_select(made, scratch, SPECS[1:], skip_failed=True)
    assert outcome.best == "decision_tree" and outcome.failed.keys() == {"naive_bayes"}
    record = {r["model_name"]: r for r in spark.read.parquet(outcome.results_path).collect()}
    assert record["naive_bayes"]["status"] == "failed" and record["naive_bayes"]["error"]
    assert record["decision_tree"]["is_best"] and record["decision_tree"]["status"] == "finished"
    with pytest.raises(Exception, match="(?i)negative|nonnegative"):
        tm.train_and_select(made, f"{scratch}/strict", SPECS[1:])


def test_rounds_per_group_stay_apart(spark, scratch, rows):
    made = spark.createDataFrame(rows, SCHEMA)
    for _ in range(2):
        results = tm.train_per_group(made, "category", scratch, SPECS[1:]).results.collect()
        assert len(results) == 4 and sum(r["is_best"] for r in results) == 2
    stored = spark.read.parquet(os.path.join(scratch, "results")).where("is_best").collect()
    assert len({r["model_path"] for r in stored}) == 4
    for row in stored:
        assert tm.load_model(row["model_path"]).transform(made.where(F.col("category") == row["category"])).count() == 300


def test_full_run(spark, scratch):
    found = dict(chain.full_run(spark, data_dir("sf0.001"), scratch + "/run").collect())
    assert found["silver"] == found["gold"] >= found["train"] + found["test"] > 0
    assert found["reports"] == 10 and found["models"] in (4, 5)
    unrated = spark.read.parquet(f"{scratch}/run/gold").where("star_rating is null").count()
    assert found["train"] + found["test"] == found["gold"] - unrated
