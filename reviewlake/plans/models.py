"""Model jobs: fit the rating classifiers on gold rows derived from ``review_silver``.

Training rows come from the gold features of the silver table, with the review id passed
through, reduced to complete rows and split 80/20 by a hash of the review id (seed 42).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from reviewlake.operators import evaluation as ev
from reviewlake.operators import features as feat
from reviewlake.operators import training as tm
from reviewlake.operators import training_rows as tr
from reviewlake.operators import permutation, text_model, validation
from reviewlake.plans.jobs import build_gold
from reviewlake.schema import FEATURES
from reviewlake.session import scratch_path, store
from reviewlake.sources.tables import load_table, table_path

SILVER = "review_silver"


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold = feat.gold_features(load_table(spark, tables_dir, SILVER), keep=["review_id"])
    return tr.training_rows(gold)


def _fit_and_score(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # Stored once with its few narrow columns, so that neither fitting nor scoring reads review bodies again.
    split = store(tr.train_test_split(_training_rows(spark, tables_dir)), "split")
    train = tm.arrange_for_fits(split.where(F.col("split") == "train")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tr.check_classes(train)
        model = tm.fit(tm.spec_named(name), train)
    finally:
        train.unpersist()
    return tm.score(model, split.where(F.col("split") == "test")).select(
        "review_id", "label", "raw_prediction", "probability", "prediction"
    )


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial logistic regression (100 iterations, no regularisation) on the test side."""
    return _fit_and_score(spark, tables_dir, "logistic_regression")


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-8 decision tree (seed 42) scored on the test side."""
    return _fit_and_score(spark, tables_dir, "decision_tree")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80-tree, depth-10 random forest (seed 42) scored on the test side."""
    return _fit_and_score(spark, tables_dir, "random_forest")


def gbt_one_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five one-versus-rest boosted-tree models (20 iterations, depth 5) on the test side."""
    return _fit_and_score(spark, tables_dir, "gbt_one_vs_rest")


def naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1.0) scored on the test side."""
    return _fit_and_score(spark, tables_dir, "naive_bayes")


def _train(spark: SparkSession, tables_dir: str) -> tm.TrainingOutcome:
    return tm.train_and_select(_training_rows(spark, tables_dir), scratch_path(spark, "training"))


def score_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of all five specs on the same test rows, read back from where they are stored."""
    outcome = _train(spark, tables_dir)
    return spark.read.parquet(outcome.predictions_path).select(
        "model_name", "spec_order", "review_id", "label", "prediction"
    )


def train_and_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, evaluate and explain the five specs; one result row per spec with the best marked."""
    return _train(spark, tables_dir).results


def stored_winner(spark: SparkSession, tables_dir: str) -> str:
    """Train and compare the five specs, and return where the best one is stored."""
    return _train(spark, tables_dir).model_path


def train_from_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build gold once, then train, compare and store the five specs from the stored table alone."""
    gold = build_gold(
        spark, table_path(tables_dir, SILVER), scratch_path(spark, "gold"), keep=("review_id",)
    )
    results = tm.train_and_select(tr.training_rows(gold), scratch_path(spark, "training")).results
    return results.replace("gbt_one_vs_rest", "gbt", "model_name")


def train_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five specs trained and compared separately within each product category.

    The long-review threshold is the mean word count within the category. Categories whose
    training side lacks a rating are skipped and listed in the job's ``skipped`` table.
    """
    silver = load_table(spark, tables_dir, SILVER)
    gold = feat.gold_features_by_group(
        silver, "product_category", keep=["review_id", "product_category"]
    )
    rows = tr.training_rows(gold, validate=False)
    tr.check_label_range(rows)
    outcome = tm.train_per_group(rows, "product_category", scratch_path(spark, "per-category"))
    return outcome.results


def saved_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored winning pipeline, reloaded, scoring every training row from its gold columns."""
    outcome = _train(spark, tables_dir)
    model = tm.load_model(outcome.model_path)
    rows = _training_rows(spark, tables_dir)
    return model.transform(rows).select(
        "review_id", "label", F.col("prediction").cast("double").alias("prediction")
    )


def cross_validate_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five specs compared by three-fold cross-validation, and the chosen one measured on the test side."""
    scores = validation.cross_validate(_training_rows(spark, tables_dir))
    return scores.replace("gbt_one_vs_rest", "gbt", "model_name")


def trained_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each feature in each of the five fitted specs, ranked within each spec.

    Trees and ensembles report their feature importances, the multinomial logistic regression
    its mean absolute coefficient over classes, naive Bayes the spread of its log-probabilities
    over classes, and one-versus-rest the mean over its sub-models.
    """
    outcome = _train(spark, tables_dir)
    order = {spec.name: spec.order for spec in tm.MODEL_SPECS}
    importance = tm.importance_frame(spark, outcome.models)
    ranked = ev.rank_importance(importance, "model_name")
    specs = spark.createDataFrame(list(order.items()), "model_name string, spec_order int")
    return (
        importance.join(ranked.drop("importance"), ["model_name", "feature"])
        .join(specs, "model_name")
        .select(
            "model_name", "spec_order", "feature", "feature_order", "importance",
            "normalized_importance", "rank",
        )
    )


def permutation_importance(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """What each of the five fitted specs loses in F1 when one feature's values are exchanged between test rows."""
    models = {name.replace("gbt_one_vs_rest", "gbt"): model for name, model in _train(spark, tables_dir).models.items()}
    split = tr.train_test_split(_training_rows(spark, tables_dir)).where("split = 'test'")
    return permutation.permutation_importance(models, store(split.select("review_id", "label", *FEATURES), "test-rows"), seed)


def rating_from_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings of the test rows predicted from headline and body alone.

    The model is stored in ``out_dir``, and its metrics join the ``results`` table there. That may be the
    folder of an earlier ``train_and_select``, to compare it with the specs that see only counts and flags.
    """
    out_dir = out_dir or scratch_path(spark, "text-model")
    silver = load_table(spark, tables_dir, SILVER)
    gold = feat.gold_features(silver, keep=["review_id", "review_headline", "review_body"])
    split = tr.train_test_split(tr.training_rows(gold)).select("review_id", "label", "review_headline", "review_body", "split")
    train = split.where("split = 'train'")
    classes = tr.check_classes(train)
    model_path = f"{out_dir}/models/{text_model.NAME}"
    text_model.fit_text_model(train).write().overwrite().save(model_path)
    scored = store(text_model.score_texts(tm.load_model(model_path), split.where("split = 'test'")), "text-scores")
    text_model.record_scores(scored, sum(classes.values()), f"{out_dir}/results")
    return scored
