"""Rating classifiers: the five model specs, fitting, scoring, explanation and selection.

Every spec is a ``Pipeline`` of the feature assembler and one MLlib classifier, so a fitted model
scores gold rows directly and can be saved and reloaded as one unit. Training rows are split by
a hash of the review id (see ``training_rows``), arranged for repeated passes, cached once for all
five fits and released when the predictions have been written.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from reviewlake.operators import evaluation as ev
from reviewlake.operators.training_rows import check_classes, train_test_split
from reviewlake.schema import CLASS_COUNT, FEATURES
from reviewlake.session import checkpoint_root
from reviewlake.sources.reports import write_report

log = logging.getLogger(__name__)

SEED = 42

# How class labels are derived from ratings, recorded with every result.
LABEL_DEFINITION = "label = star_rating - 1.0"

# Rows per task when a group's models are fitted. Tree fits run hundreds of short stages and build the
# statistics of every node in every task, so spreading few rows over many tasks costs more than it saves.
GROUP_ROWS_PER_TASK = 100_000

# Rows per task when rows are arranged for fitting: at least so many, for the same reason, and at most so many.
MIN_FIT_ROWS = 25_000
MAX_FIT_ROWS = 1_000_000


@dataclass(frozen=True)
class ModelSpec:
    """One classifier configuration, identified by name and its order among the specs."""

    name: str
    order: int
    params: dict = field(default_factory=dict)

    def estimator(self):
        p = dict(self.params)
        common = {"labelCol": "label", "featuresCol": "features", "predictionCol": "prediction"}
        if self.name == "logistic_regression":
            return LogisticRegression(family="multinomial", **common, **p)
        if self.name == "decision_tree":
            return DecisionTreeClassifier(**common, **p)
        if self.name == "random_forest":
            return RandomForestClassifier(**common, **p)
        if self.name == "gbt_one_vs_rest":
            parallelism = p.pop("parallelism", 2)
            return OneVsRest(classifier=GBTClassifier(**p), parallelism=parallelism, **common)
        if self.name == "naive_bayes":
            return NaiveBayes(modelType="multinomial", **common, **p)
        raise ValueError(f"Unknown model spec {self.name!r}.")

    def pipeline(self) -> Pipeline:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        return Pipeline(stages=[assembler, self.estimator()])


# The five classifier specs, in selection order.
MODEL_SPECS = [
    ModelSpec("logistic_regression", 1, {"maxIter": 100, "regParam": 0.0, "elasticNetParam": 0.0}),
    ModelSpec("decision_tree", 2, {"maxDepth": 8, "seed": SEED}),
    ModelSpec("random_forest", 3, {"numTrees": 80, "maxDepth": 10, "seed": SEED}),
    ModelSpec("gbt_one_vs_rest", 4, {"maxIter": 20, "maxDepth": 5, "seed": SEED, "parallelism": 2}),
    ModelSpec("naive_bayes", 5, {"smoothing": 1.0}),
]


def spec_named(name: str) -> ModelSpec:
    for spec in MODEL_SPECS:
        if spec.name == name:
            return spec
    raise ValueError(f"Unknown model spec {name!r}.")


def arrange_for_fits(rows: DataFrame) -> DataFrame:
    """The same rows in equal shares, one per core, with similar rows next to each other.

    Tree fits pass over all rows hundreds of times, and every pass lasts as long as its largest share. They
    also lead each row through every tree; neighbours that take the same branches find the nodes still in
    the processor's cache. Few rows stay as they lie. Rows that tie are equal in all that a fit sees, so
    seeded fits can be repeated. The result should be cached or stored.
    """
    size = rows.count()
    if size <= MIN_FIT_ROWS:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shares = min(-(-size // MIN_FIT_ROWS), cores * -(-size // (cores * MAX_FIT_ROWS)))
    # The flags come first: the fewer values a column has, the longer its runs of equal ones.
    return rows.repartition(shares).sortWithinPartitions(*reversed(FEATURES), "label")


def fit(spec: ModelSpec, train: DataFrame) -> PipelineModel:
    """Fit one spec's pipeline on training rows (``label`` plus the five feature columns).

    Tree ensembles checkpoint their intermediate state every few iterations into the session's
    shared checkpoint folder, which is made sure to exist first, so a lost executor does not
    force a recomputation of the whole boosting or forest history.
    """
    checkpoint_root(train.sparkSession)
    return spec.pipeline().fit(train)


def score(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score rows with a fitted pipeline: ``raw_prediction``, ``probability`` and ``prediction``.

    Score vectors are returned as arrays of doubles; ``probability`` is NULL for models that
    give none (one-versus-rest).
    """
    keep = keep if keep is not None else [c for c in ("review_id", "label") if c in rows.columns]
    scored = model.transform(rows)
    probability = (
        vector_to_array(F.col("probability"))
        if "probability" in scored.columns
        else F.lit(None).cast("array<double>")
    )
    return scored.select(
        *keep,
        vector_to_array(F.col("rawPrediction")).alias("raw_prediction"),
        probability.alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def _classifier(model: PipelineModel):
    return model.stages[-1]


def _stage_importance(stage, n: int) -> np.ndarray:
    if hasattr(stage, "featureImportances"):
        return np.asarray(stage.featureImportances.toArray(), dtype=float)
    if hasattr(stage, "coefficientMatrix"):
        # Rows are classes and columns are features, whatever the matrix's storage order.
        return np.abs(stage.coefficientMatrix.toArray()).mean(axis=0)
    if hasattr(stage, "coefficients"):
        return np.abs(np.asarray(stage.coefficients.toArray(), dtype=float))
    if hasattr(stage, "theta"):
        theta = stage.theta.toArray()
        return theta.max(axis=0) - theta.min(axis=0)
    return np.zeros(n)


def model_importance(model: PipelineModel) -> list[tuple[str, int, float]]:
    """``(feature, feature_order, importance)`` of a fitted pipeline, by model family.

    Trees and ensembles report their feature importances; multinomial linear models the mean
    absolute coefficient over classes; binary linear models the absolute coefficient; naive
    Bayes the spread (max - min) of its log-probabilities over classes; one-versus-rest the mean
    over its sub-models; anything else 0.0.
    """
    stage = _classifier(model)
    n = len(FEATURES)
    if hasattr(stage, "models"):
        values = np.mean([_stage_importance(m, n) for m in stage.models], axis=0)
    else:
        values = _stage_importance(stage, n)
    return [(f, i + 1, float(values[i])) for i, f in enumerate(FEATURES)]


@dataclass
class TrainingOutcome:
    """What one training round produced."""

    results: DataFrame
    models: dict[str, PipelineModel]
    best: str
    predictions_path: str
    results_path: str
    model_path: str | None
    failed: dict[str, str] = field(default_factory=dict)


def _fit_all(
    specs: list[ModelSpec], train: DataFrame, parallel: int
) -> tuple[dict[str, PipelineModel], dict[str, Exception]]:
    """Fit all specs, whether or not some of them fail; returns the models and the errors."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {s.name: pool.submit(fit, s, train) for s in specs}
    errors = {name: f.exception() for name, f in futures.items() if f.exception() is not None}
    return {name: f.result() for name, f in futures.items() if name not in errors}, errors


def importance_frame(spark: SparkSession, models: dict[str, PipelineModel]) -> DataFrame:
    """``(model_name, feature, feature_order, importance)`` of fitted pipelines, by family rule."""
    return _importance_frame(spark, models)


def _importance_frame(spark: SparkSession, models: dict[str, PipelineModel]) -> DataFrame:
    rows = [
        (name, feature, order, importance)
        for name, model in models.items()
        for feature, order, importance in model_importance(model)
    ]
    return spark.createDataFrame(
        rows, "model_name string, feature string, feature_order int, importance double"
    )


def evaluate_models(
    spark: SparkSession,
    predictions: DataFrame,
    models: dict[str, PipelineModel],
    specs: list[ModelSpec],
    counts: dict[str, int],
) -> DataFrame:
    """One result row per spec: split sizes, five metrics, top feature and ``is_best``."""
    metrics = ev.classification_metrics(predictions, "model_name")
    auc = ev.macro_auc(ev.binary_auc(predictions, "model_name"), "model_name")
    top = ev.top_feature(_importance_frame(spark, models), "model_name")
    spec_rows = spark.createDataFrame(
        [(s.name, s.order, counts["train"], counts["test"]) for s in specs if s.name in models],
        "model_name string, spec_order int, train_rows bigint, test_rows bigint",
    )
    results = (
        spec_rows.join(metrics.drop("rows"), "model_name", "left")
        .join(auc.drop("classes_used"), "model_name", "left")
        .join(top, "model_name", "left")
    )
    best = ev.best_per_group(results, None, ["spec_order"]).select("model_name")
    return results.join(best.withColumn("is_best", F.lit(True)), "model_name", "left").select(
        "model_name",
        "spec_order",
        "train_rows",
        "test_rows",
        "accuracy",
        "precision",
        "recall",
        "f1_score",
        "auc_roc",
        "top_feature",
        "top_importance",
        F.coalesce("is_best", F.lit(False)).alias("is_best"),
    )


def split_counts(split: DataFrame) -> dict[str, int]:
    counts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {"train": int(counts.get("train", 0)), "test": int(counts.get("test", 0))}


def train_and_select(
    rows: DataFrame,
    out_dir: str,
    specs: list[ModelSpec] | None = None,
    registry_name: str = "review_rating_classifier",
    parallel: int = 5,
    split_seed: int = 42,
    fitted: dict[str, PipelineModel] | None = None,
    skip_failed: bool = False,
) -> TrainingOutcome:
    """Fit every spec on the same training rows, evaluate on the same test rows, keep the best.

    ``rows`` are validated training rows with ``review_id``, ``label`` and the five features.
    Writes below ``out_dir``: the test predictions of every spec (``predictions``), one result
    record per spec appended to ``results`` (with a round id, run id, time, label definition
    and registry name; ``is_best`` marks the winner), each spec's confusion matrix and importance ranking
    as CSV reports (``artifacts/<spec>/...``), and the best pipeline saved under
    ``models/<registry_name>``. The winner is chosen on the rows it is scored on, so its scores
    are optimistic. ``parallel`` specs are fitted at once from Spark driver threads; each fit is
    itself a series of distributed jobs over the cached training rows. ``fitted`` may hold
    pipelines of some specs already fitted on the same training side; they are not fitted again.

    A spec that can't be fitted stops the run. With ``skip_failed`` it is recorded in ``results`` with
    the ``status`` 'failed' and its ``error`` instead, and the best of the others is kept.
    """
    spark = rows.sparkSession
    specs = specs or MODEL_SPECS
    split = arrange_for_fits(train_test_split(rows, seed=split_seed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.where(F.col("split") == "train")
        test = split.where(F.col("split") == "test")
        check_classes(train)
        counts = split_counts(split)
        models, errors = _fit_all([s for s in specs if s.name not in (fitted or {})], train, parallel)
        models |= fitted or {}
        if errors and (not skip_failed or not models):
            raise next(iter(errors.values()))
        failed = [(s, str(errors[s.name])) for s in specs if s.name in errors]
        specs = [s for s in specs if s.name in models]
        predictions = None
        for s in specs:
            scored = score(models[s.name], test).select(
                F.lit(s.name).alias("model_name"), F.lit(s.order).alias("spec_order"), "*"
            )
            predictions = scored if predictions is None else predictions.unionByName(scored)
        predictions_path = f"{out_dir}/predictions"
        predictions.write.mode("overwrite").parquet(predictions_path)
    finally:
        split.unpersist()
    stored = spark.read.parquet(predictions_path)
    results = evaluate_models(spark, stored, models, specs, counts)
    round_id = uuid.uuid4().hex
    results_path = f"{out_dir}/results"
    outcomes = results.select("*", F.lit("finished").alias("status"), F.lit(None).cast("string").alias("error"))
    if failed:
        rows_failed = [(s.name, s.order, counts["train"], counts["test"], False, "failed", error) for s, error in failed]
        names = "model_name string, spec_order int, train_rows bigint, test_rows bigint, is_best boolean, status string, error string"
        outcomes = outcomes.unionByName(spark.createDataFrame(rows_failed, names), allowMissingColumns=True)
    record = outcomes.select(
        F.lit(round_id).alias("round_id"),
        F.concat(F.lit(f"{round_id}-"), F.col("spec_order").cast("string")).alias("run_id"),
        F.current_timestamp().alias("recorded_at"),
        F.lit(LABEL_DEFINITION).alias("label_definition"),
        F.lit(registry_name).alias("registry_name"),
        "*",
    )
    record.write.mode("append").parquet(results_path)
    final = (
        spark.read.parquet(results_path)
        .where(F.col("round_id") == round_id)
        .select(*results.columns)
    )
    best = final.where(F.col("is_best")).select("model_name").first()["model_name"]
    ranking = ev.rank_importance(_importance_frame(spark, models), "model_name")
    artifacts = []
    for s in specs:
        own = stored.where(F.col("model_name") == s.name)
        artifacts.append((
            ev.confusion_matrix_wide(own, "model_name").drop("model_name"),
            f"{out_dir}/artifacts/{s.name}/confusion_matrix",
        ))
        artifacts.append((
            ranking.where(F.col("model_name") == s.name).drop("model_name"),
            f"{out_dir}/artifacts/{s.name}/feature_importance",
        ))
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda item: write_report(*item), artifacts))
    model_path = f"{out_dir}/models/{registry_name}"
    models[best].write().overwrite().save(model_path)
    log.info("Best model %s saved to %s", best, model_path)
    messages = {s.name: error for s, error in failed}
    return TrainingOutcome(final, models, best, predictions_path, results_path, model_path, messages)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline (assembler plus classifier)."""
    return PipelineModel.load(path)


def class_presence(rows: DataFrame, group: str) -> DataFrame:
    """Per group value: the number of rows of each class 0-4 (one aggregation)."""
    return rows.groupBy(group).agg(
        *[F.count_if(F.col("label") == c).alias(f"class_{c}") for c in range(CLASS_COUNT)]
    )


@dataclass
class GroupTrainingOutcome:
    """What training per group value produced."""

    results: DataFrame
    skipped: DataFrame
    models: dict[tuple, PipelineModel]


def train_per_group(
    rows: DataFrame,
    group: str,
    out_dir: str,
    specs: list[ModelSpec] | None = None,
    parallel: int = 8,
    split_seed: int = 42,
) -> GroupTrainingOutcome:
    """Train and compare the specs separately for each value of ``group`` (NULL included).

    ``rows`` are training rows with ``group``, ``review_id``, ``label`` and the five features.
    A group whose training side lacks one of the five classes is skipped and listed, with its
    missing classes, in the ``skipped`` output (also written below ``out_dir``). Each remaining
    group gets one result row per spec and exactly one ``is_best`` row. ``results`` below ``out_dir``
    grows with every call; it also holds the ``round_id`` of the call and, for best rows, the
    ``model_path`` where the pipeline is saved. Only the rows of this call are returned. Up to ``parallel`` (group, spec) fits run at once from driver
    threads; the group values are read to the Spark driver, so ``group`` should have few values (such
    as product category). Each fit has as many tasks as its group's rows need, however many partitions ``rows`` has.
    """
    spark = rows.sparkSession
    specs = specs or MODEL_SPECS
    split = arrange_for_fits(train_test_split(rows, seed=split_seed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.where(F.col("split") == "train")
        presence = class_presence(train, group).collect()
        seen = {r[group] for r in split.select(group).distinct().collect()}
        present = {r[group]: r for r in presence}
        skipped, trained = [], []
        for value in sorted(seen, key=lambda v: (v is not None, v or "")):
            counts = present.get(value)
            missing = [
                c + 1 for c in range(CLASS_COUNT) if counts is None or counts[f"class_{c}"] == 0
            ]
            if missing:
                skipped.extend((value, m) for m in missing)
                log.warning("Skipping %s=%r: no training rows with rating %s", group, value, missing)
            else:
                trained.append(value)
        sizes = {
            (r[group], r["split"]): r["n"]
            for r in split.groupBy(group, "split").agg(F.count(F.lit(1)).alias("n")).collect()
        }

        def fit_one(task):
            index, value, spec = task
            size = sizes.get((value, "train"), 0) + sizes.get((value, "test"), 0)
            tasks_needed = -(-size // GROUP_ROWS_PER_TASK)
            mine = split.where(F.col(group).eqNullSafe(F.lit(value))).coalesce(tasks_needed)
            model = fit(spec, mine.where(F.col("split") == "train"))
            scored = score(model, mine.where(F.col("split") == "test")).select(
                F.lit(index * 100 + spec.order).alias("run_key"),
                F.lit(value).cast("string").alias(group),
                F.lit(spec.name).alias("model_name"),
                F.lit(spec.order).alias("spec_order"),
                "*",
            )
            return value, spec.name, model, scored

        tasks = [(i, v, s) for i, v in enumerate(trained) for s in specs]
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            fitted = list(pool.map(fit_one, tasks))
        predictions = None
        models = {}
        for value, name, model, scored in fitted:
            models[(value, name)] = model
            predictions = scored if predictions is None else predictions.unionByName(scored)
        predictions_path = f"{out_dir}/predictions"
        if predictions is not None:
            predictions.write.mode("overwrite").parquet(predictions_path)
    finally:
        split.unpersist()

    skipped_df = spark.createDataFrame(skipped, f"{group} string, missing_rating int")
    skipped_df.write.mode("overwrite").parquet(f"{out_dir}/skipped")
    schema = (
        f"{group} string, model_name string, spec_order int, train_rows bigint, "
        "test_rows bigint, accuracy double, precision double, recall double, f1_score double, "
        "auc_roc double, is_best boolean"
    )
    if predictions is None:
        return GroupTrainingOutcome(spark.createDataFrame([], schema), skipped_df, models)
    stored = spark.read.parquet(predictions_path)
    metrics = ev.classification_metrics(stored, "run_key").drop("rows")
    auc = ev.macro_auc(ev.binary_auc(stored, "run_key"), "run_key").drop("classes_used")
    keys = spark.createDataFrame(
        [
            (i * 100 + s.order, v, s.name, s.order, sizes.get((v, "train"), 0), sizes.get((v, "test"), 0))
            for i, v in enumerate(trained)
            for s in specs
        ],
        f"run_key int, {group} string, model_name string, spec_order int, "
        "train_rows bigint, test_rows bigint",
    )
    results = keys.join(metrics, "run_key", "left").join(auc, "run_key", "left")
    round_id = uuid.uuid4().hex
    best = ev.best_per_group(results, group, ["spec_order"]).select(
        "run_key", F.lit(True).alias("is_best")
    )
    model_path = F.concat(F.lit(f"{out_dir}/models/{round_id}/"), F.col("run_key").cast("string"))
    record = results.join(best, "run_key", "left").select(
        group,
        "model_name",
        "spec_order",
        "train_rows",
        "test_rows",
        "accuracy",
        "precision",
        "recall",
        "f1_score",
        "auc_roc",
        F.coalesce("is_best", F.lit(False)).alias("is_best"),
        F.lit(round_id).alias("round_id"),
        F.when(F.col("is_best"), model_path).alias("model_path"),
    )
    results_path = f"{out_dir}/results"
    record.write.mode("append").parquet(results_path)
    final = spark.read.option("mergeSchema", "true").parquet(results_path).where(F.col("round_id") == round_id)
    for row in final.where("is_best").collect():
        models[(row[group], row["model_name"])].write().save(row["model_path"])
    return GroupTrainingOutcome(final.drop("round_id", "model_path"), skipped_df, models)
