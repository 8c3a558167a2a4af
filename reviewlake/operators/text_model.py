"""Predict the star rating from the words of a review alone: multinomial naive Bayes on hashed word counts.

The stored pipeline starts at the raw headline and body, so it scores reviews as they are.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators import evaluation as ev
from reviewlake.operators.training import LABEL_DEFINITION

NAME = "text_naive_bayes"
ORDER = 6  # after the five specs that see counts and flags
WORD = r"[\p{L}\p{N}']+"
BUCKETS = 1 << 18


def fit_text_model(train: DataFrame) -> PipelineModel:
    """Fit on ``label``, ``review_headline`` and ``review_body``; a missing headline has no words."""
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, concat_ws(' ', review_headline, review_body) AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=WORD, gaps=False),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=BUCKETS),
        NaiveBayes(featuresCol="_counts", labelCol="label", smoothing=1.0),
    ]).fit(train)


def score_texts(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``review_id``, ``label``, the ``probability`` of each class and the first most probable class."""
    scored = model.transform(rows).select("review_id", "label", vector_to_array("probability").alias("probability"))
    first = F.array_position("probability", F.array_max("probability")) - 1
    return scored.withColumn("prediction", first.cast("double"))


def record_scores(scored: DataFrame, train_rows: int, results: str) -> None:
    """Append the model's metrics to the results table of the other specs, as a round of its own."""
    named = scored.select(F.lit(NAME).alias("model_name"), "label", "prediction", "probability", F.col("probability").alias("raw_prediction"))
    auc = ev.macro_auc(ev.binary_auc(named, "model_name"), "model_name").drop("classes_used")
    round_id = uuid.uuid4().hex
    ev.classification_metrics(named, "model_name").join(auc, "model_name").select(
        F.lit(round_id).alias("round_id"),
        F.lit(f"{round_id}-{ORDER}").alias("run_id"),
        F.current_timestamp().alias("recorded_at"),
        F.lit(LABEL_DEFINITION).alias("label_definition"),
        F.lit("review_text_classifier").alias("registry_name"),
        "model_name",
        F.lit(ORDER).alias("spec_order"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "accuracy", "precision", "recall", "f1_score", "auc_roc",
        F.lit(False).alias("is_best"),
        F.lit("finished").alias("status"),
    ).write.mode("append").parquet(results)
