"""How much each fitted classifier relies on each feature, on one scale for all model families.

A feature's values are exchanged between the test rows, and the model is scored again. What it loses in F1
is the feature's importance. No model is fitted again for this.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.evaluation import classification_metrics
from reviewlake.schema import FEATURES
from reviewlake.session import store

ROWS_PER_TASK = 200_000

# Equal scores may differ in the last bits, since sums are taken in any order.
_DIGITS = 12


def exchange_values(rows: DataFrame, feature: str, seed: int = 42, tasks: int = 1) -> DataFrame:
    """Exchange the values of ``feature`` between the rows, in a random order that the seed fixes.

    Rows are dealt into ``tasks`` groups by a hash and put in its order; each takes the value of the next,
    and the last that of the first. No value is lost or added.
    """
    draw = F.xxhash64(F.lit(seed), F.lit(feature), *rows.columns)
    order = Window.partitionBy("_task").orderBy("_draw")
    dealt = rows.withColumn("_draw", draw).withColumn("_task", F.pmod("_draw", F.lit(tasks)))
    following = F.when(F.lead(F.lit(True)).over(order), F.lead(feature).over(order)).otherwise(F.first(feature).over(order))
    return dealt.withColumn("_next", following).select(*[F.col("_next" if c == feature else c).alias(c) for c in rows.columns])


def permutation_importance(
    models: dict[str, PipelineModel], test: DataFrame, seed: int = 42, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """F1 of each model before and after each feature's values are exchanged between the test rows.

    ``test`` holds ``label`` and the five features, and other columns only to tell rows apart. One row
    per model and feature: ``test_rows``, ``f1_score``, ``permuted_f1``, ``importance`` (their difference,
    which can be negative) and ``rank`` within the model, ties in the order of the features. All
    models see the same exchanged rows.
    """
    tasks = test.count() // rows_per_task + 1
    variants = [test.withColumn("changed", F.lit(""))]
    variants += [exchange_values(test, f, seed, tasks).withColumn("changed", F.lit(f)) for f in FEATURES]
    rows = store(reduce(DataFrame.union, variants).select("changed", "label", *FEATURES), "exchanged-features")
    scored = [
        model.transform(rows).select(F.concat(F.lit(f"{name}/"), "changed").alias("run"), "label", "prediction")
        for name, model in models.items()
    ]
    metrics = store(classification_metrics(reduce(DataFrame.union, scored), "run"), "exchanged-scores").select(
        F.split_part("run", F.lit("/"), F.lit(1)).alias("model_name"),
        F.split_part("run", F.lit("/"), F.lit(2)).alias("feature"),
        F.col("rows").alias("test_rows"),
        "f1_score",
    )
    before = metrics.where("feature = ''").drop("feature")
    after = metrics.where("feature != ''").select("model_name", "feature", F.col("f1_score").alias("permuted_f1"))
    place = F.array_position(F.array(*map(F.lit, FEATURES)), F.col("feature"))
    within = Window.partitionBy("model_name").orderBy(F.desc("importance"), place)
    return (
        before.join(after, "model_name")
        .withColumn("importance", F.round(F.col("f1_score") - F.col("permuted_f1"), _DIGITS))
        .select(
            "model_name", "feature", "test_rows", "f1_score", "permuted_f1", "importance",
            F.row_number().over(within).alias("rank"),
        )
    )
