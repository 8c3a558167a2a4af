"""Evaluation of scored hold-out rows and of trained-model parameters.

Every function takes a table of scored rows with a group column (a run id, or a model name when
comparing freshly trained models) and works group by group with aggregations, so one call scores
any number of runs at once and nothing is collected to the Spark driver.

Scored rows carry ``label`` and ``prediction`` (class numbers 0-4 as doubles), and the score
arrays ``probability`` (may be NULL) and ``raw_prediction``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.schema import CLASS_COUNT
from reviewlake.session import broadcast_if_small, store

RATINGS = list(range(1, CLASS_COUNT + 1))

# Per-group score boundaries are broadcast only up to this many (group, class) rows.
MAX_BROADCAST_GROUPS = 20_000


def _count() -> Column:
    return F.count(F.lit(1))


# ---------------------------------------------------------------- classification metrics


def classification_metrics(pred: DataFrame, group: str = "run_id") -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per group.

    Repeated rows count each time. A class that occurs only as a prediction adds nothing; a
    class never predicted has precision 0. Everything derives from one grouped count of
    ``(group, label, prediction)``, which has at most one row per cell of the confusion matrix.
    """
    pairs = pred.groupBy(group, "label", "prediction").agg(_count().alias("c"))
    by_label = pairs.groupBy(group, "label").agg(
        F.sum("c").alias("n_c"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("c")).otherwise(0)).alias("t_c"),
    )
    by_pred = pairs.groupBy(group, "prediction").agg(F.sum("c").alias("m_c"))
    per_class = by_label.join(
        by_pred,
        (by_label[group] == by_pred[group]) & (by_label["label"] == by_pred["prediction"]),
        "left",
    ).select(by_label[group].alias(group), "n_c", "t_c", F.coalesce("m_c", F.lit(0)).alias("m_c"))
    precision = F.when(F.col("m_c") > 0, F.col("t_c") / F.col("m_c")).otherwise(F.lit(0.0))
    recall = F.col("t_c") / F.col("n_c")
    scored = per_class.select(group, "n_c", "t_c", precision.alias("p"), recall.alias("r"))
    f1 = F.when(
        (F.col("p") + F.col("r")) > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))
    ).otherwise(F.lit(0.0))
    n = F.sum("n_c")
    return scored.groupBy(group).agg(
        n.cast("bigint").alias("rows"),
        (F.sum("t_c") / n).alias("accuracy"),
        (F.sum(F.col("n_c") * F.col("p")) / n).alias("precision"),
        (F.sum(F.col("n_c") * F.col("r")) / n).alias("recall"),
        (F.sum(F.col("n_c") * f1) / n).alias("f1_score"),
    )


# ---------------------------------------------------------------- ROC AUC


def class_scores(
    pred: DataFrame,
    group: str = "run_id",
    probability: str = "probability",
    raw: str = "raw_prediction",
) -> DataFrame:
    """One row per scored row and class 0-4: ``(group, class_index, positive, score)``.

    The score is ``probability[c]`` when the row has probabilities, else ``raw[c]``.
    """
    has_prob = probability in pred.columns
    scores = (
        F.when(F.col(probability).isNotNull(), F.col(probability)).otherwise(F.col(raw))
        if has_prob
        else F.col(raw)
    )
    per_class = F.array(
        *[
            F.struct(
                F.lit(c).alias("class_index"),
                F.try_element_at(scores, F.lit(c + 1)).alias("score"),
            )
            for c in range(CLASS_COUNT)
        ]
    )
    exploded = pred.select(group, "label", F.explode(per_class).alias("s"))
    return exploded.select(
        group,
        F.col("s.class_index").alias("class_index"),
        (F.col("label") == F.col("s.class_index")).alias("positive"),
        F.col("s.score").alias("score"),
    )


def _score_bounds(
    scores: DataFrame, group: str, boundaries: int, with_distinct: bool = False
) -> DataFrame:
    """Approximate quantiles of each (group, class) score distribution, as a stored table.

    The table has one row per (group, class). It is stored below the session's shared
    checkpoint folder, so the size check before broadcasting it and the join that uses it read
    the stored rows instead of aggregating the scores again.
    """
    probs = [k / (boundaries + 1) for k in range(1, boundaries + 1)]
    aggs = [F.percentile_approx("score", probs, 10000).alias("bounds")]
    if with_distinct:
        # Only compared with a threshold far from the exactness limit, so 5% error suffices.
        aggs.append(F.approx_count_distinct("score", 0.05).alias("distinct_estimate"))
    return store(scores.groupBy(group, "class_index").agg(*aggs), "score-bounds")


def _coarse_bounds(bounds: Column, fanout: int) -> Column:
    """Every ``fanout``-th boundary: the first level of the two-step bucket search."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(fanout - 1)), lambda i: F.element_at(bounds, i * fanout)
    )


def _bucket(
    score: Column, bounds: Column, fanout: int | None = None, coarse: Column | None = None
) -> Column:
    """Order-preserving bucket of a score among sorted boundaries; boundaries get buckets of their own.

    The bucket is ``2 * (boundaries below the score)`` plus 1 when the score equals the next
    boundary. With ``fanout`` f, ``f * f - 1`` boundaries and their ``coarse`` list (every f-th
    boundary, see ``_coarse_bounds``), the count is found in two steps: among the coarse
    boundaries, then among the ``f - 1`` boundaries of the chosen segment, so each score is
    compared with about ``2 * f`` boundaries instead of all of them.
    """
    if fanout is None:
        below = F.size(F.filter(bounds, lambda b: b < score))
    else:
        segment = F.size(F.filter(coarse, lambda b: b < score))
        fine = F.slice(bounds, segment * fanout + 1, F.lit(fanout - 1))
        below = segment * fanout + F.size(F.filter(fine, lambda b: b < score))
    next_bound = F.try_element_at(bounds, (below + 1).cast("int"))
    return 2 * below + F.coalesce(next_bound == score, F.lit(False)).cast("int")


def _auc_from_histogram(hist: DataFrame, group: str, order: str) -> DataFrame:
    """AUC per (group, class) from rows ``(group, class_index, order, p, n)`` sorted by ``order``.

    For each score (or bin) with ``p`` positives and ``n`` negatives, the positives beat every
    negative ranked below and tie with the ``n`` beside them:
    ``AUC = sum(p * (negatives below + n / 2)) / (P * N)``.
    """
    w = Window.partitionBy(group, "class_index").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = hist.withColumn("below", F.sum("n").over(w) - F.col("n"))
    return _finish_auc(ranked, group)


def _finish_auc(ranked: DataFrame, group: str) -> DataFrame:
    positives = F.sum("p")
    negatives = F.sum("n")
    wins = F.sum(F.col("p") * (F.col("below") + F.col("n") / 2.0))
    return ranked.groupBy(group, "class_index").agg(
        positives.cast("bigint").alias("positives"),
        negatives.cast("bigint").alias("negatives"),
        F.when(
            (positives > 0) & (negatives > 0),
            wins / (positives.cast("double") * negatives.cast("double")),
        ).alias("auc"),
    )


def binary_auc(pred: DataFrame, group: str = "run_id", fanout: int = 16) -> DataFrame:
    """Exact one-versus-rest ROC AUC per group and class, ties counted one half.

    Scores are first reduced to one row per distinct score with its positive and negative
    counts. Running totals of negatives are then taken within score buckets cut at
    ``fanout * fanout - 1`` approximate quantiles of each (group, class), and the totals of
    earlier buckets are added from a small table with one row per bucket. A single run holding most of the rows is therefore sorted by
    many tasks, one bucket each, and the result is exact whatever the bucket sizes.
    """
    scores = class_scores(pred, group)
    by_score = scores.groupBy(group, "class_index", "score").agg(
        F.count_if(F.col("positive")).alias("p"), F.count_if(~F.col("positive")).alias("n")
    )
    bounds = _score_bounds(scores, group, fanout * fanout - 1).select(
        group, "class_index", "bounds", _coarse_bounds(F.col("bounds"), fanout).alias("coarse")
    )
    bounds = broadcast_if_small(bounds, MAX_BROADCAST_GROUPS)
    bucketed = by_score.join(bounds, [group, "class_index"]).withColumn(
        "bucket", _bucket(F.col("score"), F.col("bounds"), fanout, F.col("coarse"))
    )
    within = Window.partitionBy(group, "class_index", "bucket").orderBy("score").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = bucketed.select(
        group, "class_index", "bucket", "p", "n", F.sum("n").over(within).alias("upto")
    )
    totals = local.groupBy(group, "class_index", "bucket").agg(F.sum("n").alias("bucket_n"))
    earlier = Window.partitionBy(group, "class_index").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = totals.select(
        group,
        "class_index",
        "bucket",
        (F.sum("bucket_n").over(earlier) - F.col("bucket_n")).alias("before"),
    )
    ranked = local.join(offsets, [group, "class_index", "bucket"]).withColumn(
        "below", F.col("before") + F.col("upto") - F.col("n")
    )
    return _finish_auc(ranked, group).select(
        group, F.col("class_index").cast("int"), "positives", "negatives", "auc"
    )


def macro_auc(binary: DataFrame, group: str = "run_id") -> DataFrame:
    """Unweighted mean of the defined per-class AUCs; 0.0 when no class has one."""
    return binary.groupBy(group).agg(
        F.count("auc").cast("int").alias("classes_used"),
        F.coalesce(F.avg("auc"), F.lit(0.0)).alias("auc_roc"),
    )


def binned_binary_auc(pred: DataFrame, group: str = "run_id", bins: int = 1000) -> DataFrame:
    """One-versus-rest AUC per group and class from score histograms of at most ``bins`` bins.

    The histograms are built by partial aggregation, so only bin counts are shuffled. A (group,
    class) whose scores take few distinct values (estimated at most ``2 * bins``) gets one bin
    per value, or rank bins when there are more than ``bins`` values, which is exact when there
    are at most ``bins`` values. Other groups are cut at ``f * f - 1`` approximate quantiles with
    ``f = isqrt(bins // 2)`` (483 for 1,000 bins), each quantile value forming a bin of its own,
    so fewer than ``bins`` bins. Pairs inside one
    bin count one half; with equal-frequency bins this moves the AUC by about one bin's share of
    rows, well under 0.01.
    """
    scores = class_scores(pred, group)
    fanout = max(2, math.isqrt(bins // 2))
    stats = _score_bounds(scores, group, fanout * fanout - 1, with_distinct=True)
    few = stats.where(F.col("distinct_estimate") <= 2 * bins).select(group, "class_index")
    many = broadcast_if_small(
        stats.where(F.col("distinct_estimate") > 2 * bins).select(
            group, "class_index", "bounds", _coarse_bounds(F.col("bounds"), fanout).alias("coarse")
        ),
        MAX_BROADCAST_GROUPS,
    )
    by_value = (
        scores.join(broadcast_if_small(few, MAX_BROADCAST_GROUPS), [group, "class_index"], "left_semi")
        .groupBy(group, "class_index", "score")
        .agg(F.count_if(F.col("positive")).alias("p"), F.count_if(~F.col("positive")).alias("n"))
    )
    in_group = Window.partitionBy(group, "class_index")
    value_bins = by_value.withColumn("rank", F.row_number().over(in_group.orderBy("score"))).withColumn(
        "values", F.count(F.lit(1)).over(in_group)
    )
    value_bins = value_bins.withColumn(
        "bin",
        F.when(F.col("values") <= bins, F.col("rank")).otherwise(
            F.floor((F.col("rank") - 1) * bins / F.col("values"))
        ),
    ).groupBy(group, "class_index", "bin").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    quantile_bins = (
        scores.join(many, [group, "class_index"])
        .withColumn("bin", _bucket(F.col("score"), F.col("bounds"), fanout, F.col("coarse")))
        .groupBy(group, "class_index", "bin")
        .agg(F.count_if(F.col("positive")).alias("p"), F.count_if(~F.col("positive")).alias("n"))
    )
    hist = value_bins.unionByName(quantile_bins)
    return _auc_from_histogram(hist, group, "bin").select(
        group, F.col("class_index").cast("int"), "positives", "negatives", "auc"
    )


# ---------------------------------------------------------------- confusion matrices


def _cell(a: int, p: int) -> str:
    return f"cell_{a}_{p}"


def _confusion_cells(pred: DataFrame, group: str) -> DataFrame:
    """One row per group with 25 conditional counts, from a single aggregation."""
    return pred.groupBy(group).agg(
        *[
            F.count_if((F.col("label") == a - 1) & (F.col("prediction") == p - 1)).alias(_cell(a, p))
            for a in RATINGS
            for p in RATINGS
        ]
    )


def confusion_matrix(pred: DataFrame, group: str = "run_id") -> DataFrame:
    """25 rows per group: actual and predicted rating 1-5 with the count, zero-filled.

    Rows whose label or prediction is not a whole number 0-4 match no cell and are ignored.
    """
    cells = _confusion_cells(pred, group)
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("actual_rating"),
                F.lit(p).alias("predicted_rating"),
                F.col(_cell(a, p)).alias("count"),
            )
            for a in RATINGS
            for p in RATINGS
        ]
    )
    return cells.select(group, F.inline(entries))


def confusion_matrix_wide(pred: DataFrame, group: str = "run_id") -> DataFrame:
    """Five rows per group, one per actual rating, with counts in ``predicted_1`` .. ``predicted_5``."""
    cells = _confusion_cells(pred, group)
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("actual_rating"),
                *[F.col(_cell(a, p)).alias(f"predicted_{p}") for p in RATINGS],
            )
            for a in RATINGS
        ]
    )
    return cells.select(group, F.inline(entries))


# ---------------------------------------------------------------- feature importance


def importance_from_weights(weights: DataFrame) -> DataFrame:
    """Feature importance per run from stored model parameters, by the rule of each family.

    ``coefficient`` rows (class x feature): mean absolute coefficient over classes.
    ``theta`` rows (class x feature log-probabilities): largest minus smallest over classes.
    ``importance`` rows: the value itself, or the mean over sub-models when they carry a class
    index (one-versus-rest). Any other kind gives 0.0. Rows are indexed by feature, whatever the
    storage order of the original matrix. Stored copies of the same cell count once.
    """
    cells = weights.dropDuplicates(["run_id", "weight_kind", "class_index", "feature_order"])
    kind = F.col("weight_kind")
    importance = (
        F.when(kind == "coefficient", F.avg(F.abs("weight")))
        .when(kind == "theta", F.max("weight") - F.min("weight"))
        .when(kind == "importance", F.avg("weight"))
        .otherwise(F.lit(0.0))
    )
    return cells.groupBy("run_id", "model_name", "weight_kind", "feature", "feature_order").agg(
        importance.cast("double").alias("importance")
    ).select("run_id", "model_name", "feature", F.col("feature_order").cast("int"), "importance")


def rank_importance(importance: DataFrame, group: str = "run_id") -> DataFrame:
    """Rank each group's importances and normalise them by their sum, both to 6 decimals.

    The divisor is the sum of the group's importances, or 1.0 when that is not positive. Rank 1
    is the most important feature; ties keep feature order.
    """
    order = Window.partitionBy(group).orderBy(F.col("importance").desc(), F.col("feature_order"))
    total = F.sum("importance").over(Window.partitionBy(group))
    divisor = F.when(total > 0, total).otherwise(F.lit(1.0))
    return importance.select(
        group,
        "feature",
        F.round("importance", 6).alias("importance"),
        F.round(F.col("importance") / divisor, 6).alias("normalized_importance"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def top_feature(importance: DataFrame, group: str = "run_id") -> DataFrame:
    """The most important feature of each group (first in feature order on ties), unrounded."""
    order = Window.partitionBy(group).orderBy(F.col("importance").desc(), F.col("feature_order"))
    return (
        importance.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select(group, F.col("feature").alias("top_feature"), F.col("importance").alias("top_importance"))
    )


# ---------------------------------------------------------------- leaderboard and selection

METRIC_ORDER = ["f1_score", "accuracy", "auc_roc"]


def leaderboard(runs: DataFrame, pred: DataFrame, weights: DataFrame) -> DataFrame:
    """One record per finished run with predictions: run facts, five metrics and top feature."""
    finished = runs.where(F.col("status") == "FINISHED").select(
        "run_id", "model_name", "spec_order", "product_category", "train_rows"
    )
    pred = pred.join(finished, "run_id", "left_semi")
    metrics = classification_metrics(pred)
    auc = macro_auc(binary_auc(pred))
    top = top_feature(importance_from_weights(weights))
    return (
        finished.join(metrics, "run_id")
        .join(auc, "run_id")
        .join(top, "run_id", "left")
        .select(
            "run_id",
            "model_name",
            "spec_order",
            "product_category",
            "train_rows",
            F.col("rows").alias("test_rows"),
            "accuracy",
            "precision",
            "recall",
            "f1_score",
            "auc_roc",
            "top_feature",
            "top_importance",
        )
    )


def best_per_group(results: DataFrame, group: str | None, tie_breaks: list[str]) -> DataFrame:
    """The best row per ``group`` by F1, then accuracy, then AUC, then ``tie_breaks`` ascending."""
    order = [F.col(m).desc_nulls_last() for m in METRIC_ORDER] + [F.col(c) for c in tie_breaks]
    window = Window.partitionBy(group).orderBy(*order) if group else Window.orderBy(*order)
    return results.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop(
        "_rank"
    )


def best_model(board: DataFrame) -> DataFrame:
    """The winning run of each product category."""
    best = best_per_group(board, "product_category", ["spec_order", "run_id"])
    return best.select(
        "product_category", "run_id", "model_name", "f1_score", "accuracy", "auc_roc"
    )
