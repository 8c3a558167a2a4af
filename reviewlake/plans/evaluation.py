"""Evaluation jobs over stored model runs.

Reads ``training_runs``, ``holdout_predictions`` (scored hold-out rows of each run) and
``model_weights`` (learned parameters of each run).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import evaluation as ev
from reviewlake.operators import intervals
from reviewlake.session import scratch_path
from reviewlake.sources.tables import load_table

RUNS = "training_runs"
PREDICTIONS = "holdout_predictions"
WEIGHTS = "model_weights"


def _pred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, PREDICTIONS)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 of each run."""
    return ev.classification_metrics(_pred(spark, tables_dir))


def metric_intervals(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Accuracy and F1 of each run with a 95 % confidence interval, to tell real differences from chance."""
    return intervals.metric_intervals(_pred(spark, tables_dir), seed=seed)


def binary_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact one-versus-rest ROC AUC of each class in each run."""
    return ev.binary_auc(_pred(spark, tables_dir))


def macro_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the defined one-versus-rest AUCs of each run (the reported auc_roc)."""
    return ev.macro_auc(ev.binary_auc(_pred(spark, tables_dir)))


def binned_macro_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro AUC of each run from score histograms of at most 1,000 bins per class."""
    return ev.macro_auc(ev.binned_binary_auc(_pred(spark, tables_dir), bins=1000))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled 5x5 counts of actual against predicted rating for each run."""
    return ev.confusion_matrix(_pred(spark, tables_dir))


def confusion_matrix_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confusion counts of each run, one row per actual rating."""
    return ev.confusion_matrix_wide(_pred(spark, tables_dir))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each feature in each run, by the rule of its model family."""
    return ev.importance_from_weights(load_table(spark, tables_dir, WEIGHTS))


def importance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's importances ranked and normalised, as in the importance artifact."""
    return ev.rank_importance(ev.importance_from_weights(load_table(spark, tables_dir, WEIGHTS)))


def _leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.leaderboard(
        load_table(spark, tables_dir, RUNS),
        _pred(spark, tables_dir),
        load_table(spark, tables_dir, WEIGHTS),
    )


def model_leaderboard(
    spark: SparkSession, tables_dir: str, results_path: str | None = None
) -> DataFrame:
    """One record per finished run, appended to a results table and read back from it.

    Records carry a round id, so a table that is used again still returns this round only.

    ``results_path`` names the results table; by default a new one below the session's
    checkpoint folder is used.
    """
    path = results_path or scratch_path(spark, "leaderboard")
    board = _leaderboard(spark, tables_dir)
    round_id = uuid.uuid4().hex
    board.withColumn("round_id", F.lit(round_id)).write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("round_id") == round_id).drop("round_id")


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best finished run of each product category."""
    return ev.best_model(_leaderboard(spark, tables_dir))


# DuckDB statements stating the same results over views named after the tables.

CLASSIFICATION_METRICS_SQL = """
WITH pairs AS (SELECT run_id, label, prediction, count(*) AS c
               FROM holdout_predictions GROUP BY ALL),
lab AS (SELECT run_id, label, sum(c) AS n_c,
               sum(CASE WHEN label = prediction THEN c ELSE 0 END) AS t_c
        FROM pairs GROUP BY run_id, label),
prd AS (SELECT run_id, prediction, sum(c) AS m_c FROM pairs GROUP BY run_id, prediction),
per AS (SELECT lab.run_id, n_c, t_c,
               CASE WHEN coalesce(m_c, 0) > 0 THEN t_c / m_c ELSE 0.0 END AS p,
               t_c / n_c AS r
        FROM lab LEFT JOIN prd ON lab.run_id = prd.run_id AND lab.label = prd.prediction)
SELECT run_id, sum(n_c)::BIGINT AS rows,
       (sum(t_c) / sum(n_c))::DOUBLE AS accuracy,
       (sum(n_c * p) / sum(n_c))::DOUBLE AS precision,
       (sum(n_c * r) / sum(n_c))::DOUBLE AS recall,
       (sum(n_c * CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) / sum(n_c))::DOUBLE
         AS f1_score
FROM per GROUP BY run_id
"""

BINARY_AUC_SQL = """
WITH s AS (
  SELECT run_id, c.i AS class_index, label = c.i AS pos,
         CASE WHEN probability IS NOT NULL THEN probability[c.i + 1]
              ELSE raw_prediction[c.i + 1] END AS score
  FROM holdout_predictions, range(5) c(i)),
r AS (
  SELECT *, rank() OVER (PARTITION BY run_id, class_index ORDER BY score)
            + (count(*) OVER (PARTITION BY run_id, class_index, score) - 1) / 2.0 AS avg_rank
  FROM s)
SELECT run_id, class_index::INTEGER AS class_index,
       count(*) FILTER (WHERE pos)::BIGINT AS positives,
       count(*) FILTER (WHERE NOT pos)::BIGINT AS negatives,
       CASE WHEN count(*) FILTER (WHERE pos) > 0 AND count(*) FILTER (WHERE NOT pos) > 0
            THEN (sum(avg_rank) FILTER (WHERE pos)
                  - count(*) FILTER (WHERE pos) * (count(*) FILTER (WHERE pos) + 1) / 2.0)
                 / (count(*) FILTER (WHERE pos)::DOUBLE * count(*) FILTER (WHERE NOT pos))
       END::DOUBLE AS auc
FROM r GROUP BY run_id, class_index
"""

MACRO_AUC_SQL = f"""
SELECT run_id, count(auc)::INTEGER AS classes_used, coalesce(avg(auc), 0.0)::DOUBLE AS auc_roc
FROM ({BINARY_AUC_SQL}) GROUP BY run_id
"""

CONFUSION_MATRIX_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM holdout_predictions),
cnt AS (SELECT run_id, label + 1 AS a, prediction + 1 AS p, count(*) AS c
        FROM holdout_predictions
        WHERE label IN (0, 1, 2, 3, 4) AND prediction IN (0, 1, 2, 3, 4) GROUP BY ALL)
SELECT runs.run_id, a.i::INTEGER AS actual_rating, p.i::INTEGER AS predicted_rating,
       coalesce(cnt.c, 0)::BIGINT AS count
FROM runs, range(1, 6) a(i), range(1, 6) p(i)
LEFT JOIN cnt ON cnt.run_id = runs.run_id AND cnt.a = a.i AND cnt.p = p.i
"""

CONFUSION_MATRIX_WIDE_SQL = f"""
SELECT run_id, actual_rating,
       {", ".join(f"sum(count) FILTER (WHERE predicted_rating = {p})::BIGINT AS predicted_{p}" for p in range(1, 6))}
FROM ({CONFUSION_MATRIX_SQL}) GROUP BY run_id, actual_rating
"""

FEATURE_IMPORTANCE_SQL = """
WITH w AS (SELECT DISTINCT run_id, model_name, weight_kind, class_index, feature, feature_order,
                           weight FROM model_weights)
SELECT run_id, model_name, feature, feature_order::INTEGER AS feature_order,
       (CASE WHEN weight_kind = 'coefficient' THEN avg(abs(weight))
             WHEN weight_kind = 'theta' THEN max(weight) - min(weight)
             WHEN weight_kind = 'importance' THEN avg(weight)
             ELSE 0.0 END)::DOUBLE AS importance
FROM w GROUP BY run_id, model_name, weight_kind, feature, feature_order
"""

IMPORTANCE_RANKING_SQL = f"""
WITH fi AS ({FEATURE_IMPORTANCE_SQL}),
s AS (SELECT run_id, sum(importance) AS total FROM fi GROUP BY run_id)
SELECT run_id, feature, round(importance, 6) AS importance,
       round(importance / CASE WHEN total > 0 THEN total ELSE 1.0 END, 6) AS normalized_importance,
       row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature_order)::INTEGER
         AS rank
FROM fi JOIN s USING (run_id)
"""

MODEL_LEADERBOARD_SQL = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL}),
a AS ({MACRO_AUC_SQL}),
t AS (SELECT run_id, feature AS top_feature, importance AS top_importance
      FROM (SELECT *, row_number() OVER (PARTITION BY run_id
                                         ORDER BY importance DESC, feature_order) AS rn
            FROM ({FEATURE_IMPORTANCE_SQL})) WHERE rn = 1)
SELECT r.run_id, r.model_name, r.spec_order, r.product_category, r.train_rows,
       m.rows AS test_rows, m.accuracy, m.precision, m.recall, m.f1_score, a.auc_roc,
       t.top_feature, t.top_importance
FROM training_runs r JOIN m ON m.run_id = r.run_id JOIN a ON a.run_id = r.run_id
LEFT JOIN t ON t.run_id = r.run_id
WHERE r.status = 'FINISHED'
"""

BEST_MODEL_SQL = f"""
SELECT product_category, run_id, model_name, f1_score, accuracy, auc_roc
FROM (SELECT *, row_number() OVER (PARTITION BY product_category
                                   ORDER BY f1_score DESC, accuracy DESC, auc_roc DESC,
                                            spec_order, run_id) AS rn
      FROM ({MODEL_LEADERBOARD_SQL}))
WHERE rn = 1
"""
