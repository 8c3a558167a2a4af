"""Feature jobs over the silver table: the five features, gold rows, training rows and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import clean, drift, past, reports
from reviewlake.operators import features as feat
from reviewlake.operators import training_rows as tr
from reviewlake.plans import _sql
from reviewlake.plans.ingest import DAILY_SILVER_SQL, MESSAGES
from reviewlake.schema import FEATURES
from reviewlake.sources.messages import decode_reviews
from reviewlake.sources.tables import load_table

SILVER = "review_silver"


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, SILVER)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words in each review body: runs of characters other than ASCII white space."""
    return feat.row_features(_silver(spark, tables_dir), ["review_id"]).select(
        "review_id", "review_word_count"
    )


def helpfulness_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Helpful share of each review's votes, 0.0 without a positive vote total."""
    return feat.row_features(_silver(spark, tables_dir), ["review_id"]).select(
        "review_id", "helpfulness_ratio"
    )


def headline_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters in each headline, 0 when missing."""
    return feat.row_features(_silver(spark, tables_dir), ["review_id"]).select(
        "review_id", "headline_length"
    )


def verified_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for reviews from verified purchases, else 0."""
    return feat.row_features(_silver(spark, tables_dir), ["review_id"]).select("review_id", "is_verified")


def long_review_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for reviews with more words than the table's mean word count, else 0."""
    words = feat.row_features(_silver(spark, tables_dir), ["review_id"])
    return feat.add_long_review_flag(words).select(
        "review_id", "review_word_count", "is_long_review"
    )


def gold_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star rating plus the five features, one row per silver row."""
    return feat.gold_features(_silver(spark, tables_dir))


def gold_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each gold feature."""
    return reports.numeric_stats(feat.gold_features(_silver(spark, tables_dir)), FEATURES)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete gold rows with review id and zero-based class label."""
    gold = feat.gold_features(_silver(spark, tables_dir), keep=["review_id"])
    return tr.training_rows(gold)


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with their five features as one vector (returned as an array)."""
    rows = training_rows(spark, tables_dir)
    return tr.assemble_features(rows).select(
        "review_id", "label", tr.feature_array("features").alias("features")
    )


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows marked 'train' or 'test' by a hash of the review id (seed 42)."""
    rows = tr.train_test_split(training_rows(spark, tables_dir))
    return rows.select("review_id", "split", "label", *FEATURES)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per split side and class label."""
    return train_test_split(spark, tables_dir).groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("count")
    )


def gold_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows that also tell how product and customer stood before the day of the review."""
    silver = _silver(spark, tables_dir)
    gold = feat.gold_features(silver, keep=["review_id", "product_id", "customer_id", "review_date"])
    known = past.add_past(gold, silver, "product_id", "product")
    return past.add_past(known, silver, "customer_id", "customer").drop("product_id", "customer_id", "review_date")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, how far the features of incoming reviews have moved from those of the stored ones."""
    stored = feat.row_features(_silver(spark, tables_dir))
    messages = load_table(spark, tables_dir, MESSAGES)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))  # in UTC
    reviews = clean.to_silver(decode_reviews(messages, keep=("timestamp",)), keep=[day.alias("day")])
    incoming = feat.add_long_review_flag(feat.row_features(reviews, ["day"]), feat.mean_word_count(stored))
    return drift.feature_drift(incoming, feat.add_long_review_flag(stored))


# DuckDB statements stating the same results over a view named review_silver.

_WC = _sql.word_count("review_body")

WORD_COUNT_SQL = f"SELECT review_id, {_WC} AS review_word_count FROM review_silver"
HELPFULNESS_RATIO_SQL = (
    f"SELECT review_id, {_sql.helpfulness()} AS helpfulness_ratio FROM review_silver"
)
HEADLINE_LENGTH_SQL = (
    "SELECT review_id, coalesce(length(review_headline), 0)::INTEGER AS headline_length "
    "FROM review_silver"
)
VERIFIED_FLAG_SQL = f"SELECT review_id, {_sql.verified()} AS is_verified FROM review_silver"
LONG_REVIEW_FLAG_SQL = f"""
WITH w AS (SELECT review_id, {_WC} AS review_word_count FROM review_silver)
SELECT review_id, review_word_count,
       (CASE WHEN review_word_count > (SELECT avg(review_word_count) FROM w) THEN 1 ELSE 0 END)
       ::INTEGER AS is_long_review
FROM w
"""
_GOLD_WITH_ID = f"""
WITH w AS (SELECT *, {_WC} AS review_word_count FROM review_silver)
SELECT review_id, star_rating, review_word_count,
       {_sql.helpfulness()} AS helpfulness_ratio,
       coalesce(length(review_headline), 0)::INTEGER AS headline_length,
       {_sql.verified()} AS is_verified,
       (CASE WHEN review_word_count > (SELECT avg(review_word_count) FROM w) THEN 1 ELSE 0 END)
       ::INTEGER AS is_long_review
FROM w
"""
_FEATURE_LIST = ", ".join(FEATURES)
GOLD_FEATURES_SQL = f"SELECT star_rating, {_FEATURE_LIST} FROM ({_GOLD_WITH_ID})"
_STATS = {
    "count": "count({c})::DOUBLE",
    "mean": "avg({c})::DOUBLE",
    "stddev": "stddev_samp({c})::DOUBLE",
    "min": "min({c})::DOUBLE",
    "max": "max({c})::DOUBLE",
}
GOLD_FEATURE_STATS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS summary, "
    + ", ".join(f"{expr.format(c=c)} AS {c}" for c in FEATURES)
    + f" FROM ({_GOLD_WITH_ID})"
    for name, expr in _STATS.items()
)
TRAINING_ROWS_SQL = f"""
SELECT review_id, (star_rating - 1.0)::DOUBLE AS label, star_rating, {_FEATURE_LIST}
FROM ({_GOLD_WITH_ID})
WHERE star_rating IS NOT NULL AND review_word_count IS NOT NULL
  AND helpfulness_ratio IS NOT NULL AND NOT isnan(helpfulness_ratio)
  AND headline_length IS NOT NULL AND is_verified IS NOT NULL AND is_long_review IS NOT NULL
"""
FEATURE_VECTORS_SQL = f"""
SELECT review_id, label,
       [review_word_count::DOUBLE, helpfulness_ratio, headline_length::DOUBLE,
        is_verified::DOUBLE, is_long_review::DOUBLE] AS features
FROM ({TRAINING_ROWS_SQL})
"""
TRAIN_TEST_SPLIT_SQL = f"""
SELECT review_id,
       CASE WHEN ('0x' || substr(md5('42:' || review_id), 1, 8))::UBIGINT / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split,
       label, {_FEATURE_LIST}
FROM ({TRAINING_ROWS_SQL})
"""
CLASS_BALANCE_SQL = (
    f"SELECT split, label, count(*)::BIGINT AS count FROM ({TRAIN_TEST_SPLIT_SQL}) "
    "GROUP BY split, label"
)
GOLD_WITH_HISTORY_SQL = f"""
WITH w AS (SELECT *, {_WC} AS review_word_count FROM review_silver)
SELECT review_id, star_rating, review_word_count, {_sql.helpfulness()} AS helpfulness_ratio,
       coalesce(length(review_headline), 0)::INTEGER AS headline_length, {_sql.verified()} AS is_verified,
       (CASE WHEN review_word_count > (SELECT avg(review_word_count) FROM w) THEN 1 ELSE 0 END)::INTEGER AS is_long_review,
       CASE WHEN review_date IS NOT NULL THEN count(review_date) OVER product END AS product_reviews_before,
       CASE WHEN review_date IS NOT NULL THEN avg(star_rating) OVER product END AS product_rating_before,
       CASE WHEN customer_id IS NULL AND review_date IS NOT NULL THEN 0
            WHEN review_date IS NOT NULL THEN count(review_date) OVER customer END AS customer_reviews_before,
       CASE WHEN customer_id IS NOT NULL AND review_date IS NOT NULL THEN avg(star_rating) OVER customer END AS customer_rating_before
FROM w
WINDOW product AS (PARTITION BY product_id, review_date IS NULL ORDER BY review_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       customer AS (PARTITION BY customer_id, review_date IS NULL ORDER BY review_date
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def _long_format(source: str, keep: str = "") -> str:
    """Each gold column of each row of ``source`` as a row (feature, value)."""
    words = f"(SELECT avg({_WC}) FROM review_silver)"
    values = {
        "star_rating": "star_rating", "review_word_count": _WC, "helpfulness_ratio": _sql.helpfulness(),
        "headline_length": "coalesce(length(review_headline), 0)", "is_verified": _sql.verified(),
        "is_long_review": f"(CASE WHEN {_WC} > {words} THEN 1 ELSE 0 END)",
    }
    return " UNION ALL ".join(f"SELECT {keep} '{name}' AS feature, ({value})::DOUBLE AS value FROM {source}" for name, value in values.items())


FEATURE_DRIFT_SQL = f"""
WITH arrived AS ({DAILY_SILVER_SQL}),
i AS ({_long_format('arrived', 'day,')}), s AS ({_long_format('review_silver')}),
x AS (SELECT feature, value FROM i WHERE value IS NOT NULL UNION SELECT feature, value FROM s WHERE value IS NOT NULL),
ic AS (SELECT day, feature, value, count(*) AS n FROM i GROUP BY ALL), sc AS (SELECT feature, value, count(*) AS n FROM s GROUP BY ALL),
g AS (SELECT d.day, x.feature, x.value, coalesce(ic.n, 0) AS a, coalesce(sc.n, 0) AS b
      FROM (SELECT DISTINCT day FROM i) d CROSS JOIN x
      LEFT JOIN ic ON ic.day = d.day AND ic.feature = x.feature AND ic.value = x.value
      LEFT JOIN sc ON sc.feature = x.feature AND sc.value = x.value),
c AS (SELECT day, feature,
             abs(sum(a) OVER upto / nullif(sum(a) OVER everything, 0) - sum(b) OVER upto / nullif(sum(b) OVER everything, 0)) AS gap
      FROM g WINDOW upto AS (PARTITION BY day, feature ORDER BY value), everything AS (PARTITION BY day, feature))
SELECT i.day, i.feature, count(i.value)::BIGINT AS incoming_rows, avg(i.value) AS incoming_mean,
       any_value(m.mean) AS silver_mean, any_value(k.distance) AS distance
FROM i LEFT JOIN (SELECT feature, avg(value) AS mean FROM s GROUP BY feature) m ON m.feature = i.feature
LEFT JOIN (SELECT day, feature, max(gap) AS distance FROM c GROUP BY day, feature) k ON k.day = i.day AND k.feature = i.feature
GROUP BY i.day, i.feature
"""
