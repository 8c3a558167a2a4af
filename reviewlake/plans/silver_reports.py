"""Report jobs over the silver table (``review_silver``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import affinity, reports
from reviewlake.plans import _sql
from reviewlake.sources.tables import load_table

SILVER = "review_silver"


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, SILVER)


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct reviews, products and customers (NULL counting as one value)."""
    return reports.summary(_silver(spark, tables_dir))


def numeric_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of rating, votes and body length."""
    return reports.numeric_stats(_silver(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every silver column and of the derived review month."""
    return reports.missing_values(_silver(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per star rating."""
    return reports.rating_distribution(_silver(spark, tables_dir))


def verified_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per raw verified-purchase value, grouped exactly as stored."""
    return reports.verified_distribution(_silver(spark, tables_dir))


def vine_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per raw vine value, grouped exactly as stored."""
    return reports.vine_distribution(_silver(spark, tables_dir))


def monthly_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per 'yyyy-MM' month of the review date."""
    return reports.monthly_reviews(_silver(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-reviewed products, ties settled by product id."""
    return reports.top_products(_silver(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most active customers, a missing customer counting as one customer."""
    return reports.top_customers(_silver(spark, tables_dir))


def avg_votes_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean helpful votes, total votes and body length per rating, two decimals."""
    return reports.avg_votes_by_rating(_silver(spark, tables_dir))


def verified_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage share of each raw verified-purchase value."""
    return reports.verified_share(_silver(spark, tables_dir))


def review_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review with its 'yyyy-MM' month label."""
    silver = reports.with_review_month(_silver(spark, tables_dir))
    return silver.select("review_id", "review_date", "review_month")


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct reviews, products and customers per product category."""
    return reports.category_summary(_silver(spark, tables_dir))


def category_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per product category and star rating."""
    return reports.category_rating_distribution(_silver(spark, tables_dir))


def monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per review month and star rating."""
    return reports.monthly_rating_trend(_silver(spark, tables_dir))


def product_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews, rated reviews, mean rating and verified-purchase reviews."""
    return reports.product_rating_profile(_silver(spark, tables_dir))


def duplicate_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids stored more than once, with row count and number of distinct versions."""
    return reports.duplicate_review_ids(_silver(spark, tables_dir))


def also_reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the ten other products that most of its reviewers have reviewed too."""
    return affinity.also_reviewed(_silver(spark, tables_dir))


def latest_review_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver reduced to one row per review id, keeping the version with the most votes."""
    return reports.latest_review_versions(_silver(spark, tables_dir))


# DuckDB statements stating the same results over a view named review_silver.

SUMMARY_SQL = f"""
SELECT 'total_records' AS metric, count(*)::BIGINT AS value FROM review_silver
UNION ALL SELECT 'distinct_reviews', {_sql.distinct_with_null('review_id')} FROM review_silver
UNION ALL SELECT 'distinct_products', {_sql.distinct_with_null('product_id')} FROM review_silver
UNION ALL SELECT 'distinct_customers', {_sql.distinct_with_null('customer_id')} FROM review_silver
"""

_NUMERIC = ["star_rating", "helpful_votes", "total_votes", "review_length"]
_STAT_SQL = {
    "count": "count({c})::DOUBLE",
    "mean": "avg({c})::DOUBLE",
    "stddev": "stddev_samp({c})::DOUBLE",
    "min": "min({c})::DOUBLE",
    "max": "max({c})::DOUBLE",
}
NUMERIC_STATS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS summary, "
    + ", ".join(f"{expr.format(c=c)} AS {c}" for c in _NUMERIC)
    + " FROM review_silver"
    for name, expr in _STAT_SQL.items()
)

MISSING_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing_count "
    "FROM review_silver"
    for c in _sql.SILVER_COLUMNS
) + (
    "\nUNION ALL SELECT 'review_month', count(*) FILTER (WHERE review_date IS NULL)::BIGINT "
    "FROM review_silver"
)

RATING_DISTRIBUTION_SQL = (
    "SELECT star_rating, count(*)::BIGINT AS count FROM review_silver GROUP BY star_rating"
)
VERIFIED_DISTRIBUTION_SQL = (
    "SELECT verified_purchase, count(*)::BIGINT AS count FROM review_silver "
    "GROUP BY verified_purchase"
)
VINE_DISTRIBUTION_SQL = "SELECT vine, count(*)::BIGINT AS count FROM review_silver GROUP BY vine"
MONTHLY_REVIEWS_SQL = (
    "SELECT strftime(review_date, '%Y-%m') AS review_month, count(*)::BIGINT AS count "
    "FROM review_silver GROUP BY 1"
)
TOP_PRODUCTS_SQL = (
    "SELECT product_id, count(*)::BIGINT AS count FROM review_silver GROUP BY product_id "
    "ORDER BY count DESC, product_id ASC LIMIT 10"
)
TOP_CUSTOMERS_SQL = (
    "SELECT customer_id, count(*)::BIGINT AS count FROM review_silver GROUP BY customer_id "
    "ORDER BY count DESC, customer_id ASC NULLS FIRST LIMIT 10"
)
AVG_VOTES_BY_RATING_SQL = f"""
SELECT star_rating,
       {_sql.half_up_mean('helpful_votes', 2)} AS avg_helpful_votes,
       {_sql.half_up_mean('total_votes', 2)} AS avg_total_votes,
       {_sql.half_up_mean('review_length', 2)} AS avg_review_length
FROM review_silver GROUP BY star_rating
"""
VERIFIED_SHARE_SQL = """
SELECT verified_purchase,
       CASE WHEN verified_purchase = 'Y' THEN 'verified' ELSE 'unverified' END AS label,
       count(*)::BIGINT AS count,
       ((2000 * count(*) + t.n) // (2 * t.n))::DOUBLE / 10 AS share_percent
FROM review_silver, (SELECT count(*) AS n FROM review_silver) t
GROUP BY verified_purchase, t.n
"""
REVIEW_MONTH_SQL = (
    "SELECT review_id, review_date, strftime(review_date, '%Y-%m') AS review_month "
    "FROM review_silver"
)
CATEGORY_SUMMARY_SQL = f"""
SELECT product_category, count(*)::BIGINT AS total_records,
       {_sql.distinct_with_null('review_id')} AS distinct_reviews,
       {_sql.distinct_with_null('product_id')} AS distinct_products,
       {_sql.distinct_with_null('customer_id')} AS distinct_customers
FROM review_silver GROUP BY product_category
"""
CATEGORY_RATING_DISTRIBUTION_SQL = (
    "SELECT product_category, star_rating, count(*)::BIGINT AS count FROM review_silver "
    "GROUP BY product_category, star_rating"
)
MONTHLY_RATING_TREND_SQL = (
    "SELECT strftime(review_date, '%Y-%m') AS review_month, star_rating, "
    "count(*)::BIGINT AS count FROM review_silver GROUP BY 1, 2"
)
PRODUCT_RATING_PROFILE_SQL = f"""
SELECT product_id, count(*)::BIGINT AS review_count, count(star_rating)::BIGINT AS rated_count,
       avg(star_rating)::DOUBLE AS avg_star_rating,
       sum({_sql.verified()})::BIGINT AS verified_count
FROM review_silver GROUP BY product_id
"""
DUPLICATE_REVIEW_IDS_SQL = """
SELECT review_id, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS versions
FROM (SELECT *, count(*) AS copies FROM review_silver GROUP BY ALL)
GROUP BY review_id HAVING sum(copies) > 1
"""
ALSO_REVIEWED_SQL = """
WITH p AS (SELECT DISTINCT customer_id, product_id FROM review_silver WHERE customer_id IS NOT NULL)
SELECT product_id, rank::INT AS rank, other_product_id, shared_customers
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_customers DESC, other_product_id) AS rank
      FROM (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_customers
            FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL))
WHERE rank <= 10
"""
LATEST_REVIEW_VERSIONS_SQL = f"""
SELECT {", ".join(_sql.SILVER_COLUMNS)}, row_count::BIGINT AS row_count
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
                                   total_votes DESC NULLS LAST, helpful_votes DESC NULLS LAST, marketplace DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, product_parent DESC NULLS LAST, product_title DESC NULLS LAST, product_category DESC NULLS LAST, star_rating DESC NULLS LAST, vine DESC NULLS LAST, verified_purchase DESC NULLS LAST, review_headline DESC NULLS LAST, review_body DESC NULLS LAST, review_date DESC NULLS LAST, review_length DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY review_id) AS row_count
      FROM review_silver)
WHERE rn = 1
"""
