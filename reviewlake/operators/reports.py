"""Exploratory reports over the silver table.

Each report is one aggregation that Spark runs as a partial (map-side) plus a final aggregate,
so a product or customer holding a large share of the rows is combined inside each task before
anything is shuffled. NULL is a group of its own everywhere, and repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.dates import month_label
from reviewlake.functions.flags import verified_flag
from reviewlake.functions.numbers import rounded_mean, rounded_ratio
from reviewlake.schema import SILVER_FIELDS
from reviewlake.session import broadcast_if_small, store

# Repeated review ids are broadcast up to this many; beyond it the join shuffles.
MAX_BROADCAST_IDS = 2_000_000

NUMERIC_COLUMNS = ["star_rating", "helpful_votes", "total_votes", "review_length"]
HEADLINES = ["total_records", "distinct_reviews", "distinct_products", "distinct_customers"]
STAT_NAMES = ["count", "mean", "stddev", "min", "max"]

# Output schemas of the reports, used to read their CSV files back.
REPORT_SCHEMAS = {
    "summary": "metric string, value bigint",
    "numeric_stats": "summary string, star_rating double, helpful_votes double, "
    "total_votes double, review_length double",
    "missing_values": "column_name string, missing_count bigint",
    "rating_distribution": "star_rating int, count bigint",
    "verified_distribution": "verified_purchase string, count bigint",
    "vine_distribution": "vine string, count bigint",
    "monthly_reviews": "review_month string, count bigint",
    "top_products": "product_id string, count bigint",
    "top_customers": "customer_id string, count bigint",
    "avg_votes_by_rating": "star_rating int, avg_helpful_votes double, "
    "avg_total_votes double, avg_review_length double",
}


def report_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(REPORT_SCHEMAS[name])


def with_review_month(silver: DataFrame) -> DataFrame:
    """Add ``review_month``, the review date as 'yyyy-MM' (NULL for a NULL date)."""
    return silver.withColumn("review_month", month_label("review_date"))


def distinct_with_null(c: str) -> Column:
    """Number of different values of ``c``, NULL counting as one value when present."""
    return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))


def summary(silver: DataFrame) -> DataFrame:
    """Rows plus distinct reviews, products and customers, as ``(metric, value)`` rows."""
    wide = silver.agg(
        F.count(F.lit(1)).alias("total_records"),
        distinct_with_null("review_id").alias("distinct_reviews"),
        distinct_with_null("product_id").alias("distinct_products"),
        distinct_with_null("customer_id").alias("distinct_customers"),
    )
    return wide.select(*[F.col(n).cast("bigint").alias(n) for n in HEADLINES]).unpivot(
        [], HEADLINES, "metric", "value"
    )


def category_summary(silver: DataFrame) -> DataFrame:
    """The summary counts for each product category (NULL a category of its own)."""
    return silver.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("total_records"),
        distinct_with_null("review_id").cast("bigint").alias("distinct_reviews"),
        distinct_with_null("product_id").cast("bigint").alias("distinct_products"),
        distinct_with_null("customer_id").cast("bigint").alias("distinct_customers"),
    )


def numeric_stats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of numeric columns, as five rows of doubles.

    Statistics cover the non-NULL values; stddev is NULL with fewer than two values. All
    statistics come from one aggregation, then are turned into rows.
    """
    columns = columns or NUMERIC_COLUMNS
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"count__{c}"),
            F.avg(x).alias(f"mean__{c}"),
            F.stddev_samp(x).alias(f"stddev__{c}"),
            F.min(x).alias(f"min__{c}"),
            F.max(x).alias(f"max__{c}"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{s}', " + ", ".join(f"`{s}__{c}`" for c in columns) for s in STAT_NAMES
    )
    return wide.selectExpr(
        f"stack({len(STAT_NAMES)}, {stack}) as (summary, {', '.join(columns)})"
    )


def missing_values(silver: DataFrame) -> DataFrame:
    """NULL count of each silver column and of ``review_month``: ``(column_name, missing_count)``.

    One scan with one conditional count per column. The empty string is not missing.
    """
    df = with_review_month(silver)
    names = [c for c in SILVER_FIELDS if c in df.columns] + ["review_month"]
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    return wide.unpivot([], names, "column_name", "missing_count")


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Rows per distinct combination of ``columns`` (NULL a value of its own): ``(..., count)``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("count"))


def rating_distribution(silver: DataFrame) -> DataFrame:
    return value_counts(silver, "star_rating")


def verified_distribution(silver: DataFrame) -> DataFrame:
    return value_counts(silver, "verified_purchase")


def vine_distribution(silver: DataFrame) -> DataFrame:
    return value_counts(silver, "vine")


def monthly_reviews(silver: DataFrame) -> DataFrame:
    return value_counts(with_review_month(silver), "review_month")


def monthly_rating_trend(silver: DataFrame) -> DataFrame:
    return value_counts(with_review_month(silver), "review_month", "star_rating")


def category_rating_distribution(silver: DataFrame) -> DataFrame:
    return value_counts(silver, "product_category", "star_rating")


def top_k(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``key``: count descending, then key ascending, NULL first.

    Spark runs the sort with a limit as a per-task top-k followed by one small merge, so the full
    count table is never sorted.
    """
    counts = value_counts(df, key)
    return counts.orderBy(F.col("count").desc(), F.col(key).asc_nulls_first()).limit(k)


def top_products(silver: DataFrame, k: int = 10) -> DataFrame:
    return top_k(silver, "product_id", k)


def top_customers(silver: DataFrame, k: int = 10) -> DataFrame:
    return top_k(silver, "customer_id", k)


def avg_votes_by_rating(silver: DataFrame) -> DataFrame:
    """Mean helpful votes, total votes and body length per rating, two decimals, halves up."""
    return silver.groupBy("star_rating").agg(
        rounded_mean("helpful_votes", 2).alias("avg_helpful_votes"),
        rounded_mean("total_votes", 2).alias("avg_total_votes"),
        rounded_mean("review_length", 2).alias("avg_review_length"),
    )


def verified_share(silver: DataFrame) -> DataFrame:
    """Share of each raw verified-purchase value in percent, one decimal, halves up.

    A value is labelled 'verified' only when it is exactly 'Y'; groups are not merged. The total
    row count is a scalar subquery, so no join is needed.
    """
    total = silver.select(F.count(F.lit(1))).scalar()
    counts = verified_distribution(silver)
    return counts.select(
        "verified_purchase",
        F.when(F.col("verified_purchase") == "Y", F.lit("verified"))
        .otherwise(F.lit("unverified"))
        .alias("label"),
        "count",
        rounded_ratio(F.col("count") * 100, total, 1).alias("share_percent"),
    )


def product_rating_profile(silver: DataFrame) -> DataFrame:
    """Per product: reviews, rated reviews, mean rating (unrounded) and verified reviews."""
    return silver.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("star_rating").alias("rated_count"),
        F.avg(F.col("star_rating").cast("double")).alias("avg_star_rating"),
        F.sum(verified_flag("verified_purchase")).cast("bigint").alias("verified_count"),
    )


def duplicate_review_ids(silver: DataFrame) -> DataFrame:
    """Review ids stored on more than one row, with their row count and number of versions.

    A version is a distinct row over all columns, NULL equal to NULL. Only the ids found twice
    are carried into the wide per-row comparison: first a narrow count per id, then a semi join,
    so the whole table is never shuffled with all its columns.
    """
    repeated = (
        silver.groupBy("review_id").agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )
    ids = repeated.select(F.col("review_id").alias("_id"))
    rows = silver.join(ids, silver["review_id"].eqNullSafe(ids["_id"]), "left_semi")
    versions = rows.groupBy(F.col("review_id").alias("_id")).agg(
        F.count_distinct(F.struct(*[F.col(c) for c in silver.columns])).alias("versions")
    )
    return repeated.join(versions, repeated["review_id"].eqNullSafe(versions["_id"])).select(
        "review_id", F.col("row_count").cast("bigint"), F.col("versions").cast("bigint")
    )


def latest_review_versions(silver: DataFrame) -> DataFrame:
    """One row per review id: the stored version with the most votes, and how many rows it had.

    Versions compare by total votes, then helpful votes, then every other column, NULL lowest,
    so the choice is deterministic. A narrow count finds the repeated ids first, and only their rows are
    compared. The pick is a ``max`` over a struct, so Spark combines rows inside each task before
    the shuffle and a review id with very many rows costs no more than others.
    """
    counts = silver.groupBy(F.col("review_id").alias("_id")).agg(F.count("*").alias("row_count"))
    repeated = broadcast_if_small(store(counts.where("row_count > 1"), "repeated-ids"), MAX_BROADCAST_IDS)
    same = silver["review_id"].eqNullSafe(repeated["_id"])
    votes = ["total_votes", "helpful_votes"]
    key = F.struct(*votes, *[c for c in silver.columns if c not in votes])
    best = silver.join(repeated, same).groupBy("_id", "row_count").agg(F.max(key).alias("_best"))
    single = silver.join(repeated, same, "left_anti").withColumn("row_count", F.lit(1).cast("bigint"))
    return single.union(best.select(*[F.col(f"_best.{c}").alias(c) for c in silver.columns], "row_count"))
