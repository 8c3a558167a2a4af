"""What was known about a review's product and customer before the day it was written.

Models may use the past but never the future, so only strictly earlier days count. Reviews are first added
up per id and day. Running totals then cover at most one row per day, also for a product that holds a third
of all reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_past(rows: DataFrame, reviews: DataFrame, key: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_reviews_before`` and ``<prefix>_rating_before`` (the mean of the ratings that are there).

    ``rows`` and ``reviews`` have ``key`` and ``review_date``, ``reviews`` also ``star_rating``. A row without a
    date gets NULL in both columns. A dated row without a key, or whose key has no earlier review, gets
    0 and NULL.
    """
    days = reviews.where(F.col(key).isNotNull() & F.col("review_date").isNotNull()).groupBy(key, "review_date").agg(
        F.count("*").alias("n"), F.count("star_rating").alias("rated"), F.sum("star_rating").alias("stars")
    )
    earlier = Window.partitionBy(key).orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        key,
        "review_date",
        F.sum("n").over(earlier).alias("_reviews"),
        F.try_divide(F.sum("stars").over(earlier), F.sum("rated").over(earlier)).alias("_rating"),
    )
    count = F.when(F.col("review_date").isNotNull(), F.coalesce("_reviews", F.lit(0)))
    return rows.join(before, [key, "review_date"], "left").select(
        *rows.columns, count.alias(f"{prefix}_reviews_before"), F.col("_rating").alias(f"{prefix}_rating_before")
    )
