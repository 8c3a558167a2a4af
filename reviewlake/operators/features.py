"""The five review features and the gold table.

``review_word_count``, ``helpfulness_ratio``, ``headline_length`` and ``is_verified`` are row-wise
expressions. ``is_long_review`` compares the word count with the mean word count of the whole
table; the mean is a scalar subquery, which Spark runs once and inlines as a constant, so the
rows are never joined to it. A fixed threshold can be passed instead, so that new data is scored
against the same cut-off as the training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.flags import verified_flag, vote_share
from reviewlake.functions.text import char_length, word_count
from reviewlake.schema import GOLD_FIELDS
from reviewlake.session import broadcast_if_small, store

# At most this many per-group means are broadcast; beyond it the join shuffles.
MAX_BROADCAST_GROUPS = 100_000


#: The features that need only their own row, by name.
ROW_FEATURES = {
    "review_word_count": lambda: word_count("review_body"),
    "helpfulness_ratio": lambda: vote_share("helpful_votes", "total_votes"),
    "headline_length": lambda: char_length("review_headline", missing_as_zero=True),
    "is_verified": lambda: verified_flag("verified_purchase"),
}


def mean_word_count(df: DataFrame) -> Column:
    """The mean ``review_word_count`` of all rows of ``df`` as a scalar subquery column."""
    return df.select(F.avg(F.col("review_word_count").cast("double"))).scalar()


def add_long_review_flag(df: DataFrame, threshold: float | Column | None = None) -> DataFrame:
    """Add ``is_long_review``: 1 when the word count is strictly above the threshold, else 0.

    By default the threshold is the mean word count over every row of ``df`` (repeated rows,
    unrated rows and empty bodies included). ``df`` must already have ``review_word_count``.
    """
    if threshold is None:
        threshold = mean_word_count(df)
    elif not isinstance(threshold, Column):
        threshold = F.lit(float(threshold))
    flag = F.coalesce(F.col("review_word_count") > threshold, F.lit(False)).cast("int")
    return df.withColumn("is_long_review", flag)


def row_features(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``star_rating`` and the four features that need only their own row (no long-review flag)."""
    return df.select(*keep, "star_rating", *(make().alias(name) for name, make in ROW_FEATURES.items()))


def gold_features(
    silver: DataFrame, keep: list[str] | tuple[str, ...] = (), threshold: float | None = None
) -> DataFrame:
    """Gold rows: ``star_rating`` and the five features, one per silver row.

    ``keep`` names optional pass-through columns (such as ``review_id``) placed in front.
    """
    return add_long_review_flag(row_features(silver, keep), threshold).select(*keep, *GOLD_FIELDS)


def gold_features_by_group(
    silver: DataFrame, group: str, keep: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Gold rows whose long-review threshold is the mean word count within each ``group`` value.

    The per-group means form a table with one row per group. It is broadcast back to the rows
    after a row-count check, so a group holding most of the rows causes no skewed shuffle.
    """
    rows = row_features(silver, list(dict.fromkeys([*keep, group])))
    means = rows.groupBy(F.col(group).alias("_group")).agg(
        F.avg(F.col("review_word_count").cast("double")).alias("_group_mean")
    )
    means = broadcast_if_small(store(means, "group-means"), MAX_BROADCAST_GROUPS)
    joined = rows.join(means, rows[group].eqNullSafe(means["_group"]))
    return add_long_review_flag(joined, F.col("_group_mean")).select(*keep, *GOLD_FIELDS)
