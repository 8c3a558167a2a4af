"""Bounded-memory estimates for very large silver tables.

``approx_summary`` replaces exact distinct counts by HyperLogLog sketches (Apache DataSketches,
built into Spark): each task builds one compact sketch per column and only the sketches are
shuffled and merged, so no distinct values move between tasks.

``approx_top_k`` finds the most frequent values with Spark's frequent-items sketch, which keeps a fixed
number of values while it reads the rows.

``heavy_hitters`` finds the most frequent values with the Misra-Gries summary: every task keeps
at most ``counters`` counters while it reads its rows, the per-task summaries (at most
``counters`` rows each) are merged by one small aggregation, and each merged count lies between
the true count minus ``rows / (counters + 1)`` and the true count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-task summary code is shipped to executors by value, so they need no installed copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Log2 of the number of buckets of the distinct-count sketches: 2^14 buckets give a relative
# standard error of about 0.8%, and the sketch counts exactly while it holds few values.
SKETCH_LG_K = 14

# Values kept by the frequent-items sketch. With 10,000 every count is within 0.05% of the row count.
TRACKED_VALUES = 10_000

# Counters kept per task by the heavy-hitter summary. With 2,000 counters every count is within
# 0.05% of the row count.
HEAVY_HITTER_COUNTERS = 2000


def approx_distinct_with_null(c: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of different values of ``c``, NULL counting as one when present.

    The sketch passes over empty text, so each value gets a character in front.
    """
    value = F.concat(F.lit("="), F.col(c).cast("string"))
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)), F.lit(0))
    return estimate + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))


def approx_summary(silver: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact row count and estimated distinct reviews, products and customers, as rows."""
    names = ["total_records", "distinct_reviews", "distinct_products", "distinct_customers"]
    wide = silver.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        approx_distinct_with_null("review_id", lg_k).cast("bigint").alias("distinct_reviews"),
        approx_distinct_with_null("product_id", lg_k).cast("bigint").alias("distinct_products"),
        approx_distinct_with_null("customer_id", lg_k).cast("bigint").alias("distinct_customers"),
    )
    return wide.unpivot([], names, "metric", "value")


def _misra_gries(counts: pd.Series, counters: int) -> pd.Series:
    """Keep at most ``counters`` counters: subtract the (counters+1)-th largest count from all."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summarise(key: str, counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        nulls = 0
        for batch in batches:
            values = batch[key]
            nulls += int(values.isna().sum())
            batch_counts = values.dropna().value_counts()
            summary = summary.add(batch_counts, fill_value=0).astype("int64")
            summary = _misra_gries(summary, counters)
        out = pd.DataFrame({key: summary.index.astype(object), "count": summary.values})
        if nulls:
            out = pd.concat(
                [out, pd.DataFrame({key: [None], "count": [nulls]})], ignore_index=True
            )
        yield out

    return run


def heavy_hitters(
    df: DataFrame, key: str, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Estimated counts of the frequent values of ``key`` (string), from bounded summaries.

    Every returned count underestimates the true count by at most ``rows / (counters + 1)``;
    every value more frequent than that is returned. NULL keys are counted exactly.
    """
    schema = T.StructType(
        [T.StructField(key, T.StringType(), True), T.StructField("count", T.LongType(), False)]
    )
    partial = df.select(F.col(key).cast("string").alias(key)).mapInPandas(
        _summarise(key, counters), schema
    )
    return partial.groupBy(key).agg(F.sum("count").cast("bigint").alias("count"))


def approx_top_k(df: DataFrame, key: str, k: int = 10, tracked: int = TRACKED_VALUES) -> DataFrame:
    """The ``k`` values of ``key`` with the largest estimated ``count``; NULL is a value of its own."""
    top = F.expr(f"approx_top_k(`{key}`, {k}, {tracked})")
    return df.agg(top.alias("top")).select(F.inline("top")).select(F.col("item").alias(key), F.col("count").cast("bigint").alias("count"))
