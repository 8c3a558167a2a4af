"""How far incoming reviews have moved from the reviews that models learned from.

The distance of two sets of values is the largest difference between their cumulative shares (the
Kolmogorov-Smirnov statistic). Rows are first counted per distinct value, so everything after that
grows with the number of different values, not with the number of reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.schema import GOLD_FIELDS


def _value_counts(gold: DataFrame, *keys: str) -> DataFrame:
    """How often each value of each gold column occurs, NULL included."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in GOLD_FIELDS]
    return gold.select(*keys, F.inline(F.array(*pairs))).groupBy(*keys, "feature", "value").agg(F.count("*").alias("n"))


def _shares(counts: DataFrame, *keys: str) -> DataFrame:
    """Add the shares of values ``below`` each value and ``upto`` it."""
    order = Window.partitionBy(*keys).orderBy("value")
    total = F.sum("n").over(Window.partitionBy(*keys))
    upto = F.sum("n").over(order)
    return counts.withColumns({"upto": F.try_divide(upto, total), "below": F.try_divide(upto - F.col("n"), total)})


def feature_drift(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each ``day`` of incoming gold rows with all stored gold rows, column by column.

    One row per day and column: ``incoming_rows`` (values that are not NULL), ``incoming_mean``,
    ``silver_mean`` and ``distance``, between 0 and 1. Means and distance are NULL where a side has no value.
    """
    days = _value_counts(incoming, "day")
    known = _value_counts(stored)
    # The stored shares are needed at each incoming value, also where no stored review has it.
    asked = days.select("feature", "value", F.lit(0).cast("bigint").alias("n"))
    merged = known.union(asked).where("value IS NOT NULL").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    reference = _shares(merged, "feature").select("feature", "value", F.col("upto").alias("known_upto"), F.col("below").alias("known_below"))
    # Between two incoming values only the stored share moves, so the largest gap lies next to one of them.
    gap = F.greatest(F.abs(F.col("upto") - F.col("known_upto")), F.abs(F.col("below") - F.col("known_below")))
    gaps = _shares(days.where("value IS NOT NULL"), "day", "feature").join(reference, ["feature", "value"])
    distances = gaps.groupBy("day", "feature").agg(F.max(gap).alias("distance"))
    filled = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    mean = F.try_divide(F.sum(F.col("value") * F.col("n")), filled)
    return (
        days.groupBy("day", "feature").agg(filled.alias("incoming_rows"), mean.alias("incoming_mean"))
        .join(known.groupBy("feature").agg(mean.alias("silver_mean")), "feature", "left")
        .join(distances, ["day", "feature"], "left")
        .select("day", "feature", "incoming_rows", "incoming_mean", "silver_mean", "distance")
    )
