"""Arrival order of topic records: how far producer timestamps run behind within a partition.

A record is late by the time between its own producer timestamp and the latest timestamp of
any record at a lower offset in the same topic partition. The report tells how large a
watermark would have to be for a time-based stream to keep those records.

Records of one partition are not sorted in one task: offsets are cut into fixed ranges, the
running maximum is taken inside each range, and the maximum of all earlier ranges comes from a
small table with one row per range. A partition holding a third of all records is thus spread
over as many tasks as it has ranges, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import broadcast_if_small

# Offsets per range: a task sorts at most this many records of one partition.
OFFSETS_PER_RANGE = 1_000_000

# Ranges whose earlier maxima are broadcast back to the records; beyond this the join shuffles.
MAX_BROADCAST_RANGES = 1_000_000

# A record counts as late when it runs behind by more than this many seconds.
LATE_AFTER_SECONDS = 3600


def record_lateness(
    messages: DataFrame, offsets_per_range: int = OFFSETS_PER_RANGE, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Each record with ``lateness_seconds``: how far its timestamp trails the latest earlier one.

    NULL for the first record of a partition; negative values mean the record is ahead. ``keep``
    names further columns to pass on.
    """
    keys = ["topic", "partition"]
    records = messages.select(
        *keys,
        "offset",
        "timestamp",
        F.floor(F.col("offset") / F.lit(offsets_per_range)).alias("range"),
        *keep,
    )
    before_in_range = (
        Window.partitionBy(*keys, "range").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    )
    local = records.withColumn("latest_in_range", F.max("timestamp").over(before_in_range))
    range_max = records.groupBy(*keys, "range").agg(F.max("timestamp").alias("range_latest"))
    before_range = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = range_max.select(
        *keys, "range", F.max("range_latest").over(before_range).alias("latest_before_range")
    )
    earlier = broadcast_if_small(earlier, MAX_BROADCAST_RANGES)
    joined = local.join(earlier, [*keys, "range"])
    latest = F.greatest("latest_in_range", "latest_before_range")
    return joined.select(
        *keys,
        "offset",
        "timestamp",
        ((F.unix_micros(latest) - F.unix_micros("timestamp")) / F.lit(1e6)).alias(
            "lateness_seconds"
        ),
        *keep,
    )


def late_arrivals(
    messages: DataFrame,
    late_after_seconds: float = LATE_AFTER_SECONDS,
    offsets_per_range: int = OFFSETS_PER_RANGE,
) -> DataFrame:
    """Per topic partition: records, records late by more than the bound, and the largest lateness.

    ``max_lateness_seconds`` is NULL when no record runs behind an earlier one.
    """
    lateness = record_lateness(messages, offsets_per_range)
    behind = F.col("lateness_seconds") > 0
    return lateness.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness_seconds") > F.lit(float(late_after_seconds))).alias("late_records"),
        F.max(F.when(behind, F.col("lateness_seconds"))).alias("max_lateness_seconds"),
    )
