"""Reviews per hour of arrival, counted while the stream runs.

A message is late if its timestamp trails the latest one at a smaller offset of its topic partition by more
than the allowed time. A watermark moves once per micro-batch, so what it calls late depends on how the
stream is cut. Here the only state is the latest timestamp of each topic partition, and the result
depends on the messages alone. Hours are no state at all: each micro-batch adds its own counts to the
stored table, and readers sum them up.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from reviewlake.operators.arrivals import LATE_AFTER_SECONDS, record_lateness
from reviewlake.schema import REQUIRED_FIELDS
from reviewlake.session import move_folder, path_exists
from reviewlake.sources.messages import decode_reviews
from reviewlake.streaming.ingest import with_trigger

_KEYS = ["topic", "partition"]
_COUNTS = "hour timestamp, reviews bigint, late_reviews bigint"


def progress_folder(table: str) -> str:
    """Where the stream that fills ``table`` keeps its progress."""
    return f"{table}/_progress"


def _write_once(spark: SparkSession, table: str, name: str, make: Callable[[], DataFrame]) -> None:
    """Store a part of ``table`` that appears as a whole; a repeated micro-batch finds it and leaves it alone."""
    if not path_exists(spark, f"{table}/{name}"):
        unfinished = f"{table}/_unfinished/{uuid.uuid4().hex}"
        make().coalesce(1).write.parquet(unfinished)
        move_folder(spark, unfinished, f"{table}/{name}")


def start_hourly_counts(
    messages: DataFrame, table: str, allowed_seconds: float = LATE_AFTER_SECONDS, trigger: str | None = "availableNow"
) -> StreamingQuery:
    """Count the complete reviews of every hour (UTC), those that came too late apart.

    Each topic partition must arrive in the order of its offsets. Incomplete messages count only when it comes
    to the latest timestamp. A restart on the same ``table`` goes on where the last run stopped. Read the
    counts, also meanwhile, with ``hourly_counts``.
    """

    def add(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        complete = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in REQUIRED_FIELDS])
        decoded = decode_reviews(batch, keep=(*_KEYS, "offset", "timestamp"))
        records = decoded.select(*_KEYS, "offset", "timestamp", complete.alias("kept")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            newest = records.groupBy(*_KEYS).agg(F.max("timestamp").alias("latest"))
            known = spark.read.parquet(f"{table}/_latest/{number - 1}") if number else newest.limit(0)
            merged = lambda: known.union(newest).groupBy(*_KEYS).agg(F.max("latest").alias("latest"))
            _write_once(spark, table, f"_latest/{number}", merged)
            _write_once(spark, table, f"counts/{number}", lambda: _count(records, known, allowed_seconds))
        finally:
            records.unpersist()

    writer = messages.writeStream.foreachBatch(add).option("checkpointLocation", progress_folder(table))
    return with_trigger(writer, trigger).start()


def _count(records: DataFrame, known: DataFrame, allowed_seconds: float) -> DataFrame:
    """Counts per hour of one micro-batch; ``known`` has the latest timestamps before it."""
    behind_known = (F.unix_micros("latest") - F.unix_micros("timestamp")) / F.lit(1e6)
    lateness = F.greatest("lateness_seconds", behind_known)
    late = F.coalesce(lateness > F.lit(float(allowed_seconds)), F.lit(False))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    kept = record_lateness(records, keep=("kept",)).join(known, _KEYS, "left").where("kept")
    return kept.groupBy(hour.alias("hour")).agg(F.count_if(~late).alias("reviews"), F.count_if(late).alias("late_reviews"))


def hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts so far: ``hour``, ``reviews`` that came in time and ``late_reviews``; none before the first micro-batch."""
    if not path_exists(spark, f"{table}/counts"):
        return spark.createDataFrame([], _COUNTS)
    stored = spark.read.schema(_COUNTS).option("recursiveFileLookup", "true").parquet(f"{table}/counts")
    return stored.groupBy("hour").agg(F.sum("reviews").alias("reviews"), F.sum("late_reviews").alias("late_reviews"))
