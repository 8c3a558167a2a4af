"""Stored intermediate tables and positions in a total order, shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.session import remove_own_folder, scratch_path

_ROW_BITS = 33  # monotonically_increasing_id keeps the row within its partition in these bits


class Workspace:
    """Tables that one job writes to the shared checkpoint folder and reads back.

    A stored table cuts the lineage: a lost executor costs only the tasks it ran, and ids or
    partition numbers in it never change between reads. ``drop`` removes tables that no later
    step reads; it only ever touches folders this object wrote.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_path(spark, purpose)
        self._written: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under a fresh folder and return the stored table."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.parquet(path)

    def drop(self, *names: str) -> None:
        """Delete the latest table saved under each name."""
        for name in names:
            remove_own_folder(self.spark, self._written.pop(name))


def in_order(workspace: Workspace, df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Store ``df`` sorted by ``order``, with ``part`` and ``row`` giving each row's place.

    The rows are range-partitioned, so no task gets more than its share as long as ``order``
    ends in something that tells rows apart. ``part`` rises with the order; ``row`` counts from 0
    within it.
    """
    spark_id = F.monotonically_increasing_id()
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_id", spark_id)
        .withColumn("part", F.shiftright("_id", _ROW_BITS).cast("int"))
        .withColumn("row", F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .drop("_id")
    )
    return workspace.save(placed, name)


def stored_order() -> list[Column]:
    """What to sort a table read from Parquet files by, to have its rows as they were written.

    File names carry the number of the task that wrote them, which gets longer from 100,000 on.
    """
    name = F.col("_metadata.file_name")
    return [F.length(name).alias("_digits"), name.alias("_file"), F.col("_metadata.row_index").alias("_row")]


def with_positions(placed: DataFrame, column: str = "position") -> DataFrame:
    """Add the position of each row of an ``in_order`` table in the whole order, from 0.

    Only one row per partition is gathered to find where each partition starts.
    """
    counts = placed.groupBy("part").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (
        placed.join(F.broadcast(starts), "part")
        .withColumn(column, F.col("_start") + F.col("row"))
        .drop("_start")
    )
