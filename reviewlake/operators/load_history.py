"""Headline counts of a growing table, kept up to date load by load.

Each review file is one load. Its row count and one distinct-count sketch per id column are stored when it
arrives. The counts over many loads come from merging those sketches, so no row is ever read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.operators import clean
from reviewlake.operators.approx import SKETCH_LG_K
from reviewlake.session import path_exists
from reviewlake.sources import tsv

# Counted column and the name of its count.
COUNTED = {
    "review_id": "distinct_reviews",
    "product_id": "distinct_products",
    "customer_id": "distinct_customers",
}


def sketch_loads(lines: DataFrame) -> DataFrame:
    """One row per review file: ``source_file``, ``rows``, and a sketch and a NULL flag per id column.

    A file that gives no reviews has 0 rows and no sketches. Sketches pass over empty text, so each
    value gets a character in front.
    """
    kept = clean.drop_incomplete(tsv.parse_reviews(lines))
    sketches = [F.hll_sketch_agg(F.concat(F.lit("="), c), SKETCH_LG_K).alias(f"{c}_sketch") for c in COUNTED]
    nulls = [F.max(F.col(c).isNull().cast("int")).alias(f"{c}_null") for c in COUNTED]
    counted = kept.groupBy("source_file").agg(F.count("*").alias("rows"), *sketches, *nulls)
    return lines.select("source_file").distinct().join(counted, "source_file", "left").fillna(0, "rows")


def add_loads(lines: DataFrame, history: str) -> None:
    """Store the sketches of those files in ``lines`` that ``history`` doesn't know yet, by their names."""
    spark = lines.sparkSession
    if path_exists(spark, f"{history}/_SUCCESS"):
        known = spark.read.parquet(history).select("source_file")
        lines = lines.join(known, "source_file", "left_anti")
    sketch_loads(lines).write.mode("append").parquet(history)


def headline_history(spark: SparkSession, history: str) -> DataFrame:
    """Counts over each load and all loads before it, in the order of their file names.

    ``total_records`` is exact. The distinct counts are estimates with a standard error of about 0.8 %, and exact
    while they are small; NULL counts as one value. Only stored sketches are read, one row per load.
    """
    so_far = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def distinct(column: str):
        merged = F.hll_sketch_estimate(F.hll_union_agg(f"{column}_sketch").over(so_far))
        return F.coalesce(merged, F.lit(0)) + F.coalesce(F.max(f"{column}_null").over(so_far), F.lit(0))

    return spark.read.parquet(history).select(
        "source_file",
        F.sum("rows").over(so_far).alias("total_records"),
        *[distinct(column).cast("bigint").alias(name) for column, name in COUNTED.items()],
    )
