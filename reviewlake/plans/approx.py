"""Estimated reports for silver tables too large for exact distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import approx
from reviewlake.sources.tables import load_table


def approx_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and estimated distinct reviews, products and customers (1% standard error)."""
    return approx.approx_summary(load_table(spark, tables_dir, "review_silver"))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-reviewed products from bounded per-task summaries, with estimated counts."""
    return approx.approx_top_k(load_table(spark, tables_dir, "review_silver"), "product_id", 10)
