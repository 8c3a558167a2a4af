"""Which products are reviewed by the same customers.

Pairs of products are only enumerated for customers with a bounded number of products. Customers with
more are few, and many products are reviewed by exactly the same ones of them. Such products form a
class: all its members share equally many of those customers with any other product. So it is enough to compare
classes, and to take the first few members of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import store

MATCHES = 10
BUSY_PRODUCTS = 1000  # a customer with more products counts as busy


def _first(df: DataFrame, by: str, order: list[Column], count: int) -> DataFrame:
    """The first ``count`` rows of each value of ``by``; most rows are left out before the shuffle."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= count)


def also_reviewed(reviews: DataFrame, matches: int = MATCHES, busy_products: int = BUSY_PRODUCTS) -> DataFrame:
    """For each product, the other products with the most customers in common.

    A customer counts once for a pair, however many reviews there are; reviews without a customer or a product
    don't count. Ties go to the smaller id. The result is exact for any ``busy_products``, which only
    bounds the pairs made for one customer (its square). Columns: ``product_id``, ``rank``, ``other_product_id`` and
    ``shared_customers``.
    """
    known = reviews.where("customer_id is not null and product_id is not null")
    pairs = store(known.select("customer_id", "product_id").distinct(), "customer-products")
    busy = store(pairs.groupBy("customer_id").count().where(F.col("count") > busy_products).select("customer_id"), "busy-customers")

    calm = pairs.join(busy, "customer_id", "left_anti")
    other = calm.withColumnRenamed("product_id", "other")
    counted = calm.join(other, "customer_id").where("product_id < other").groupBy("product_id", "other").agg(F.count("*").alias("shared"))
    linked = store(counted, "linked-products")
    linked = linked.union(linked.select("other", "product_id", "shared"))

    # Products with the same busy customers form a class, known by two sums of hashes and a count.
    visits = pairs.join(busy, "customer_id", "left_semi")
    sums = [F.sum(F.xxhash64(F.lit(seed), "customer_id").cast("decimal(20, 0)")).cast("string") for seed in (1, 2)]
    marked = visits.groupBy("product_id").agg(F.concat_ws(":", *sums, F.count("*")).alias("class"))
    classes = store(marked, "product-classes")
    example = classes.groupBy("class").agg(F.min("product_id").alias("product_id"))
    members = visits.join(example, "product_id").select("customer_id", "class")
    others = members.withColumnRenamed("class", "other_class")
    common = store(members.join(others, "customer_id").groupBy("class", "other_class").agg(F.count("*").alias("busy")), "class-pairs")

    # Each product's best matches by busy customers alone are among the first ones of its class; one more
    # is taken because the product itself is in the list. Any product behind them has as many others in front.
    firsts = _first(classes, "class", [F.col("product_id")], matches + 1)
    offered = common.join(firsts.select(F.col("class").alias("other_class"), F.col("product_id").alias("other")), "other_class")
    best = _first(offered, "class", [F.desc("busy"), F.col("other")], matches + 1)
    by_class = classes.join(best.select("class", "other", "busy"), "class").where("product_id != other")

    mine = classes.select("product_id", "class")
    theirs = classes.select(F.col("product_id").alias("other"), F.col("class").alias("other_class"))
    both = linked.join(mine, "product_id", "left").join(theirs, "other", "left").join(common, ["class", "other_class"], "left")
    complete = both.select("product_id", "other", (F.col("shared") + F.coalesce("busy", F.lit(0))).alias("shared"))
    found = complete.union(by_class.select("product_id", "other", "busy")).groupBy("product_id", "other").agg(F.max("shared").alias("shared"))
    return _first(found, "product_id", [F.desc("shared"), F.col("other")], matches).select(
        "product_id", "rank", F.col("other").alias("other_product_id"), F.col("shared").cast("bigint").alias("shared_customers")
    )
