"""Products with shared customers, against counting all pairs."""

import random

import pytest

from reviewlake.operators.affinity import also_reviewed
from reviewlake.plans import silver_reports
from tests.compare import assert_same
from tests.conftest import data_dir


def all_pairs(rows, matches):
    customers = {}
    for customer, product in rows:
        if customer is not None and product is not None:
            customers.setdefault(product, set()).add(customer)
    found = []
    for product, own in customers.items():
        shared = sorted((-len(own & theirs), other) for other, theirs in customers.items() if other != product and own & theirs)
        found += [(product, rank, other, -count) for rank, (count, other) in enumerate(shared[:matches], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """A few customers with most of the products, many with a few, repeated rows and nulls."""
    rng = random.Random(2)
    products = [f"p{i:03}" for i in range(120)]
    made = [(f"busy{i}", p) for i, share in enumerate((1.0, 0.6, 0.5, 0.1)) for p in products if rng.random() < share]
    made += [(f"c{rng.randrange(60)}", rng.choice(products + ["P1", "é"])) for _ in range(250)]
    return made + made[:40] + [(None, p) for p in products[:9]] + [("c1", None), ("alone", "only")]


@pytest.mark.parametrize("busy_products", [1000, 30, 3, 0])
def test_equals_counting_all_pairs(spark, rows, busy_products):
    reviews = spark.createDataFrame(rows, "customer_id string, product_id string").repartition(4)
    assert sorted(map(tuple, also_reviewed(reviews, 4, busy_products).collect())) == all_pairs(rows, 4)


def test_a_customer_with_a_hundred_thousand_products(spark):
    reviews = spark.range(100_000).selectExpr("'robot' as customer_id", "format_string('p%06d', id) as product_id")
    found = also_reviewed(reviews)
    assert found.count() == 1_000_000
    last = found.where("product_id = 'p099999'").orderBy("rank").collect()
    assert [r["other_product_id"] for r in last] == [f"p{i:06}" for i in range(10)]


def test_no_reviews(spark):
    assert also_reviewed(spark.createDataFrame([], "customer_id string, product_id string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale):
    assert_same(silver_reports.also_reviewed(spark, data_dir(scale)), data_dir(scale), silver_reports.ALSO_REVIEWED_SQL)
