"""Reports on hand-written silver rows: NULL groups, ties and laws between reports."""

import datetime

from pyspark.sql import functions as F

from reviewlake.operators import approx, reports
from reviewlake.schema import SILVER_SCHEMA


def _silver(spark, rows):
    # Made-up silver rows used only by these tests; unspecified columns are NULL.
    full = []
    for r in rows:
        d = {f.name: None for f in SILVER_SCHEMA.fields}
        d.update(r)
        full.append(tuple(d[f.name] for f in SILVER_SCHEMA.fields))
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_distinct_counts_include_null(spark):
    df = _silver(spark, [{"customer_id": "a", "review_id": "1", "product_id": "p"},
                         {"customer_id": None, "review_id": "1", "product_id": "p"},
                         {"customer_id": None, "review_id": "2", "product_id": "q"}])
    got = dict(reports.summary(df).collect())
    assert got == {"total_records": 3, "distinct_reviews": 2, "distinct_products": 2,
                   "distinct_customers": 2}
    est = dict(approx.approx_summary(df).collect())
    assert est == got


def test_top_k_breaks_ties_by_key(spark):
    rows = [{"product_id": f"P{i:02d}", "customer_id": None if i == 5 else f"C{i:02d}"}
            for i in range(11)]
    df = _silver(spark, rows)
    top = [r.product_id for r in reports.top_products(df).collect()]
    assert top == [f"P{i:02d}" for i in range(10)]
    customers = [r.customer_id for r in reports.top_customers(df).collect()]
    assert customers[0] is None and len(customers) == 10 and "C10" not in customers


def test_avg_votes_and_share(spark):
    rows = [{"star_rating": 5, "helpful_votes": 2, "total_votes": 1, "review_length": 3}] + [
        {"star_rating": 5, "helpful_votes": 1, "total_votes": None, "review_length": 3}
    ] * 199 + [{"star_rating": None, "verified_purchase": " y "}]
    df = _silver(spark, rows)
    means = {r.star_rating: r for r in reports.avg_votes_by_rating(df).collect()}
    assert means[5].avg_helpful_votes == 1.01 and means[5].avg_total_votes == 1.0
    assert means[None].avg_helpful_votes is None
    share = {r.verified_purchase: r for r in reports.verified_share(df).collect()}
    assert share[None].label == "unverified" and share[None].share_percent == 99.5
    assert share[" y "].label == "unverified" and share[" y "].share_percent == 0.5


def test_duplicates_and_missing_values(spark):
    day = datetime.date(2014, 7, 4)
    rows = [{"review_id": "R1", "review_date": day, "helpful_votes": 1},
            {"review_id": "R1", "review_date": day, "helpful_votes": 1},
            {"review_id": "R1", "review_date": day, "helpful_votes": 2},
            {"review_id": "R2", "review_date": None},
            {"review_id": "R3"}, {"review_id": "R3"}]
    df = _silver(spark, rows)
    dups = {r.review_id: (r.row_count, r.versions) for r in reports.duplicate_review_ids(df).collect()}
    assert dups == {"R1": (3, 2), "R3": (2, 1)}
    summary = dict(reports.summary(df).collect())
    assert summary["total_records"] - summary["distinct_reviews"] == sum(
        n - 1 for n, _ in dups.values())
    missing = dict(reports.missing_values(df).collect())
    assert len(missing) == 17 and missing["review_month"] == 3 and missing["review_id"] == 0


def test_heavy_hitters_error_bound(spark):
    # A skewed made-up key column: one value holds a third of the rows.
    keys = ["hot"] * 3000 + [f"k{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(k,) for k in keys], "product_id string").repartition(4)
    est = {r.product_id: r["count"] for r in approx.heavy_hitters(df, "product_id", 50).collect()}
    true = {}
    for k in keys:
        true[k] = true.get(k, 0) + 1
    bound = len(keys) / 51
    assert est["hot"] <= 3000 and est["hot"] >= 3000 - bound
    assert all(true[k] - bound <= v <= true[k] for k, v in est.items())
    top = approx.approx_top_k(df, "product_id", 1).collect()
    assert top[0].product_id == "hot"


def test_rating_counts_sum_to_rows(spark):
    rows = [{"star_rating": r} for r in [1, 2, 2, None, 5, 5, 5]]
    df = _silver(spark, rows)
    counts = reports.rating_distribution(df).agg(F.sum("count")).first()[0]
    assert counts == 7
