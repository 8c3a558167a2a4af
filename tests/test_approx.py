"""Estimated reports on rows made up for the tests."""

from reviewlake.operators import approx, reports


def test_empty_text_and_null_count_as_values(spark):
    rows = [("", "p", "r"), ("c", "", None), (None, "p", "r")]
    silver = spark.createDataFrame(rows, "customer_id string, product_id string, review_id string")
    found = dict(approx.approx_summary(silver).collect())
    assert found == {"total_records": 3, "distinct_reviews": 2, "distinct_products": 2, "distinct_customers": 3}
    assert found == dict(reports.summary(silver).collect())


def test_frequent_values(spark):
    numbers = spark.range(60_000).selectExpr("case when id % 10 < 3 then 'a' when id % 10 < 5 then null when id % 10 < 6 then '' else string(id) end as v")
    found = dict(approx.approx_top_k(numbers, "v", 3).collect())
    assert found.keys() == {"a", None, ""}
    for value, true in (("a", 18_000), (None, 12_000), ("", 6_000)):
        assert abs(found[value] - true) <= 60
    assert approx.approx_top_k(numbers.limit(0), "v").count() == 0
