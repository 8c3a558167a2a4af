"""Property checks: report laws hold and results do not depend on how rows are partitioned."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlake.operators import evaluation as ev
from reviewlake.operators import features as feat
from reviewlake.operators import reports
from reviewlake.schema import SILVER_SCHEMA

ratings = st.one_of(st.none(), st.integers(1, 5))
ids = st.sampled_from(["a", "b", "c", "d", None])
texts = st.one_of(st.none(), st.text(alphabet=" ab\t\n ", max_size=8))


def _silver(spark, rows, partitions):
    # Made-up silver rows for the properties; columns not drawn stay NULL.
    full = []
    for rating, customer, product, body in rows:
        d = {f.name: None for f in SILVER_SCHEMA.fields}
        d.update(star_rating=rating, customer_id=customer, product_id=product or "p",
                 review_id=product or "r", review_body=body or "", verified_purchase=customer)
        full.append(tuple(d[f.name] for f in SILVER_SCHEMA.fields))
    return spark.createDataFrame(full, SILVER_SCHEMA).repartition(partitions)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(ratings, ids, ids, texts), min_size=1, max_size=30), st.integers(1, 5))
def test_reports_are_partition_independent(spark, rows, partitions):
    one = _silver(spark, rows, 1)
    many = _silver(spark, rows, partitions)
    for build in (reports.summary, reports.rating_distribution, reports.top_customers,
                  reports.missing_values, reports.avg_votes_by_rating):
        assert sorted(map(tuple, build(one).collect()), key=repr) == sorted(
            map(tuple, build(many).collect()), key=repr)
    total = many.count()
    assert reports.rating_distribution(many).agg(F.sum("count")).first()[0] == total
    assert reports.verified_distribution(many).agg(F.sum("count")).first()[0] == total
    gold_one = sorted(map(tuple, feat.gold_features(one).collect()), key=repr)
    gold_many = sorted(map(tuple, feat.gold_features(many).collect()), key=repr)
    assert gold_one == gold_many and len(gold_many) == total


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=1, max_size=40),
       st.integers(1, 4))
def test_confusion_cells_sum_to_rows(spark, pairs, partitions):
    df = spark.createDataFrame(
        [(1, float(a), float(p)) for a, p in pairs], "run_id long, label double, prediction double"
    ).repartition(partitions)
    cells = ev.confusion_matrix(df).collect()
    assert len(cells) == 25 and sum(c["count"] for c in cells) == len(pairs)
    m = ev.classification_metrics(df).first()
    assert m.rows == len(pairs)
    assert abs(m.accuracy - sum(a == p for a, p in pairs) / len(pairs)) < 1e-12
