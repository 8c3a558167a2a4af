"""Ratings predicted from the words of reviews, on the smallest stored tables and on made-up texts."""

import os

from reviewlake.operators import text_model
from reviewlake.plans import features, models
from tests.conftest import data_dir


def test_text_scores_and_stored_results(spark, scratch):
    tables = data_dir("sf0.001")
    scored = models.rating_from_text(spark, tables, scratch)
    assert scored.columns == ["review_id", "label", "probability", "prediction"]
    expected = features.train_test_split(spark, tables).where("split = 'test'").select("review_id", "label")
    assert sorted(map(tuple, scored.select("review_id", "label").collect())) == sorted(map(tuple, expected.collect()))
    for row in scored.collect():
        assert len(row.probability) == 5 and abs(sum(row.probability) - 1) < 1e-9
        assert row.prediction == row.probability.index(max(row.probability))
    results = spark.read.parquet(os.path.join(scratch, "results")).collect()
    assert [(r.model_name, r.test_rows) for r in results] == [(text_model.NAME, scored.count())]


def test_only_words_count(spark):
    # Made-up reviews: each rating has a word of its own.
    words = ["awful", "poor", "fair", "good", "great"]
    rows = [(f"R{i}", float(i % 5), None, f"a {words[i % 5]} thing") for i in range(50)]
    model = text_model.fit_text_model(spark.createDataFrame(rows, "review_id string, label double, review_headline string, review_body string"))
    asked = [("a", 0.0, "GREAT", ""), ("b", 0.0, None, "  great   "), ("c", 0.0, "Awful", "thing"), ("d", 0.0, None, "")]
    found = {r.review_id: r for r in text_model.score_texts(model, spark.createDataFrame(asked, "review_id string, label double, review_headline string, review_body string")).collect()}
    assert found["a"].prediction == found["b"].prediction == 4
    assert found["a"].probability == found["b"].probability
    assert found["c"].prediction == 0
    assert found["d"].prediction == 0
