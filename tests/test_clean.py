"""Decoding and cleaning of topic messages, and the ingest reconciliation."""

import json

from reviewlake.operators import clean
from reviewlake.schema import RAW_FIELDS, SILVER_FIELDS
from reviewlake.sources.messages import decode_reviews


def _review(**overrides):
    # A made-up review used only by these tests.
    base = {f: f"{f}-value" for f in RAW_FIELDS}
    base.update(star_rating="4", helpful_votes="1", total_votes="2", review_date="2014-07-04",
                review_body="good product")
    base.update(overrides)
    return {k: v for k, v in base.items() if v is not ...}


def _messages(spark, payloads):
    rows = [(i, p if isinstance(p, bytes) else p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "offset long, value binary").selectExpr(
        "0 AS partition", "offset", "value"
    )


def test_decode_is_lenient(spark):
    payloads = [
        json.dumps(_review(ingest_note="x")),
        '{"star_rating": 5, "helpful_votes": 1.0, "Review_Id": "upper"}',
        "{bad",
        '{"review_id": "R1", "star_rating": "4"',
        "",
        "[]",
        "null",
        json.dumps({"review_id": None, "review_body": "café"}, ensure_ascii=True),
    ]
    rows = decode_reviews(_messages(spark, payloads)).orderBy("offset").collect()
    assert rows[0]["marketplace"] == "marketplace-value"
    assert rows[1]["star_rating"] == "5" and rows[1]["helpful_votes"] == "1.0"
    assert rows[1]["review_id"] is None
    for r in rows[2:7]:
        assert all(r[f] is None for f in RAW_FIELDS)
    assert rows[7]["review_id"] is None and rows[7]["review_body"] == "café"


def test_to_silver_keeps_unconvertible_values(spark):
    payloads = [
        json.dumps(_review(star_rating="x")),
        json.dumps(_review(review_body="")),
        json.dumps(_review(review_body="\U0001f600", review_date="2015-02-30")),
        json.dumps(_review(review_id=...)),
        json.dumps(_review(total_votes=" 3 ")),
    ]
    silver = clean.to_silver(decode_reviews(_messages(spark, payloads), keep=()))
    assert silver.columns == SILVER_FIELDS
    rows = silver.collect()
    assert len(rows) == 4
    assert rows[0]["star_rating"] is None
    assert rows[1]["review_length"] == 0
    assert rows[2]["review_length"] == 1 and rows[2]["review_date"] is None
    assert rows[3]["total_votes"] == 3


def test_reconcile_accounts_for_every_message(spark):
    payloads = [json.dumps(_review()), json.dumps(_review()), "{bad", "[]",
                json.dumps(_review(product_id=None)), json.dumps(_review(star_rating="five")),
                json.dumps(_review(review_date="2015-8-3", helpful_votes="n/a"))]
    r = clean.reconcile(_messages(spark, payloads)).first()
    assert (r.messages, r.not_object, r.incomplete, r.silver_rows) == (7, 2, 1, 4)
    assert (r.null_rating, r.null_votes, r.null_date) == (1, 1, 1)
    assert r.messages == r.not_object + r.incomplete + r.silver_rows
