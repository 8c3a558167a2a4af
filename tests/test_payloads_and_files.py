"""Exact payload decoding, rejected messages, odd TSV files, and one silver table for both feeds."""

import os

import pytest

from reviewlake.operators import clean
from reviewlake.sources.messages import decode_reviews

LONG = '\\"5, ' * 20_000  # made-up text full of escapes and numbers


@pytest.mark.parametrize(
    ("payload", "rating"),
    [
        ('{"star_rating": 1.10}', "1.10"),
        ('{"star_rating":1e2,"total_votes":-0}', "1e2"),
        ('{"star_rating":"a: 5, 6"}', "a: 5, 6"),
        ('{"review_body":"' + LONG + '","star_rating":5.0}', "5.0"),
        ("{'star_rating':'5'}", None),
        ('{"star_rating":"5"} x', None),
        ('{"star_rating":"5"}]', None),
        ('{"star_rating":"5"},{"a":1}', None),
        ('{"star_rating":"5","x":NaN}', None),
        ('{"star_rating":05}', None),
    ],
)
def test_number_text_and_strict_objects(spark, payload, rating):
    df = spark.createDataFrame([(0, 1, payload.encode())], "partition int, offset bigint, value binary")
    assert decode_reviews(df).first()["star_rating"] == rating


def test_rejected_messages(spark):
    payloads = [b"{bad", b'{"review_id":"R","product_id":"","star_rating":"x"}',
                b'{"review_id":"R","product_id":"B","star_rating":"x","review_body":""}']
    df = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], "partition int, offset bigint, value binary")
    rows = {r.offset: (r.reason, r.missing_fields, bytes(r.value)) for r in clean.rejected_messages(df).collect()}
    assert rows == {
        0: ("not_object", ["review_id", "product_id", "star_rating", "review_body"], payloads[0]),
        1: ("incomplete", ["review_body"], payloads[1]),
    }
