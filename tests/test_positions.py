"""Start positions of stored topics, resumable loads and scores of incoming reviews.

All messages and models here are made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql import functions as F
from reviewlake.schema import MESSAGE_SCHEMA, RAW_FIELDS
from reviewlake.sources.messages import publish, read_topic


def review(i, **fields):
    made = {f: f"{f}-{i}" for f in RAW_FIELDS} | {"star_rating": str(i % 5 + 1), "review_body": "word " * (i % 7)}
    return json.dumps(made | fields).encode()


def add_records(spark, folder, offsets):
    """One record for each (partition, offset)."""
    rows = [(None, review(o, review_id=f"{p}:{o}"), "reviews", p, o, None, 0) for p, o in offsets]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_offsets_go_on_with_each_publication(spark, scratch):
    for _ in range(3):
        publish(spark.range(20).select(F.lit("{}").alias("value")).repartition(3), "reviews", folder=f"{scratch}/topic")
    records = read_topic(spark, "reviews", folder=f"{scratch}/topic")
    assert records.select("partition", "offset").distinct().count() == 60


@pytest.fixture(scope="module")
def silver(spark):
    rows = [(f"r{i}", i % 5 + 1, "word " * (i % 9), i % 3, i % 4, "head", "Y" if i % 2 else "N") for i in range(200)]
    names = "review_id string, star_rating int, review_body string, helpful_votes int, total_votes int, review_headline string, verified_purchase string"
    return spark.createDataFrame(rows, names)
