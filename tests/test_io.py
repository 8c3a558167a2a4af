"""Report CSV files, the capped gold writer, format detection and the topic folder."""

import os

import pytest

from pyspark.sql import functions as F

from reviewlake.plans import jobs
from reviewlake.session import require_rows
from reviewlake.sources.messages import header_value, publish, read_topic
from reviewlake.sources.tables import read_review_table, write_capped_parquet
from tests.conftest import data_dir


def test_capped_parquet_overwrites_and_caps_files(spark, scratch):
    path = os.path.join(scratch, "gold")
    spark.range(10).write.parquet(path)
    df = spark.range(2500).select(F.col("id").cast("int").alias("star_rating"))
    write_capped_parquet(df.coalesce(1), path, rows_per_file=1000)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(files) == 3
    for f in files:
        assert spark.read.parquet(os.path.join(path, f)).count() <= 1000
    back = spark.read.parquet(path)
    assert back.columns == ["star_rating"] and back.count() == 2500


def test_delta_folder_is_not_read_as_parquet(spark, scratch):
    path = os.path.join(scratch, "table")
    spark.range(3).write.parquet(path)
    assert read_review_table(spark, path).count() == 3
    os.makedirs(os.path.join(path, "_delta_log"))
    with pytest.raises(Exception):
        read_review_table(spark, path).count()


def test_empty_input_raises_and_writes_nothing(spark, scratch):
    empty = spark.read.parquet(os.path.join(data_dir("sf0.001"), "review_silver.parquet")).limit(0)
    with pytest.raises(ValueError):
        require_rows(empty)
    out = os.path.join(scratch, "eda")
    with pytest.raises(ValueError):
        jobs.write_eda_reports(empty, out)
    assert not os.path.exists(out)


def test_gold_build_rejects_empty_silver(spark, scratch):
    path = os.path.join(scratch, "silver")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "review_silver.parquet")).limit(0) \
        .write.parquet(path)
    with pytest.raises(ValueError):
        jobs.build_gold(spark, path, os.path.join(scratch, "gold"))


def test_topic_folder_round_trip(spark, scratch):
    records = spark.createDataFrame([('{"a": "1"}', "f", "2"), ('{"a": ""}', "g", "3")],
                                    "value string, file string, line string").select(
        "value",
        F.array(F.struct(F.lit("source_file").alias("key"), F.col("file").cast("binary").alias("value")),
                F.struct(F.lit("line_no").alias("key"), F.col("line").cast("binary").alias("value")))
        .alias("headers"))
    folder = os.path.join(scratch, "topic")
    publish(records, "reviews", folder=folder)
    back = read_topic(spark, "reviews", folder=folder)
    assert back.where(F.col("key").isNotNull()).count() == 0
    got = sorted(back.select(header_value("source_file"), F.col("value").cast("string")).collect())
    assert [tuple(r) for r in got] == [("f", '{"a": "1"}'), ("g", '{"a": ""}')]


def test_tsv_to_topic_raises_on_missing_input(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.tsv_to_topic(spark, os.path.join(scratch, "nowhere"))



def test_eda_reports_can_be_shown(spark, scratch, capsys):
    silver = spark.read.parquet(os.path.join(data_dir("sf0.001"), "review_silver.parquet"))
    jobs.write_eda_reports(silver, os.path.join(scratch, "eda"), show=True)
    out = capsys.readouterr().out
    assert "=== top_customers ===" in out and "=== avg_votes_by_rating ===" in out
