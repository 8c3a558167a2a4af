"""From raw documents to token records for training, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is written as Parquet, and the
next stage reads that table as its ``docs``. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import decontamination, mixing, near_duplicates, token_records, toxicity
from reviewlake.llm.tables import Workspace, stored_order


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones calls toxic."""
    model = toxicity.train_on_labels(spark, tables_dir)
    return toxicity.without_label(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return near_duplicates.distinct_documents(Workspace(spark, "near-duplicates"), docs, "doc_id")


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a run of ten words with a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.clean_documents(Workspace(spark, "decontamination"), docs, items, "item_id")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources up to twice, so that large ones weigh less, and shuffle.

    The rows are written in an order in which every block of tokens holds all sources by weight.
    """
    return mixing.mixed_documents(Workspace(spark, "mixing"), docs, "doc_id", "source")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and write them as binary records, in the order in which they are stored.

    Returns what was written.
    """
    placed = docs.select("doc_id", "text", *stored_order())
    return token_records.write_token_records(placed, [F.col("_digits"), F.col("_file"), F.col("_row")])


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the result of the last."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
