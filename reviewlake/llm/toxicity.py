"""Score texts for toxicity with a sparse logistic regression trained by FTRL-proximal.

Features are hashed words, pairs of neighbouring words and pairs with one word between them, each
counted once per text. FTRL gives every weight its own learning rate and its L1 term keeps weights
without steady evidence at zero, so a model is a few thousand numbers that fit in any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.words import bounded_batches, mix, word_hashes

FEATURE_BITS = 20
SAMPLE_ROWS = 40_000  # labelled texts to learn from, at most (about)
SHARD_ROWS = 5_000  # labelled texts that one task learns from
MIN_TEXTS = 5  # a feature of fewer texts in a task is left out there
EPOCHS = 4
ALPHA, BETA, L1 = 3.0, 1.0, 6.0
BIAS = 0  # this feature is in every text


def text_features(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts and the text each belongs to; repeats are not removed."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found, owners = [words], [owner]
    for gap in (1, 2):
        together = owner[gap:] == owner[:-gap]
        pairs = words[:-gap] + np.uint64(2 * gap + 1) * words[gap:]
        found.append(pairs[together])
        owners.append(owner[gap:][together])
    hashed = mix(np.concatenate(found)) >> np.uint64(64 - FEATURE_BITS)
    return np.maximum(hashed.astype(np.int64), BIAS + 1), np.concatenate(owners)


def fit_ftrl(texts: pa.Table, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Learn from the texts (a table of one column) one by one, ``EPOCHS`` times over.

    Returns the features that have a weight, and the weights.
    """
    rows = []
    spread = np.zeros(1 << FEATURE_BITS, np.int32)  # in how many texts a feature is
    for batch in bounded_batches(texts.to_batches(), 0):
        words, bounds = word_hashes(batch.column(0))
        for low, high in zip(bounds[:-1], bounds[1:]):
            features, _ = text_features(words[low:high], np.array([0, high - low]))
            rows.append(np.append(np.unique(features), BIAS).astype(np.int32))
            spread[rows[-1]] += 1
    rows = [at[spread[at] >= MIN_TEXTS] for at in rows]
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(at):
        over = np.maximum(np.abs(z[at]) - L1, 0)
        return -np.sign(z[at]) * over * ALPHA / (BETA + np.sqrt(n[at]))

    for _ in range(EPOCHS):
        for at, label in zip(rows, labels):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    everywhere = weights(np.arange(1 << FEATURE_BITS))
    used = np.flatnonzero(everywhere)
    return used, everywhere[used]


def train(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Learn which texts of ``docs`` have ``label`` 1 in ``labels``; returns features and weights.

    At most about ``SAMPLE_ROWS`` labelled texts are used, picked by a hash of their key. They
    are dealt over tasks of ``SHARD_ROWS`` texts, whose weights are averaged. A key with several
    labels counts as 1 if any of them is. Without labelled texts there are no weights, and every
    text scores 0.5.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    total = known.count()
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000))
    sample = known.where(place < int(1_000_000 * min(1.0, SAMPLE_ROWS / max(total, 1))))
    shards = -(-min(total, SAMPLE_ROWS) // SHARD_ROWS)
    if not shards:
        return np.zeros(0, np.int64), np.zeros(0)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        features, weights = fit_ftrl(table.select(["text"]), table["label"].to_numpy())
        return pa.table({"feature": features, "weight": weights})

    fitted = (
        docs.join(F.broadcast(sample), key)
        .select(
            F.pmod(F.xxhash64(F.lit("shard"), key), F.lit(shards)).alias("shard"),
            F.xxhash64(F.lit("order"), key, text).alias("place"),
            F.col(text).alias("text"),
            F.col("_label").cast("double").alias("label"),
        )
        .groupBy("shard")
        .applyInArrow(fit, "feature bigint, weight double")
    )
    model = fitted.groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).orderBy("feature").toPandas()
    return model["feature"].to_numpy(), model["weight"].to_numpy()


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability of label 1 to every row, as column ``name``. Null texts count as empty.

    A column of that name in ``docs`` is replaced.
    """
    features, weights = model
    docs = docs.drop(name)
    names = docs.columns
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())])

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS)
        table[features] = weights
        for batch in bounded_batches(batches, names.index(text)):
            words, bounds = word_hashes(batch.column(names.index(text)))
            at, owner = text_features(words, bounds)
            known = table[at] != 0
            once = np.unique(owner[known] << FEATURE_BITS | at[known])
            weight = table[once & ((1 << FEATURE_BITS) - 1)]
            total = table[BIAS] + np.bincount(once >> FEATURE_BITS, weight, minlength=batch.num_rows)
            chance = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], names=schema.fieldNames())

    return docs.mapInArrow(add_scores, schema)


def without_label(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows that score below ``limit``, with the columns of ``docs`` as they were."""
    taken = {column.lower() for column in docs.columns}
    name = "score"
    while name in taken:
        name += "_"
    return score(docs, model, text, name).where(F.col(name) < limit).drop(name)


def held_out(key: str) -> F.Column:
    """Every fifth document or so, by a checksum of its key, is kept out of training."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train_on_labels(spark: SparkSession, tables_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """The model learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    return train(docs, labels.where(~held_out("doc_id")), "doc_id", "toxic")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document.

    One row per document: ``doc_id``, ``held_out`` (never used in training), ``score`` (0 to 1,
    higher where toxicity is likelier) and ``predicted`` (1 from a score of 0.5 on).
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return score(docs, train_on_labels(spark, tables_dir)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
