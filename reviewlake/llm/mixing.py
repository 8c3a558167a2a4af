"""Mix sources by temperature: flatten their token shares and lay the texts out in even blocks.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources equal)
and 1 (as they come). The exponent is found by bisection, so that the mix reaches a wanted entropy
or so that no source is repeated more than a given number of times. Every text is used at least
once: the source that needs the fewest passes gets exactly one, and the others more by weight. The
last pass over a source ends where its token budget is spent.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.tables import Workspace, in_order, with_positions

MAX_PASSES = 2.0
BLOCK_TOKENS = 1_000_000
MAX_SOURCES = 100_000  # the source table is small enough for the Spark driver and for a broadcast
SEED = 17


def bisect(too_low: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] for which ``too_low`` is false; 1 if there is none."""
    low, high = 0.0, 1.0
    if not too_low(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_low(middle) else (low, middle)
    return high


def mixing_weights(
    tokens: np.ndarray, max_passes: float | None = MAX_PASSES, entropy: float | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of sources with the given token counts, and the passes over each that they need.

    With ``entropy`` (in nats), the mix is flattened no further than until it has that entropy.
    With ``max_passes``, no source is passed over more often than that. With both, both hold.
    """
    shares = tokens / tokens.sum()

    def weights(exponent: float) -> np.ndarray:
        powered = shares**exponent
        return powered / powered.sum()

    def passes(exponent: float) -> np.ndarray:
        needed = weights(exponent) / shares
        return needed / needed.min()

    exponent = 0.0
    if max_passes is not None:
        exponent = bisect(lambda e: passes(e).max() > max_passes)
    if entropy is not None:
        exponent = max(exponent, bisect(lambda e: -(weights(e) * np.log(weights(e))).sum() > entropy))
    return weights(exponent), passes(exponent)


def mixture_plan(
    workspace: Workspace,
    docs: DataFrame,
    key: str,
    source: str,
    text: str = "text",
    max_passes: float | None = MAX_PASSES,
    entropy: float | None = None,
) -> DataFrame:
    """Say how often and where in the mixture each text is used.

    Returns one row per use: ``key``, ``source``, ``digest`` (MD5 of the text), ``copies`` (equal
    rows that go together), ``tokens`` (words and an end mark each), ``pass_no`` from 0 and
    ``block``. Each block holds every source's weight in tokens, to within a text. A null source
    is a source of its own; null and empty texts count as one token.
    """
    tokens = (F.coalesce(F.regexp_count(text, F.lit(r"[^ \n]+")), F.lit(0)) + 1).cast("long")
    entries = workspace.save(
        docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.md5(text).alias("digest"), tokens.alias("tokens"))
        .groupBy("key", "source", "digest")
        .agg(F.count("*").alias("copies"), F.sum("tokens").alias("tokens")),
        "entries",
    )
    totals = entries.groupBy("source").agg(F.sum("tokens")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources; merge the small ones first.")
    counts = np.array([row[1] for row in totals], dtype=float)
    passes = mixing_weights(counts, max_passes, entropy)[1] if len(totals) else counts
    blocks = max(1, round(float((counts * passes).sum()) / BLOCK_TOKENS))
    rows = [(row[0], i, float(p), float(p * n)) for i, (row, n, p) in enumerate(zip(totals, counts, passes))]
    kind = entries.schema["source"].dataType.simpleString()
    budgets = workspace.spark.createDataFrame(rows, f"of {kind}, source_no int, passes double, budget double")

    uses = (
        entries.join(F.broadcast(budgets), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.ceil(F.col("passes") - 1e-9).cast("int") - 1)))
        .withColumn("shuffled", F.xxhash64(F.lit(SEED), "pass_no", "key", "digest"))
    )
    order = [F.col("source_no"), F.col("pass_no"), F.col("shuffled")]
    placed = in_order(workspace, uses, order, "uses")
    inside = Window.partitionBy("part", "source_no").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("source_no", "part").agg(F.sum("tokens").alias("_sum")).select(
        "source_no", "part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    spent = F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return (
        placed.withColumn("_spent", spent)
        .join(F.broadcast(offsets), ["source_no", "part"])
        .withColumn("_spent", F.col("_spent") + F.col("_offset"))
        .where(F.col("_spent") < F.col("budget") - 1e-6)
        .withColumn("block", F.floor(F.col("_spent") / F.col("budget") * blocks))
        .select("key", "source", "digest", "copies", "tokens", "pass_no", "block")
    )


def _drawn() -> Column:
    """A use's place within its block: random, but the same in every run."""
    return F.xxhash64(F.lit(SEED), "block", "pass_no", "key", "digest", "source")


def mixed_documents(workspace: Workspace, docs: DataFrame, key: str, source: str, text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as the mixture uses it, in the mixture's order.

    A table written from the result keeps the order in its files; see ``tables.stored_order``.
    """
    place = F.struct("block", _drawn().alias("shuffled"))
    plan = mixture_plan(workspace, docs, key, source, text).groupBy("key", "source", "digest").agg(F.collect_list(place).alias("_places"))
    used = workspace.save(plan, "used")
    same = (
        docs[key].eqNullSafe(used["key"])
        & docs[source].eqNullSafe(used["source"])
        & F.md5(docs[text]).eqNullSafe(used["digest"])
    )
    names = [docs[c] for c in docs.columns]
    mixed = docs.join(used, same).select(*names, F.explode("_places").alias("_place"))
    order = [F.col("_place.block"), F.col("_place.shuffled")]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_place")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which a training run reads the documents, mixed over their sources.

    One row per use of a document: ``doc_id``, ``source``, ``pass_no``, ``tokens``, ``block`` and
    ``position`` (from 0). The order within a block is random but repeatable.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    workspace = Workspace(spark, "mixing")
    plan = mixture_plan(workspace, docs, "doc_id", "source").select(
        F.col("key").alias("doc_id"),
        "source",
        "pass_no",
        (F.col("tokens") / F.col("copies")).cast("long").alias("tokens"),
        "block",
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
        _drawn().alias("shuffled"),
    )
    placed = in_order(workspace, plan, [F.col("block"), F.col("shuffled"), F.col("copy")], "order")
    return with_positions(placed).drop("part", "row", "shuffled", "copy")
