"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

The search is exact. Rows are dealt over blocks, and each block is searched dimension by dimension,
for every anchor from its largest component down. The smallest and largest value of each dimension
in the block bound what the rest can still add, so most rows are ruled out after a few dimensions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.tables import Workspace

SCALE = 256  # components are rounded down to multiples of 1 / SCALE
POSITIVES = 5
NEGATIVES = 10
LEAST_PERCENT, MOST_PERCENT = 30, 90  # of the positive's score
_BLOCK_ROWS = 1 << 15
_ANCHOR_ROWS = 1 << 12
_STEP = 8  # dimensions read between two rounds of ruling out


class _Scan:
    """Rows of one block in columns, and one anchor's search through them."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)

    def run(self, anchor: np.ndarray, rows: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Rows that ``keep(least, most)`` never rules out, and their exact scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        rest = ends.sum(axis=1)
        scores = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), _STEP):
            for dimension in order[at : at + _STEP]:
                if anchor[dimension]:
                    scores += anchor[dimension] * self.columns[dimension][rows]
            rest = rest - ends[:, at : at + _STEP].sum(axis=1)
            kept = keep(scores + rest[0], scores + rest[1])
            rows, scores = rows[kept], scores[kept]
        return rows, scores


def _best(count: int) -> Callable:
    """Rule out rows that ``count`` others certainly beat."""

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        if len(least) <= count:
            return np.ones(len(least), bool)
        return most >= np.partition(least, -count)[-count]

    return keep


def _best_within(windows: list[tuple[int, int]], count: int) -> Callable:
    """Rule out rows that lie in no window, or that ``count`` rows of each certainly beat."""

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        kept = np.zeros(len(least), bool)
        for low, high in windows:
            sure = least[(least >= low) & (most <= high)]
            floor = np.partition(sure, -count)[-count] if len(sure) >= count else low
            kept |= (most >= floor) & (least <= high)
        return kept

    return keep


def _window(positive: int) -> tuple[int, int]:
    """Least and greatest score that lie between the two shares of a positive's score."""
    return -(-LEAST_PERCENT * positive // 100), MOST_PERCENT * positive // 100


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _positives_in_block(block: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best rows of the same label in one block, for each anchor."""
    found = []
    if block.num_rows and anchors.num_rows:
        ids, places, labels = (block[name].to_numpy() for name in ("id", "place", "label"))
        scan = _Scan(_matrix(block))
        alike = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
        for vector, place, label in zip(_matrix(anchors), anchors["place"].to_pylist(), anchors["label"].to_pylist()):
            rows = alike.get(label, np.zeros(0, np.int64))
            rows, scores = scan.run(vector, rows[places[rows] != place], _best(POSITIVES))
            best = np.lexsort((places[rows], ids[rows], -scores))[:POSITIVES]
            found.append((np.full(len(best), place), ids[rows[best]], places[rows[best]], scores[best]))
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 4
    return pa.table(dict(zip(("anchor", "id", "place", "score"), columns)))


def _negatives_in_block(block: pa.Table, anchors: pa.Table) -> pa.Table:
    """For each anchor's positives, the best rows of other labels in one block within the window."""
    found = []
    if block.num_rows and anchors.num_rows:
        ids, places, labels = (block[name].to_numpy() for name in ("id", "place", "label"))
        scan = _Scan(_matrix(block))
        other = {label: np.flatnonzero(labels != label) for label in anchors["label"].unique().to_pylist()}
        columns = (anchors[name].to_pylist() for name in ("place", "label", "positives"))
        for vector, place, label, positives in zip(_matrix(anchors), *columns):
            windows = {score: _window(score) for score in set(positives)}
            rows, scores = scan.run(vector, other[label], _best_within(list(windows.values()), NEGATIVES))
            order = np.lexsort((places[rows], ids[rows], -scores))
            rows, scores = rows[order], scores[order]
            for positive, (low, high) in windows.items():
                best = np.flatnonzero((scores >= low) & (scores <= high))[:NEGATIVES]
                sizes = np.full(len(best), place), np.full(len(best), positive)
                found.append((*sizes, ids[rows[best]], places[rows[best]], scores[best]))
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 5
    return pa.table(dict(zip(("anchor", "positive_score", "id", "place", "score"), columns)))


def _per_block(rows: DataFrame, anchors: DataFrame, blocks: int, search: Callable, schema: str) -> DataFrame:
    """Search every block for every anchor, a bounded number of each in a task.

    Anchors are dealt over groups and sent to all blocks; each block is sent to all groups.
    """
    groups = -(-anchors.count() // _ANCHOR_ROWS) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    cell = ["block", "group"]
    left = rows.withColumn("group", every(groups)).groupBy(*cell)
    dealt = anchors.withColumn("group", F.pmod(F.xxhash64(F.lit("group"), "place"), F.lit(groups)).cast("int"))
    right = dealt.withColumn("block", every(blocks)).groupBy(*cell)
    return left.cogroup(right).applyInArrow(search, schema)


def _first(df: DataFrame, by: list[str], order: list[Column], count: int, rank: str) -> DataFrame:
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(rank) <= count)


def hard_negatives(workspace: Workspace, rows: DataFrame, key: str, vector: str, label: str, is_anchor: Column) -> DataFrame:
    """For every anchor and each of its positives, the rows of other labels that are hard to tell apart.

    Components become ``floor(SCALE * x)``; a score is the inner product of these whole numbers. An
    anchor's positives are the ``POSITIVES`` best other rows of its label. Negatives have another
    label and between 30 and 90 % of the positive's score; the best ``NEGATIVES`` of them are
    returned. Ties go to the smaller key. ``is_anchor`` is a condition on ``rows``.

    Rows without a key, a label or a vector, or with a missing or non-finite component, take no part. Rows
    that share a key are rows of their own. Vectors of different lengths, or so large that scores
    could pass 62 bits, raise ``ValueError``. Columns: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    kept = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & sound).select(
        F.col(key).cast("long").alias("id"),
        F.xxhash64(F.col(label).cast("string")).alias("label"),  # labels are only compared
        numbers.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.monotonically_increasing_id().alias("place"),
    )
    stored = workspace.save(kept, "vectors")
    most = F.greatest(F.abs(F.array_min("vector")), F.abs(F.array_max("vector")))
    size = F.size("vector")
    total, shortest, longest, largest = stored.agg(F.count("*"), F.min(size), F.max(size), F.max(most)).first()
    if total and (shortest != longest or (largest or 0) ** 2 * longest >= 1 << 62):
        raise ValueError("Vectors must have the same length and moderate components.")
    blocks = -(-total // _BLOCK_ROWS) or 1
    dealt = stored.withColumn("block", F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int"))
    anchors = workspace.save(stored.where("is_anchor").select("id", "label", "vector", "place"), "anchors")
    searched = dealt.select("id", "label", "vector", "place", "block")

    best = [F.desc("score"), F.col("id"), F.col("place")]
    near = _per_block(searched, anchors, blocks, _positives_in_block, "anchor long, id long, place long, score long")
    positives = workspace.save(_first(near, ["anchor"], best, POSITIVES, "nth"), "positives")
    scores = positives.groupBy("anchor").agg(F.collect_set("score").alias("positives"))
    asked = anchors.join(scores, F.col("place") == F.col("anchor")).drop("anchor")
    found = _per_block(
        searched, asked, blocks, _negatives_in_block, "anchor long, positive_score long, id long, place long, score long"
    )
    negatives = _first(found, ["anchor", "positive_score"], best, NEGATIVES, "rank")
    pairs = positives.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = anchors.select(F.col("place").alias("anchor"), F.col("id").alias("anchor_id"))
    return (
        pairs.join(negatives, ["anchor", "positive_score"])
        .join(names, "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; see ``hard_negatives``.

    The stored labels follow the vectors closely. Every seventh row takes the next label, so that
    rows of another label lie near an anchor too.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    shifted = rows.select("vec_id", "embedding", label.alias("label"))
    return hard_negatives(Workspace(spark, "hard-negatives"), shifted, "vec_id", "embedding", "label", F.col("vec_id") % 100 == 0)
