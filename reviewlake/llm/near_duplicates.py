"""Join documents whose sets of word n-grams are similar (Jaccard), with a MinHash LSH forest.

Every text gets one signature per tree. Texts that share a signature prefix sit below the same
node of that tree's prefix trie. The prefix is shortened from its full length until a pair at the
threshold meets in some tree with the target recall. Texts that meet, directly or through others,
form candidate groups, and within these all pairs are verified on their whole n-gram sets. Copies
of a text are handled once, and pairs are counted in the tasks but never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.components import connected_components
from reviewlake.llm.tables import Workspace
from reviewlake.llm.words import bounded_batches, mix, ngram_hashes, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 24
FULL_DEPTH = 12
TARGET_RECALL = 0.999
BLOCK = 192  # texts of a candidate group that one task compares with as many others
_CHUNK = 1 << 15  # n-grams hashed at a time
_COLUMNS = 4096  # distinct n-grams in one step of the pair counting


def prefix_depth(threshold: float, trees: int, recall: float, full_depth: int = FULL_DEPTH) -> int:
    """Shorten the signature prefix until pairs at ``threshold`` are met with ``recall``.

    A pair of similarity s agrees on a prefix of d values with probability s**d in each tree, so
    more similar pairs are met more surely still.
    """
    depth = full_depth
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def trie_nodes(grams: np.ndarray, firsts: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """The node at ``depth`` in each tree for every text that has n-grams (one row per text)."""
    counts = np.diff(firsts)
    filled = np.flatnonzero(counts)
    signature = np.full((trees * depth, len(filled)), np.iinfo(np.uint64).max, np.uint64)
    factors = mix(np.arange(1, trees * depth + 1, dtype=np.uint64)) | np.uint64(1)
    starts = firsts[filled]
    for low in range(0, len(grams), _CHUNK):
        part = grams[low : low + _CHUNK]
        i = np.searchsorted(starts, low, side="right") - 1
        j = np.searchsorted(starts, low + len(part))
        cuts = np.maximum(starts[i:j] - low, 0)
        for row, factor in zip(signature, factors):
            hashed = part * factor
            hashed ^= hashed >> np.uint64(32)
            row[i:j] = np.minimum(row[i:j], np.minimum.reduceat(hashed, cuts))
    nodes = np.empty((len(filled), trees), np.uint64)
    for tree in range(trees):
        node = np.full(len(filled), tree, np.uint64)
        for row in signature[tree * depth : (tree + 1) * depth]:
            node = mix(node + row)
        nodes[:, tree] = node
    return nodes


def _sketch(docs: DataFrame, key: str, text: str, depth: int) -> DataFrame:
    """One narrow row per document: its key, a digest of its text and its nodes in the forest."""
    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("digest", T.StringType()),
            T.StructField("nodes", T.ArrayType(T.LongType())),
        ]
    )

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, 2):
            grams, firsts = ngram_hashes(*word_hashes(batch.column(2)), SHINGLE_WORDS, short=True)
            nodes = trie_nodes(grams, firsts, TREES, depth)
            bounds = np.concatenate([[0], np.cumsum((np.diff(firsts) > 0) * TREES)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(nodes.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=schema.fieldNames())

    return docs.select(key, F.md5(text).alias("digest"), text).mapInArrow(sketch, schema)


def _shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its set of n-grams, packed as sorted 64-bit numbers."""
    schema = T.StructType([*texts.drop("text").schema.fields, T.StructField("grams", T.BinaryType())])

    at = texts.columns.index("text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, at):
            grams, firsts = ngram_hashes(*word_hashes(batch.column("text")), SHINGLE_WORDS, short=True)
            sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
            columns = [batch.column(name) for name in schema.fieldNames()[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sets, pa.binary())], names=schema.fieldNames())

    return texts.mapInArrow(pack, schema)


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of which of the sets have a Jaccard similarity of at least ``threshold``.

    Overlaps come from products of a 0/1 membership matrix, a few thousand elements at a time;
    elements of only one set cannot add to any overlap and are left out.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = (np.cumsum(shared) - 1)[element]
    keep = shared[element]
    owners, column = owners[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), _COLUMNS):
        i, j = np.searchsorted(column, [low, low + _COLUMNS])
        member = np.zeros((len(sets), _COLUMNS), np.float32)
        member[owners[i:j], column[i:j] - low] = 1
        overlap += member @ member.T
    union = sizes[:, None] + sizes[None, :] - overlap.astype(np.float64)
    return overlap >= threshold * union - 1e-9


def _verify(table: pa.Table) -> pa.Table:
    """Links of the texts in one task, and the smallest node that each is linked to in it."""
    node = table["node"].to_numpy()
    order = np.argsort(node)
    node, side = node[order], table["side"].to_numpy()[order]
    copies = table["copies"].to_numpy()[order]
    packed = table["grams"].to_pylist()
    linked = similar_pairs([np.frombuffer(packed[i], np.uint64) for i in order], THRESHOLD)
    np.fill_diagonal(linked, False)
    if len(side) and side[0]:  # two blocks of a large group: pairs within one belong to another task
        linked &= side[:, None] != side[None, :]
    root = np.arange(len(node))
    while True:
        lowest = np.where(linked, root[None, :], len(node)).min(axis=1, initial=len(node))
        spread = np.minimum(root, lowest)
        if (spread == root).all():
            break
        root = spread
    return pa.table({"node": node, "links": linked @ copies, "root": node[root]})


def similar_documents(workspace: Workspace, docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Group documents that share at least 80 % of their five-word sequences.

    Returns one row per document: ``key``, ``digest`` (MD5 of the text), ``class_key`` (the
    smallest key among all documents linked to it, directly or through others), ``n_links`` (the
    number of other documents at or above the threshold, copies included) and ``component`` (a
    number that only the documents of one class share, also where keys are null or repeated).

    Texts of fewer than five words have one sequence, the whole text. Texts without any word are
    linked to equal texts only. Null texts are linked to nothing and have neither digest nor
    component.
    """
    depth = prefix_depth(THRESHOLD, TREES, TARGET_RECALL)
    sketched = workspace.save(_sketch(docs, key, text, depth), "sketches")
    texts = workspace.save(
        sketched.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.first("nodes").alias("nodes"))
        .withColumn("node", F.monotonically_increasing_id()),
        "texts",
    )
    placed = texts.select("node", F.explode("nodes").alias("trie_node"))
    heads = placed.groupBy("trie_node").agg(F.min("node").alias("head"), F.count("*").alias("n"))
    heads = workspace.save(heads.where("n > 1").drop("n"), "heads")
    meetings = placed.join(heads, "trie_node").where("node != head")
    groups = connected_components(workspace, meetings.select(F.col("node").alias("src"), F.col("head").alias("dst")))
    links = workspace.save(_verified(workspace, docs, key, text, texts, groups), "verified")
    workspace.drop("sets", "heads")
    joined = connected_components(workspace, links.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    classed = (
        texts.drop("nodes").join(counted, "node", "left").join(joined, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = classed.groupBy("component").agg(F.min("key").alias("class_key"))
    found = workspace.save(
        classed.join(smallest, "component").select(
            "digest", "class_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component"
        ),
        "classes",
    )
    return sketched.drop("nodes").join(found, "digest", "left").select(
        "key",
        "digest",
        F.coalesce("class_key", "key").alias("class_key"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "component",
    )


def _verified(
    workspace: Workspace, docs: DataFrame, key: str, text: str, texts: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compare all texts within each candidate group; see ``_verify`` for the result.

    Small groups share a task. A group of more than ``BLOCK`` texts is cut into blocks, and each
    pair of blocks is a task of its own, so no task holds more than two blocks.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = (
        groups.join(sizes, "component")
        .join(texts.select("node", "digest", "key", "copies"), "node")
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    )
    candidates = docs.select(F.md5(text).alias("digest"), F.col(key).alias("key"), F.col(text).alias("text"))
    repeated = Window.partitionBy("node").orderBy("node")
    sets = workspace.save(
        _shingles(
            candidates.join(members, (candidates["digest"] == members["digest"]) & candidates["key"].eqNullSafe(members["key"]))
            .select("node", "component", "blocks", "copies", "text")
            .withColumn("nth", F.row_number().over(repeated))
            .where("nth = 1")
            .drop("nth")
        ),
        "sets",
    )
    packs = sets.where("blocks = 1").count() * 2 // BLOCK + 1
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = sets.withColumn("own", own).withColumn("other", other)
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    )
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return (
        spread.select(task.alias("task"), "node", "copies", "grams", side.alias("side"))
        .groupBy("task")
        .applyInArrow(_verify, "node bigint, links bigint, root bigint")
    )


def distinct_documents(workspace: Workspace, docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Keep one row of each class of similar documents, the one with the smallest key.

    Null keys come after all others. Rows with a null text are all kept.
    """
    found = similar_documents(workspace, docs, key, text).where("digest IS NOT NULL")
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "digest"))
    chosen = found.groupBy("component").agg(first.alias("_kept"))
    kept = workspace.save(chosen.select("_kept.key", "_kept.digest"), "kept")
    same = docs[key].eqNullSafe(kept["key"]) & (F.md5(docs[text]) == kept["digest"])
    repeated = Window.partitionBy(kept["key"], kept["digest"]).orderBy(kept["key"])
    columns = [docs[c] for c in docs.columns]
    once = docs.join(kept, same).select(*columns, F.row_number().over(repeated).alias("_nth")).where("_nth = 1")
    return once.drop("_nth").union(docs.where(F.col(text).isNull()))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document.

    One row per document: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of its class) and
    ``n_links``; see ``similar_documents``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = similar_documents(Workspace(spark, "near-duplicates"), docs, "doc_id")
    return found.select(F.col("key").alias("doc_id"), F.col("class_key").alias("class_id"), "n_links")
