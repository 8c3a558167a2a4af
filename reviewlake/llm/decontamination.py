"""Find benchmark passages in training documents with a positional inverted index.

``build_index`` stores, for blocks of documents, a sorted list of terms and for each term the
word positions where it occurs. A block is one self-contained row, so a search needs no shuffle
and a term that fills a third of the corpus burdens no single task. ``find_passages`` looks up
every window of consecutive benchmark words: starting from the window's rarest term in the block,
it intersects the position lists, each shifted by the term's place in the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.tables import Workspace
from reviewlake.llm.words import bounded_batches, word_hashes

WINDOW = 10  # consecutive words that make a passage
SLOP = 2  # words by which a term may be out of place in a near match
PASS_CHARS = 50_000_000  # benchmark text searched for in one pass over the index

_MATCH = "array<struct<start: bigint, stop: bigint, item: string, exact: boolean>>"


def build_index(workspace: Workspace, docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Store the positional index of ``docs``: one row per block of documents.

    Columns: ``block``, ``keys`` (the documents' ``key`` values), ``firsts`` (position of each
    document's first word, and the end), and as packed numbers ``terms`` (sorted 64-bit word
    hashes), ``offsets`` (where each term's list starts) and ``places`` (the position lists).
    Null and empty texts are documents without words.
    """
    key_type = docs.schema[key].dataType
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("keys", T.ArrayType(key_type)),
            T.StructField("firsts", T.ArrayType(T.LongType())),
            T.StructField("terms", T.BinaryType()),
            T.StructField("offsets", T.BinaryType()),
            T.StructField("places", T.BinaryType()),
        ]
    )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in bounded_batches(batches, 1):
            words, firsts = word_hashes(batch.column(1))
            order = np.argsort(words, kind="stable")
            ranked = words[order]
            heads = np.flatnonzero(np.diff(ranked, prepend=~ranked[:1]))
            offsets = np.append(heads, len(words))
            one = pa.array([0, batch.num_rows], pa.int32())
            columns = [
                pa.array([block]),
                pa.ListArray.from_arrays(one, batch.column(0)),
                pa.array([firsts.tolist()], pa.list_(pa.int64())),
                pa.array([ranked[heads].tobytes()], pa.binary()),
                pa.array([offsets.astype(np.uint32).tobytes()], pa.binary()),
                pa.array([order.astype(np.uint32).tobytes()], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())
            block += 1

    return workspace.save(docs.select(key, text).mapInArrow(index, schema), "index")


def passage_windows(texts: list[str | None], size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All windows of ``size`` words, and whole texts that are shorter, grouped by length.

    Each group is the texts' indices and a matrix of word hashes with one row per window.
    """
    words, firsts = word_hashes(pa.array(texts, pa.string()))
    groups: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for i, (low, high) in enumerate(zip(firsts[:-1], firsts[1:])):
        if width := min(size, high - low):
            owners, rows = groups.setdefault(int(width), ([], []))
            windows = np.lib.stride_tricks.sliding_window_view(words[low:high], width)
            owners.extend([i] * len(windows))
            rows.append(windows)
    return [(np.array(owners), np.concatenate(rows)) for owners, rows in groups.values()]


def _near(places: np.ndarray, wanted: np.ndarray, slop: int) -> np.ndarray:
    """Whether the sorted ``places`` hold a value within ``slop`` of each wanted one."""
    at = np.searchsorted(places, wanted - slop)
    return (at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= wanted + slop)


def _search_block(row: dict, groups: list, slop: int) -> list[np.ndarray]:
    """Matches in one block as columns: document, benchmark text, start, stop, exact."""
    terms = np.frombuffer(row["terms"], np.uint64)
    offsets = np.frombuffer(row["offsets"], np.uint32).astype(np.int64)
    places = np.frombuffer(row["places"], np.uint32)
    firsts = np.array(row["firsts"])
    found = [np.zeros((5, 0), np.int64)]
    if not len(terms):
        return found
    for owners, windows in groups:
        width = windows.shape[1]
        at = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
        sizes = np.where(terms[at] == windows, offsets[at + 1] - offsets[at], 0)
        for w in np.flatnonzero(sizes.min(axis=1)):
            lists = [places[offsets[t] : offsets[t + 1]].astype(np.int64) for t in at[w]]
            rarest, *others = np.argsort(sizes[w], kind="stable")
            begins = lists[rarest] - rarest
            for k in others:
                begins = begins[_near(lists[k], begins + k, slop)]
                if not len(begins):
                    break
            else:
                doc = np.searchsorted(firsts, begins, side="right") - 1
                inside = (begins >= 0) & (begins + width <= firsts[np.minimum(doc + 1, len(firsts) - 1)])
                begins, doc = begins[inside], doc[inside]
                exact = np.ones(len(begins), bool)
                for k in others:
                    exact &= _near(lists[k], begins + k, 0)
                begins = begins - firsts[doc]
                found.append(np.stack([doc, np.full(len(doc), owners[w]), begins, begins + width, exact]))
    return found


def _joined_runs(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping matches of one kind between the same document and benchmark text."""
    doc, item, start, stop, exact = matches[:, np.lexsort((matches[2], matches[4], matches[1], matches[0]))]
    if not len(doc):
        return matches
    # All windows of a text have one length, so stops rise with the starts.
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(exact) != 0) | (start[1:] > stop[:-1])
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(doc)) - 1
    return np.stack([doc[heads], item[heads], start[heads], stop[tails], exact[heads]])


def find_passages(
    index: DataFrame, items: DataFrame, item_key: str, text: str = "text", size: int = WINDOW, slop: int = SLOP
) -> DataFrame:
    """Search an index for every window of ``size`` words of the texts in ``items``.

    Returns one row per indexed document: ``key``, ``n_words`` and ``matches``, an array of word
    ranges ``start``-``stop`` with the ``item`` found there (its key as a string). ``exact`` marks
    phrase matches; the others are proximity matches, where every word of the window lies within
    ``slop`` words of its place. Texts without words match nothing.

    The benchmark goes to the tasks as an array; if it is longer than ``PASS_CHARS`` characters,
    it is searched for in several passes, whose matches are then put together.
    """
    chars = items.agg(F.sum(F.length(text))).first()[0] or 0
    passes = chars // PASS_CHARS + 1
    key_type = index.schema["keys"].dataType.elementType
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("ordinal", T.LongType()),
            T.StructField("key", key_type),
            T.StructField("n_words", T.LongType()),
            T.StructField("matches", T.DataType.fromDDL(_MATCH)),
        ]
    )

    def searcher(groups: list, names: list[str | None]):
        labels = pa.array(names, pa.string())

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i].as_py() for c in ("block", "firsts", "terms", "offsets", "places")}
                    keys = batch.column("keys")[i].values
                    count = len(keys)
                    doc, item, start, stop, exact = _joined_runs(np.concatenate(_search_block(row, groups, slop), axis=1))
                    matches = pa.StructArray.from_arrays(
                        [pa.array(start), pa.array(stop), labels.take(pa.array(item)), pa.array(exact.astype(bool))],
                        names=["start", "stop", "item", "exact"],
                    )
                    bounds = np.searchsorted(doc, np.arange(count + 1)).astype(np.int32)
                    columns = [
                        pa.array(np.full(count, row["block"])),
                        pa.array(np.arange(count)),
                        keys,
                        pa.array(np.diff(row["firsts"])),
                        pa.ListArray.from_arrays(pa.array(bounds), matches),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

        return search

    share = F.pmod(F.xxhash64(item_key, text), F.lit(passes))
    found = None
    for k in range(passes):
        rows = items.filter(share == k).select(F.col(item_key).cast("string"), text).collect()
        search = searcher(passage_windows([r[1] for r in rows], size), [r[0] for r in rows])
        part = index.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    if passes > 1:
        found = found.groupBy("block", "ordinal").agg(
            F.first("key").alias("key"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("matches")).alias("matches"),
        )
    return found.drop("block", "ordinal")


def covered_words(matches: str = "matches") -> F.Column:
    """Words of a document that lie in at least one exact match."""
    ranges = F.array_sort(F.filter(matches, lambda m: m["exact"]))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach"))

    def add(state, m):
        fresh = F.greatest(m["stop"] - F.greatest(m["start"], state["reach"]), F.lit(0))
        return F.struct((state["words"] + fresh).alias("words"), F.greatest(state["reach"], m["stop"]).alias("reach"))

    return F.aggregate(ranges, start, add, lambda state: state["words"])


def clean_documents(workspace: Workspace, docs: DataFrame, items: DataFrame, item_key: str, text: str = "text") -> DataFrame:
    """Drop the rows of ``docs`` that have a passage of ``items`` word for word."""
    index = build_index(workspace, docs.select(F.md5(text).alias("_digest"), text), "_digest", text)
    found = find_passages(index, items, item_key, text, slop=0)
    tainted = workspace.save(found.where(F.size("matches") > 0).select(F.col("key").alias("_digest")).distinct(), "tainted")
    workspace.drop("index")
    return docs.join(tainted, F.md5(docs[text]) == tainted["_digest"], "left_anti")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text.

    One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a run of ten words
    that a benchmark item has too), ``n_items`` and ``items_sha256`` (the items concerned),
    ``contaminated``, and ``n_near_items`` (items found in any form, slightly rearranged ones
    included). Items shorter than ten words count as a whole.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    index = build_index(Workspace(spark, "decontamination"), docs, "doc_id")
    exact = F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: m["item"])
    return (
        find_passages(index, items, "item_id")
        .withColumn("items", F.array_sort(F.array_distinct(exact)))
        .select(
            F.col("key").alias("doc_id"),
            "n_words",
            covered_words().alias("n_hit"),
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
            (F.size("items") > 0).alias("contaminated"),
            F.size(F.array_distinct(F.transform("matches", lambda m: m["item"]))).cast("long").alias("n_near_items"),
        )
    )
