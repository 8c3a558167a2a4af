"""Phrases whose words stand together far more often than chance would have it.

All runs of up to five words are counted by fingerprints. Longer runs are counted only where all
shorter runs in them are frequent, which leaves out most of the one-off ones. Frequent fingerprints are then
gathered with a pointer to one occurrence, and only their phrases are fetched from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.tables import Workspace
from reviewlake.llm.words import bounded_batches, mix, span_hashes, text_bytes, text_pieces
from reviewlake.session import broadcast_if_small

LONGEST = 5  # words of a phrase
LEAST_COUNT = 100
COVERED_PERCENT = 100  # a phrase is dropped if so much of it lies within one longer phrase
BEST = 2000  # phrases returned per language
UNKNOWN_LANGUAGE = "und"
_FILTER_BITS = 27  # at most 2**27 bits, or 16 MB, are sent to every worker
_PIECE = 1 << 22  # bytes of text worked on at a time
_BROADCAST_ROWS = 500_000
_BREAKS = b".,;:!?\n\v\f\r"
_FACTORS = np.multiply.accumulate(np.full(LONGEST + 2, 0x9E3779B97F4A7C15, np.uint64))


def _byte_table(of_breaks: bool) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(_BREAKS if of_breaks else _BREAKS + b" \t", np.uint8)] = True
    return table


_IS_BREAK, _IS_GAP = _byte_table(True), _byte_table(False)


def _codes(seed: int) -> np.ndarray:
    codes = mix(np.arange(seed, seed + 256, dtype=np.uint64)) | np.uint64(1)
    codes[0x41:0x5B] = codes[0x61:0x7B]  # A-Z count as a-z
    return codes


_CODES, _PROOF_CODES = _codes(1), _codes(1000)


class _Words:
    """The words of a piece of text: where they are, their hashes and how many follow each."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, languages: np.ndarray):
        inside = ~_IS_GAP[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        opens[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.text = np.searchsorted(bounds, self.starts, side="right") - 1
        breaks = np.searchsorted(np.flatnonzero(_IS_BREAK[data]), self.starts)
        new = np.flatnonzero((np.diff(breaks) > 0) | (np.diff(self.text) > 0)) + 1
        borders = np.concatenate([[0], new, [len(self.starts)]])
        self.left = np.repeat(borders[1:], np.diff(borders)) - np.arange(len(self.starts))  # words up to the next break
        self.hashes = span_hashes(data, self.starts, self.ends, _CODES)
        self.proofs = span_hashes(data, self.starts, self.ends, _PROOF_CODES)
        self.languages = languages.view(np.uint64)[self.text]

    def phrases(self, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every phrase of ``size`` words. Empty ones count words."""
        at = np.flatnonzero(self.left >= size)
        return at, _combined(self.hashes, self.languages, at, size) >> np.uint64(64 - bits)

    def proof(self, at: np.ndarray, size: int) -> np.ndarray:
        """A second, independent hash of 32 bits. Summed over all occurrences of a fingerprint, it
        shows whether they are all of the same phrase."""
        return (_combined(self.proofs, self.languages, at, size) >> np.uint64(32)).astype(np.int64)


def _combined(hashes: np.ndarray, languages: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    total = languages[at] * _FACTORS[LONGEST + 1] + np.uint64(size)
    for k in range(size):
        total += hashes[at + k] * _FACTORS[k]
    return mix(total)


class _Frequent:
    """A bitmap of frequent fingerprints. It may hold others too, but never lacks one."""

    def __init__(self, phrases: DataFrame, bits: int):
        count = phrases.count()
        self.bits = min(max((32 * count).bit_length(), 10), _FILTER_BITS, bits)
        self.rest = bits - self.bits
        bit = F.shiftrightunsigned("print", self.rest)
        words = phrases.select(bit.alias("bit")).groupBy(F.shiftright("bit", 3).alias("byte"))
        rows = words.agg(F.expr("bit_or(shiftleft(1, cast(bit & 7 as int)))").alias("set")).toArrow()
        self.map = np.zeros(1 << (self.bits - 3), np.uint8)
        self.map[rows["byte"].to_numpy()] = rows["set"].to_numpy()

    def holds(self, prints: np.ndarray) -> np.ndarray:
        bit = prints >> np.uint64(self.rest)
        return (self.map[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _pieces(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray, int, _Words]]:
    """The texts of a batch, a bounded piece at a time: first byte, bytes, first text and words."""
    data, bounds = text_bytes(batch.column("text"))
    languages = batch.column("language").to_numpy()
    for low, high in text_pieces(data, bounds, size, lambda part: np.flatnonzero(_IS_BREAK[part])):
        first = np.searchsorted(bounds, low, side="right") - 1
        last = np.searchsorted(bounds, high, side="left")
        inner = np.clip(bounds[first : last + 1] - low, 0, high - low)
        yield low, data[low:high], first, _Words(data[low:high], inner, languages[first:last])


def _count(docs: DataFrame, sizes: list[int], least: int, bits: int, piece: int, parts: _Frequent | None = None) -> DataFrame:
    """Fingerprints ``print`` of phrases with one of these sizes that occur ``least`` times.

    With ``parts``, a phrase is counted only if every phrase in it that is one word shorter than the
    shortest of ``sizes`` is in there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, 0, piece):
            for _, _, _, words in _pieces(batch, piece):
                if shared.value is not None:
                    part = min(sizes) - 1
                    at, prints = words.phrases(part, bits)
                    frequent = np.zeros(len(words.starts) + 1, bool)
                    frequent[at] = shared.value.holds(prints)
                    gaps = np.flatnonzero(~frequent)
                    every = np.arange(len(words.starts))
                    reach = gaps[np.searchsorted(gaps, every)] - every + part - 1  # words in frequent parts in a row
                for size in sizes:
                    at, prints = words.phrases(size, bits)
                    if shared.value is not None:
                        prints = prints[reach[at] >= size]
                    found, n = np.unique(prints, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["print", "n"])

    counted = docs.select("text", "language").mapInArrow(count, "print bigint, n bigint")
    return counted.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("print")


def _locate(docs: DataFrame, wanted: _Frequent, least: int, bits: int, piece: int) -> DataFrame:
    """Count the wanted phrases again, with a pointer to one occurrence of each.

    Columns: ``print``, ``n``, ``proof``, and ``key`` and ``span`` of the occurrence. Of all texts that
    hold a phrase, the one with the smallest key is named, so few texts are needed to look up all phrases.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    names = ["print", "n", "proof", "key", "span"]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, 0, piece):
            batch = batch.take(pa.array(np.argsort(batch.column("key").to_numpy(), kind="stable")))
            keys, offsets = batch.column("key").to_numpy(), text_bytes(batch.column("text"))[1]
            for low, _, first, words in _pieces(batch, piece):
                for size in range(LONGEST + 1):
                    at, prints = words.phrases(size, bits)
                    frequent = shared.value.holds(prints)
                    at, prints = at[frequent], prints[frequent]
                    if not len(at):
                        continue
                    order = np.argsort(prints, kind="stable")
                    new = np.flatnonzero(np.concatenate([[True], np.diff(prints[order]) != 0]))
                    one = at[order[new]]
                    text = first + words.text[one]
                    start = low + words.starts[one] - offsets[text]
                    length = words.ends[one + size - 1] - words.starts[one] if size else np.zeros(len(one), np.int64)
                    columns = [
                        prints[order[new]].view(np.int64),
                        np.diff(np.append(new, len(order))),
                        np.add.reduceat(words.proof(at, size)[order], new),
                        keys[text],
                        start << 31 | length,
                    ]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)

    schema = ", ".join(f"{name} bigint" for name in names)
    located = docs.select("text", "language", "key").mapInArrow(locate, schema).groupBy("print")
    totals = located.agg(F.sum("n").alias("n"), F.sum("proof").alias("proof"), F.min_by("span", "key").alias("span"), F.min("key").alias("key"))
    return totals.where(F.col("n") >= least)


def _plain(phrase: F.Column) -> F.Column:
    """Small letters and single blanks."""
    capitals = "".join(map(chr, range(0x41, 0x5B)))
    return F.regexp_replace(F.translate(phrase, capitals, capitals.lower()), "[ \t]+", " ")


def _fetch(docs: DataFrame, counted: DataFrame) -> DataFrame:
    """Add ``lang`` and ``phrase``, read from the text that each pointer names."""
    keys = broadcast_if_small(counted.select("key").distinct(), _BROADCAST_ROWS)
    texts = docs.join(keys, "key", "left_semi").groupBy("key").agg(F.first("lang").alias("lang"), F.first("text").alias("text"))
    start, length = F.shiftright("span", 31), F.col("span").bitwiseAND((1 << 31) - 1)
    cut = F.substring(F.col("text").cast("binary"), start.cast("int") + 1, length.cast("int")).cast("string")
    return counted.join(texts, "key").select("print", "n", "proof", "lang", _plain(cut).alias("phrase"))


def _is_proven(fetched: DataFrame) -> DataFrame:
    """Add ``proven``: whether all occurrences counted under a fingerprint are of the phrase."""

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("phrase"))
            words = _Words(data, bounds, batch.column("language").to_numpy())
            sizes = np.bincount(words.text, minlength=batch.num_rows)
            firsts = np.cumsum(sizes) - sizes
            proofs = np.zeros(batch.num_rows, np.int64)
            for size in range(1, LONGEST + 1):
                rows = np.flatnonzero(sizes == size)
                proofs[rows] = words.proof(firsts[rows], size)
            empty = np.flatnonzero(sizes == 0)
            languages = batch.column("language").to_numpy().view(np.uint64)
            proofs[empty] = (_combined(languages, languages, empty, 0) >> np.uint64(32)).astype(np.int64)
            same = proofs * batch.column("n").to_numpy() == batch.column("proof").to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(same)], names=[*batch.schema.names[:-1], "proven"])

    rows = fetched.withColumn("language", F.xxhash64("lang"))
    return rows.mapInArrow(prove, "print bigint, n bigint, proof bigint, lang string, phrase string, proven boolean")


def _recount(docs: DataFrame, prints: np.ndarray, least: int, bits: int, piece: int) -> DataFrame:
    """Count the phrases with one of these fingerprints by their text: ``lang``, ``phrase``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, 0, piece):
            langs = batch.column("lang").to_pylist()
            for _, data, first, words in _pieces(batch, piece):
                found: dict[tuple[str, str], int] = {}
                for size in range(LONGEST + 1):
                    at, of = words.phrases(size, bits)
                    for word in at[np.isin(of, prints)].tolist():
                        end = words.ends[word + size - 1] if size else words.starts[word]
                        phrase = langs[first + words.text[word]], data[words.starts[word] : end].tobytes().decode()
                        found[phrase] = found.get(phrase, 0) + 1
                columns = [lang for lang, _ in found], [text for _, text in found], list(found.values())
                types = pa.string(), pa.string(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "phrase", "n"])

    counted = docs.select("text", "language", "lang").mapInArrow(count, "lang string, phrase string, n bigint")
    return counted.groupBy("lang", _plain(F.col("phrase")).alias("phrase")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_phrases(
    workspace: Workspace, docs: DataFrame, least: int = LEAST_COUNT, text: str = "text", lang: str = "lang", bits: int = 64, piece: int = _PIECE
) -> DataFrame:
    """All phrases of up to ``LONGEST`` words that occur ``least`` times in texts of their language.

    Words are what lies between blanks and tabs, with A-Z as a-z; no phrase runs over one of
    ``.,;:!?`` or a line break. Overlapping occurrences all count. Null texts are empty, and a null language is
    ``und``. Columns: ``lang``, ``phrase`` and ``n``; the empty phrase counts all words.

    ``bits`` is the length of a fingerprint. The result doesn't depend on it, since phrases whose
    fingerprints clash are counted by their text. ``piece`` is how much text a worker holds at a time.
    """
    named = docs.select(F.coalesce(lang, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.make_valid_utf8(F.coalesce(text, F.lit(""))).alias("text"))
    keyed = named.select("*", F.xxhash64("lang", "text").alias("key"), F.xxhash64("lang").alias("language"))
    single = workspace.save(_count(keyed, [0, 1], least, bits, piece), "phrases-1")
    double = workspace.save(_count(keyed, [2], least, bits, piece, _Frequent(single, bits)), "phrases-2")
    longer = workspace.save(_count(keyed, list(range(3, LONGEST + 1)), least, bits, piece, _Frequent(double, bits)), "phrases-3")
    wanted = _Frequent(reduce(DataFrame.union, [single, double, longer]), bits)
    located = workspace.save(_locate(keyed, wanted, least, bits, piece), "located")
    fetched = workspace.save(_is_proven(_fetch(keyed, located)), "fetched")
    workspace.drop("phrases-1", "phrases-2", "phrases-3", "located")
    frequent = fetched.where("proven").select("lang", "phrase", "n")
    clashes = fetched.where("not proven").select("print").distinct().toArrow()["print"].to_numpy()  # one in 2**64 pairs
    if len(clashes):
        frequent = frequent.union(_recount(keyed, clashes.view(np.uint64), least, bits, piece))
    return workspace.save(frequent, "frequent")


def collocations(frequent: DataFrame) -> DataFrame:
    """The phrases of each language that are most surprising, given how often their parts occur.

    A phrase is cut in two after its first words; the cut's score is 1000 times the phrase's count
    and the number of all words, divided by the counts ``l`` and ``r`` of its parts. The cut with the lowest score
    counts, so a phrase can't score by one rare word at its end. Phrases that (almost) only occur
    within a longer one are dropped. Columns: ``lang``, ``rank`` (from 1 to at most ``BEST``), ``phrase``, ``a`` (its
    count), ``l``, ``r``, ``n`` (all words of the language) and ``score``. ``frequent`` comes from
    ``frequent_phrases``, which says what words are and how nulls count.
    """
    words = F.split("phrase", " ")
    phrases = frequent.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    # A phrase within a longer one is also within those in between, so one word more is enough.
    inner = phrases.where("size > 2").select(
        "lang", "a", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase")
    )
    covers = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    free = phrases.join(covers, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("within") < COVERED_PERCENT * F.col("a"), F.lit(True)))

    cuts = free.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right")
    )
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    all_words = broadcast_if_small(frequent.where("phrase = ''").select("lang", "n"), _BROADCAST_ROWS)
    score = F.expr("(cast(a as decimal(19, 0)) * cast(n as decimal(19, 0)) * 1000) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(all_words, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    ranked = lowest.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most surprising phrases of each language in all documents; see ``collocations``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("text", "lang")
    return collocations(frequent_phrases(Workspace(spark, "collocations"), docs))
