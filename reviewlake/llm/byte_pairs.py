"""Byte-level byte-pair encoding of whole texts, and decoding.

Frequent words of the corpus are compiled, with their token ids, into a transducer that all worker
processes share. Texts are cut into words and looked up there as whole arrays; only words outside
the lexicon go through the tokenizer's merges. The ids are exactly those of the ``tokenizers``
library, whatever the lexicon holds.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.tables import Workspace
from reviewlake.llm.transducer import Transducer, compile_words
from reviewlake.llm.words import bounded_batches, mix, span_hashes, text_bytes, text_pieces

TOKENIZER_FILE = "byte_bpe_50k.json"
LEXICON_WORDS = 100_000  # the most frequent ones; bounds what the Spark driver compiles
_PIECE = 1 << 20  # bytes of text worked on at a time
_LEVELS = 32  # steps between a count and its double, when the most frequent words are picked
_CACHED_WORDS = 50_000  # rare words kept in a worker, with their ids
_LETTER, _NUMBER, _SPACE = 1, 2, 3
_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other (0) for every code point, as the library sees it."""
    from tokenizers import Regex, normalizers

    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
        mark = normalizers.Replace(Regex(pattern), "\0").normalize_str
        for low in [*range(0, 0xD800, 0x800), *range(0xE000, 0x110000, 0x800)]:  # surrogates are no characters
            block = np.arange(low, low + 0x800, dtype="<u4")
            marked = np.frombuffer(mark(block.tobytes().decode("utf-32-le")).encode("utf-32-le"), "<u4")
            kinds[block[(marked == 0) & (block != 0)]] = kind
    return kinds


def word_starts(data: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Where the words of UTF-8 ``data`` start; no word runs over a start in ``segments``.

    Words are runs of letters, of numbers or of other marks, each with one blank before it; the
    English endings 's, 't, 're, 've, 'm, 'll and 'd; and what white space is left. Together they
    cover the text.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    chars = data if len(at) == len(data) else np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    kind = character_kinds()[chars]
    edge = np.zeros(len(chars) + 3, bool)
    edge[np.searchsorted(at, segments)] = True
    edge[len(chars) :] = True
    first = edge.copy()
    first[1 : len(chars)] |= kind[1:] != kind[:-1]

    after_space = 1 + np.flatnonzero((kind[1:] != _SPACE) & (kind[:-1] == _SPACE) & ~edge[1 : len(chars)])
    first[after_space - 1] = True
    first[after_space[chars[after_space - 1] == 0x20]] = False

    mark = np.flatnonzero(chars == 0x27)
    mark = mark[first[mark] & ~edge[mark + 1]]
    if len(mark):
        padded = np.concatenate([chars[: len(chars)], np.zeros(2, chars.dtype)])
        one, two = padded[mark + 1], np.where(edge[mark + 2], 0, padded[mark + 2])
        length = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
        for a, b in ("re", "ve", "ll"):
            length[(one == ord(a)) & (two == ord(b))] = 2
        mark, length = mark[length > 0], length[length > 0]
        first[mark + 1] = False
        first[mark + 1 + length] = True
    return at[np.flatnonzero(first[: len(chars)])]


class ByteLevelTokenizer:
    """Encode and decode texts with a byte-level vocabulary given as a tokenizer's JSON text."""

    def __init__(self, definition: str, lexicon: Transducer | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one thread per Spark core
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._lexicon = lexicon
        self._rare: dict[bytes, list[int]] = {}
        added = {token["id"]: token["content"].encode() for token in json.loads(definition)["added_tokens"]}
        controls = sorted(added.values(), key=len, reverse=True)
        self._control = re.compile(b"|".join(map(re.escape, controls)) or b"(?!)")
        names = self._library.get_vocab()
        spelled = {i: name for name, i in names.items()}
        to_byte = _byte_letters()
        tokens = [added.get(i) or bytes(to_byte[c] for c in spelled.get(i, "")) for i in range(max(spelled) + 1)]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._at = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    def merged(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of single words, by the tokenizer's merges."""
        encoded = self._library.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [e.ids for e in encoded]

    def words(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Cut texts into words, piece by piece: the piece's first byte, its data and word starts."""
        for low, high in text_pieces(data, bounds, _PIECE, _blanks_between_letters):
            part = data[low:high]
            segments = bounds[np.searchsorted(bounds, low) : np.searchsorted(bounds, high)] - low
            raw = part.tobytes()
            controls = []
            if self._control.search(raw):
                inner = np.unique(np.concatenate([[0], segments, [len(raw)]])).tolist()
                controls = [m.span() for a, b in zip(inner, inner[1:]) for m in self._control.finditer(raw, a, b)]
                segments = np.unique(np.concatenate([segments, np.ravel(controls).astype(np.int64)]))
                segments = segments[segments < len(raw)]
            starts = word_starts(part, segments)
            for a, b in controls:  # a control string is one word, whatever its characters
                starts = starts[(starts <= a) | (starts >= b)]
            yield low, part, starts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one entry more). Null is empty."""
        data, bounds = text_bytes(texts)
        ids, at, counts = [], [], []
        for low, part, starts in self.words(data, bounds):
            ends = np.append(starts[1:], len(part))
            values, first, size = self._look_up(part, starts, ends)
            before = np.cumsum(size) - size
            ids.append(values[np.repeat(first - before, size) + np.arange(size.sum())])
            at.append(starts + low)
            counts.append(size)
        if not ids:
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        reach = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        return np.concatenate(ids), reach[np.searchsorted(np.concatenate(at), bounds)]

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it each word's ids start and how many there are."""
        first, size, values = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), np.zeros(0, np.int32)
        rare = np.arange(len(starts))
        if self._lexicon is not None:
            places = self._lexicon.places(data, starts, ends)
            common, rare = np.flatnonzero(places >= 0), np.flatnonzero(places < 0)
            first[common] = self._lexicon.first[places[common]]
            size[common] = self._lexicon.first[places[common] + 1] - first[common]
            values = self._lexicon.values
        if len(rare):
            words = [data[a:b].tobytes() for a, b in zip(starts[rare].tolist(), ends[rare].tolist())]
            if fresh := list(set(words) - self._rare.keys()):
                if len(self._rare) + len(fresh) > _CACHED_WORDS:
                    self._rare, fresh = {}, list(set(words))
                self._rare.update(zip(fresh, self.merged(fresh)))
            found = [self._rare[word] for word in words]
            size[rare] = [len(ids) for ids in found]
            first[rare] = len(values) + np.cumsum(size[rare]) - size[rare]
            values = np.concatenate([values, np.array([i for ids in found for i in ids], np.int32)])
        return values, first, size

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of several runs of ids; bytes that form no character give U+FFFD."""
        sizes = self._at[ids + 1] - self._at[ids]
        reach = np.concatenate([[0], np.cumsum(sizes)])
        data = self._bytes[np.repeat(self._at[ids] - reach[:-1], sizes) + np.arange(reach[-1])].tobytes()
        at = reach[bounds].tolist()
        return [data[a:b].decode(errors="replace") for a, b in zip(at, at[1:])]


def _blanks_between_letters(data: np.ndarray) -> np.ndarray:
    """Blanks at which a word starts, whatever stands further off."""
    small = (data >= 0x61) & (data <= 0x7A)
    return 1 + np.flatnonzero(small[:-2] & (data[1:-1] == 0x20) & small[2:])


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 and on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str, lexicon: str | None) -> ByteLevelTokenizer:
    """The tokenizer of this worker process, loaded once for all its tasks."""
    return ByteLevelTokenizer(definition, lexicon and Transducer.load(lexicon))


def build_lexicon(docs: DataFrame, definition: str, text: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile at most ``size`` of the most frequent words of all texts; returns the transducer's file.

    Words are taken down to a count that few enough of them reach, so no more than ``size`` rows
    come to the Spark driver. The file lies in the shared checkpoint folder.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(definition, None)
        for batch in bounded_batches(batches, 0, _PIECE):
            for _, part, starts in tokenizer.words(*text_bytes(batch.column(0))):
                ends = np.append(starts[1:], len(part))
                _, one, n = np.unique(span_hashes(part, starts, ends, _CODES), return_index=True, return_counts=True)
                words = [part[a:b].tobytes() for a, b in zip(starts[one].tolist(), ends[one].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n)], names=["word", "n"])

    texts = docs.select(F.make_valid_utf8(text).alias("text"))
    counted = texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    workspace = Workspace(docs.sparkSession, "lexicon")
    stored = workspace.save(counted.where("n > 1").withColumn("level", F.floor(F.log2("n") * _LEVELS).cast("int")), "counts")
    reached, lowest = 0, None
    for level, words in sorted(map(tuple, stored.groupBy("level").count().collect()), reverse=True):
        reached += words
        if reached > size:
            break
        lowest = level
    kept = stored.where(F.col("level") >= lowest) if lowest is not None else stored.limit(0)
    words = [bytes(row["word"]) for row in kept.select("word").collect()]
    outputs = dict(zip(words, ByteLevelTokenizer(definition).merged(words)))
    workspace.drop("counts")
    path = f"{workspace.root}/words.bin"
    compile_words(outputs).save(path)
    return path


def encode_texts(docs: DataFrame, key: str, definition: str, lexicon: str | None = None, text: str = "text") -> DataFrame:
    """Token ids of every text: ``key`` and ``ids``, little-endian 32-bit numbers in a row.

    ``lexicon`` is a file from ``build_lexicon``; it only saves time. Null texts count as empty and
    have no ids. Each row is encoded by itself, so repeated and null keys do no harm; other columns
    are left out. Control strings such as ``<|endoftext|>`` give their own id.
    """
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(definition, lexicon)
        for batch in bounded_batches(batches, 1, _PIECE):
            ids, bounds = tokenizer.encode(batch.column(1))
            raw = ids.astype("<u4")
            cells = [raw[a:b].tobytes() for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cells, pa.binary())], names=["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.make_valid_utf8(text).alias("text"))
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_texts(tokens: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for, to every row."""
    schema = T.StructType([*tokens.schema.fields, T.StructField("decoded", T.StringType())])
    place = tokens.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(definition, None)
        for batch in bounded_batches(batches, place, _PIECE):
            cells = batch.column(place).fill_null(b"").to_pylist()
            bounds = np.concatenate([[0], np.cumsum([len(c) // 4 for c in cells], dtype=np.int64)])
            texts = tokenizer.decode(np.frombuffer(b"".join(cells), "<u4").astype(np.int64), bounds)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.fieldNames())

    return tokens.mapInArrow(decode, schema)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, decode them again, and describe both by digests.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit
    numbers) and ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tokens = encode_texts(docs, "doc_id", definition, build_lexicon(docs, definition))
    return decode_texts(tokens, definition).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
