"""Write tokenized texts as length-delimited binary records, with an index for shuffled reads.

Each record is framed as an 8-byte length, its masked CRC-32C, the payload and the payload's masked
CRC-32C, all little-endian; this is the framing of TFRecord files, so common loaders read them.
The payload is the text's token ids as 16-bit numbers, or 32-bit ones for vocabularies of over
65,536 tokens. The index is a Parquet table with each record's file, offset and size.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.checksums import crc32c, masked
from reviewlake.llm.tokens import wordwise_tokenizer
from reviewlake.llm.words import bounded_batches
from reviewlake.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
_FRAME = 16  # bytes around a payload
_TEXT_BYTES = 1 << 22  # text encoded at a time; the working arrays take some 20 times as much
_READ_ROWS = 500  # records held at a time while reading


def write_records(
    docs: DataFrame,
    folder: str,
    key: str,
    definition: str,
    end_id: int = END_ID,
    text: str = "text",
    order: list[Column] | None = None,
) -> DataFrame:
    """Encode the texts of ``docs`` and write them below ``folder``, by default in order of ``key``.

    ``definition`` is the tokenizer's JSON text. ``end_id`` is appended to every text, so null
    and empty texts have one id. Without ``order``, null keys come first, and rows with the same
    key are ordered by a hash of their text. A task that is run again replaces its file, since the name depends on the
    partition only.

    Returns the stored index: ``key``, ``file_no``, ``file``, ``offset`` and ``size`` (of the
    payload, in bytes), ``id_bytes``, ``n_tokens`` and ``start`` (ids before it in its file).
    """
    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("file_no", T.IntegerType()),
            T.StructField("file", T.StringType()),
            *(T.StructField(name, T.LongType()) for name in ("offset", "size", "id_bytes", "n_tokens", "start")),
        ]
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = wordwise_tokenizer(definition)
        width = np.dtype(tokenizer.id_type).itemsize
        number = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{base}/records", recursive=True)
        name = f"records/part-{number:05d}.tfrecord"
        unfinished = f"{base}/{name}.{uuid.uuid4().hex}"
        offset = start = 0
        with store.open_output_stream(unfinished) as out:
            for batch in bounded_batches(batches, 1, _TEXT_BYTES):
                ids, bounds = tokenizer.encode(batch.column(1))
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                counts = np.diff(bounds)
                sizes = counts * width
                out.write(_framed(ids.view(np.uint8), bounds * width))
                before = np.cumsum(sizes + _FRAME) - sizes - _FRAME
                columns = [
                    batch.column(0),
                    pa.array(np.full(len(counts), number, np.int32)),
                    pa.array([name] * len(counts)),
                    *(pa.array(x) for x in (offset + before, sizes, np.full(len(counts), width), counts, start + bounds[:-1])),
                ]
                offset += int(sizes.sum()) + _FRAME * len(counts)
                start += int(bounds[-1])
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())
        tokenizer.forget()
        if offset:
            store.move(unfinished, f"{base}/{name}")
        else:
            store.delete_file(unfinished)

    order = order or [F.col(key).asc_nulls_first(), F.xxhash64(text)]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order).select(key, text)
    index = posixpath.join(folder, "index.parquet")
    ordered.mapInArrow(write, schema).write.parquet(index)
    return docs.sparkSession.read.parquet(index)


def _framed(data: np.ndarray, bounds: np.ndarray) -> bytes:
    """The records ``data[bounds[i]:bounds[i + 1]]``, each with its lengths and checksums."""
    sizes = np.diff(bounds).astype("<u8")
    heads = np.zeros((len(sizes), 12), np.uint8)
    heads[:, :8] = sizes.view(np.uint8).reshape(-1, 8)
    lengths = np.ascontiguousarray(heads[:, :8]).ravel()
    heads[:, 8:] = masked(crc32c(lengths, np.arange(len(sizes) + 1) * 8)).astype("<u4").view(np.uint8).reshape(-1, 4)
    tails = masked(crc32c(data, bounds)).astype("<u4").view(np.uint8).reshape(-1, 4)
    pieces = []
    for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        pieces += [heads[i].tobytes(), data[low:high].tobytes(), tails[i].tobytes()]
    return b"".join(pieces)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Add ``ids``, the token ids read from the files as 32-bit numbers, to the rows of an index.

    The rows may be any part of the index in any order. Lengths and checksums are verified; a
    damaged record raises ``ValueError``.
    """
    schema = T.StructType([*index.schema.fields, T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in (b.slice(low, _READ_ROWS) for b in batches for low in range(0, b.num_rows, _READ_ROWS)):
            frames = []
            for file, offset, size in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "size"))):
                if file != name:
                    name, source = file, store.open_input_file(f"{base}/{file}")
                frames.append(source.read_at(size + _FRAME, offset))
            ids, bounds = _unframed(frames, batch.column("size").to_numpy(), batch.column("id_bytes").to_numpy())
            wide = ids.astype("<u4")
            values = pa.array([wide[low:high].tobytes() for low, high in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=schema.fieldNames())

    return index.mapInArrow(read, schema)


def _unframed(frames: list[bytes], sizes: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Check the frames and return all ids in a row with each record's bounds."""
    if not frames:
        return np.zeros(0, np.uint16), np.zeros(1, np.int64)
    heads = np.frombuffer(b"".join(f[:12] for f in frames), np.uint8).reshape(-1, 12)
    lengths = np.ascontiguousarray(heads[:, :8])
    data = np.frombuffer(b"".join(f[12:-4] for f in frames), np.uint8)
    tails = np.frombuffer(b"".join(f[-4:] for f in frames), "<u4")
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    sound = len(data) == bounds[-1] and (lengths.view("<u8").ravel() == sizes).all()
    sound = sound and (masked(crc32c(lengths.ravel(), np.arange(len(sizes) + 1) * 8)) == np.ascontiguousarray(heads[:, 8:]).view("<u4").ravel()).all()
    if not sound or (masked(crc32c(data, bounds)) != tails).any():
        raise ValueError("A token record is damaged: its length or checksum does not fit.")
    return data.view(f"<u{widths[0]}"), bounds // widths[0]


def with_global_start(index: DataFrame) -> DataFrame:
    """Make ``start`` count the ids of all records before, not only those in the same file.

    One row per file is gathered to find where each file starts.
    """
    totals = index.groupBy("file_no").agg(F.sum("n_tokens").alias("_tokens"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file_no", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    return index.join(F.broadcast(starts), "file_no").withColumn("start", F.col("start") + F.col("_before")).drop("_before")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON text; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def write_token_records(docs: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Write ``docs`` as token records to a fresh shared folder and describe what was written.

    The records are in the given order, or else in that of ``doc_id``.

    One row per document, from the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (checksum of its ids as little-endian 32-bit numbers).
    """
    folder = scratch_path(docs.sparkSession, "token-records")
    index = write_records(docs, folder, "doc_id", read_tokenizer(), order=order)
    return read_records(with_global_start(index), folder).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def token_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token records and read back; see ``write_token_records``."""
    return write_token_records(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
