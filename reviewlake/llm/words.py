"""Words and word n-grams of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z. In UTF-8
every byte of a non-ASCII character is above 0x7F, so words can be found byte by byte without
decoding. The functions work on whole Arrow batches inside Spark's Python workers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEGMENT = 1 << 18  # bytes hashed at a time, which bounds the 8-byte working arrays


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    """One 64-bit code per word byte (capitals as small letters); 0 for separators."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    word = np.zeros(256, dtype=bool)
    word[0x30:0x3A] = word[0x61:0x7B] = word[0x80:] = True
    codes[~word] = 0
    codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


_CODES = _byte_codes()
_IS_WORD = _CODES != 0


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, _SEGMENT)
_DOWN = _powers(_BASE_INVERSE, _SEGMENT)


def bounded_batches(batches: Iterator[pa.RecordBatch], text: int, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches so that column number ``text`` holds ``size`` bytes, or one longer text, each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        reach = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        low = 0
        while low < batch.num_rows:
            high = max(int(np.searchsorted(reach, reach[low] + size, side="right")) - 1, low + 1)
            yield batch.slice(low, high - low)
            low = high
        pa.default_memory_pool().release_unused()  # workers live on, and share the executor's memory


def text_pieces(data: np.ndarray, bounds: np.ndarray, size: int, may_cut: Callable) -> Iterator[tuple[int, int]]:
    """Cut the bytes of several texts into pieces of at most ``size``, between texts if possible.

    A longer text is cut at the last place that ``may_cut`` allows: it gets bytes and returns the
    indices at which a new piece may start. A text without such a place stays whole.
    """
    low = 0
    while low < len(data):
        high = min(low + size, len(data))
        if high < len(data):
            fitting = int(bounds[np.searchsorted(bounds, high, side="right") - 1])
            if fitting <= low:
                cuts = may_cut(data[low + 1 : high + 1])
                fitting = low + 1 + int(cuts[-1]) if len(cuts) else int(bounds[np.searchsorted(bounds, low, side="right")])
            high = fitting
        yield low, high
        low = high


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one entry more)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(bounds) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Polynomial hashes of the byte spans ``[start, end)``, which must be in order and apart.

    Running sums of ``code * base**position`` give each span's hash by one subtraction; dividing
    by ``base**start`` makes it independent of where the span lies.
    """
    at_start = np.zeros(len(starts), np.uint64)
    at_end = np.zeros(len(ends), np.uint64)
    down = np.zeros(len(starts), np.uint64)
    carry = np.uint64(0)
    for low in range(0, len(data), _SEGMENT):
        part = data[low : low + _SEGMENT]
        up = np.uint64(pow(_BASE, low, 1 << 64))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * _UP[: len(part)], out=sums[1:])
        sums = sums * up + carry
        i, j = np.searchsorted(starts, [low, low + len(part)])
        at_start[i:j] = sums[starts[i:j] - low]
        down[i:j] = _DOWN[starts[i:j] - low] * np.uint64(pow(_BASE_INVERSE, low, 1 << 64))
        i, j = np.searchsorted(ends, [low, low + len(part)], side="right")
        at_end[i:j] = sums[ends[i:j] - low]
        carry = sums[-1]
    return mix((at_end - at_start) * down + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the index of each text's first word (one more).

    Null and empty texts have no words.
    """
    data, bounds = text_bytes(texts)
    inside = _IS_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a word never runs on into the next text
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return span_hashes(data, starts, ends, _CODES), np.searchsorted(starts, bounds)


def ngram_hashes(
    words: np.ndarray, bounds: np.ndarray, size: int, short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and each text's first run.

    With ``short``, a text of fewer words, but not none, has one run made of all its words.
    """
    counts = np.diff(bounds)
    runs = np.maximum(counts - size + 1, 0)
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        total += words[k : k + len(total)] * _UP[k + 1]
    firsts = np.concatenate([[0], np.cumsum(runs)])
    picked = np.arange(firsts[-1]) + np.repeat(bounds[:-1] - firsts[:-1], runs)
    grams = mix(total[picked])
    if short and (few := np.flatnonzero((counts > 0) & (runs == 0))).size:
        whole = [mix(np.sum(words[bounds[d] : bounds[d + 1]] * _UP[1 : 1 + counts[d]], keepdims=True))[0] for d in few]
        grams = np.insert(grams, firsts[few], np.array(whole, np.uint64))
        runs[few] = 1
        firsts = np.concatenate([[0], np.cumsum(runs)])
    return grams, firsts
