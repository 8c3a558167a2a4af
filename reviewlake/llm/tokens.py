"""Token ids of many texts at once, with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewlake.llm.words import text_bytes

_CACHED_WORDS = 400_000
_JOINED = 128  # words encoded as one text
_MARKS = ".,;:!?()[]{}#%&*$|/+=_-"


class WordwiseTokenizer:
    """Encode texts word by word, each distinct word once.

    It fits byte-pair tokenizers that drop white space, take runs of letters, digits and other
    marks on their own, ignore case and mark word ends. The ids of a text are then those of its
    words in a row, and a word's ids those of its letters and of the marks behind them. Words with
    a control string such as ``<|endoftext|>`` are encoded as they stand, since its case matters.
    ``definition`` is the tokenizer's JSON text, so executors need no access to the file. Encoded
    words are kept for later texts, up to a fixed number.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one thread per Spark core
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_str(definition)
        self.id_type = np.uint16 if self._whole.get_vocab_size() <= 1 << 16 else np.uint32
        # The same vocabulary for words that are known to be plain small letters: nothing to
        # normalise or match, only blanks to split at.
        plain = json.loads(definition)
        controls = [re.escape(token["content"]) for token in plain["added_tokens"]]
        self._control = "|".join(controls) or "x^"  # the latter is found in no text
        steps = [{"type": "CharDelimiterSplit", "delimiter": " "}]
        steps.append({"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False})
        plain |= {"normalizer": None, "added_tokens": [], "post_processor": None}
        plain["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": steps}
        self._plain = Tokenizer.from_str(json.dumps(plain))
        suffix = plain["model"]["end_of_word_suffix"]
        vocabulary = self._whole.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        """Free the words kept so far."""
        self._slots: dict[str, int] = {"": 0}
        self._ids = np.zeros(1 << 16, self.id_type)
        self._ends = np.zeros(2, np.int64)

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """Append the ids of new words; ``ends`` counts from the first of ``ids``."""
        used = self._ends[-1]
        while len(self._ids) < used + len(ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[used : used + len(ids)] = ids
        first = len(self._ends) - 1
        self._slots.update(zip(words, range(first, first + len(words))))
        self._ends = np.concatenate([self._ends, used + ends])

    def _learn(self, words: set[str]) -> None:
        fresh = words - self._slots.keys()
        if len(self._slots) + len(fresh) > _CACHED_WORDS:
            self.forget()
            fresh = words - {""}
        plain = [w for w in fresh if w.isalpha() and w == w.lower() and unicodedata.is_normalized("NFC", w)]
        if plain:
            joined = [" ".join(plain[low : low + _JOINED]) for low in range(0, len(plain), _JOINED)]
            encoded = self._plain.encode_batch_fast(joined, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, self.id_type) for e in encoded])
            self._add(plain, ids, np.flatnonzero(self._ends_word[ids]) + 1)
        if others := list(fresh.difference(plain)):
            encoded = [e.ids for e in self._whole.encode_batch_fast(others, add_special_tokens=False)]
            ids = np.array([i for ids in encoded for i in ids], self.id_type)
            self._add(others, ids, np.cumsum([len(ids) for ids in encoded]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one entry more). Null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        parts = self._letters_and_marks(coded.dictionary).dictionary_encode()
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(set(names))
        slots = np.fromiter(map(self._slots.__getitem__, names), np.int64, len(names))
        slots = slots[parts.indices.to_numpy()].reshape(-1, 2)[coded.indices.to_numpy()].ravel()
        starts = self._ends[slots]
        counts = self._ends[slots + 1] - starts
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[np.repeat(starts - before[:-1], counts) + np.arange(before[-1])]
        return ids, before[2 * (words.offsets.to_numpy() - words.offsets[0].as_py())]

    def _letters_and_marks(self, words: pa.Array) -> pa.Array:
        """Two strings for each word: up to its last letter, and the marks behind it.

        So ``end`` and ``End.`` share ids. Only marks behind a plain letter are cut off; behind others, such as
        the dotted capital I, the ids can depend on what follows.
        """
        data, bounds = text_bytes(words)
        kept = bounds[:-1] + pc.binary_length(pc.utf8_rtrim(words, characters=_MARKS)).to_numpy()
        last = data[np.maximum(kept, 1) - 1] | 0x20 if len(data) else np.zeros(len(kept), np.uint8)
        control = pc.match_substring_regex(words, self._control, ignore_case=True).to_numpy(zero_copy_only=False)
        cut = (kept > bounds[:-1]) & (last >= 0x61) & (last <= 0x7A) & ~control
        ends = np.column_stack([np.where(cut, kept, bounds[1:]), bounds[1:]]).ravel()
        buffers = [None, pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(data)]
        parts = pa.Array.from_buffers(pa.large_string(), len(ends), buffers)
        small = pc.ascii_lower(parts)
        return pc.if_else(pa.array(np.repeat(control, 2)), parts, small) if control.any() else small


@lru_cache(maxsize=1)
def wordwise_tokenizer(definition: str) -> WordwiseTokenizer:
    """The tokenizer of this worker process, loaded once for all its tasks."""
    return WordwiseTokenizer(definition)
