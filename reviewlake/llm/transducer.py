"""A minimal acyclic transducer: the words of a lexicon, each with a short list of numbers.

Words with the same ending share the states for it. Every edge carries a number, and the numbers on a
word's path add up to its place in the sorted lexicon, which is where its output is found. All
arrays lie in one file that worker processes map into memory, so they share one copy of it.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyarrow import fs

_PARTS = ("base", "final", "owner", "target", "output", "first", "values")


class Transducer:
    """Look up many words at once. See ``compile_words`` for how one is made."""

    def __init__(self, **parts: np.ndarray):
        self.base, self.final, self.owner, self.target, self.output, self.first, self.values = (parts[name] for name in _PARTS)

    def save(self, uri: str) -> None:
        """Write all arrays to one new file."""
        arrays = [np.ascontiguousarray(getattr(self, name), np.int32) for name in _PARTS]
        store, path = fs.FileSystem.from_uri(uri)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with store.open_output_stream(path) as out:
            out.write(np.array([len(a) for a in arrays], np.int32).tobytes())
            for array in arrays:
                out.write(array.tobytes())

    @classmethod
    def load(cls, uri: str) -> Transducer:
        """Open a saved transducer; a mounted file is mapped into memory, any other is read once."""
        store, path = fs.FileSystem.from_uri(uri)
        if isinstance(store, fs.LocalFileSystem):
            store = fs.LocalFileSystem(use_mmap=True)
        with store.open_input_file(path) as file:
            content = np.frombuffer(file.read_buffer(), np.int32)
        ends = len(_PARTS) + np.cumsum(content[: len(_PARTS)])
        return cls(**{name: content[low:high] for name, (low, high) in zip(_PARTS, pairwise([len(_PARTS), *ends]))})

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Place in the lexicon of every word ``data[start:end]``, or -1. All words advance together."""
        found = np.full(len(starts), -1, np.int32)
        word = np.arange(len(starts))
        at, state, place = starts, np.full(len(starts), len(self.base) - 1, np.int32), np.zeros(len(starts), np.int32)
        while len(word):
            over = at == ends[word]
            if over.any():
                accepted = over & (self.final[state] == 1)
                found[word[accepted]] = place[accepted]
                word, at, state, place = (x[~over] for x in (word, at, state, place))
            cell = self.base[state] + data[at]
            known = self.owner[cell] == state
            word, at, cell, place = word[known], at[known] + 1, cell[known], place[known]
            state, place = self.target[cell], place + self.output[cell]
        return found


def compile_words(outputs: dict[bytes, list[int]]) -> Transducer:
    """Compile words and their outputs. Meant for a lexicon of at most some 100,000 words."""
    words = sorted(outputs)
    states: dict[tuple, int] = {}  # from (accepts, edges) to its number; equal states are one
    path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            accepts, edges = path.pop()
            state = states.setdefault((accepts[0], tuple(edges)), len(states))
            path[-1][1].append((last[len(path) - 1], state))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        path.extend(([False], []) for _ in word[shared:])
        path[-1][0][0] = True
        last = word
    close(0)
    root = (path[0][0][0], tuple(path[0][1]))
    ordered = [*states, root]  # the root comes last, even if another state has the same edges

    below = np.zeros(len(ordered), np.int64)  # words that end in or after a state
    sums = []
    for state, (accepts, edges) in enumerate(ordered):
        total, before = int(accepts), []
        for _, target in edges:
            before.append(total)
            total += below[target]
        below[state] = total
        sums.append(before)

    base, size = _fit_rows([[byte for byte, _ in edges] for _, edges in ordered])
    owner, target, output = np.full(size, -1, np.int32), np.zeros(size, np.int32), np.zeros(size, np.int32)
    for state, (_, edges) in enumerate(ordered):
        for (byte, to), before in zip(edges, sums[state]):
            cell = base[state] + byte
            owner[cell], target[cell], output[cell] = state, to, before
    counts = [len(outputs[word]) for word in words]
    return Transducer(
        base=base,
        final=np.array([accepts for accepts, _ in ordered], np.int32),
        owner=owner,
        target=target,
        output=output,
        first=np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).astype(np.int32),
        values=np.array([value for word in words for value in outputs[word]], np.int32),
    )


def _fit_rows(rows: list[list[int]]) -> tuple[np.ndarray, int]:
    """Lay sparse rows of 256 cells over each other without clashes; gives each row's offset.

    Fuller rows go first. A row is tried from where the last one with as many cells found room.
    """
    taken = np.zeros(sum(map(len, rows)) + 1024, bool)
    base = np.zeros(len(rows), np.int32)
    tried = [256] * 257  # cells below are left free, so that no offset is negative
    for row in sorted(range(len(rows)), key=lambda r: -len(rows[r])):
        if not (cells := np.array(rows[row], np.int64)).size:
            continue
        at = tried[len(cells)]
        while True:
            if at + 1024 > len(taken):
                taken = np.concatenate([taken, np.zeros(len(taken), bool)])
            free = at + np.flatnonzero(~taken[at : at + 256])
            fits = free[~taken[free[:, None] - cells[0] + cells].any(axis=1)]
            if len(fits):
                break
            at += 256
        tried[len(cells)] = at
        base[row] = fits[0] - cells[0]
        taken[base[row] + cells] = True
    return base, int(np.flatnonzero(taken).max(initial=0)) + 257
