"""CRC-32C checksums of many records at once, and their masked form used in record files."""

from __future__ import annotations

import numpy as np

_PIECE = 256  # bytes; all pieces of all records advance together


def _table() -> np.ndarray:
    state = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        state = np.where(state & 1, (state >> 1) ^ np.uint32(0x82F63B78), state >> 1)
    return state.astype(np.uint32)


_TABLE = _table()


def _advance(state: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Feed one byte per row of ``columns`` to every state."""
    for column in columns:
        state = _TABLE[(state ^ column) & 0xFF] ^ (state >> np.uint32(8))
    return state


def _piece_shift() -> list[np.ndarray]:
    """What a whole piece of zero bytes makes of each state byte; CRCs add up by XOR."""
    zeros = np.zeros((_PIECE, 256), np.uint8)
    return [_advance(np.arange(256, dtype=np.uint32) << np.uint32(8 * k), zeros) for k in range(4)]


_SHIFT = _piece_shift()


def crc32c(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """CRC-32C of each record ``data[bounds[i]:bounds[i + 1]]`` of a byte array.

    Leading zero bytes leave an empty state as it is, so records are padded in front to whole
    pieces. The usual all-ones start is the same as inverting the first four bytes.
    """
    sizes = np.diff(bounds)
    pieces = -(-sizes // _PIECE)
    ends = np.cumsum(pieces) * _PIECE
    padded = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    padded[np.repeat(ends - sizes - (bounds[:-1] - bounds[0]), sizes) + np.arange(bounds[-1] - bounds[0])] = data[bounds[0] : bounds[-1]]
    for k in range(4):
        padded[(ends - sizes)[sizes > k] + k] ^= 0xFF
    states = _advance(np.zeros(len(padded) // _PIECE, np.uint32), np.ascontiguousarray(padded.reshape(-1, _PIECE).T))
    first = np.cumsum(pieces) - pieces
    total = np.zeros(len(sizes), np.uint32)
    active = np.arange(len(sizes))
    for k in range(int(pieces.max(initial=0))):
        active = active[pieces[active] > k]
        state = total[active]
        shifted = _SHIFT[0][state & 0xFF]
        for byte in (1, 2, 3):
            shifted = shifted ^ _SHIFT[byte][(state >> np.uint32(8 * byte)) & 0xFF]
        total[active] = shifted ^ states[first[active] + k]
    short = sizes < 4  # the part of the start value that no byte has taken up
    total[short] ^= np.uint32(0xFFFFFFFF) >> (8 * sizes[short]).astype(np.uint32)
    return ~total


def masked(crc: np.ndarray) -> np.ndarray:
    """Rotate right by 15 bits and add a constant, so checksums of data with checksums stay sound."""
    crc = crc.astype(np.uint32)
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
