"""Hashes of the words of whole Arrow text columns, computed on the UTF-8 bytes with numpy.

A word is a run of bytes other than ``\\x20`` and ``\\x09-\\x0D``; ``A-Z`` count as ``a-z``.
The bytes of many documents are hashed together: with ``P`` the running sum of
``code[byte] * BASE**i`` modulo 2**64, the hash of the word between ``s`` and ``e`` is
``(P[e] - P[s]) * BASE**-s``, so a word costs the same few array steps however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time. A longer document is cut behind a white space, never within a word.
PIECE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_random = np.random.default_rng(20240607)
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False


class Words(NamedTuple):
    """Words of the documents ``first`` to ``first + len(offsets) - 2`` of a column."""

    first: int
    offsets: np.ndarray  # of each document's words in ``hashes``
    hashes: np.ndarray
    prefixes: np.ndarray  # one row per prefix length asked for


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """BASE**i and BASE**-i for i up to n, kept for the next call."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, PIECE_BYTES) + 1, base & _MASK, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def _hash_piece(data: np.ndarray, cuts: np.ndarray, prefixes: tuple[int, ...]):
    """Starts, hashes and prefix hashes of the words in ``data``; a word also ends at each cut."""
    up, down = _powers_to(len(data))
    inside = _IN_WORD[data]
    edge = np.empty(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0], edge[-1] = inside[0], inside[-1]
    starts = edge[:-1] & inside
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = edge[1:] & inside
    inner = cuts[(cuts > 0) & (cuts < len(data))]
    starts[inner] = inside[inner]
    ends[inner] = inside[inner - 1]
    s, e = np.flatnonzero(starts), np.flatnonzero(ends)
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(_CODES[data] * up[: len(data)], out=total[1:])
    low, back = total[s], down[s]
    short = np.stack([mix((total[np.minimum(s + k, e)] - low) * back + np.uint64(k)) for k in prefixes]) \
        if prefixes else np.empty((0, len(s)), np.uint64)
    return s, mix((total[e] - low) * back), short


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the offset of each row; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, offsets


def hashed_words(column: pa.Array, prefixes: tuple[int, ...] = ()) -> Iterator[Words]:
    """Word hashes of every document of a column, in runs of documents of about PIECE_BYTES."""
    data, offsets = column_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        at, end = int(offsets[first]), int(offsets[last])
        found = []
        while at < end:
            stop = end
            if end - at > 2 * PIECE_BYTES:
                stop = at + PIECE_BYTES
                while stop < end and _IN_WORD[data[stop]]:
                    step = _IN_WORD[data[stop: stop + PIECE_BYTES]]
                    stop += len(step) if step.all() else int(np.argmin(step))
            s, hashes, short = _hash_piece(data[at:stop], offsets[first:last + 1] - at, prefixes)
            found.append((s + at, hashes, short))
            at = stop
        if found:
            s, hashes, short = (np.concatenate(x, axis=-1) for x in zip(*found)) if len(found) > 1 else found[0]
        else:
            s, hashes, short = np.empty(0, np.int64), np.empty(0, np.uint64), np.empty((len(prefixes), 0), np.uint64)
        yield Words(first, np.searchsorted(s, offsets[first:last + 1]), hashes, short)
        first = last


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``size`` words, and their offsets by document.

    A document with fewer words has its whole sequence as its only run, one without words none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    total = np.zeros(len(words) + size, np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        total[: len(words)] = total[: len(words)] * np.uint64(BASE) + padded[k: k + len(words)]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = 0
        for x in words[offsets[row]: offsets[row + 1]].tolist():
            value = (value * BASE + x) & _MASK
        total[offsets[row]] = (value + len(words[offsets[row]: offsets[row + 1]])) & _MASK
    out = np.concatenate([[0], np.cumsum(runs)])
    keep = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], runs)
    return mix(total[keep]), out
