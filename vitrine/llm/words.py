"""Words of Arrow text batches as numpy arrays, with no Python object per word.

A word is a run of characters other than space and the ASCII controls
0x09-0x0D.  In UTF-8 those bytes never occur inside another character, so
words are found on the raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``n`` positions."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, _CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of few rows, so that what a task makes of them at a time stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def letter_table(extra: bytes = b"") -> bytes:
    """For operators whose words are letters: a table that ``bytes.translate`` applies to a text in UTF-8.

    A-Z become a-z; all but letters, non-ASCII characters and ``extra`` become spaces, so ``split()`` gives the words.
    """
    kept = {*range(97, 123), *range(128, 256), *extra}
    return bytes(b if b in kept else 32 for b in _LOWER.tolist())


class Words(NamedTuple):
    """The words of consecutive rows ``first .. first + len(bounds) - 2`` of a batch.

    ``hashes`` holds one 64-bit hash per word (A-Z taken as a-z) and row ``i``
    of the chunk owns the slice ``bounds[i]:bounds[i + 1]``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray


def batch_words(texts: pa.Array) -> Iterator[Words]:
    """Hash the words of a text column; a null text has no words.

    Rows are taken in chunks of about 256 KB, so memory stays small whatever
    the batch holds; a longer single text is a chunk of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + _CHUNK_BYTES, "right")) - 1)
        rows = ends[row:last + 1] - ends[row]
        raw = data[ends[row]:ends[last]]
        if not len(raw):
            yield Words(row, np.zeros(last - row + 1, np.int64), np.zeros(0, np.uint64))
            row = last
            continue
        word = ~_SPACE[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[rows] = True
        edge[1:] |= ~word
        starts = np.flatnonzero(word & edge[:-1])
        edge[:] = False
        edge[rows] = True
        edge[:-1] |= ~word
        stops = np.flatnonzero(word & edge[1:]) + 1
        powers, inverses = _power_tables(len(raw))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE[raw] * powers[:len(raw)], out=sums[1:])
        hashes = mix((sums[stops] - sums[starts]) * inverses[starts])
        yield Words(row, np.searchsorted(starts, rows), hashes)
        row = last


def shingles(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its word windows of ``size`` words.

    A row with fewer words has its whole sequence as its only window, and a
    row without words has none.
    """
    h, n = words.hashes, len(words.hashes)
    steps = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_BASE) | np.uint64(1)
    windows = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        windows += mix(h[k:n - size + 1 + k] + steps[k]) * steps[k] if len(windows) else windows
    windows = mix(windows)
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= size:
            yield np.unique(windows[a:b - size + 1])
        elif b > a:
            short = h[a:b]
            yield mix(np.sum(mix(short + steps[:b - a]) * steps[:b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield h[:0]
