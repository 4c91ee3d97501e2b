"""Word hashes of whole Arrow columns, computed with numpy instead of per word.

A word is a run of characters other than white space and the marks in
``SEPARATORS``, compared in lower case. Texts are handled in slices of about
``SLICE_BYTES``, so memory does not grow with the batch; a longer text forms
a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\x0b\x0c\r.,;:!?\"'()[]{}"
SLICE_BYTES = 1 << 21

#: Kind of each byte: 0 separates words, runs of one other kind form a word.
PLAIN_WORDS = np.ones(256, np.uint8)
PLAIN_WORDS[list(SEPARATORS)] = 0
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all positions."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield first, last
        first = last


def word_hashes(texts: pa.Array, kinds: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words start (one entry more than texts).

    Null texts have no words. ``kinds`` gives the kind of each byte, as in
    ``PLAIN_WORDS``.
    """
    joined = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    _, at, data = joined.buffers()
    at = np.frombuffer(at, dtype=np.int64)[joined.offset: joined.offset + len(joined) + 1]
    lowest = at[0]
    at = at - lowest
    n = int(at[-1])
    if n == 0:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    chars = np.frombuffer(data, dtype=np.uint8)[lowest: lowest + n]
    kind = kinds[chars]
    edge = np.ones(n + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[at] = True
    starts, lasts = np.flatnonzero(edge[:-1] & (kind != 0)), np.flatnonzero(edge[1:] & (kind != 0))
    sums = np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n))
    hashes = sums[lasts] - np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mixed(hashes * _power_table(_INVERSE, n)[starts]), np.searchsorted(starts, at)
