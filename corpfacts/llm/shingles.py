"""Word shingles of whole texts as sets of 64-bit hashes, computed with numpy.

Words are maximal runs of bytes other than ASCII white space, after lower-casing
A-Z.  A text's set holds one hash per distinct run of ``width`` words; a text with
fewer words has one hash for its whole word sequence, and a text without words
has none.  Texts are read in pieces cut between words, so the working arrays stay
small whatever a text's length.
"""

from __future__ import annotations

import numpy as np

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 .. size-1, modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, PIECE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table[:size]


def _piece_words(data: np.ndarray) -> np.ndarray:
    """Hashes of the words of one piece of UTF-8 bytes."""
    inside = np.concatenate(([False], ~_SPACES[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.empty(0, dtype=np.uint64)
    starts, ends = edges[::2], edges[1::2]
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_LOWER[data] * _power_table(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(data))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all words of one text, given as an array of its UTF-8 bytes."""
    if len(data) <= PIECE_BYTES:
        return _piece_words(data)
    words, start = [], 0
    while start < len(data):
        end = min(start + PIECE_BYTES, len(data))
        while end < len(data) and not _SPACES[data[end]]:
            gap = np.flatnonzero(_SPACES[data[end:end + PIECE_BYTES]])
            end = end + int(gap[0]) if len(gap) else min(end + PIECE_BYTES, len(data))
        words.append(_piece_words(data[start:end]))
        start = end
    return np.concatenate(words)


def shingle_set(data: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text, given as UTF-8 bytes."""
    words = word_hashes(data)
    if not len(words):
        return words
    size = min(width, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        runs = mix(runs + words[at:at + len(runs)])
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def text_bytes(column) -> list[np.ndarray]:
    """The UTF-8 bytes of each value of an Arrow string column; null counts as empty."""
    return [np.frombuffer(value.as_buffer() or b"", dtype=np.uint8) if value.is_valid
            else np.empty(0, dtype=np.uint8) for value in column]
