"""Sets of word shingles as 64-bit hashes, computed over whole slabs of text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: ASCII white space separates words.
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C13)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; different inputs stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _byte_values(exact: bool) -> np.ndarray:
    """A random number for each byte."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    if not exact:
        values[65:91] = values[97:123]
        values[_BLANK] = 0
    return values


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    both = []
    for base in (_BASE, inverse):
        p = np.full(n, base, np.uint64)
        p[:1] = 1
        both.append(np.multiply.accumulate(p))
    return tuple(both)


def word_spans(text: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word of a slab, and each document's bounds in them."""
    n = len(text)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~blank[text]
    begins = solid[1:-1] & ~solid[:-2]
    inner = offsets[(offsets > 0) & (offsets < n)]
    begins[inner] |= solid[1:-1][inner]
    ends = solid[1:-1] & ~solid[2:]
    ends[inner - 1] |= solid[1:-1][inner - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def span_hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray, exact: bool = False) -> np.ndarray:
    """A hash of each span of a slab; unless ``exact``, A-Z count as lower case and blanks as nothing."""
    n = len(text)
    power, inverse = _powers(max(1 << 21, 1 << max(0, n - 1).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values(exact)[text] * power[:n], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start])


def shingle_hashes(text: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``width`` words and each document's bounds in them, repeats kept.

    A document of fewer words has one run of all its words; one without words has none.
    """
    start, end, bounds = word_spans(text, offsets)
    words = span_hashes(text, start, end)
    size = np.diff(bounds)
    count = np.where(size == 0, 0, np.maximum(size - width + 1, 1))
    out = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], count)
    end = np.repeat(bounds[1:], count)
    padded = np.append(words, np.zeros(width, np.uint64))
    run = np.zeros(len(at), np.uint64)
    for k in range(width):
        run = run * _STEP + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mixed(run), out
