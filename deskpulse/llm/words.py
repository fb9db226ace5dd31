"""Words of a text as 64-bit hashes, computed with array operations.

A word is a run of characters other than the space and the control characters
from tab to carriage return. The hash of a word depends on its bytes only, so
equal words have equal hashes in every task and run.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODE = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.random.default_rng(20240102).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64; kept and extended as longer texts arrive."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word in an array of UTF-8 bytes."""
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    return edges[::2], edges[1::2]


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch of bytes from running sums of byte codes times powers of an odd base."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * _PLACE[k]
    return mix(total)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word runs, A-Z lower-cased.

    A text with fewer words has one element, its whole word sequence; a text
    without words has none.
    """
    data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    hashes = stretch_hashes(data, *word_bounds(data))
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each run of words from ``first`` up to ``last``, wherever it stands."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=total[1:])
    runs = (total[last] - total[first]) * _power(_INVERSE, len(hashes) + 1)[first]
    return mix(runs + (last - first).astype(np.uint64))


def deletion_hashes(hashes: np.ndarray) -> np.ndarray:
    """``sequence_hashes`` of the words left when each one in turn is deleted."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=total[1:])
    rest = total[:-1] + (total[-1] - total[1:]) * np.uint64(_INVERSE)
    return mix(rest + np.uint64(len(hashes) - 1))
