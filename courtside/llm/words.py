"""Word boundaries and 64-bit word hashes of whole batches of texts, with array operations.

A word is a run of bytes other than blanks (0x20 and 0x09-0x0D), so words never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

_WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U64 = (1 << 64) - 1


def _byte_values() -> np.ndarray:
    """One random 64-bit value per byte, the same in every process."""
    return np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_EXACT = _byte_values()
_FOLDED = _EXACT.copy()
_FOLDED[0x41:0x5B] = _EXACT[0x61:0x7B]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class Words(NamedTuple):
    """Words of several texts: hash, first byte and end in ``data``; ``first[i]`` is text i's first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _hash_window(data: np.ndarray, values: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> tuple:
    inside = ~BLANK[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    up, down = powers
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return mix64(hashes + (ends - starts).astype(np.uint64)), starts, ends


def words_of(texts: list[bytes], fold_case: bool) -> Words:
    """Hash every word of the texts; ``fold_case`` treats A-Z as a-z."""
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    text_starts = np.concatenate(([0], np.cumsum(lengths)))
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    values = _FOLDED if fold_case else _EXACT
    parts, low, powers = [], 0, None
    while low < len(data):
        high = min(low + _WINDOW, len(data))
        while high < len(data) and not BLANK[data[high - 1]]:  # windows end between words
            blanks = np.flatnonzero(BLANK[data[high : high + 4096]])
            high = high + int(blanks[0]) + 1 if len(blanks) else min(high + 4096, len(data))
        if powers is None or len(powers[0]) < high - low:
            powers = _powers(_BASE, high - low), _powers(pow(_BASE, -1, _U64 + 1), high - low)
        hashes, starts, ends = _hash_window(data[low:high], values, powers)
        parts.append((hashes, starts + low, ends + low))
        low = high
    if not parts:
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(data, hashes, starts, ends, np.searchsorted(starts, text_starts), text_starts)


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of words from ``starts[i]`` up to ``ends[i]``, wherever the run stands."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes) + 1)[:-1], out=sums[1:])
    down = _powers(pow(_BASE, -1, _U64 + 1), len(hashes) + 1)
    return mix64((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def runs_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive runs of at most ``limit`` bytes; a larger row forms its own run."""
    low, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total + size > limit and i > low:
            yield low, i
            low, total = i, 0
        total += size
    if low < len(sizes):
        yield low, len(sizes)
