"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space (space, tab to carriage return), which in
UTF-8 equals a run of such characters.  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 1 << 17
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_set(characters: bytes) -> np.ndarray:
    """A table that is True for the given bytes."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SPACE = byte_set(b" \t\n\v\f\r")
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWERED = _BYTES.copy()
_LOWERED[65:91] = _BYTES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(step: np.uint64, n: int) -> np.ndarray:
    """1, step, step**2, ... (at least n of them, kept for the next call)."""
    known = _powers.get(int(step))
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * BLOCK), step, np.uint64)
        known[0] = 1
        _powers[int(step)] = known = np.multiply.accumulate(known)
    return known


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair of positions."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_STEP, len(values))[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * powers(_BACK, len(values) + 1)[start])


def byte_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes data[start:end] for each run; the runs are in order and do not overlap."""
    table, hashes, low = _LOWERED if lower else _BYTES, np.empty(len(start), np.uint64), 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(end, start[low] + BLOCK)))
        base = start[low]
        hashes[low:high] = run_hashes(table[data[base : end[high - 1]]], start[low:high] - base, end[low:high] - base)
        low = high
    return hashes


@dataclass
class Words:
    """hashes: of all words in order; offsets: where each text's words begin, and the end.

    data: the bytes of all texts, each followed by a line feed; begins: where each text begins there,
    and the end; start, end: of each word.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    begins: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def lengths(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def owner(self) -> np.ndarray:
        """The text's position for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each run of `size` words within one text, and the position of its first word."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        at = np.arange(n - size + 1)
        last = np.repeat(self.offsets[1:], self.lengths())
        at = at[at + size <= last[: len(at)]]
        hashes = np.empty(len(at), np.uint64)
        for low in range(0, len(at), BLOCK):
            part = at[low : low + BLOCK]
            base = part[0]
            hashes[low : low + len(part)] = run_hashes(self.hashes[base : part[-1] + size], part - base, part - base + size)
        return hashes, at


def words_of(texts: list[bytes], lower: bool = False, separators: np.ndarray = SPACE) -> Words:
    """Hash the words of each UTF-8 text; lower folds A-Z into a-z."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8) if texts else np.zeros(0, np.uint8)
    apart = np.ones(len(data) + 1, bool)
    np.take(separators, data, out=apart[1:])
    edges = np.flatnonzero(apart[1:] != apart[:-1])
    start, end = edges[::2], edges[1::2]
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(x) + 1 for x in texts], out=begins[1:])
    return Words(byte_runs(data, start, end, lower), np.searchsorted(start, begins), data, begins, start, end)


def covered(at: np.ndarray, size: int, n: int) -> np.ndarray:
    """For each of n words, whether one of the windows of `size` words that start at `at` holds it."""
    begun = np.zeros(n + 1, np.int64)
    begun[at + 1] = 1
    np.cumsum(begun, out=begun)
    ended = np.zeros(n, np.int64)
    ended[size:] = begun[1 : n - size + 1] if n > size else 0
    return begun[1:] > ended
