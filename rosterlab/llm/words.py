"""Word and word-window hashing inside tasks, shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

CACHE_LIMIT = 400_000
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


class BoundedCache(dict):
    """A dictionary that computes missing values and starts afresh once it is full."""

    def __init__(self, compute, limit: int = CACHE_LIMIT):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


WORD_HASHES = BoundedCache(xxhash.xxh64_intdigest)


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8 bytes; none for a null text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries, one per start.

    Polynomial hashes of runs of 1, 2, 4, ... entries are joined to runs of any
    length, so the cost grows with the logarithm of ``length``.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    done, joined = 0, None
    run, size = words, 1
    while True:
        if length & size:
            part = run[done : done + count]
            joined = part if joined is None else joined * np.uint64(pow(int(BASE), size, 2**64)) + part
            done += size
        if size * 2 > length:
            return mix(joined)
        run = run[:-size] * np.uint64(pow(int(BASE), size, 2**64)) + run[size:]
        size *= 2


def in_slices(sizes: Iterable[int], budget: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive rows into slices of about ``budget`` units, one row at least."""
    start = total = at = 0
    for at, size in enumerate(sizes):
        if total and total + size > budget:
            yield start, at
            start, total = at, 0
        total += max(1, size)
    if total:
        yield start, at + 1
