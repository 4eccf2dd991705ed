"""Word shingles of texts as sorted arrays of 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z taken as
a-z. All words of a batch are hashed together: with ``S`` the running sum of
``code(byte) * p**i`` over the batch, a word's hash is the difference of ``S``
at its two ends, multiplied by the inverse power of its position, so it
depends on the word's bytes alone.
"""

from __future__ import annotations

import numpy as np

from fileledger.llm.common import process_store

SPACES = b" \t\n\v\f\r"
ODD_BASE = 0x9E3779B97F4A7C15
WORD = (1 << 64) - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, so that all bits depend on all bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def byte_codes(fold_case: bool = True) -> np.ndarray:
    """A code for each byte; capital ASCII letters have those of small ones if
    ``fold_case``."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD_BASE))
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``length``."""
    store = process_store()
    if len(store.get("powers", ((),))[0]) < length:
        size = max(1 << 20, length * 5 // 4)
        store["powers"] = tuple(
            np.multiply.accumulate(np.concatenate(
                [np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
            for base in (np.uint64(ODD_BASE), np.uint64(pow(ODD_BASE, -1, 1 << 64))))
    return store["powers"]


def word_hashes(data: np.ndarray, bounds: np.ndarray,
                fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch, and each text's boundaries in them."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = np.ones(256, bool)
    inside[list(SPACES)] = False
    inside = inside[data]
    begins = np.empty(len(data) + 1, bool)
    begins[0], begins[-1] = True, False
    begins[1:-1] = ~inside[:-1]
    begins[bounds[:-1]] = True
    begins[:-1] &= inside
    begins[-1] = False
    starts = np.flatnonzero(begins)
    ends = np.empty(len(data) + 1, bool)
    ends[0], ends[-1] = False, True
    ends[1:-1] = ~inside[1:]
    ends[bounds[1:]] = True
    ends[1:] &= inside
    ends[0] = False
    stops = np.flatnonzero(ends)
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes(fold_case)[data] * up[:len(data)], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingles of ``size`` words of each text of a batch.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, limits = word_hashes(data, bounds)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(size):
        joined += words[k:k + len(joined)] * factors[k]
    joined = mixed(joined)
    sets = []
    for first, last in zip(limits[:-1].tolist(), limits[1:].tolist()):
        count = last - first
        if count >= size:
            found = np.sort(joined[first:last - size + 1])
            distinct = np.empty(len(found), bool)
            distinct[0] = True
            np.not_equal(found[1:], found[:-1], out=distinct[1:])
            sets.append(found[distinct])
        elif count:
            whole = (words[first:last] * factors[:count]).sum(dtype=np.uint64)
            sets.append(mixed(np.array([whole ^ np.uint64(count)], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
