"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(20_000)
_BYTE_VALUES = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACES = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least `length` of each."""
    if len(_powers[0]) < length:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(2 * length, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word between ASCII white space, with A-Z in lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    borders = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = borders[::2], borders[1::2]
    power, inverse = _powers_to(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * power[:len(data)])])
    return _mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's distinct runs of five words.

    A text with one to four words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    sums = np.full(n, min(len(words), SHINGLE_WORDS), np.uint64)
    for place, factor in enumerate(_PLACES[:len(words)]):
        sums += words[place:place + n] * factor
    return np.unique(_mixed(sums))
