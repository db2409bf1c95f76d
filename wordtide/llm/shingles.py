"""Hashes of word shingles, computed over a whole text at once with numpy."""

from __future__ import annotations

import re

import numpy as np

SHINGLE = 5
# Punctuation and spaces outside ASCII part words, as those inside do.
MARKS = re.compile("[\u0080-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u00d7\u00f7\u2000-\u206f\u20a0-\u20cf\u2190-\u2bff\u3000-\u3004\u3008-\u3020\ufe30-\ufe4f\uff00-\uff0f\uff1a-\uff20]+")
# Letters of scripts that do not part words are words of their own.
UNPARTED = re.compile("[\u0e00-\u0eff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")

_RANDOM = np.random.default_rng(20240101)
# A word is a run of ASCII letters, digits and of all characters outside ASCII that are left.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * _IN_WORD
_BASE = int(_RANDOM.integers(1, 2**62)) * 2 + 1
_WORD_BASES = [np.uint64(int(_RANDOM.integers(1, 2**62)) * 2 + 1) for _ in range(SHINGLE)]


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


class Tables:
    """Powers of the base and of its inverse modulo 2^64, as far as the longest text so far needs."""

    up = down = np.zeros(0, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(2 * n, 1 << 16)
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return cls.up, cls.down


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word, in text order, whatever its case."""
    if not text.isascii():
        text = MARKS.sub(" ", text)
        if UNPARTED.search(text):
            text = UNPARTED.sub(r" \g<0> ", text)
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = Tables.upto(len(data))
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUES[data] * up[: len(data)])]
    return _mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of five words as sorted 32-bit hashes.

    A text of fewer words is one shingle; one without words has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return np.zeros(0, np.uint32)
    n = min(len(words), SHINGLE)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * _WORD_BASES[k]
    return np.unique((_mixed(total) >> np.uint64(32)).astype(np.uint32))
