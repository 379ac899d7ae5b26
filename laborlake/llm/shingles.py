"""Words and word shingles of a text, hashed to 64 bits with numpy.

Functions here work on one text inside a task; Spark deals out the rows.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)

# ASCII punctuation becomes a space, so that "word," and "word" are equal.
_PUNCTUATION = bytes(c for c in range(128) if not (chr(c).isalnum() or chr(c).isspace()))
_NO_PUNCTUATION = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_NO_PUNCTUATION).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, in text order; a shorter text is one run."""
    if not words:
        return np.empty(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    last = len(words) - size + 1
    mixed = single[:last].copy()
    for offset in range(1, size):
        mixed *= _MULTIPLIER
        mixed += single[offset : offset + last]
    mixed ^= mixed >> _SHIFT
    mixed *= _MIX
    mixed ^= mixed >> _SHIFT
    return mixed
