"""Compute the word shingles of a text as 64-bit hashes."""

import re
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

from forecourt.llm.windows import split_into_windows

_WHITE_SPACE = re.compile(rb"\s")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def shingle_set(text: bytes, n_words: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all `n_words`-word shingles. Shorter text has one; blank text has none.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    words = chain.from_iterable(
        window.lower().split() for window in split_into_windows(text, _WHITE_SPACE)
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
    shingle_size = min(n_words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - shingle_size + 1]
    for position in range(1, shingle_size):
        shingles = shingles * _ODD_MULTIPLIER
        shingles = (shingles ^ shingles >> 32) + word_hashes[
            position : position + len(shingles)
        ]
    shingles = np.sort(shingles.view(np.int64))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
