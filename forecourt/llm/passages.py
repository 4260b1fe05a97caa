"""Extract a fixed-size vector of frequency features from each passage of a text."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

PASSAGE_LENGTH = 400  # maximum characters per passage
WINDOW_LENGTH = 500 * PASSAGE_LENGTH  # maximum characters featurized at a time

_LOWER, _UPPER, _OTHER_LETTER, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE, _LINE_BREAK = (
    range(8)
)
_N_CLASSES = 8
_N_CHARACTER_BUCKETS = 128
_N_WORD_BUCKETS = 128
_N_WORD_LENGTHS = 16
_N_DISTANCES = 10
N_FEATURES = (
    _N_CLASSES**2
    + _N_CHARACTER_BUCKETS
    + _N_WORD_BUCKETS
    + _N_WORD_LENGTHS
    + 2 * _N_DISTANCES
)


def _character_class(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if character in ".,;:'\"()-、。":
        return _PUNCTUATION
    category = unicodedata.category(character)
    if category[0] in "LM":
        return {"Ll": _LOWER, "Lu": _UPPER}.get(category, _OTHER_LETTER)
    return _DIGIT if category[0] == "N" else _SYMBOL


def _repeat_distances(items: np.ndarray) -> np.ndarray:
    """Return the capped bit length of the distance to each item's previous occurrence, or 0 if there is none."""
    order = np.argsort(items, kind="stable")
    is_repeat = items[order[1:]] == items[order[:-1]]
    distances = np.zeros(len(items), np.float32)
    distances[order[1:][is_repeat]] = np.diff(order)[is_repeat]
    return np.minimum(np.frexp(distances)[1], _N_DISTANCES - 1)


class PassageFeaturizer:
    """Split a text into evenly sized passages and compute `N_FEATURES` features in [0, 1] for each.

    Features are the square roots of the relative frequencies of character class bigrams, characters, hashed words,
    word lengths, and repeat distances of words and word trigrams. All features are language-agnostic.
    """

    def __init__(self):
        self.classes = np.array(
            [_character_class(chr(code)) for code in range(1 << 16)]
        )

    def __call__(self, text: str) -> np.ndarray:
        return np.concatenate(
            [np.empty((0, N_FEATURES), np.float32), *self.by_window(text)]
        )

    def by_window(self, text: str) -> Iterator[np.ndarray]:
        """Yield passage features one bounded window at a time. Repeat distances are tracked across windows."""
        if not (n_windows := -(-len(text) // WINDOW_LENGTH)):
            return
        windows = [
            slice(*span)
            for span in pairwise(
                len(text) * n // n_windows for n in range(n_windows + 1)
            )
        ]
        hashes_by_window = (
            map(xxh3_64_intdigest, map(str.encode, text[window].lower().split()))
            for window in windows
        )
        word_hashes = [
            np.fromiter(hashes, np.uint64).view(np.int64) for hashes in hashes_by_window
        ]
        word_offsets = np.cumsum([0, *map(len, word_hashes)]).tolist()
        word_hashes = np.concatenate(word_hashes)
        word_distances, trigram_distances = map(
            _repeat_distances,
            (
                word_hashes,
                word_hashes[2:] + 3 * word_hashes[1:-1] + 5 * word_hashes[:-2],
            ),
        )
        for window, (start, end) in zip(windows, pairwise(word_offsets)):
            window_trigram_distances = trigram_distances[
                max(start - 2, 0) : max(end - 2, 0)
            ]
            yield self._describe(
                text[window],
                word_hashes[start:end],
                word_distances[start:end],
                window_trigram_distances,
            )

    def _describe(
        self,
        text: str,
        word_hashes: np.ndarray,
        word_distances: np.ndarray,
        trigram_distances: np.ndarray,
    ) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self.classes.take(code_points, mode="clip")
        n_passages = -(-len(code_points) // PASSAGE_LENGTH)
        char_passage_ids = np.arange(len(code_points)) * n_passages // len(code_points)

        word_bounds = np.flatnonzero(
            np.diff(classes < _SPACE, prepend=False, append=False)
        )
        word_passage_ids = char_passage_ids[word_bounds[::2]]

        def compute_frequencies(
            passage_ids: np.ndarray, buckets: np.ndarray, n_buckets: int
        ) -> np.ndarray:
            counts = np.bincount(
                passage_ids * n_buckets + buckets, minlength=n_passages * n_buckets
            ).reshape(n_passages, -1)
            return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        histograms = [
            compute_frequencies(
                char_passage_ids[1:],
                classes[:-1] * _N_CLASSES + classes[1:],
                _N_CLASSES**2,
            ),
            compute_frequencies(
                char_passage_ids,
                np.where(code_points < 128, code_points, code_points & 31),
                _N_CHARACTER_BUCKETS,
            ),
            compute_frequencies(
                word_passage_ids, word_hashes % _N_WORD_BUCKETS, _N_WORD_BUCKETS
            ),
            compute_frequencies(
                word_passage_ids,
                np.minimum(word_bounds[1::2] - word_bounds[::2], _N_WORD_LENGTHS) - 1,
                _N_WORD_LENGTHS,
            ),
            compute_frequencies(word_passage_ids, word_distances, _N_DISTANCES),
            compute_frequencies(
                word_passage_ids[len(word_hashes) - len(trigram_distances) :],
                trigram_distances,
                _N_DISTANCES,
            ),
        ]
        return np.sqrt(np.hstack(histograms), dtype=np.float32)
