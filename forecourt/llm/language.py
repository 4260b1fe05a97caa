"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent character 1- to 3-grams of lower-cased words, including the spaces around
each word. A text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import (
    TEXT_BATCH_SIZE,
    sanitize_text,
    make_text_udf,
    with_struct_fields,
)
from forecourt.operators.ranking import top_k

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
WINDOW_LENGTH = 1 << 18  # characters processed per window

_SPACE = ord(" ")
_BITS = (
    21  # bits per code point; an n-gram's code points are bit-packed into one integer
)
_LAST_LETTER_PLANE_END = 0x34000

Counts = tuple[
    np.ndarray, np.ndarray
]  # (n-grams in ascending order, occurrence counts)


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lower-cases letters, keeps combining marks and maps the rest to a space."""
    characters = map(chr, range(_LAST_LETTER_PLANE_END))
    return np.array(
        [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
            for char in characters
        ]
    )


def _merge_counts(left: Counts | None, right: Counts) -> Counts:
    if left is None:
        return right
    ngrams, inverse = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    return ngrams, np.bincount(inverse, np.concatenate([left[1], right[1]])).astype(
        np.int64
    )


def _count_ngrams(text: str, letter_table: np.ndarray) -> Counts:
    counts, padded = None, f" {text}  "
    for start in range(0, len(text) + 1, WINDOW_LENGTH):
        window = padded[start : start + WINDOW_LENGTH + 2].encode("utf-32-le")
        codes = letter_table.take(np.frombuffer(window, np.uint32), mode="clip")
        in_word = codes != _SPACE
        bigrams = codes[:-2] << _BITS | codes[1:-1]
        trigrams = bigrams << _BITS | codes[2:]
        ngrams = [
            codes[:-2][in_word[:-2]],
            bigrams[in_word[:-2] | in_word[1:-1]],
            trigrams[in_word[1:-1]],
        ]
        counts = _merge_counts(
            counts, np.unique(np.concatenate(ngrams), return_counts=True)
        )
    return counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = None
            for start in range(0, len(texts), TEXT_BATCH_SIZE):
                joined = " ".join(texts[start : start + TEXT_BATCH_SIZE].to_pylist())
                counts = _merge_counts(counts, _count_ngrams(joined, letter_table))
            yield pa.record_batch(
                [pa.repeat(language, len(counts[0])), *counts], ["lang", "ngram", "n"]
            )


@dataclass(frozen=True)
class LanguageProfiles:
    """The `size` most frequent n-grams of each language, stored as three parallel arrays sorted by n-gram."""

    languages: tuple[str, ...]
    size: int
    ngrams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return the normalized out-of-place distance per language: 0 if all ranks match, 1 if no n-gram is shared."""
        starts = np.searchsorted(self.ngrams, profile)
        n_matches = np.searchsorted(self.ngrams, profile, side="right") - starts
        text_ranks = np.repeat(np.arange(len(profile)), n_matches)
        match_indices = (
            np.arange(len(text_ranks))
            + (starts + n_matches - np.cumsum(n_matches))[text_ranks]
        )
        similarities = self.size - np.abs(self.ranks[match_indices] - text_ranks)
        totals = np.bincount(
            self.language_numbers[match_indices], similarities, len(self.languages)
        )
        return 1 - totals / (self.size * len(profile))


def fit_language_profiles(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", size: int = 1000
) -> LanguageProfiles:
    """Fit a profile for each non-null value of `lang`, using the full text of all its rows.

    Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew. Frequency ties are
    broken by n-gram length, then by code points. Raises `ValueError` for more than `MAX_LANGUAGES` languages.
    """
    examples = (
        docs.select(F.col(lang).cast("string"), sanitize_text(text))
        .toDF("lang", "text")
        .dropna(subset="lang")
    )
    partial_counts = examples.mapInArrow(
        _count_by_language, "lang string, ngram long, n long"
    )
    totals = partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    ranked = top_k(totals, ["lang"], [F.desc("n"), "ngram"], size)
    entries = ranked.orderBy("ngram", "lang").limit(MAX_LANGUAGES * size + 1).toArrow()
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"column {lang} holds more than {MAX_LANGUAGES} languages")
    ngrams = entries["ngram"].to_numpy()
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), size, ngrams, language_indices, ranks)


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    text: str = "text",
    text_profile_size: int = 300,
) -> DataFrame:
    """Add each row's predicted language, `lang_pred`, based on the most frequent n-grams of its full text.

    `score` is one minus the distance to that language and `margin` is its lead over the runner-up; both range from 0
    to 1. Text in a script not covered by any profile scores 0. Ties go to the language that sorts first. Text
    that is null or has no letters gets `und` with score 0, as does every row if `profiles` has no languages.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with these names are replaced.
    """
    max_ngrams = min(text_profile_size, profiles.size)

    def make_predictor():
        letter_table = _build_letter_table()

        def predict_language(value: str) -> tuple[str, float, float]:
            if not profiles.languages or not any(map(str.isalpha, value)):
                return UNDETERMINED, 0.0, 0.0
            ngrams, counts = _count_ngrams(value, letter_table)
            distances = profiles.distances(
                ngrams[np.argsort(-counts, kind="stable")[:max_ngrams]]
            )
            nearest, second_nearest = sorted([*distances.tolist(), 1.0])[:2]
            return (
                profiles.languages[distances.argmin()],
                1 - nearest,
                second_nearest - nearest,
            )

        return predict_language

    return with_struct_fields(
        docs,
        make_text_udf(make_predictor, "lang_pred string, score double, margin double")(
            sanitize_text(text)
        ),
    )
