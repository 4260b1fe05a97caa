"""Find and collapse periodic runs of words using string synchronising sets (Kempa and Kociumaka, 2019).

At scale τ, every window of τ words is hashed. A position is *synchronising* if the first or last of the τ + 1
consecutive windows starting there has the minimum hash. This depends only on the next 2τ words, its *context*, so
all repetitions of a phrase synchronise at the same offsets, about two per τ words. Highly periodic windows, with a
period of at most τ/4, are excluded because their hashes would all tie.

A run of four periods q, with τ < q ≤ 2τ, has a synchronising position whose context next occurs exactly q words
later. These pairs give candidate periods, which are verified by comparing the words. Periods up to the first scale
are found directly, and the runs found so far are the highly periodic regions of the next scale. A text of n words
therefore takes log n passes, regardless of its content.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import TEXT_BATCH_SIZE, sanitize_text, with_struct_fields

FIRST_SCALE = 4
MIN_REPEATS = (
    4  # with fewer repeats, a run may be too short to contain two identical contexts
)

_SENTINEL_HASH = np.iinfo(np.uint64).max
_HASH_MULTIPLIERS = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)  # SplitMix64 constants
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _double_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine the hashes of all windows of `width` words into hashes of all windows twice as wide."""
    combined = hashes[:-width] * _HASH_MULTIPLIERS[0]
    combined ^= combined >> 29
    combined += hashes[width:]
    combined *= _HASH_MULTIPLIERS[1]
    return combined ^ combined >> 32


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, np.minimum(starts, size), 1)
    np.add.at(deltas, np.minimum(ends, size), -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _find_position_chains(
    positions: np.ndarray, periods: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first position, last position and period of each same-period chain with gaps of 1 to `max_gap`."""
    gaps = np.diff(positions)
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (gaps < 1) | (gaps > max_gap) | (periods[1:] != periods[:-1])
    return (
        positions[is_boundary[:-1]],
        positions[is_boundary[1:]],
        periods[is_boundary[1:]],
    )


def _build_runs_from_matches(
    match_positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Build (start, length, period) rows from positions whose word matches the word one period later."""
    first_positions, last_positions, periods = _find_position_chains(
        match_positions, periods, 1
    )
    lengths = last_positions + 1 - first_positions + periods
    return np.column_stack([first_positions, lengths, periods])[
        lengths >= MIN_REPEATS * periods
    ]


def _find_short_period_runs(word_ids: np.ndarray) -> np.ndarray:
    matches = {
        period: np.flatnonzero(word_ids[:-period] == word_ids[period:])
        for period in range(1, FIRST_SCALE + 1)
    }
    runs = np.vstack(
        [
            _build_runs_from_matches(positions, np.full(len(positions), period))
            for period, positions in matches.items()
        ]
    )
    return runs[
        np.unique(runs[:, :2], axis=0, return_index=True)[1]
    ]  # deduplicate: runs also match at multiples of their period


def synchronising_positions(
    window_hashes: np.ndarray, is_periodic: np.ndarray, scale: int
) -> np.ndarray:
    """Compute the synchronising set from the hashes of all `scale`-word windows. `scale` must be a power of two."""
    min_hashes = masked_hashes = np.where(is_periodic, _SENTINEL_HASH, window_hashes)
    for level in range(scale.bit_length() - 1):
        min_hashes = np.minimum(min_hashes[: -(1 << level)], min_hashes[1 << level :])
    min_hashes = np.minimum(min_hashes[:-1], masked_hashes[scale:])
    return np.flatnonzero(
        ((min_hashes == masked_hashes[:-scale]) | (min_hashes == masked_hashes[scale:]))
        & (min_hashes != _SENTINEL_HASH)
    )


def _find_run_candidates(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose context next occurs at a distance in (scale, 2 * scale], and those distances."""
    positions = positions[np.argsort(context_hashes[positions], kind="stable")]
    gaps = np.diff(positions)
    pairs = np.flatnonzero(
        (context_hashes[positions[1:]] == context_hashes[positions[:-1]])
        & (gaps > scale)
        & (gaps <= 2 * scale)
    )
    pairs = pairs[np.lexsort((positions[pairs], gaps[pairs]))]
    return positions[pairs], gaps[pairs]


def _verify_run_candidates(
    word_ids: np.ndarray, positions: np.ndarray, periods: np.ndarray, scale: int
) -> np.ndarray:
    """Find the runs around the candidates. A run's candidates overlap and miss less than one period at either end."""
    first_positions, last_positions, periods = _find_position_chains(
        positions, periods, 2 * scale
    )
    starts = np.maximum(first_positions - periods, 0)
    sizes = (
        np.minimum(last_positions + 2 * scale + periods, len(word_ids) - periods)
        - starts
    )
    indices = np.arange(sizes.sum()) + (starts + sizes - sizes.cumsum()).repeat(sizes)
    periods = periods.repeat(sizes)
    is_match = word_ids[indices] == word_ids[indices + periods]
    return _build_runs_from_matches(indices[is_match], periods[is_match])


def compute_periodic_runs(texts: list[np.ndarray]) -> np.ndarray:
    """Return (text index, start, length, period) for all runs of at least `MIN_REPEATS` periods.

    Texts are arrays of zero-based word ids. They are concatenated longest first, each followed by a unique sentinel,
    so each scale can stop at the first text that is too short. Results are sorted by text, start and period.
    """
    order = np.argsort([-len(text) for text in texts])
    sizes = np.array([len(texts[i]) + 1 for i in order])
    word_ids = np.concatenate(
        [part for i in order for part in (texts[i], [-1 - i])], dtype=np.int32
    )

    runs = _find_short_period_runs(word_ids)
    window_hashes = word_ids.astype(np.uint64)
    scale = 1
    while search_length := sizes[sizes > MIN_REPEATS * scale].sum():
        window_hashes = window_hashes[: search_length - scale + 1]
        context_hashes = _double_window_hashes(window_hashes, scale)
        if scale >= FIRST_SCALE:
            starts, lengths, _ = runs[
                (runs[:, 1] >= scale) & (runs[:, 2] * MIN_REPEATS <= scale)
            ].T
            is_periodic = _coverage_mask(
                starts, starts + lengths - scale + 1, len(window_hashes)
            )
            candidates = _find_run_candidates(
                synchronising_positions(window_hashes, is_periodic, scale),
                context_hashes,
                scale,
            )
            runs = np.vstack(
                [runs, _verify_run_candidates(word_ids, *candidates, scale)]
            )
        window_hashes, scale = context_hashes, 2 * scale

    (starts, lengths, periods), text_offsets = runs.T, sizes.cumsum() - sizes
    text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    text_runs = np.column_stack(
        [order[text_indices], starts - text_offsets[text_indices], lengths, periods]
    )
    return text_runs[np.lexsort((periods, starts, order[text_indices]))]


def _filter_list_elements(lists: pa.ListArray, keep_mask: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(keep_mask)])[lists.offsets.to_numpy()]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), lists.flatten().filter(keep_mask)
    )


def _describe(texts: pa.Array, min_length: int, min_repeats: int) -> pa.StructArray:
    raw_words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = _filter_list_elements(
        raw_words, pc.binary_length(raw_words.flatten()).to_numpy() > 0
    )
    offsets = words.offsets.to_numpy()
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    runs = compute_periodic_runs(np.split(word_ids, offsets[1:-1]))
    text_indices, starts, lengths, periods = runs[
        runs[:, 2] >= np.maximum(min_length, min_repeats * runs[:, 3])
    ].T

    is_repeat = _coverage_mask(
        offsets[text_indices] + starts + periods,
        offsets[text_indices] + starts + lengths,
        len(word_ids),
    )
    runs_by_text = pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32),
        pa.StructArray.from_arrays(
            [starts, lengths, periods], ["start", "length", "period"]
        ),
    )
    columns = [
        np.diff(offsets).astype(np.int64),
        runs_by_text,
        pc.binary_join(_filter_list_elements(words, ~is_repeat), " "),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])


def find_periodic_runs(
    docs: DataFrame,
    *,
    text: str = "text",
    min_length: int = 6,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """Add `n_words`, `runs` (all periodic runs in the full text) and `collapsed` (the text with repeats removed).

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span
    with a `start`, a minimal `period`, and a `length` of at least `min_length` words and `min_repeats` periods.
    Runs may overlap or be nested, and are sorted by start, then period. `collapsed` drops the words after the
    first period of each run and joins the remaining words with single spaces.

    A null or blank text has no words or runs and collapses to an empty string. Text length and period are
    unlimited. Duplicate rows are preserved, empty input produces empty output, and existing columns with the
    output names are overwritten. Texts are processed within their input partitions, without a shuffle.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"only runs of at least {MIN_REPEATS} periods are sure to be found"
        )

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sub_batches = (
                texts[start : start + TEXT_BATCH_SIZE]
                for start in range(0, len(texts) or 1, TEXT_BATCH_SIZE)
            )
            yield pa.concat_arrays(
                [
                    _describe(sub_batch, min_length, min_repeats)
                    for sub_batch in sub_batches
                ]
            )

    return with_struct_fields(docs, find_runs_udf(sanitize_text(text)))
