"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved states (Giesen, 2014).

A *block* can be decoded using only the frequency table. Its ids are assigned round-robin to `N_LANES` states, which
share one stream of 32-bit words. A *checkpoint* every `SEGMENT_IDS` ids marks a point where decoding can start, so
the segments of many blocks can be decoded in one vectorized pass. Block layout (all values are little-endian):

    uint32                              number of ids
    per segment  int64 × N_LANES        decoder states before the segment's first id
                 uint32                 number of words in the segment
                 uint32                 CRC-32 of the segment's ids as uint32
    uint32 × any                        encoded words, in read order
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

N_LANES = 4
SEGMENT_IDS = 2048
BLOCK_IDS = 4 * SEGMENT_IDS

_UINT32 = np.dtype("<u4")
_LOWEST_STATE = (
    1 << 31
)  # states stay below 2**63, so each step reads or writes at most one word per lane
_SEGMENT_STEPS = SEGMENT_IDS // N_LANES
_CHECKPOINT_FORMAT = f"<{N_LANES}qII"


class Segment(NamedTuple):
    """The part of a block from one checkpoint to the next."""

    n_ids: int
    states: Sequence[int]
    words: bytes
    checksum: int


def segments_of(block: bytes) -> Iterator[Segment]:
    """Split a block into segments at its checkpoints, without decoding it."""
    n_ids = int.from_bytes(block[:4], "little")
    offset = 4 + struct.calcsize(_CHECKPOINT_FORMAT) * -(-n_ids // SEGMENT_IDS)
    if offset > len(block):
        raise ValueError("a block of token ids is damaged: its checkpoints are cut off")
    for segment_idx, (*states, n_words, checksum) in enumerate(
        struct.iter_unpack(_CHECKPOINT_FORMAT, block[4:offset])
    ):
        start, offset = offset, offset + 4 * n_words
        yield Segment(
            min(SEGMENT_IDS, n_ids - segment_idx * SEGMENT_IDS),
            states,
            block[start:offset],
            checksum,
        )


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Every observed id gets a frequency of at least 1."""
    n_observed = int(np.count_nonzero(counts))
    if not n_observed:
        return np.ones(1, np.int64)
    total = 1 << max(16, n_observed.bit_length() + 4)
    cumulative = np.cumsum(counts)
    return np.diff(
        np.rint(cumulative / cumulative[-1] * (total - n_observed)).astype(np.int64),
        prepend=0,
    ) + (counts > 0)


class _LaneSchedule:
    """Layout of id sequences as consecutive rows of `N_LANES`. Step s processes row s of each sequence that has one."""

    def __init__(self, lengths: Sequence[int]):
        n_steps = -(-np.array(lengths, np.int64) // N_LANES)
        self.first_rows = np.cumsum(n_steps) - n_steps
        self.n_rows = int(n_steps.sum())
        self.longest_first = np.argsort(-n_steps, kind="stable")
        self.n_active = np.searchsorted(
            -n_steps[self.longest_first], -np.arange(n_steps.max(initial=0))
        ).tolist()
        self._origins = self.first_rows[self.longest_first]

    def rows(self, step: int) -> np.ndarray:
        return self._origins[: self.n_active[step]] + step


class Coder:
    """Encode and decode batches of blocks using one frequency table from `scaled_frequencies`."""

    def __init__(self, frequencies: Sequence[int]):
        self.frequencies = np.asarray(frequencies, np.int64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.precision = int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        n_ids = len(self.frequencies)
        return np.arange(n_ids, dtype=np.min_scalar_type(n_ids)).repeat(
            self.frequencies
        )

    def encode(self, sequences: Sequence[np.ndarray]) -> Iterator[bytes]:
        """Yield one encoded block per sequence of ids."""
        schedule = _LaneSchedule(list(map(len, sequences)))
        id_matrix = np.full(
            (schedule.n_rows, N_LANES), self.frequencies.argmax(), _UINT32
        )  # pad with the cheapest id to encode
        for row, ids in zip(schedule.first_rows.tolist(), sequences):
            id_matrix[row:].reshape(-1)[: len(ids)] = ids
        words, is_emitted, checkpoints = self._push(id_matrix, schedule)

        for start_row, ids in zip(schedule.first_rows.tolist(), sequences):
            header = [len(ids).to_bytes(4, "little")]
            payload = []
            end_row = start_row - (-len(ids) // N_LANES)
            for row in range(start_row, end_row, _SEGMENT_STEPS):
                rows = slice(row, min(row + _SEGMENT_STEPS, end_row))
                payload.append(words[rows].compress(is_emitted[rows].reshape(-1)))
                segment_ids = ids[(row - start_row) * N_LANES :][:SEGMENT_IDS].astype(
                    _UINT32
                )
                header.append(
                    struct.pack(
                        _CHECKPOINT_FORMAT,
                        *checkpoints[row],
                        len(payload[-1]),
                        zlib.crc32(segment_ids),
                    )
                )
            yield b"".join(header + payload)

    def _push(
        self, id_matrix: np.ndarray, schedule: _LaneSchedule
    ) -> tuple[np.ndarray, np.ndarray, dict[int, list[int]]]:
        """Encode in reverse order. Return each id's word, a mask of emitted words, and the states at checkpoint rows."""
        states = np.full((len(schedule.first_rows), N_LANES), _LOWEST_STATE)
        words = np.empty_like(id_matrix)
        is_emitted = np.empty(id_matrix.shape, bool)
        checkpoints = {}
        for step in reversed(range(len(schedule.n_active))):
            rows = schedule.rows(step)
            state = states[: len(rows)]
            ids = id_matrix.take(rows, axis=0).astype(np.intp)
            frequency = self.frequencies.take(ids)
            if not frequency.all():
                raise ValueError("an id has no frequency in the table")
            needs_renorm = state >> (63 - self.precision) >= frequency
            words[rows], is_emitted[rows] = state.astype(_UINT32), needs_renorm
            quotient, remainder = np.divmod(state >> (needs_renorm * 32), frequency)
            state[:] = (
                (quotient << self.precision) + remainder + self.first_slots.take(ids)
            )
            if step % _SEGMENT_STEPS == 0:
                checkpoints.update(zip(rows.tolist(), state.tolist()))
        return words, is_emitted, checkpoints

    def decode(self, segments: Sequence[Segment]) -> Iterator[np.ndarray]:
        """Yield each segment's ids as little-endian uint32. Raise ValueError on a checksum mismatch."""
        schedule = _LaneSchedule([segment.n_ids for segment in segments])
        id_matrix = self._pop(segments, schedule)
        for row, segment in zip(schedule.first_rows.tolist(), segments):
            ids = id_matrix[row:].reshape(-1)[: segment.n_ids]
            if zlib.crc32(ids) != segment.checksum:
                raise ValueError(
                    "a block of token ids is damaged: its checksum does not match"
                )
            yield ids

    def _pop(self, segments: Sequence[Segment], schedule: _LaneSchedule) -> np.ndarray:
        stream = b"".join([*(segment.words for segment in segments), bytes(4)])
        words = np.frombuffer(stream, _UINT32, len(stream) // 4)
        n_words = np.array([len(segment.words) // 4 for segment in segments], np.int64)
        cursors = (np.cumsum(n_words) - n_words)[schedule.longest_first]
        states = np.array([segment.states for segment in segments], np.int64)[
            schedule.longest_first
        ].reshape(-1)

        id_matrix = np.empty((schedule.n_rows, N_LANES), _UINT32)
        for step, n_active in enumerate(schedule.n_active):
            state = states[: n_active * N_LANES]
            slots = state & ((1 << self.precision) - 1)
            ids = self._id_of_slot.take(slots).astype(np.intp)
            id_matrix[schedule.rows(step)] = ids.astype(_UINT32).reshape(-1, N_LANES)
            state[:] = (
                self.frequencies.take(ids) * (state >> self.precision)
                + slots
                - self.first_slots.take(ids)
            )

            # Renormalize: lanes below the lower bound read their segment's next words, in lane order.
            renorm_lanes = np.flatnonzero(state < _LOWEST_STATE)
            n_read = np.bincount(renorm_lanes // N_LANES, minlength=n_active)
            cursors[:n_active] += n_read
            word_indices = (cursors[:n_active] - np.cumsum(n_read)).repeat(
                n_read
            ) + np.arange(len(renorm_lanes))
            state[renorm_lanes] = state[renorm_lanes] << 32 | words.take(
                word_indices, mode="clip"
            )
        return id_matrix
