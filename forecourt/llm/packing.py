"""Pack pieces into as few training sequences as possible using best-fit decreasing and swap-based local search.

Pieces are randomly assigned to shards of bounded size, so each shard follows the corpus's length distribution and
is packed by one task. Sharding costs at most about one partially filled sequence per shard. For pieces that carry
token ids, prefer packing within partitions when their lengths are mixed well enough, since that avoids a shuffle.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.vectors import rebatch
from forecourt.sources.workspace import materialize

Bin = list[int]  # lengths of the pieces in a bin
Group = tuple[int, ...]  # lengths of up to two pieces from the same bin


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that can hold it."""
    bins, free_space = [], []
    for length in sorted(lengths, reverse=True):
        best_fit_idx = bisect_left(free_space, (length, 0))
        if best_fit_idx == len(free_space):
            free_space.append((capacity, len(bins)))
            bins.append([])
        remaining, bin_id = free_space.pop(best_fit_idx)
        bins[bin_id].append(length)
        insort(free_space, (remaining - length, bin_id))
    return bins


def _iter_swap_groups(lengths: Bin) -> Iterator[Group]:
    counts = Counter(lengths)
    yield from ((length,) for length in counts)
    yield from (
        (a, b)
        for a, b in combinations_with_replacement(counts, 2)
        if a != b or counts[a] > 1
    )


class _SwapCandidateIndex:
    """Index of swappable groups in underfull bins, keyed by piece count and total length, emptiest bin first."""

    def __init__(self):
        self.heaps = defaultdict(list)
        self.totals = {
            1: 0,
            2: 0,
        }  # bitset per piece count: bit n is set if a group with n tokens may exist
        self.versions = Counter()

    def add(self, bin_id: int, lengths: Bin) -> None:
        load = sum(lengths)
        for group in _iter_swap_groups(lengths):
            heappush(
                self.heaps[len(group), sum(group)],
                (load, bin_id, self.versions[bin_id], group),
            )
            self.totals[len(group)] |= 1 << sum(group)

    def withdraw(self, bin_id: int) -> None:
        self.versions[bin_id] += 1

    def between(
        self, n_pieces: int, low: int, high: int
    ) -> Iterator[tuple[int, int, Group]]:
        """Yield (load, bin id, group) of the emptiest matching bin for each total from `high` down to `low`."""
        pending_totals = (self.totals[n_pieces] & ((2 << high) - 1)) >> low << low
        while pending_totals:
            total = pending_totals.bit_length() - 1
            pending_totals ^= 1 << total
            heap = self.heaps[n_pieces, total]
            while heap and heap[0][2] != self.versions[heap[0][1]]:
                heappop(heap)
            if heap:
                load, bin_id, _, group = heap[0]
                yield load, bin_id, group
            else:
                self.totals[n_pieces] ^= 1 << total


def _find_improving_swaps(
    lengths: Bin, capacity: int, candidates: _SwapCandidateIndex
) -> Iterator[tuple[int, int, Group, Group]]:
    """Yield (gain, partner, outgoing, incoming) for swaps that raise this bin's load and the sum of squared loads."""
    load = sum(lengths)
    for outgoing in ((), *_iter_swap_groups(lengths)):
        for n_incoming in (1, 2) if len(outgoing) == 1 else (1,):
            for partner_load, partner, incoming in candidates.between(
                n_incoming, sum(outgoing) + 1, sum(outgoing) + capacity - load
            ):
                delta = sum(incoming) - sum(outgoing)
                if load + delta > partner_load:
                    yield 2 * delta * (
                        load + delta - partner_load
                    ), partner, outgoing, incoming
                    break


def improve_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    """Apply single-piece moves and one-for-one or two-for-one swaps while they increase the sum of squared loads.

    Each step shifts load toward a fuller bin, concentrating free space in a few bins, which are dropped if they
    become empty. The objective is a bounded integer, so the search terminates.
    """
    bins, candidates = [list(lengths) for lengths in bins], _SwapCandidateIndex()

    def refresh_candidates(bin_id: int) -> None:
        candidates.withdraw(bin_id)
        if sum(bins[bin_id]) < capacity:
            candidates.add(bin_id, bins[bin_id])

    for bin_id in range(len(bins)):
        refresh_candidates(bin_id)
    improved = True
    while improved:
        improved = False
        underfull = [
            bin_id for bin_id, lengths in enumerate(bins) if 0 < sum(lengths) < capacity
        ]
        for bin_id in sorted(underfull, key=lambda i: -sum(bins[i])):
            candidates.withdraw(bin_id)
            while best_swap := max(
                _find_improving_swaps(bins[bin_id], capacity, candidates), default=None
            ):
                _, partner, outgoing, incoming = best_swap
                for source, target, group in (
                    (bin_id, partner, outgoing),
                    (partner, bin_id, incoming),
                ):
                    for length in group:
                        bins[source].remove(length)
                        bins[target].append(length)
                refresh_candidates(partner)
                improved = True
            refresh_candidates(bin_id)
    return [lengths for lengths in bins if lengths]


def _assign_bins_and_offsets(
    lengths: np.ndarray, row_ids: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and offset of each piece. Ties between equal lengths are broken by `row_ids`."""
    if lengths.max() > capacity:
        raise ValueError(
            f"a piece of {lengths.max()} tokens does not fit into a sequence of {capacity}"
        )
    bins = improve_by_swaps(best_fit_decreasing(lengths.tolist(), capacity), capacity)
    slots = sorted(
        (length, bin_id, offset)
        for bin_id, bin_lengths in enumerate(bins)
        for length, offset in zip(bin_lengths, accumulate(bin_lengths, initial=0))
    )
    assignments = np.empty((len(lengths), 3), np.int64)
    assignments[np.lexsort((row_ids, lengths))] = slots
    return assignments[:, 1], assignments[:, 2]


def _with_row_ids(pieces: DataFrame) -> DataFrame:
    pieces = pieces.drop("sequence_id", "offset").where(F.col("length") > 0)
    return materialize(
        pieces.select(F.struct("*"), F.monotonically_increasing_id()).toDF(
            "piece", "row"
        )
    )


def _pack_in_random_shards(
    indexed_pieces: DataFrame, capacity: int, shard_size: int
) -> DataFrame:
    n_shards = -(-indexed_pieces.count() // shard_size) or 1

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        bin_ids, offsets = _assign_bins_and_offsets(
            shard["length"].to_numpy(), shard["row"].to_numpy(), capacity
        )
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": bin_ids * n_shards + key[0].as_py(),
                "offset": offsets,
            }
        )

    shards = indexed_pieces.select("row", "piece.length").groupBy(
        F.pmod(F.xxhash64("row"), F.lit(n_shards))
    )
    assignments = shards.applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )
    return indexed_pieces.join(assignments.hint("shuffle_hash"), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def _pack_within_partitions(
    indexed_pieces: DataFrame, capacity: int, shard_size: int
) -> DataFrame:
    """Pack each partition in shards of `shard_size` consecutive pieces, sending only lengths and row ids to Python."""

    def assign_slots(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for shard in rebatch(
            (pa.record_batch(list(batch), ["length", "row"]) for batch in batches),
            shard_size,
        ):
            row_ids = shard["row"].to_numpy()
            bin_ids, offsets = _assign_bins_and_offsets(
                shard["length"].to_numpy(), row_ids, capacity
            )
            yield pa.StructArray.from_arrays(
                [pa.array(row_ids[bin_ids]), pa.array(offsets)],
                ["sequence_id", "offset"],
            )

    # Each assignment depends on other rows, so downstream filters must not be pushed below the UDF.
    assign_slots_udf = F.arrow_udf(
        assign_slots, "sequence_id long, offset long"
    ).asNondeterministic()
    return indexed_pieces.select(
        "piece", assign_slots_udf("piece.length", "row").alias("place")
    ).select("piece.*", "place.*")


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, shard_size: int = 8192
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. Pieces in a sequence are contiguous from offset 0.

    Only the `length` column is read, and no length may exceed `capacity`. Each task holds about `shard_size`
    lengths. Duplicate rows are treated as separate pieces, and rows with a null or non-positive length are
    dropped. Empty input produces empty output. Existing `sequence_id` and `offset` columns are overwritten.
    Ties between equally good packings are broken by input order.
    """
    return _pack_in_random_shards(_with_row_ids(pieces), capacity, shard_size)


def pack_pieces_in_place(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    shard_size: int = 8192,
    max_excess: float = 0.001,
) -> DataFrame:
    """Pack pieces within their partitions to avoid a shuffle. Output columns and edge cases match `pack_pieces`.

    A dry run on the lengths counts the sequences. If the count exceeds the theoretical minimum by more than the
    fraction `max_excess`, as in a corpus sorted by length, packing falls back to random shards.
    Each evaluation gives a complete packing but depends on Spark's file splits, so write the result before reuse.
    """
    indexed_pieces = _with_row_ids(pieces)
    packed = _pack_within_partitions(indexed_pieces, capacity, shard_size)
    lengths = indexed_pieces.select(F.struct("piece.length").alias("piece"), "row")
    dry_run = _pack_within_partitions(lengths, capacity, shard_size)
    n_sequences, n_tokens = dry_run.agg(
        F.count_if(F.col("offset") == 0), F.zeroifnull(F.sum("length"))
    ).first()
    is_within_tolerance = n_sequences <= (1 + max_excess) * -(-n_tokens // capacity)
    return (
        packed
        if is_within_tolerance
        else _pack_in_random_shards(indexed_pieces, capacity, shard_size)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, total `length` and piece start `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        pieces["offset"].alias("offsets"),
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )
