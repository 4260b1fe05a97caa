"""Distributed histogram aggregation. Tasks pre-aggregate their rows by bin, and Spark merges the partial results.

Each model in training issues one query at a time, and a single pass serves the queries of many models. Shuffle
size scales with the number of nodes and distinct feature values, not with the number of rows per bin.
"""

import math
from collections.abc import Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.ml.boosting.losses import Loss
from forecourt.ml.boosting.trees import Tree, additions, as_arrays, rows_by_leaf
from forecourt.session import limit_arrow_batch_size
from forecourt.sources.schemas import BIGINT, DOUBLE, schema

BATCHES_PER_CHUNK = (
    8  # Maximum batches a task holds in memory (10,000 rows each by default)
)
ERROR_DECIMALS = 6  # Residuals that are equal at this precision are ranked by id

_CELLS_SCHEMA = schema(
    learner=BIGINT,
    node=BIGINT,
    feature=BIGINT,
    value=DOUBLE,
    pull=DOUBLE,
    mass=DOUBLE,
    n_rows=DOUBLE,
)


class Cells(NamedTuple):
    """Histogram bins by node, feature and value. `sums` holds weighted gradients, weighted Hessians and row counts."""

    nodes: np.ndarray
    features: np.ndarray
    values: np.ndarray
    sums: np.ndarray

    def part(self, rows: slice | np.ndarray) -> "Cells":
        """Return the bins selected by `rows`."""
        return Cells(*(column[rows] for column in self))

    def without(self, subset: "Cells") -> "Cells":
        """Subtract the histogram of a `subset` of this node's rows. Both must be sorted by feature and value."""
        sums = self.sums.copy()
        for feature in np.unique(subset.features):
            dst, src = (
                slice(*hist.features.searchsorted([feature, feature + 1]))
                for hist in (self, subset)
            )
            sums[
                dst.start + self.values[dst].searchsorted(subset.values[src])
            ] -= subset.sums[src]
        return self._replace(sums=sums).part(sums[:, 2] > 0)


class Chunk:
    """A chunk of a partition: `id`, `fold`, `features`, each model's residuals and optional sampling hashes."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.features = as_arrays(rows["features"].flatten())

    def __getitem__(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    @cached_property
    def bins(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The dictionary encoding of each feature: its distinct values in this chunk and each row's index into them."""
        encoded = (pa.array(values).dictionary_encode() for values in self.features)
        return [
            (array.dictionary.to_numpy(), array.indices.to_numpy()) for array in encoded
        ]


def serialize_blocks(examples: DataFrame) -> DataFrame:
    """Serialize each Arrow batch to a binary `block`, so each pass copies bytes instead of reconverting every value."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), batch.schema
            ) as stream:
                stream.write_batch(batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    limit_arrow_batch_size(examples.sparkSession)
    return examples.mapInArrow(serialize, "block binary")


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.column_names == ["block"]:
            yield from (
                pa.ipc.open_stream(block.as_buffer()).read_next_batch()
                for block in batch["block"]
            )
        else:
            yield batch


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Yield a partition's examples in bounded chunks. Accepts plain batches or the output of `serialize_blocks`."""
    batches = _deserialize_blocks(batches)
    while chunk_batches := list(islice(batches, BATCHES_PER_CHUNK)):
        yield Chunk(pa.Table.from_batches(chunk_batches).combine_chunks())


@dataclass(frozen=True)
class ResidualState:
    """A model's current residuals: `column` minus the output of `new_trees`. Training excludes the `held_out` fold."""

    column: str
    new_trees: Sequence[Tree]
    held_out: int | None

    def errors(self, chunk: Chunk) -> np.ndarray:
        """Return the residuals (target minus score) for all rows."""
        return chunk[self.column] - additions(self.new_trees, chunk.features)

    def errors_of(self, chunk: Chunk, rows: np.ndarray) -> np.ndarray:
        """Return the residuals for `rows`, evaluating the new trees on those rows only."""
        if not self.new_trees:
            return chunk[self.column].take(rows)
        return chunk[self.column].take(rows) - additions(
            self.new_trees, [col.take(rows) for col in chunk.features]
        )

    def rows(self, chunk: Chunk) -> np.ndarray:
        """Return the indices of the training rows."""
        return (
            np.arange(len(chunk.rows))
            if self.held_out is None
            else np.flatnonzero(chunk["fold"] != self.held_out)
        )


def _rank_digits(residuals: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Build a sort key of eight 16-bit digits per row: absolute residual descending, then id ascending."""
    rounded = np.floor(np.abs(residuals) * 10**ERROR_DECIMALS + 0.5)
    words = np.column_stack(
        [~rounded.view(np.uint64), ids.view(np.uint64) ^ np.uint64(1 << 63)]
    )
    return words.astype(">u8").view(">u2")


@dataclass(frozen=True)
class RankCountQuery:
    """A query that counts training rows whose sort key starts with `prefix`, grouped by the next digit."""

    standing: ResidualState
    prefix: tuple[int, ...]

    def cells(self, chunk: Chunk) -> Iterator[Cells]:
        """Yield row counts with one bin per digit, using the digit as the bin value."""
        digits = _rank_digits(self.standing.errors(chunk), chunk["id"])[
            self.standing.rows(chunk)
        ]
        next_digits = digits[
            (digits[:, : len(self.prefix)] == self.prefix).all(axis=1), len(self.prefix)
        ]
        values, counts = np.unique(next_digits, return_counts=True)
        yield Cells(
            np.zeros(len(values), int),
            np.zeros(len(values), int),
            values,
            np.outer(counts, [0, 0, 1]),
        )


@dataclass(frozen=True)
class OneSideSample:
    """Gradient-based one-side sampling (Ke et al., 2017): keep all large-residual rows and sample the rest.

    Rows with a sort key prefix up to and including `cut` get weight 1. Other rows are kept if their sampling hash is
    divisible by `one_in`, and are weighted by `one_in` so that all sums remain unbiased.
    """

    cut: tuple[int, ...]
    one_in: int

    def weights(
        self, residuals: np.ndarray, ids: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return each row's sample weight, or 0 if the row is excluded."""
        digits = _rank_digits(residuals, ids)
        is_top = np.ones(len(ids), bool)
        for position, digit in reversed(list(enumerate(self.cut))):
            is_top = (digits[:, position] < digit) | (
                digits[:, position] == digit
            ) & is_top
        return np.where(is_top, 1, (hashes % self.one_in == 0) * self.one_in)


@dataclass(frozen=True)
class HistogramQuery:
    """A query for the per-feature histograms of the given `leaves` of a partially grown `tree`."""

    standing: ResidualState
    loss: Loss
    sample: OneSideSample | None
    tree: Tree
    leaves: Sequence[int]
    lot: str = "lot"  # Name of the sampling hash column

    def cells(self, chunk: Chunk) -> Iterator[Cells]:
        """Yield the non-empty bins for each feature."""
        by_leaf = rows_by_leaf(self.tree, chunk.features, self.standing.rows(chunk))
        rows = np.concatenate([by_leaf[leaf] for leaf in self.leaves])
        slots = np.arange(len(self.leaves)).repeat(
            [len(by_leaf[leaf]) for leaf in self.leaves]
        )
        residuals, weights = self.standing.errors_of(chunk, rows), 1
        if self.sample:
            weights = self.sample.weights(
                residuals, chunk["id"].take(rows), chunk[self.lot].take(rows)
            )
            rows, slots, residuals, weights = [
                array[weights > 0] for array in (rows, slots, residuals, weights)
            ]
        gradients, hessians = (
            derivative * weights for derivative in self.loss.derivatives(residuals)
        )
        is_unweighted = (hessians == 1).all()
        for feature, (values, value_indices) in enumerate(chunk.bins):
            bin_ids = slots * len(values) + value_indices.take(rows)
            counts = np.bincount(bin_ids)
            sums = (
                np.bincount(bin_ids, gradients),
                counts if is_unweighted else np.bincount(bin_ids, hessians),
                counts,
            )
            non_empty = np.flatnonzero(counts)
            slot, value_idx = np.divmod(non_empty, len(values))
            sums = np.column_stack([array.take(non_empty) for array in sums])
            yield Cells(
                np.take(self.leaves, slot),
                np.full(len(non_empty), feature),
                values[value_idx],
                sums,
            )


StatsQuery = RankCountQuery | HistogramQuery


def run_stats_queries(
    examples: DataFrame, queries: Mapping[int, StatsQuery]
) -> dict[int, Cells]:
    """Run all queries in one pass and return each query's bins, sorted by node, feature and value (NaN last)."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for learner, query in queries.items():
                nodes, features, values, sums = map(
                    np.concatenate, zip(*query.cells(chunk))
                )
                columns = [
                    np.full(len(nodes), learner),
                    nodes,
                    features,
                    values.astype(float),
                    *sums.astype(float).T,
                ]
                yield pa.record_batch(columns, _CELLS_SCHEMA.names)

    grouped = examples.mapInArrow(aggregate_partition, _CELLS_SCHEMA).groupBy(
        "learner", "node", "feature", "value"
    )
    learners, nodes, features, values, *sums = as_arrays(
        grouped.sum("pull", "mass", "n_rows").toArrow().columns
    )
    order = np.lexsort((values, features, nodes, learners))
    bins, learners = (
        Cells(
            nodes[order], features[order], values[order], np.column_stack(sums)[order]
        ),
        learners[order],
    )
    return {
        learner: bins.part(slice(*learners.searchsorted([learner, learner + 1])))
        for learner in queries
    }


def find_rank_cutoff(
    state: ResidualState, fraction: float
) -> Generator[RankCountQuery, Cells, tuple[int, ...]]:
    """Yield one count query per digit and return the cutoff prefix for the top `fraction` of rows by absolute residual.

    Radix selection is exact and needs no sort. It usually takes two passes and at most eight, regardless of ties.
    """
    prefix, n_remaining = (), None
    while n_remaining != 0:
        bins = yield RankCountQuery(state, prefix)
        counts = bins.sums[:, 2].astype(np.int64)
        n_remaining = n_remaining or math.ceil(round(fraction * counts.sum(), 6)) or 1
        idx = np.cumsum(counts).searchsorted(n_remaining)
        prefix = (*prefix, int(bins.values[idx]))
        n_remaining = (n_remaining - counts[:idx].sum()) % counts[idx]
    return prefix
