"""An LSH forest over MinHash signatures, stored as sorted tables (Bawa, Condie and Ganesan, 2005).

Each tree builds a label by reading the signature in a different order. Sorting by label makes documents with a long
common prefix adjacent, so trees need no pointers and range partitioning evenly distributes even a very large bucket.
A label is a `root` of four 16-bit hashes, which candidates must share, and a `tail` of sixteen 4-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROOT_DEPTH = 4
TAIL_DEPTH = 16
SHINGLE_BATCH_SIZE = 2048
BATCHES_PER_CHUNK = 32  # Arrow batches (10,000 rows each by default) that a task holds in memory at once


def iter_sorted_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield a partition in chunks of bounded size, each as a list of NumPy column arrays."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        yield [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]


def compute_run_lengths(continues_run: np.ndarray) -> np.ndarray:
    """Return the length of each row's run, given whether each row after the first continues the previous row's run."""
    run_ids = np.concatenate([[0], np.cumsum(~continues_run)])
    return np.bincount(run_ids)[run_ids]


def _common_prefix_lengths(
    roots: np.ndarray, tails: np.ndarray, offset: int
) -> np.ndarray:
    """Count the leading tail hashes shared by rows `offset` apart, or return -1 where their roots differ."""
    differences = (tails[offset:] ^ tails[:-offset]).view(np.uint64)
    limits = np.uint64(1) << np.arange(0, 64, 4, dtype=np.uint64)
    return np.where(
        roots[offset:] == roots[:-offset],
        TAIL_DEPTH - np.searchsorted(limits, differences, side="right"),
        -1,
    )


@dataclass(frozen=True)
class LSHForest:
    """A MinHash LSH forest that generates candidate pairs of similar documents.

    Two sets with similarity s share a root in at least one tree with probability 1 - (1 - s ** 4) ** `n_trees`.
    With the defaults, that is 0.999995 at s = 0.75. A bucket with more than `leaf_size` documents is flagged as
    `crowded`. It is split at increasing depths until its leaves fit that limit, and each of its documents keeps
    only the `n_neighbours` candidates with the longest common prefixes across all trees.
    """

    n_trees: int = 32
    leaf_size: int = 8
    n_neighbours: int = 3
    seed: int = 0

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            2**32, size=(2, ROOT_DEPTH * self.n_trees, 1)
        )
        return (multipliers | 1).astype(np.uint32), offsets.astype(np.uint32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a set's MinHash signature, packing the low 16 bits of four minima into each tree's root."""
        (multipliers, offsets), values = self._permutations, shingles.astype(np.uint32)
        minima = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), SHINGLE_BATCH_SIZE):
            permuted = multipliers * values[start : start + SHINGLE_BATCH_SIZE]
            permuted += offsets
            np.minimum(minima, permuted.min(axis=1), out=minima)
        return minima.astype(np.uint16).view(np.int64)

    def _labels(self, sketches: DataFrame) -> DataFrame:
        """Build one label per tree and document. The tail uses four bits of each hash in the next four trees' roots."""
        trees = sketches.select(
            "id", "n", "signature", F.posexplode("signature").alias("tree", "root")
        )
        next_roots = (
            F.col("signature")[(F.col("tree") + step + 1) % self.n_trees]
            for step in range(4)
        )
        nibbles = (
            F.shiftleft(root.bitwiseAND(0x000F000F000F000F), 4 * step)
            for step, root in enumerate(next_roots)
        )
        root = F.col("root").bitwiseXOR(F.col("tree"))
        tail = reduce(lambda x, y: x.bitwiseOR(y), nibbles)
        return trees.select(root.alias("root"), tail.alias("tail"), "id", "n")

    def _leaf_pairs(
        self, chunk: list[np.ndarray], threshold: Fraction
    ) -> Iterator[pa.RecordBatch]:
        def make_batch(
            a: np.ndarray, b: np.ndarray, depths: np.ndarray, crowded: np.ndarray
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {"a": a, "b": b, "depth": depths, "crowded": crowded}
            )

        roots = chunk[0]
        # The first and last buckets may continue in another chunk, so treat them as crowded too.
        at_boundary = (roots == roots[0]) | (roots == roots[-1])
        may_collide = at_boundary | (compute_run_lengths(roots[1:] == roots[:-1]) > 1)
        roots, tails, ids, sizes, at_boundary = (
            column[may_collide] for column in (*chunk, at_boundary)
        )

        prefix_lengths = _common_prefix_lengths(roots, tails, 1)
        leaf_depths = sum(
            compute_run_lengths(prefix_lengths >= depth) > self.leaf_size
            for depth in range(TAIL_DEPTH)
        )
        crowded_ids = np.unique(ids[at_boundary | (leaf_depths > 0)])
        yield make_batch(
            crowded_ids,
            crowded_ids,
            np.zeros_like(crowded_ids),
            np.ones(len(crowded_ids), bool),
        )
        for offset in range(1, min(self.leaf_size, len(ids))):
            depths = _common_prefix_lengths(roots, tails, offset)
            smaller = np.minimum(sizes[:-offset], sizes[offset:])
            larger = np.maximum(sizes[:-offset], sizes[offset:])
            passes_size_filter = (
                smaller * threshold.denominator >= larger * threshold.numerator
            )
            rows = np.flatnonzero(passes_size_filter & (depths >= leaf_depths[offset:]))
            yield make_batch(
                ids[rows],
                ids[rows + offset],
                ROOT_DEPTH + depths[rows],
                leaf_depths[rows] > 0,
            )

    def candidates(self, sketches: DataFrame, threshold: Fraction) -> DataFrame:
        """Return candidate pairs `a`, `b` whose set sizes are compatible with the similarity threshold.

        Expects columns `id`, `n` (set size) and `signature`. Some pairs in crowded buckets are skipped, so each
        document in such a bucket is flagged with a self-pair.
        """

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_sorted_chunks(batches):
                yield from self._leaf_pairs(chunk, threshold)

        trees = self._labels(sketches).repartitionByRange("root", "tail", "id")
        sorted_trees = trees.sortWithinPartitions("root", "tail", "id")
        leaf_pairs = sorted_trees.mapInArrow(
            scan_partition, "a long, b long, depth long, crowded boolean"
        )
        # A document has at most leaf_size rows per tree, so group sizes are bounded.
        by_pair = leaf_pairs.repartition("a").groupBy("a", "b")
        pairs = by_pair.agg(
            F.sum("depth").alias("depth"), F.every("crowded").alias("crowded")
        )
        is_near = (
            F.row_number().over(Window.partitionBy("a").orderBy(F.desc("depth"), "b"))
            <= self.n_neighbours
        )
        return (
            pairs.withColumn("is_near", is_near)
            .where("is_near OR NOT crowded OR a = b")
            .select("a", "b")
        )
