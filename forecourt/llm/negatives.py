"""Exact hard negative mining for contrastive training, using a packed R-tree.

Range partitioning by label and first coordinate performs the first Sort-Tile-Recursive splits, and stays balanced even
with a skewed label or many duplicates. Tasks perform the remaining splits, and the vectors are written once in packed
order. The index is searched twice: for each anchor's positives, then for the negatives in each positive's score window.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.rtree import LEAF_SIZE, ProbeBatch, RTree, packed_order
from forecourt.llm.scoring import (
    to_exact_matrix,
    decode_scores,
    exceeds_safe_norm,
    quantize_vector,
    checked_score,
    encode_scores,
    search_in_batches,
)
from forecourt.llm.vectors import (
    BLOCK_CELLS,
    as_matrix,
    is_finite,
    get_matrix_shape,
    rebatch_by_key,
)
from forecourt.sources.workspace import materialize

PROBE_BATCH_SIZE = 2 * LEAF_SIZE


def _sort_in_packed_order(rows: pa.Table, width: int) -> pa.Table:
    return rows.take(
        packed_order(rows["label"].to_numpy(), as_matrix(rows["vector"], width, float))
    )


@dataclass(frozen=True)
class _Index:
    """R-tree index of `id`, `label`, `vector` and `is_huge` in packed order, with up to `tree_size` rows per `tree`."""

    rows: DataFrame
    width: int
    tree_size: int

    @classmethod
    def of(cls, vectors: DataFrame, block_cells: int) -> "_Index":
        n_rows, width = get_matrix_shape(vectors)
        tree_size = math.ceil(block_cells / width)
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism

        def pack_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_by_key(batches, "is_huge", tree_size):
                tree = _sort_in_packed_order(chunk, width).append_column(
                    "tree", pa.repeat(chunk["id"][0], len(chunk))
                )
                yield from tree.to_batches()

        sort_keys = ["is_huge", "label", F.get("vector", 0), "id"]
        n_partitions = math.ceil(
            max(n_rows / tree_size, min(parallelism, n_rows / LEAF_SIZE), 1)
        )
        partitioned = vectors.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return cls(
            materialize(
                partitioned.mapInArrow(
                    pack_trees, f"{vectors.schema.toDDL()}, tree long"
                )
            ),
            width,
            tree_size,
        )

    def search(
        self,
        anchors: DataFrame,
        keys: Sequence[str],
        get_bounds: Callable[[pa.Table], list],
        k: int,
        same_label: bool,
    ) -> DataFrame:
        """Return the top `k` rows for each anchor. `get_bounds` returns each anchor's minimum and maximum score."""
        width, tree_size = self.width, self.tree_size

        def search_trees(
            anchor_batch: pa.Table, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            sorted_anchors = (
                _sort_in_packed_order(anchor_batch, width)
                .sort_by("is_huge")
                .to_batches()
            )
            groups = list(rebatch_by_key(sorted_anchors, "is_huge", PROBE_BATCH_SIZE))
            probe_batches = {}

            def to_arrays(
                rows: pa.Table, id_column: str, may_overflow: bool
            ) -> tuple[np.ndarray, ...]:
                vectors = to_exact_matrix(rows["vector"], width, may_overflow)
                return rows[id_column].to_numpy(), rows["label"].to_numpy(), vectors

            for rows in rebatch_by_key(batches, "tree", tree_size):
                get_tree = cache(
                    lambda may_overflow: RTree(*to_arrays(rows, "id", may_overflow))
                )
                for group_index, group in enumerate(groups):
                    may_overflow = (
                        rows["is_huge"][0].as_py() or group["is_huge"][0].as_py()
                    )
                    if (group_index, may_overflow) not in probe_batches:
                        search_args = np.array(get_bounds(group), object), k, same_label
                        probe_batches[group_index, may_overflow] = ProbeBatch(
                            *to_arrays(group, "anchor_id", may_overflow), *search_args
                        )
                    probe_batches[group_index, may_overflow].search(
                        get_tree(may_overflow)
                    )

            for (group_index, _), probes in probe_batches.items():
                is_hit = ~probes.is_free
                key_columns = {
                    name: groups[group_index][name].to_numpy()[np.nonzero(is_hit)[0]]
                    for name in keys
                }
                yield pa.record_batch(
                    key_columns
                    | {"id": probes.ids[is_hit]}
                    | encode_scores(probes.scores[is_hit])
                )

        return search_in_batches(
            anchors,
            keys,
            self.rows,
            search_trees,
            k,
            tree_size * width // max(width, k),
        )


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    *,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[float, float] = (0.3, 0.9),
    scale: int = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Mine training triplets: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    Each component x is quantized to floor(`scale` * x), and a row's score is its exact inner product with the anchor.
    An anchor's positives are the top `n_positives` other rows with the same integer label. Each positive's negatives
    are the top `n_negatives` rows with a different label that score within `window`, given as fractions of the
    positive's score: a negative that scores higher is often a mislabelled positive. Ties go to the smaller id, and
    ranks start at 1. If fewer rows qualify, all are returned; a positive with none in its window yields no triplets.

    Rows with a null id, label, vector or component, or a non-finite component, are excluded. Duplicate ids keep
    their greatest (vector, label). Shorter vectors are zero-padded. Other columns are ignored, and empty input
    gives empty output. The job fails only if a score in the output overflows 64 bits.
    Each tree and each broadcast batch of anchors holds about `block_cells` components.
    """
    low, high = (Fraction(str(bound)) for bound in window)
    if not 0 <= low < high or min(n_positives, n_negatives) < 1:
        raise ValueError(
            "the window must rise from 0 or more, and at least one positive and negative be wanted"
        )
    embedding = F.col(vector)
    ids = F.col(id_column).cast("long")
    labels = F.col(label).cast("long")
    valid_rows = rows.where(ids.isNotNull() & labels.isNotNull() & is_finite(embedding))
    row = F.struct(
        embedding.alias("vector"), labels.alias("label"), is_anchor.alias("is_anchor")
    )
    deduplicated = (
        valid_rows.groupBy(ids.alias("id"))
        .agg(F.max(row).alias("row"))
        .select("id", "row.*")
    )
    deduplicated = deduplicated.withColumn(
        "vector", quantize_vector(F.col("vector"), scale)
    )
    vectors = materialize(
        deduplicated.withColumn("is_huge", exceeds_safe_norm(F.col("vector")))
    )

    def get_positive_bounds(anchors: pa.Table) -> list[tuple]:
        return [(-math.inf, math.inf)] * len(anchors)

    def get_negative_bounds(pairs: pa.Table) -> list[tuple]:
        return [
            (math.ceil(low * score), math.floor(high * score))
            for score in decode_scores(pairs)
        ]

    index = _Index.of(vectors.drop("is_anchor"), block_cells)
    anchors = vectors.where("is_anchor").withColumnRenamed("id", "anchor_id")
    positives = index.search(
        anchors, ["anchor_id"], get_positive_bounds, n_positives, same_label=True
    )
    positives = positives.withColumnRenamed("id", "positive_id").drop("rank")
    pair_keys = ["anchor_id", "positive_id"]
    negatives = index.search(
        positives.join(anchors, "anchor_id"),
        pair_keys,
        get_negative_bounds,
        n_negatives,
        same_label=False,
    )

    triplets = negatives.alias("negative").join(positives.alias("positive"), pair_keys)
    scores = (
        checked_score(f"{side}.score", f"{side}.excess").alias(f"{side}_score")
        for side in ("positive", "negative")
    )
    return triplets.select(
        *pair_keys, "rank", F.col("id").alias("negative_id"), *scores
    )
