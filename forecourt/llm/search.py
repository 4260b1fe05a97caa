"""Exact top-k inner product search by columnar branch and bound (based on de Vries et al., SIGMOD 2002).

Each task reads its partition of the candidates in blocks and converts them to a columnar layout. Scores accumulate
one group of dimensions at a time, and a candidate is pruned as soon as the remaining norms of both vectors show that
it cannot beat the query's k-th best score, which is carried across blocks. Queries arrive in batches (see `scoring`).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from forecourt.llm.scoring import (
    to_exact_matrix,
    exceeds_safe_norm,
    quantize_vector,
    checked_score,
    encode_scores,
    search_in_batches,
)
from forecourt.llm.vectors import BLOCK_CELLS, is_finite, get_matrix_shape, rebatch
from forecourt.sources.tables import repartition_if_small
from forecourt.sources.workspace import materialize

N_DIMENSION_GROUPS = 8
QUERY_BATCH_SIZE = 64
FIRST_STRIP, WIDEST_STRIP = (
    64,
    2048,
)  # candidates per chunk; chunks grow as the pruning thresholds stabilize
COMPACTION_THRESHOLD = 0.03  # switch to sparse scoring once the fraction of unpruned pairs drops below this

_MIN_SCORE_SENTINEL = -(
    2**2200
)  # lower than the inner product of any two vectors of doubles


def _norm_upper_bounds(squared_norms: np.ndarray) -> np.ndarray:
    """Return the square roots of the squared norms, rounded up so they remain valid upper bounds."""
    if squared_norms.dtype == object:
        return np.frompyfunc(lambda x: x and math.isqrt(x) + 1, 1, 1)(squared_norms)
    return np.sqrt(squared_norms) * (1 + 1e-9)


@dataclass(frozen=True)
class Columns:
    """Vectors in columnar layout: for each group of dimensions, a matrix and the norm of the remaining dimensions."""

    groups: list[np.ndarray]
    remaining: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, dim_order: np.ndarray) -> "Columns":
        """Convert the rows of a matrix to columnar layout, with the dimensions in the given order."""
        groups = np.array_split(
            np.ascontiguousarray(matrix.T[dim_order]),
            min(N_DIMENSION_GROUPS, len(dim_order)),
        )
        squared_norms = [
            np.zeros(len(matrix), matrix.dtype),
            *(np.square(group).sum(axis=0) for group in groups[:0:-1]),
        ]
        return cls(groups, _norm_upper_bounds(np.cumsum(squared_norms, axis=0)[::-1]))

    def __getitem__(self, index: slice) -> "Columns":
        return Columns(
            [group[:, index] for group in self.groups], self.remaining[:, index]
        )


def find_pairs_above_threshold(
    queries: Columns, candidates: Columns, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and exact score of each pair scoring above its query's threshold."""
    steps = zip(
        queries.groups, candidates.groups, queries.remaining, candidates.remaining
    )
    scores = 0
    for query_group, candidate_group, query_tail_norms, candidate_tail_norms in steps:
        scores += query_group.T @ candidate_group
        is_active = (
            np.outer(query_tail_norms, candidate_tail_norms)
            > thresholds[:, None] - scores
        )
        if np.count_nonzero(is_active) < COMPACTION_THRESHOLD * is_active.size:
            break
    (rows, columns), scores = np.nonzero(is_active), scores[is_active]
    for query_group, candidate_group, query_tail_norms, candidate_tail_norms in steps:
        scores += np.einsum(
            "dp,dp->p", query_group[:, rows], candidate_group[:, columns]
        )
        is_active = (
            query_tail_norms[rows] * candidate_tail_norms[columns]
            > thresholds[rows] - scores
        )
        rows = rows[is_active]
        columns = columns[is_active]
        scores = scores[is_active]
    return rows, columns, scores


class _TopKCandidates:
    """Running top-k `scores` and `ids` for each query. Empty slots hold `no_score`."""

    def __init__(self, queries: pa.Table, width: int, k: int, use_bigint: bool):
        self.own_ids = queries["query_id"].to_numpy()
        self.vectors = to_exact_matrix(queries["vector"], width, use_bigint)
        self.no_score = _MIN_SCORE_SENTINEL if use_bigint else -math.inf
        self.scores = np.full((len(queries), k), self.no_score, self.vectors.dtype)
        self.ids = np.zeros((len(queries), k), np.int64)

    def meet(self, ids: np.ndarray, vectors: np.ndarray, skip_own: bool) -> None:
        """Update the top-k results with a block of candidates, which must be sorted by ascending id."""
        dims_by_weight = np.argsort(
            -np.square(self.vectors).sum(axis=0) * np.square(vectors).sum(axis=0)
        )
        queries = Columns.of(self.vectors, dims_by_weight)
        candidates = Columns.of(vectors, dims_by_weight)
        for offset in range(0, len(self.own_ids), QUERY_BATCH_SIZE):
            batch = slice(offset, offset + QUERY_BATCH_SIZE)
            start = 0
            while start < len(ids):
                end = start + min(max(start, FIRST_STRIP), WIDEST_STRIP)
                thresholds = self.scores[batch, -1] - (
                    ids[start] < self.ids[batch, -1]
                )  # ties go to the smaller id
                rows, columns, scores = find_pairs_above_threshold(
                    queries[batch], candidates[start:end], thresholds
                )
                is_eligible = (ids[columns + start] != self.own_ids[batch][rows]) | (
                    not skip_own
                )
                self._merge(
                    batch,
                    rows[is_eligible],
                    ids[columns[is_eligible] + start],
                    scores[is_eligible],
                )
                start = end

    def _merge(
        self, batch: slice, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        query_indices = np.arange(len(self.ids[batch]))
        k = self.ids.shape[1]
        rows = np.append(query_indices.repeat(k), rows)
        ids = np.append(self.ids[batch], ids)
        scores = np.append(self.scores[batch], scores)
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], query_indices)[:, None] + np.arange(k)
        ]
        self.scores[batch], self.ids[batch] = scores[top_k], ids[top_k]

    def hits(self) -> pa.RecordBatch:
        """Return the filled top-k slots as a record batch."""
        is_hit = self.scores > self.no_score
        id_columns = {
            "query_id": self.own_ids[np.nonzero(is_hit)[0]],
            "id": self.ids[is_hit],
        }
        return pa.record_batch(id_columns | encode_scores(self.scores[is_hit]))


def _split_by_magnitude(table: pa.Table) -> list[tuple[bool, pa.Table]]:
    parts = (
        (is_large, table.filter(pc.equal(table["is_huge"], is_large)))
        for is_large in (False, True)
    )
    return [(is_large, part) for is_large, part in parts if len(part)]


def _prepare_search_vectors(
    df: DataFrame, id_column: str, vector: str, scale: int
) -> DataFrame:
    is_integral = scale == 1 and isinstance(
        df.schema[vector].dataType.elementType, IntegralType
    )
    quantized = (
        F.col(vector).cast("array<long>")
        if is_integral
        else quantize_vector(F.col(vector), scale)
    )
    valid_df = (
        df.where(is_finite(F.col(vector)))
        .select(F.col(id_column).cast("long"), quantized)
        .toDF("id", "vector")
    )
    deduplicated_df = (
        valid_df.dropna(subset="id").groupBy("id").agg(F.max("vector").alias("vector"))
    )
    return materialize(
        deduplicated_df.withColumn("is_huge", exceeds_safe_norm(F.col("vector")))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    scale: int = 1,
    skip_own: bool = True,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, `rank`, `vec_id` and `score`.

    Each component x is quantized to floor(`scale` * x), and scores are exact. Ranks start at 1, ties go to the smaller
    id, and a query with fewer than `k` candidates returns all of them. `skip_own` excludes the query's own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vector magnitude is not
    limited: the job fails only if a returned score overflows 64 bits. Rows are deduplicated by id, keeping the
    maximum vector. Shorter vectors are zero-padded. Other columns are ignored, and the result is empty if either
    input is. Each candidate block and each broadcast query batch holds about `block_cells` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        _prepare_search_vectors(df, id_column, vector, scale)
        for df in (queries, candidates)
    )
    _, width = get_matrix_shape(queries.union(candidates))
    block_size = math.ceil(block_cells / width)

    def search_partition(
        query_batch: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        query_parts = _split_by_magnitude(query_batch)
        top_k_states = {}
        for block in rebatch(batches, block_size):
            for (is_large_query, query_part), (
                is_large_candidate,
                candidate_part,
            ) in product(query_parts, _split_by_magnitude(block.sort_by("id"))):
                use_bigint = is_large_query or is_large_candidate
                if (is_large_query, use_bigint) not in top_k_states:
                    top_k_states[is_large_query, use_bigint] = _TopKCandidates(
                        query_part, width, k, use_bigint
                    )
                vectors = to_exact_matrix(candidate_part["vector"], width, use_bigint)
                top_k_states[is_large_query, use_bigint].meet(
                    candidate_part["id"].to_numpy(), vectors, skip_own
                )
        yield from (state.hits() for state in top_k_states.values())

    if (repartitioned_df := repartition_if_small(candidates)) is not candidates:
        candidates = materialize(repartitioned_df)
    query_df = queries.withColumnRenamed("id", "query_id")
    batch_size = block_cells // max(width, k)
    hits = search_in_batches(
        query_df, ["query_id"], candidates, search_partition, k, batch_size
    )
    return hits.select(
        "query_id",
        "rank",
        F.col("id").alias("vec_id"),
        checked_score("score", "excess").alias("score"),
    )
