"""Near-duplicate embedding detection using tiled int8 matrix products with rigorous error bounds.

A unit vector u is quantised to int8 codes and a scale, with a known quantisation error e(u). The dot product of two
quantised vectors is within e(u) + e(v) + e(u) e(v) of the true cosine similarity, so only borderline pairs are
recomputed in double precision and there are no false negatives. Vectors are written once, in blocks, to shared
storage. Each task reads its assigned block pairs and emits link counts and a spanning forest instead of the full
edge list. Computation is therefore quadratic, but shuffle size and disk usage are not.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import find_connected_components
from forecourt.llm.vectors import (
    BLOCK_CELLS,
    as_matrix,
    assign_block,
    explode_block_ids,
    is_finite,
    get_matrix_shape,
)
from forecourt.operators.joins import lookup_join
from forecourt.sources import files
from forecourt.sources.workspace import materialize, new_scratch_path

TILE_SIZE = 1024  # vectors per side of one matrix product
RECHECKED_CELLS = (
    1 << 20
)  # vector components per batch when recomputing exact similarities
ROUNDING_ALLOWANCE = (
    1e-6  # added to each error bound to cover single-precision rounding
)
MAX_TASKS = 100_000  # above this limit, each task processes multiple block pairs

_MAX_CODE = 127
_RESULT_SCHEMA = "id long, n_links long, root long"


@dataclass(frozen=True)
class Quantised:
    """Unit vectors approximated as int8 `codes` times `scales`, with per-vector error bounds in `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Normalise and quantise each row of a matrix. All rows must be non-zero."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = (np.abs(unit_vectors).max(axis=1) / _MAX_CODE).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(
            unit_vectors - codes * scales[:, None].astype(float), axis=1
        )
        return cls(codes, scales, errors + ROUNDING_ALLOWANCE)


def find_candidate_pairs(
    left: Quantised, right: Quantised, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return row and column indices of pairs that may reach the threshold, and a mask of guaranteed matches."""
    # Floating-point matrix multiplication is faster than integer, and exact as long as the sums fit in the mantissa.
    exact_dtype = (
        np.float32 if left.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
    )
    products = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    products *= right.scales
    max_errors = left.errors + right.errors.max() * (1 + left.errors)
    candidate_rows = np.flatnonzero(
        products.max(axis=1) * left.scales + max_errors >= threshold
    )

    estimates = products[candidate_rows] * left.scales[candidate_rows, None]
    errors = left.errors[candidate_rows, None] + np.outer(
        1 + left.errors[candidate_rows], right.errors
    )
    rows, columns = np.nonzero(estimates + errors >= threshold)
    return (
        candidate_rows[rows],
        columns,
        estimates[rows, columns] - errors[rows, columns] >= threshold,
    )


def _cosine_similarities(
    vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(a))
    step = math.ceil(RECHECKED_CELLS / vectors.shape[1])
    for start in range(0, len(a), step):
        x = vectors[a[start : start + step]]
        y = vectors[b[start : start + step]]
        cosines[start : start + step] = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    return cosines


def _iter_similar_pairs(
    vectors: np.ndarray, n_left: int | None, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching row indices per tile, comparing the first `n_left` rows to the rest, or all pairs if None."""

    def quantise_tiles(start: int, end: int) -> list[tuple[int, Quantised]]:
        return [
            (i, Quantised.of(vectors[i : min(i + TILE_SIZE, end)]))
            for i in range(start, end, TILE_SIZE)
        ]

    right_tiles = quantise_tiles(n_left or 0, len(vectors))
    left_tiles = right_tiles if n_left is None else quantise_tiles(0, n_left)
    for (left_start, left), (right_start, right) in product(left_tiles, right_tiles):
        if left_start <= right_start:
            rows, columns, is_match = find_candidate_pairs(left, right, threshold)
            a = rows + left_start
            b = columns + right_start
            needs_recheck = ~is_match
            is_match[needs_recheck] = (
                _cosine_similarities(vectors, a[needs_recheck], b[needs_recheck])
                >= threshold
            )
            is_match &= a < b
            yield a[is_match], b[is_match]


def _compare_blocks(
    low: int, high: int, rows: pa.Table, width: int, threshold: float
) -> pa.Table:
    """Return `n_links` (including exact duplicates of its matches) and the component `root` for each linked row."""
    rows = rows.sort_by([("block", "ascending"), ("id", "ascending")])
    ids = rows["id"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    vectors = as_matrix(rows["vector"], width, float)
    # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
    np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1], out=vectors
    )

    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    n_left = None if low == high else np.count_nonzero(rows["block"].to_numpy() == low)
    for a, b in _iter_similar_pairs(vectors, n_left, threshold):
        np.add.at(n_links, a, copy_counts[b])
        np.add.at(n_links, b, copy_counts[a])
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return pa.table({"id": ids, "n_links": n_links, "root": ids[roots]}).filter(
        n_links > 0
    )


def _opened_by_arrow(folder: str) -> tuple[FileSystem, str] | None:
    """Return the Arrow file system and path for `folder`, or None if Arrow cannot access it.

    Arrow supports mounted folders, HDFS and common object stores, given the required libraries and permissions.
    """
    try:
        file_system, root = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
        file_system.get_file_info(root)
    except (OSError, pa.ArrowException):
        return None
    return file_system, root


def _compare_all_block_pairs(
    blocks_df: DataFrame, n_blocks: int, compare: Callable[..., pa.Table]
) -> DataFrame:
    """Apply `compare` to every block pair, falling back to a shuffle if Arrow cannot read the shared folder."""
    spark = blocks_df.sparkSession
    folder = files.qualified(spark, new_scratch_path(spark))
    if not (arrow_location := _opened_by_arrow(folder)):
        paired_df = blocks_df.withColumn("partner", explode_block_ids(n_blocks))
        by_pair = paired_df.groupBy(
            F.least("block", "partner"), F.greatest("block", "partner")
        )
        return by_pair.applyInArrow(
            lambda key, rows: compare(key[0].as_py(), key[1].as_py(), rows),
            _RESULT_SCHEMA,
        )
    blocks_df.withColumn("part", F.col("block")).repartitionById(
        n_blocks, "part"
    ).write.parquet(folder, partitionBy="part")

    def compare_assigned_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_location
        read_block = lru_cache(2)(
            lambda block: pq.read_table(f"{root}/part={block}", filesystem=file_system)
        )
        for pair_id in (
            pair_id for batch in batches for pair_id in batch["id"].to_pylist()
        ):
            high = (math.isqrt(8 * pair_id + 1) - 1) // 2
            low = pair_id - high * (high + 1) // 2
            if low in non_empty_blocks and high in non_empty_blocks:
                yield from compare(
                    low, high, pa.concat_tables(map(read_block, {low, high}))
                ).to_batches()

    non_empty_blocks = {
        int(path.rpartition("=")[2]) for path in files.list_subfolders(spark, folder)
    }
    n_pairs = n_blocks * (n_blocks + 1) // 2
    return spark.range(0, n_pairs, 1, min(n_pairs, MAX_TASKS)).mapInArrow(
        compare_assigned_pairs, _RESULT_SCHEMA
    )


def link_similar_vectors(
    rows: DataFrame,
    threshold: float = 0.95,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Link all pairs whose double-precision cosine similarity is at least `threshold`, and return one row per id.

    Each row has `n_links`, the number of other directly linked vectors; `component_id`, the smallest id in its
    connected component; and `kept`, true for the row with that id. Identical vectors are deduplicated before comparison.

    Null, empty and zero vectors, and those with a null or non-finite component, have no links. Shorter vectors
    are zero-padded. Duplicate ids are reduced to their maximum valid vector, and rows with a null id are dropped.
    Other columns are ignored, and empty input produces empty output. Each task holds two blocks of about
    `block_cells` vector components in memory.
    """
    if threshold > 1:
        raise ValueError("no cosine is greater than 1")
    input_df = (
        rows.select(F.col(id_column).cast("long"), vector)
        .toDF("id", "vector")
        .dropna(subset="id")
    )
    valid_vector = F.when(
        is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0),
        F.col("vector"),
    )
    vectors_df = input_df.groupBy("id").agg(F.max(valid_vector).alias("vector"))
    vectors_df = materialize(
        vectors_df.withColumn(
            "content", F.unhex(F.sha2(F.col("vector").cast("string"), 256))
        )
    )
    by_hash = vectors_df.dropna(subset="content").groupBy("content")
    distinct_df = by_hash.agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct_df = materialize(distinct_df)

    n_vectors, width = get_matrix_shape(distinct_df)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(
            n_vectors * width / block_cells,
            min(math.sqrt(2 * cores), n_vectors / TILE_SIZE),
            1,
        )
    )

    blocks_df = distinct_df.select(
        "id", "copies", "vector", assign_block(n_blocks).alias("block")
    )
    compare = partial(_compare_blocks, width=width, threshold=threshold)
    matches_df = materialize(_compare_all_block_pairs(blocks_df, n_blocks, compare))

    components_df = find_connected_components(
        matches_df.selectExpr("id AS a", "root AS b")
    ).withColumnRenamed("node", "id")
    linked_df = (
        matches_df.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components_df, "id")
    )
    lookup_df = distinct_df.join(linked_df, "id", "left").selectExpr(
        "content",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(
        vectors_df.select("id", "content"), lookup_df, ["content"]
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )
