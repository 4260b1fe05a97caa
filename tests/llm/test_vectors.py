"""Tests for top-k search and near-duplicate embedding detection against brute-force all-pairs results."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from forecourt.llm import jobs, similar_vectors
from forecourt.llm.search import top_inner_products
from forecourt.llm.similar_vectors import (
    Quantised,
    link_similar_vectors,
    find_candidate_pairs,
)
from tests.llm.support import find_connected_components, table, with_conflicting_columns
from tests.support.tables import read_rows
from tests.support.work import measured

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def make_embeddings(spark, rows, element_type="double"):
    return with_conflicting_columns(
        table(spark, rows, f"vec_id long, embedding array<{element_type}>"),
        "score",
        "rank",
        "kept",
    )


def find_top_k_brute_force(vectors, query_ids, k):
    for query_id in sorted(query_ids):
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in candidate_ids
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )


def find_links_brute_force(matrix, threshold=0.95):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), component_id, component_id == n)
        for n, component_id in components.items()
    ]


@pytest.mark.parametrize(
    "largest, width, block_cells", [(1, 5, 1500), (40, 33, 10**6), (2**28, 9, 5000)]
)
def test_search_is_exact_with_ties_blocks_and_large_scores(
    spark, largest, width, block_cells
):
    matrix = np.random.default_rng(1).integers(-largest, largest + 1, (1500, width))
    matrix[::3] = matrix[0]
    vectors = dict(zip(range(-700, 800), matrix.tolist()))
    df = make_embeddings(spark, vectors.items(), "long")
    result_df = top_inner_products(
        df.where("vec_id % 20 = 0"), df, 7, block_cells=block_cells
    )
    assert sorted(result_df.collect()) == list(
        find_top_k_brute_force(vectors, range(-700, 800, 20), 7)
    )


def test_search_handles_edge_case_rows(spark):
    valid = {1: [2, 1], 2: [-3], 3: [], 4: [0, 0, 5], 7: [-(2**61) - 1]}
    invalid = [(5, None), (6, [1, None]), (None, [1, 1])]
    df = make_embeddings(
        spark, [*valid.items(), (1, [2, 1]), (1, [0, 9]), *invalid], "long"
    )
    assert sorted(top_inner_products(df, df, 20).collect()) == list(
        find_top_k_brute_force(valid, valid, 20)
    )
    assert top_inner_products(
        df.where("vec_id = 1"), df, 1, skip_own=False
    ).collect() == [(1, 1, 1, 5)]
    assert top_inner_products(df, df.limit(0), 3).collect() == []
    assert top_inner_products(df.limit(0), df, 3).collect() == []


def test_search_raises_only_when_a_returned_score_overflows(spark):
    vectors = {
        0: [1, 0],
        1: [3 * 10**7, 0],
        2: [2, 0],
        20: [3 * 10**7, 1],
        3: [-(2**120), 0],
    }
    df = make_embeddings(
        spark, [(n, list(map(float, vector))) for n, vector in vectors.items()], "float"
    )
    queries_df = df.where("vec_id % 20 = 0")
    scaled = {n: [64 * x for x in vector] for n, vector in vectors.items()}
    expected = list(find_top_k_brute_force(scaled, [0, 20], 3))
    assert sorted(top_inner_products(queries_df, df, 3, scale=64).collect()) == expected
    with pytest.raises(PySparkException, match="64 bits"):
        top_inner_products(queries_df, df, 4, scale=64).collect()


@pytest.mark.parametrize("compare", ["search", "link"])
def test_shuffle_size_scales_linearly_with_table_size(spark, tmp_path, compare):
    def measure_shuffle_bytes(n_blocks):
        matrix = np.random.default_rng(1).normal(0, 30, (200 * n_blocks, 64))
        df = make_embeddings(spark, enumerate(matrix.tolist()), "float")
        options = {"block_cells": 200 * 64}
        with measured(spark, tmp_path / str(n_blocks)) as metrics:
            if compare == "search":
                top_inner_products(
                    df.where("vec_id % 20 = 0"), df, 20, **options
                ).count()
            else:
                link_similar_vectors(df, **options).count()
        return metrics["bytes_shuffled"]

    assert measure_shuffle_bytes(32) < 4.4 * measure_shuffle_bytes(8)


def test_search_job_floors_components_and_skips_invalid_vectors(
    spark, sample_dir, tmp_path
):
    embeddings = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    invalid = [(-20 * n, vector) for n, vector in enumerate(INVALID_VECTORS, start=1)]
    make_embeddings(spark, [*embeddings.items(), *invalid], "float").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in embeddings.items()
    }
    expected = find_top_k_brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert sorted(jobs.nearest_embeddings(spark, str(tmp_path)).collect()) == list(
        expected
    )


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_quantisation_error_bounds_hold_and_prune_most_pairs(width):
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=width) + rng.standard_t(
        3, size=(400, width)
    ) * rng.uniform(0, 0.6, (400, 1))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    quantised = Quantised.of(matrix)
    rows, columns, is_certain_match = find_candidate_pairs(quantised, quantised, 0.95)
    assert (
        quantised.codes.dtype == np.int8
        and (cosines[rows, columns] >= 0.95).sum() == (cosines >= 0.95).sum()
    )
    assert (cosines[rows, columns][is_certain_match] >= 0.95).all() and (
        cosines[rows, columns] > 0.8
    ).all()


@pytest.mark.parametrize(
    "block_cells, by_shuffle", [(8 * 300, False), (8 * 300, True), (10**6, False)]
)
def test_links_are_exact_near_threshold_and_in_large_clusters(
    spark, monkeypatch, block_cells, by_shuffle
):
    if by_shuffle:
        monkeypatch.setattr(
            similar_vectors.files,
            "qualified",
            lambda spark, path: f"only-for-spark://{path}",
        )
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=8) + rng.normal(0, 0.25, (400, 8))
    angles = np.cumsum(
        [math.acos(0.95 + 1e-12 * sign) for sign in (1, 1, -1, 1, -1, -1, 1)]
    )
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 6)])
    matrix = rng.permutation(
        np.vstack(
            [
                cluster,
                cluster[[0] * 200],
                3 * cluster[:5],
                chain,
                rng.normal(size=(1800, 8)),
            ]
        )
    )
    result_df = link_similar_vectors(
        make_embeddings(spark, enumerate(matrix.tolist())), block_cells=block_cells
    )
    assert sorted(result_df.collect()) == find_links_brute_force(matrix)


def test_linking_handles_edge_case_rows(spark):
    singletons = [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [0.0, 1.0],
    ]
    duplicates = [
        (20, [1.0]),
        (20, [1.0]),
        (21, [1e300, 0.0]),
        (22, [1e-310, 0.0, 0.0]),
        (22, None),
        (None, [1.0]),
    ]
    df = make_embeddings(spark, [*enumerate(singletons), *duplicates])
    expected = [(n, 0, n, True) for n in range(len(singletons))] + [
        (n, 2, 20, n == 20) for n in (20, 21, 22)
    ]
    assert sorted(link_similar_vectors(df).collect()) == expected
    assert link_similar_vectors(df.limit(0)).collect() == []


def test_near_duplicate_job_matches_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = find_links_brute_force(np.array([row["embedding"] for row in rows]), 0.4)
    assert (
        sorted(
            jobs.near_duplicate_embeddings(spark, sample_dir, threshold=0.4).collect()
        )
        == expected
    )
