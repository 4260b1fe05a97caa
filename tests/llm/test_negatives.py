"""Tests for R-tree hard negative mining, compared with brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt.llm import jobs
from forecourt.llm.negatives import mine_hard_negatives
from forecourt.llm.rtree import LEAF_SIZE, ProbeBatch, RTree, packed_order
from tests.llm.support import table, with_conflicting_columns
from tests.support.tables import read_rows


def make_labelled_embeddings(spark, rows):
    rows = table(spark, rows, "vec_id long, embedding array<double>, kind int")
    return with_conflicting_columns(
        rows, "score", "rank", "tree", "wave", "is_anchor", "anchor_id"
    )


def collect_mined_negatives(spark, rows, every, **options):
    negatives_df = mine_hard_negatives(
        make_labelled_embeddings(spark, rows),
        F.col("vec_id") % every == 0,
        label="kind",
        **options,
    )
    return sorted(negatives_df.collect())


def find_triples_brute_force(rows, every, scale=256):
    rows = [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in sorted(rows)
    ]
    for anchor_id, anchor_vector, anchor_label in (
        row for row in rows if row[0] % every == 0
    ):
        candidates = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in rows
        ]
        candidates.sort(key=lambda c: (-c[0], c[1]))
        for positive_score, positive_id, _ in [
            c for c in candidates if c[2] == anchor_label and c[1] != anchor_id
        ][:5]:
            negatives = [
                c
                for c in candidates
                if c[2] != anchor_label
                and 30 * positive_score <= 100 * c[0] <= 90 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negatives[:10], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


@pytest.fixture(scope="module")
def tree():
    rng = np.random.default_rng(1)
    labels = rng.integers(3, size=60_000)
    points = rng.integers(-999, 1000, (60_000, 2)).astype(float)
    order = packed_order(labels, points)
    assert sorted(order) == list(range(60_000))
    return RTree(order, labels[order], points[order])


def test_leaf_bounding_boxes_are_tight_and_bound_scores(tree):
    leaves = tree.levels[0]
    vectors = tree.points[::5000]
    lower, upper = (
        bound.repeat(LEAF_SIZE, axis=1)[:, : len(tree.ids)]
        for bound in leaves.score_intervals(vectors)
    )
    assert (
        (lower <= vectors @ tree.points.T) & (vectors @ tree.points.T <= upper)
    ).all()
    assert (leaves.high - leaves.low).prod(axis=1).sum() < 5 * 2000**2
    assert (leaves.low_label == leaves.high_label).mean() > 0.95


@pytest.mark.parametrize(
    "window, same_label", [((-math.inf, math.inf), True), ((-50_000, 20_000), False)]
)
def test_search_prunes_most_nodes_and_returns_exact_top_k(tree, window, same_label):
    ids = tree.ids[::1500]
    labels = tree.labels[::1500]
    vectors = tree.points[::1500]
    probes = ProbeBatch(
        ids, labels, vectors, np.array([window] * len(ids)), 10, same_label
    )
    probes.search(tree)
    for probe_id, label, scores, neighbor_ids in zip(
        ids, labels, vectors @ tree.points.T, probes.ids
    ):
        mask = (
            ((tree.labels == label) == same_label)
            & (tree.ids != probe_id)
            & (scores == scores.clip(*window))
        )
        assert (
            neighbor_ids.tolist()
            == tree.ids[mask][np.lexsort((tree.ids[mask], -scores[mask]))[:10]].tolist()
        )
    assert probes.n_scored < 0.15 * len(ids) * len(tree.ids)


@pytest.mark.parametrize(
    "largest, width, block_cells", [(2, 3, 450), (40, 33, 10**6), (2**27, 5, 4000)]
)
def test_triples_match_brute_force_with_ties_skew_and_multiple_passes(
    spark, largest, width, block_cells
):
    rng = np.random.default_rng(width)
    matrix = rng.integers(-largest, largest + 1, (2400, width)).astype(float)
    labels = rng.integers(-2, 9, 2400)
    matrix[::3], labels[::3] = matrix[0], 0
    rows = list(zip(range(-1200, 1200), matrix.tolist(), labels.tolist()))
    expected = sorted(find_triples_brute_force(rows, 50, scale=1))
    assert (
        expected
        and collect_mined_negatives(spark, rows, 50, scale=1, block_cells=block_cells)
        == expected
    )


def test_score_window_bounds_are_inclusive(spark):
    scores = [29.0, 30.0, 90.0, 91.0, 0.0, -5.0]
    rows = [(0, [1.0], 1), (1, [100.0], 1), (2, [0.0], 1), (3, [-10.0], 1)]
    rows += [(10 + n, [score], 2) for n, score in enumerate(scores)]
    assert collect_mined_negatives(spark, rows, 100, scale=1) == [
        (0, 1, 1, 12, 100, 90),
        (0, 1, 2, 11, 100, 30),
        (0, 2, 1, 14, 0, 0),
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, -0.001], 1),
        (1, [1.0], 1),
        (2, [0.5, 0.1, 9.0], 2),
        (3, [], 2),
        (4, [0.0], 3),
        (5, [3e38], 3),
    ]
    invalid_vectors = [None, [0.5, None], [math.nan], [math.inf]]
    invalid_rows = [
        *((10 + n, vector, 2) for n, vector in enumerate(invalid_vectors)),
        (20, [0.5], None),
        (None, [0.5], 2),
    ]
    duplicate_rows = [valid_rows[1], (2, [0.4], 1)]
    assert collect_mined_negatives(
        spark, valid_rows + invalid_rows + duplicate_rows, 2
    ) == sorted(find_triples_brute_force(valid_rows, 2))
    assert (
        collect_mined_negatives(spark, invalid_rows, 1)
        == collect_mined_negatives(spark, valid_rows[1:], 100)
        == []
    )


def test_int64_overflow_raises_only_for_returned_scores(spark):
    rows = [
        (0, [1.0], 1),
        (1, [1e30], 1),
        (2, [-1e30], 1),
        (3, [1.0], 1),
        (4, [0.5], 2),
        (5, [1e35], 2),
    ]
    assert collect_mined_negatives(spark, rows, 100) == [(0, 3, 1, 4, 65_536, 32_768)]
    with pytest.raises(PySparkException, match="64 bits"):
        collect_mined_negatives(spark, [*rows, (6, [5e29], 2)], 100)


def test_hard_negatives_job_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_rows(sample_dir, "embeddings")
    ]
    assert sorted(jobs.hard_negatives(spark, sample_dir).collect()) == sorted(
        find_triples_brute_force(rows, 100)
    )
