"""Test near-duplicate document detection against brute-force pairwise Jaccard similarity."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from forecourt.llm import crowds, jobs, near_duplicates
from forecourt.llm.forest import LSHForest
from forecourt.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from forecourt.llm.shingles import shingle_set
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents,
    generate_text,
    table,
    make_vocabulary,
    with_conflicting_columns,
)
from tests.support.tables import read_rows, settings

WORDS = make_vocabulary(3000)


def reference_shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def group_duplicates_brute_force(texts):
    shingle_sets = {doc_id: reference_shingles(text) for doc_id, text in texts}

    def is_similar(a, b):
        n_shared = len(a & b)
        return n_shared and 100 * n_shared >= 75 * (len(a) + len(b) - n_shared)

    components = find_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    )


def collect_duplicate_groups(docs_df, **options):
    return sorted(group_near_duplicates(docs_df, **options).drop("n_rows").collect())


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            WORDS[:3] + WORDS, k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate dense clusters with and without their source text, a chain of edits, and texts sharing boilerplate."""
    rng = random.Random(1)
    source_a, source_b, boilerplate = (generate_text(rng, WORDS, 120) for _ in range(3))
    texts = [source_a] + [
        apply_random_edits(rng, text, rng.randint(1, 9))
        for text in (source_a, source_b)
        for _ in range(250)
    ]
    texts += [source_a[: rng.randint(400, 1000)] for _ in range(40)] + [
        generate_text(rng, WORDS, 100)
    ]
    for _ in range(100):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [
        f"{boilerplate} {generate_text(rng, WORDS, rng.randint(10, 60))}"
        for _ in range(200)
    ] + [source_a] * 300
    rng.shuffle(texts)
    return texts


def test_threshold_boundary_and_tokenization_rules(spark):
    words = WORDS[:104]
    texts = [
        " ".join(words),
        " ".join(words[:79]),
        " ".join(WORDS[200:304]),
        " ".join(WORDS[200:278]),
    ]
    texts += [
        "One  TWO\x0bthree",
        "one two three\n",
        "one two",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "x " * 5,
        "x " * 50,
    ]
    groups = collect_duplicate_groups(make_documents(spark, texts))
    assert groups == group_duplicates_brute_force(enumerate(texts))
    assert [row.component_id for row in groups] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
    ]


@pytest.mark.parametrize("n_partitions, merge", [(4, "true"), (23, "false")])
def test_finds_all_duplicates_in_dense_clusters_and_across_partitions(
    spark, n_partitions, merge
):
    texts = make_near_duplicate_texts()
    spark_conf = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": merge,
    }
    with settings(spark, spark_conf):
        assert collect_duplicate_groups(
            make_documents(spark, texts)
        ) == group_duplicates_brute_force(enumerate(texts))


def test_templated_pages_are_compared_in_tiled_rounds_with_few_repeated_pairs(
    spark, monkeypatch
):
    rng, pairs_by_round = random.Random(3), []
    texts = [
        " ".join(WORDS[n + 1000 * (n % 10 == 5) * rng.randrange(2)] for n in range(400))
        for _ in range(1000)
    ]

    def record_pairs(turn, threshold):
        pairs_df = crowds.pairs_of_turn(turn, threshold)
        pairs_by_round.append([frozenset(pair) for pair in pairs_df.collect()])
        return pairs_df

    monkeypatch.setattr(crowds, "TILE_SIDE", 100)
    monkeypatch.setattr(near_duplicates, "pairs_of_turn", record_pairs)
    assert collect_duplicate_groups(
        make_documents(spark, texts)
    ) == group_duplicates_brute_force(enumerate(texts))
    pairs = sum(pairs_by_round, [])
    assert len(pairs_by_round) > 1 and len(pairs) < 1.05 * len(set(pairs)) < 5 * len(
        texts
    )


def test_lsh_forest_finds_isolated_pairs_and_limits_candidates_in_dense_clusters(spark):
    rng, forest = random.Random(2), LSHForest()
    originals = [generate_text(rng, WORDS, 104) for _ in range(200)]
    texts = originals + [" ".join(text.split()[:79]) for text in originals[1:]]
    texts += [f"{originals[0]} {word}" for word in WORDS[:1000]]
    shingle_sets = [shingle_set(text.encode(), 5) for text in texts]
    sketches = [
        (doc_id, len(shingles), forest.signature(shingles).tolist())
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    sketches = table(spark, sketches, "id long, n long, signature array<long>")
    pairs = forest.candidates(sketches, Fraction(3, 4)).collect()
    assert {(n, n + 199) for n in range(1, 200)} <= {
        tuple(sorted(pair)) for pair in pairs
    }
    assert set(range(399, 1399)) <= {a for a, b in pairs if a == b}
    assert (
        len(pairs) < 6 * len(texts) and max(Counter(a for a, _ in pairs).values()) < 20
    )


def test_handles_edge_case_rows(spark):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, start=-20),
        (2**62, EDGE_CASE_TEXTS[-1] + "the end"),
    ]
    rows = [*texts, texts[0], texts[11], (None, "no id")]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "kept"
    )
    groups_df = group_near_duplicates(docs_df)
    expected = group_duplicates_brute_force(texts)
    assert sorted(groups_df.drop("n_rows").collect()) == expected

    deduplicated_df = drop_near_duplicates(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [doc_id for doc_id, *_, is_kept in expected if is_kept]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, *expected_ids]
    )


def test_handles_empty_input(spark):
    assert collect_duplicate_groups(make_documents(spark, [])) == []


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    assert sorted(
        jobs.near_duplicate_documents(spark, sample_dir).collect()
    ) == group_duplicates_brute_force(texts)
