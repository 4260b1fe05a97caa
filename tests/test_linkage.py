"""Tests for probabilistic record linkage, checked against a brute-force pairwise comparison."""

import json
import random
from pathlib import Path

import numpy as np
import pytest

from forecourt.operators.linkage import link_records
from forecourt.plans import matching
from forecourt.session import create_small_df
from forecourt.sources.schemas import BIGINT, BOOLEAN, DOUBLE, INT, schema
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    read_rows,
    to_rows,
    write_tables,
)
from tests.support.work import measured

FIELDS = (
    "title",
    "model_year",
    "mileage_km",
    "price_yen",
    "inspection_date",
    "prefecture",
)


def find_links_brute_force(left, right):
    """Link two {id: values} dicts. Return (right id, candidate count, best left id, probability) rows and the weights."""
    codes = {None: np.nan}
    left_ids = sorted(left)
    sides = (left, right)
    a, b = (
        np.array(
            [[codes.setdefault(x, len(codes)) for x in side[n]] for n in sorted(side)]
        )
        for side in sides
    )
    agrees = b[:, None] == a
    is_compared = ~np.isnan(b)[:, None] & ~np.isnan(a)
    u = (agrees.sum(axis=(0, 1)) + 1) / (is_compared.sum(axis=(0, 1)) + 2)
    right_idx, left_idx = np.nonzero(agrees.sum(axis=2) >= 4)
    agrees, is_compared, probs = (
        agrees[right_idx, left_idx],
        is_compared[right_idx, left_idx],
        np.ones(len(right_idx)),
    )
    for _ in range(10):
        m = (probs @ agrees + 1) / (probs @ is_compared + 2)
        prior = (probs.sum() + 1) / (len(a) * len(b) + 2)
        odds = (
            prior
            / (1 - prior)
            * np.where(agrees, m / u, np.where(is_compared, (1 - m) / (1 - u), 1)).prod(
                axis=1
            )
        )
        probs = odds / (1 + odds)

    def select_best_match(pairs):
        best = len(pairs) and pairs[odds[pairs].argmax()]
        return (
            (len(pairs), left_ids[left_idx[best]], probs[best].item())
            if len(pairs)
            else (0, None, None)
        )

    return [
        (right_id, *select_best_match(np.flatnonzero(right_idx == n)))
        for n, right_id in enumerate(sorted(right))
    ], (prior, m, u)


def test_links_and_weights_match_brute_force(spark, data_dir, out_dir):
    records = to_rows(run_sql_definition(data_dir, "normalized_records"))
    sides = (
        {
            record["record_id"]: [record[name] for name in FIELDS]
            for record in records
            if record["site"] == site
        }
        for site in ("portal", "market")
    )
    expected, (prior, m, u) = find_links_brute_force(*sides)
    links_df = matching.link_retail_records(spark, data_dir, out_dir)
    assert_same_rows(
        links_df,
        [dict(zip(links_df.columns, (*row, (row[3] or 0) >= 0.5))) for row in expected],
    )
    report = json.loads(Path(out_dir, "reports/linkage_weights.json").read_text())
    weights = [
        report["prior"],
        *(report["fields"][name][key] for key in "mu" for name in FIELDS),
    ]
    assert weights == pytest.approx([prior, *m, *u])


def test_links_known_matches_despite_one_missing_and_one_corrupted_field(
    spark, sample_dir, tmp_path
):
    rng = random.Random(1)
    prefectures = read_rows(sample_dir, "prefectures")

    def make_random_car():
        numeric_fields = {
            "model_year": rng.randint(2012, 2024),
            "mileage_km": rng.randrange(150) * 1e3,
        }
        text_fields = {
            "inspection": f"2026{rng.randint(1, 12):02}",
            "region_text": rng.choice(prefectures)["prefecture"],
        }
        offer = {
            "title": f"model {int(rng.paretovariate(0.7))}",
            "total_price": rng.randrange(500, 3000) / 10,
        }
        return offer | numeric_fields | text_fields

    def make_noisy_copy(original):
        missing, corrupted = rng.sample(list(original), 2)
        return original | {
            missing: "" if missing == "region_text" else None,
            corrupted: make_random_car()[corrupted],
        }

    portal = [make_random_car() for _ in range(3000)]
    market = [
        *map(make_noisy_copy, portal[:500]),
        *(make_random_car() for _ in range(500)),
    ]
    market = [
        record | {"model_year": record["model_year"] and f"{record['model_year']}年"}
        for record in market
    ]
    tables = {"portal_records": portal, "market_records": market}
    tables = {
        name: [record | {"record_id": n} for n, record in enumerate(rows)]
        for name, rows in tables.items()
    }
    links_df = matching.link_retail_records(
        spark, write_tables(tmp_path, prefectures=prefectures, **tables)
    ).where("is_link")
    is_true_match = [
        row.portal_record_id == row.market_record_id < 500 for row in links_df.collect()
    ]
    assert sum(is_true_match) >= 0.9 * max(500, len(is_true_match))


def test_finds_lowest_id_per_agreement_pattern_with_negative_agreement_weights(spark):
    rng = random.Random(1)
    input_schema = schema(id=BIGINT, **dict.fromkeys("abcdef", INT))
    filler_rows = [
        [None] * 4 + [0, 0]
    ] * 300  # Not candidates, but they inflate chance agreement (u) on the last two fields
    tail_values = [0, 1, 2, 3, None]
    sides = [
        [[rng.randrange(3)] * 4 + rng.choices(tail_values, k=2) for _ in range(60)]
        + filler_rows
        for _ in range(2)
    ]
    left_df, right_df = (
        create_small_df(
            spark, [(n, *values) for n, values in enumerate(side)] * 2, input_schema
        )
        for side in sides
    )
    links_df, weights = link_records(left_df, right_df, "abcdef", 4)
    assert weights.m[4] < weights.u[4] and weights.m[5] < weights.u[5]
    expected, _ = find_links_brute_force(*(dict(enumerate(side)) for side in sides))
    assert_same_rows(links_df, [dict(zip(links_df.columns, row)) for row in expected])

    assert {
        row[1:]
        for row in link_records(left_df.limit(0), right_df, "abcdef", 4)[0].collect()
    } == {(0, None, None)}
    assert link_records(left_df, right_df.limit(0), "abcdef", 4)[0].collect() == []


def test_counts_candidates_in_skewed_block_without_materializing_pairs(spark, tmp_path):
    records_df = spark.range(30_000).selectExpr(
        "id", "id AS f", *(f"if(id % 3 = 0, 0, id) AS {name}" for name in "abcde")
    )
    with measured(spark, tmp_path / "events") as metrics:
        links = to_rows(link_records(records_df, records_df, "abcdef", 4)[0])
    assert sum(row["n_candidates"] for row in links) == 10_000**2 + 20_000
    assert all(row["left_id"] == row["right_id"] for row in links)
    assert (
        metrics["rows_shuffled"] < 4 * 22 * 60_000
    )  # Each record is in 22 blocks, each shuffled a few times


def test_merge_fills_portal_nulls_from_linked_records(spark, tmp_path, out_dir):
    portal = [
        {"record_id": 1, "title": "a", "total_price": 100.0},
        {"record_id": 2, "title": "b"},
    ]
    market = [
        {"record_id": 1, "title": "a", "mileage_km": 1000.0, "model_year": "2019年"},
        {"record_id": 2, "title": "a", "mileage_km": 2000.0, "total_price": 90.0},
        {"record_id": 3, "mileage_km": 3000.0},
        {"record_id": 4, "title": "b"},
    ]
    input_dir = write_tables(
        tmp_path, portal_records=portal * 2, market_records=market * 2, prefectures=[]
    )
    links_schema = schema(
        market_record_id=BIGINT,
        portal_record_id=BIGINT,
        match_probability=DOUBLE,
        is_link=BOOLEAN,
    )
    links = [
        (1, 1, 0.6, True),
        (2, 1, 0.9, True),
        (3, 1, 0.9, True),
        (4, 2, 0.1, False),
    ]
    create_small_df(spark, links, links_schema).write.parquet(f"{out_dir}/links/retail")
    merged_df = matching.merge_linked_records(spark, input_dir, links_dir=out_dir).drop(
        "prefecture", "inspection_date"
    )
    assert sorted(merged_df.collect()) == [
        ("market", 4, None, "b", None, None, 0, [], []),
        (
            "portal",
            1,
            2019,
            "a",
            1_000_000,
            2000,
            3,
            ["model_year", "mileage_km"],
            ["price_yen", "mileage_km"],
        ),
        ("portal", 2, None, "b", None, None, 0, [], []),
    ]
