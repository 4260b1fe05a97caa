"""Test the cleaning job's side outputs, and check record matching against a brute-force pairwise comparison."""

import json
import unicodedata
from collections import defaultdict
from itertools import combinations_with_replacement, product
from pathlib import Path

from forecourt.plans import cleaning, matching
from tests.support.plain import find_connected_components
from tests.support.tables import (
    assert_matches_sql_definition,
    assert_same_rows,
    run_sql_definition,
    get_final_plan,
    select_fields,
)


def build_retail_blocks(data_dir, *extra_keys):
    blocks = defaultdict(list)
    for record in run_sql_definition(data_dir, "normalized_records").to_pylist():
        if (
            record["site"] != "auction"
            and record["model_year"] is not None
            and record["prefecture"] is not None
        ):
            blocks[
                tuple(
                    record[name] for name in ("model_year", "prefecture", *extra_keys)
                )
            ].append(record)
    return blocks.values()


def test_cleaning_overwrites_output_and_quarantines_raw_values(
    spark, tiny_dir, awkward_dir, out_dir
):
    cleaning.clean_listings(spark, tiny_dir, out_dir)
    listings_df = cleaning.clean_listings(spark, awkward_dir, out_dir)
    assert_matches_sql_definition(
        spark.read.parquet(f"{out_dir}/cleaned/listings"), awkward_dir, "clean_listings"
    )

    raw_by_key = {
        (row["site"], row["record_id"]): row
        for row in run_sql_definition(awkward_dir, "merge_raw_sources").to_pylist()
    }
    reasons = run_sql_definition(awkward_dir, "rejected_records").to_pylist()
    rejected = [raw_by_key[row["site"], row["record_id"]] | row for row in reasons]
    assert_same_rows(spark.read.parquet(f"{out_dir}/quarantine/records"), rejected)
    report = json.loads(Path(out_dir, "reports/cleaning.json").read_text())
    assert report == {
        "n_listings": listings_df.count(),
        "required": 500,
        "passed": False,
    }


def test_normalization_avoids_python_udfs_and_prunes_columns(spark, tiny_dir):
    assert "Python" not in get_final_plan(cleaning.duplicate_groups(spark, tiny_dir))
    assert "title" not in get_final_plan(cleaning.normalize_dates(spark, tiny_dir))


def test_similar_titles(spark, data_dir):
    def tokenize_title(record):
        return set(unicodedata.normalize("NFKC", record["title"] or "").lower().split())

    expected = [
        {
            "portal_record_id": a["record_id"],
            "market_record_id": b["record_id"],
            "similarity": similarity,
        }
        for block in build_retail_blocks(data_dir, "mileage_km")
        for a, b in product(block, block)
        if (a["site"], b["site"]) == ("portal", "market")
        and a["mileage_km"] is not None
        and tokenize_title(a)
        if (
            similarity := len(tokenize_title(a) & tokenize_title(b))
            / len(tokenize_title(a) | tokenize_title(b))
        )
        >= 0.7
    ]
    assert expected
    assert_same_rows(matching.similar_title_matches(spark, data_dir), expected)


def test_vehicle_clusters(spark, data_dir):
    def get_record_key(record):
        return record["site"], record["record_id"]

    edges = [
        (get_record_key(record),) * 2
        for record in run_sql_definition(data_dir, "standardize_regions").to_pylist()
    ]
    for block in build_retail_blocks(data_dir, "inspection_date"):
        for a, b in combinations_with_replacement(block, 2):
            match_fields = select_fields(a, "title", "price_yen", "mileage_km")
            if (
                sum(
                    value is not None and value == b[name]
                    for name, value in match_fields.items()
                )
                >= 2
            ):
                edges.append((get_record_key(a), get_record_key(b)))

    expected = []
    for members in find_connected_components(edges):
        canonical_key = min(
            members, key=lambda member: (member[0] != "portal", member[1])
        )
        cluster = {
            "cluster_site": canonical_key[0],
            "cluster_record_id": canonical_key[1],
            "cluster_size": len(members),
        }
        expected += [
            {"site": site, "record_id": record_id} | cluster
            for site, record_id in members
        ]
    assert_same_rows(matching.vehicle_clusters(spark, data_dir), expected)
