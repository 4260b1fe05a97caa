"""Hand-computed examples covering ties, nulls and boundary values for each job."""

import json
import math
from datetime import date, datetime
from pathlib import Path

import pytest

from forecourt.cli import JOBS
from forecourt.sources.schemas import TABLE_SCHEMAS
from tests.support.tables import assert_same_rows, write_tables

JAN, FEB, APR = (date(2025, month, 1) for month in (1, 2, 4))


def day(day_of_month, month=1, hour=0):
    return datetime(2025, month, day_of_month, hour)


def rows(columns, *values, **shared):
    return [shared | dict(zip(columns.split(), row, strict=True)) for row in values]


def make_records(columns, *values, **shared):
    """Build rows with `record_id` starting at 1, and append a duplicate of the first row."""
    records = [
        {"record_id": n} | row
        for n, row in enumerate(rows(columns, *values, **shared), start=1)
    ]
    return records + records[:1]


def cars(columns, *values, **shared):
    defaults = {"model_year": 2020, "mileage_km": 0, "total_price_yen": 100}
    return [
        {"car_id": n} | row
        for n, row in enumerate(rows(columns, *values, **defaults | shared), start=1)
    ]


def prices(*values):
    observations = rows("car_id observed_at total_price_yen", *values, site="portal")
    return [{"price_id": n} | row for n, row in enumerate(observations, start=1)]


MAKERS = rows("spelling maker", ("Ao", "A"), ("Aoba", "B"), ("AOBA", "C"))
PREFECTURES = rows(
    "prefecture short_name area_name", ("東県", "東", "x"), ("東山県", "東山", "y")
)


@pytest.fixture
def check(spark, tmp_path):
    """Run a job on the given tables (all others are empty) and compare the selected columns with the expected rows."""

    def assert_job_output(job, tables, columns, *expected, where="true", **options):
        input_dir = write_tables(
            tmp_path / job, **dict.fromkeys(TABLE_SCHEMAS, []) | tables
        )
        result_df = JOBS[job](spark, input_dir, **options).where(where)
        assert_same_rows(result_df.select(*columns.split()), rows(columns, *expected))

    return assert_job_output


def test_pages_to_refetch(check):
    runs = rows(
        "run_id site page_count",
        (1, "portal", 5),
        (2, "auction", 1),
        (3, "other", 9),
        base_url="u",
    )
    pages = rows(
        "run_id page_no http_status",
        (1, 1, 200),
        (1, 2, 404),
        (1, 2, 404),
        (1, 3, None),
        (1, 5, 500),
    )
    check(
        "pages_to_refetch",
        {"crawl_runs": runs, "landed_pages": pages},
        "run_id page_no reason http_status stops_run",
        (1, 2, "http_error", 404, True),
        (1, 3, "no_response", None, False),
        (1, 4, "missing", None, False),
        (2, 1, "missing", None, False),
    )


def test_merge_raw_sources_preserves_values(check):
    tables = {
        "portal_records": make_records(
            "title model_year", (" a ", 2020), (" a ", 2020), scraped_at=day(1)
        ),
        "auction_records": make_records(
            "title model_year maker", ("", "H30", "m"), scraped_at=day(1)
        ),
    }
    expected = [
        ("portal", 1, " a ", "2020", None),
        ("portal", 2, " a ", "2020", None),
        ("auction", 1, "", "H30", "m"),
    ]
    check(
        "merge_raw_sources", tables, "site record_id title model_year maker", *expected
    )


def test_amounts_are_truncated_toward_zero(check):
    tables = {
        "portal_records": make_records(
            "total_price mileage_km",
            (0.57, 11399.9),
            (math.nan, -1.9),
            (1e16, math.inf),
        ),
        "auction_records": make_records(
            "price_low price_high", (15.0, 12.0), (None, 3.0)
        ),
    }
    check(
        "normalize_amounts",
        tables,
        "record_id price_yen price_high_yen mileage_km",
        (1, 5699, None, 11399),
        (2, None, None, -1),
        (3, None, None, None),
        (1, 120_000, 150_000, None),
        (2, 30_000, 30_000, None),
    )


def test_normalize_specs(check):
    raw_specs = [
        (" 有り", "cvt/at", "1,500cc"),
        ("無", "フロア6at", "０．６６０５Ｌ"),
        ("あり!", "ＡＴ", "9999999l"),
        (None, " ", ""),
    ]
    check(
        "normalize_specs",
        {
            "portal_records": make_records(
                "accident_history transmission displacement", *raw_specs
            )
        },
        "accident_history transmission displacement_cc",
        (True, "CVT", 1500),
        (False, "AT", 661),
        (None, "ＡＴ", None),
        (None, "", None),
    )


def test_regions_use_longest_prefix_match(check):
    records = make_records(
        "region_text", ["東山県\u3000 本町 "], ["東川市"], ["東山"], ["北 東県"], [None]
    )
    expected = [
        ("東山県", "本町"),
        ("東県", "川市"),
        ("東山県", None),
        (None, None),
        (None, None),
    ]
    check(
        "standardize_regions",
        {"market_records": records, "prefectures": PREFECTURES},
        "prefecture city",
        *expected,
    )


def test_maker_lookup_prefers_longest_then_lexicographically_first_spelling(check):
    tables = {
        "portal_records": make_records(
            "title", [" aoba  X"], ["AOX"], ["X Aoba"], ["\u3000"]
        ),
        "auction_records": make_records("title maker", ("Aoba", " New  Co")),
        "makers": MAKERS,
    }
    expected = [
        ("aoba X", "C"),
        ("AOX", "A"),
        ("X Aoba", None),
        (None, None),
        ("Aoba", "New Co"),
    ]
    check("normalize_names", tables, "title maker", *expected)


def test_model_name_lookup_prefers_leftmost_then_longest_match(check):
    titles = [
        "Mina Cross G",
        "Mina Crossing",
        "Ao new Tsu Mina Cross",
        "AobaNova G",
        "Aoba",
        "xMina",
        None,
    ]
    stored = [
        ("Mina", "Q"),
        ("Mina", "P"),
        ("Mina", None),
        ("Mina", None),
        (" Mina  Cross", None),
        ("Tsu", "R"),
    ]
    tables = {
        "portal_records": make_records("title", *zip(titles)),
        "auction_records": make_records("title maker", ("Mina G", "m"), ("Tsu", "")),
        "cars": cars("model_name maker", *stored),
        "makers": MAKERS,
    }
    check(
        "resolve_model_names",
        tables,
        "record_id maker model_name is_known",
        (1, None, "Mina Cross", True),
        (2, "P", "Mina", True),
        (3, "A", "Tsu", True),
        (4, "C", "Nova", False),
        (5, "C", None, False),
        (6, None, None, False),
        (7, None, None, False),
        (1, "m", "Mina G", False),
        (2, "R", "Tsu", True),
    )


def test_unparsed_values_excludes_blank_strings(check):
    tables = {
        "portal_records": make_records(
            "transmission inspection", ("DCT", " "), ("DCT", "202513"), ("AT", "202512")
        ),
        "auction_records": make_records("model_year", ["H30"], ["?"]),
    }
    expected = [
        ("transmission", "DCT", 2, 1),
        ("inspection", "202513", 1, 2),
        ("model_year", "?", 1, 2),
    ]
    check(
        "unparsed_values",
        tables,
        "field_name raw_text n_records example_record_id",
        *expected,
    )


def test_rejected_records_list_every_failed_rule(check):
    values = [
        (" ", None, None, None),
        ("a", 10_000.0, 2027, -1.0),
        ("a", 0.0001, 1950, -0.9),
        ("a", 9999.0, 2026, 0.0),
    ]
    check(
        "rejected_records",
        {
            "portal_records": make_records(
                "title total_price model_year mileage_km", *values
            )
        },
        "record_id reasons",
        (1, ["no_title", "no_price", "no_year", "no_mileage"]),
        (2, ["price_out_of_range", "year_out_of_range", "negative_mileage"]),
    )


def test_missing_rate_check_fails_at_exactly_five_percent(check):
    records = make_records(
        "title",
        [" "],
        *[["a"]] * 19,
        total_price=0.0,
        model_year=9999,
        scraped_at=day(1),
    )
    expected = [
        ("title", 1, False),
        ("price_yen", 0, True),
        ("model_year", 0, True),
        ("mileage_km", 20, False),
    ]
    check(
        "missing_rates",
        {"portal_records": records},
        "field_name n_missing passed",
        *expected,
    )


def test_lot_deduplication_is_null_safe_and_nan_safe(check):
    lots = [("a", 1, day(2)), ("a", 1, day(1)), ("a", 2, day(3)), ("a ", 2, day(3))]
    check(
        "drop_refetched_lots",
        {
            "auction_records": make_records(
                "title file_id scraped_at", *lots, price_low=math.nan
            )
        },
        "record_id n_copies n_files first_scraped_at last_scraped_at",
        (1, 3, 2, day(1), day(3)),
        (4, 1, 1, day(3), day(3)),
    )


def test_lots_match_offers_within_price_range_and_mileage_band(check):
    lot = {"maker": "Ao", "title": "M", "model_year": "2020", "mileage_km": 10_000.0}
    price_ranges = [(10.0, 20.0), (10.0, 20.0), (30.0, 20.0), (None, None)]
    offer_cols = "title mileage_km base_price"
    unmatched = [
        ("Ao M", 20_000.0, 10.0),
        ("Ao MX", 10_000.0, 10.0),
        ("Ao M", 10_000.0, 9.9),
        ("Ao M", 10_000.0, None),
    ]
    tables = {
        "auction_records": make_records("price_low price_high", *price_ranges, **lot),
        "portal_records": make_records(
            offer_cols,
            ("Ao M G", 19_999.0, 20.0),
            ("Ao M M", 1e4, 10.0),
            *unmatched,
            model_year=2020,
        ),
        "market_records": make_records(
            offer_cols, ("Ao M", 10_000.0, 10.0), model_year="令和2年"
        ),
        "makers": MAKERS,
    }
    check(
        "match_lots_to_retail",
        tables,
        "lot_record_id n_matches match_site match_record_id match_price_yen",
        (1, 3, "portal", 2, 100_000),
        (3, 1, "portal", 1, 200_000),
        (4, 0, None, None, None),
    )


def test_split_boundaries_are_buckets_70_and_85(check):
    expected = [
        (10, 0, "train", 0),
        (84, 69, "train", 4),
        (105, 70, "validation", None),
    ]
    expected += [(31, 84, "validation", None), (98, 85, "test", None)]
    car_rows = rows("car_id", *(row[:1] for row in expected))
    check(
        "split_and_folds",
        {"cars": car_rows},
        "car_id split_bucket split_name fold",
        *expected,
    )


def test_depreciation_is_fitted_on_usable_training_cars_only(check):
    # Cars 1 to 6 are in the train split, and car 7 is held out.
    values = [
        ("m", 2025, 1000),
        ("m", 2023, 640),
        ("m", 2020, 0),
        ("n", 2020, 1),
        ("n", 2020, 2),
        (None, 2020, 1),
    ]
    car_rows = cars(
        "model_name model_year total_price_yen", *values, ("m", 2000, 9999), maker="A"
    )
    expected = [
        (1, 2, 0.2),
        (2, 2, 0.2),
        (3, 2, 0.2),
        (4, 2, None),
        (5, 2, None),
        (6, 0, None),
        (7, 2, 0.2),
    ]
    check(
        "depreciation_rates",
        {"cars": car_rows},
        "car_id n_basis depreciation_rate",
        *expected,
    )


def test_correlations_use_pairwise_complete_rows(check):
    values = [(2020, 1, 660, False), (2021, 3, 660, None), (2022, 2, None, None)]
    check(
        "feature_correlations",
        {
            "cars": cars(
                "model_year mileage_km displacement_cc accident_history", *values
            )
        },
        "feature_b n_cars correlation is_redundant",
        ("car_age", 3, -1.0, True),
        ("mileage_km", 3, 0.5, False),
        ("displacement_cc", 2, None, False),
        ("accident_history", 1, None, False),
        where="feature_a = 'model_year' AND feature_b RLIKE '(_age|_km|_cc|_history)$'",
    )


def test_linear_fit_requires_ten_cars_and_a_unique_solution(check):
    values = [
        ("exact", 2025 - n % 2, 10_000 * (n % 3), 1024 // 2 ** (n % 2) // 4 ** (n % 3))
        for n in range(10)
    ]
    values += [("collinear", 2025 - n, 10_000 * n, 5 + n) for n in range(10)] + [
        ("few", 2020, 0, 5)
    ] * 9
    check(
        "linear_fit_per_car_model",
        {
            "cars": cars(
                "model_name model_year mileage_km total_price_yen", *values, maker="A"
            )
        },
        "model_name intercept age_coefficient mileage_coefficient r2",
        ("exact", math.log(1024), -math.log(2), -math.log(4), 1.0),
        ("collinear", None, None, None, None),
    )


def test_imputation_values_are_fitted_on_train_split_and_saved(check, out_dir):
    values = [(1000, "b"), (2000, "a"), *[(None, None)] * 4, (9000, "b")]
    tables = {"cars": cars("displacement_cc color", *values)}
    columns = "displacement_cc color n_filled"
    check(
        "fill_missing_values",
        tables,
        columns,
        (1500.0, "a", 2),
        where="car_id = 3",
        out_dir=out_dir,
    )
    fill_values = json.loads(Path(out_dir, "features/fill_values.json").read_text())
    assert fill_values == {
        "model_year": 2020,
        "mileage_km": 0,
        "displacement_cc": 1500,
        "color": "a",
    }


# Car 1 costs 100 from Jan 2 (the higher price_id breaks the tie) and 300 from Jan 5. Car 9 is no longer in `cars`.
SCORED_TABLES = {
    "cars": cars("maker mileage_km", ("A", 30_000)),
    "prices": prices(
        (1, day(2), 999),
        (1, day(2), 100),
        (1, day(3), 0),
        (1, day(5), 300),
        (9, day(1), 200),
    ),
    "predictions": rows(
        "prediction_id car_id estimator predicted_at predicted_yen lower_yen upper_yen",
        (1, 1, "a", day(1), 50, 0, 999),
        (2, 1, "a", day(2), 110, 100, 120),
        (3, 1, "a", day(5), 290, 280, 299),
        (4, 1, "b", day(4), 90, 101, 99),
        (5, 9, "c", day(1, month=2), 170, None, 500),
        model_version=1,
    ),
}


def test_actual_is_latest_valid_price_as_of_prediction_time(check):
    check(
        "predictions_with_actuals",
        SCORED_TABLES,
        "prediction_id actual_yen observed_at residual_yen maker",
        (1, None, None, None, "A"),
        (2, 100, day(2), -10, "A"),
        (3, 300, day(5), 10, "A"),
        (4, 100, day(2), 10, "A"),
        (5, 200, day(1), 30, None),
    )


def test_models_with_equal_rmse_share_a_rank(check):
    check(
        "evaluate_stored_models",
        SCORED_TABLES,
        "estimator n_predictions rmse mape r2 passes_gate rmse_rank",
        ("a", 2, 10.0, (10 / 100 + 10 / 300) / 2, 0.99, True, 1),
        ("b", 1, 10.0, 0.1, None, False, 1),
        ("c", 1, 30.0, 0.15, None, False, 3),
    )


def test_best_estimator_per_segment_breaks_ties_by_name(check):
    expected = [("A", 1, "a", 10.0, True), ("A", 1, "b", 10.0, False)]
    check(
        "error_by_segment",
        SCORED_TABLES,
        "maker mileage_band estimator mae is_best",
        *expected,
    )


def test_interval_bounds_are_inclusive(check):
    expected = [("a", JAN, 0, 1, 0.5, 19.5), ("b", JAN, 1, 0, 0.0, -2.0)]
    check(
        "interval_coverage",
        SCORED_TABLES,
        "estimator month_start n_below n_above coverage mean_width_yen",
        *expected,
    )


def test_predictions_are_sampled_in_hash_order(check):
    # The MD5 of "2" starts with c8, and that of "3" with ec.
    check(
        "predicted_vs_actual_sample",
        SCORED_TABLES,
        "prediction_id actual_yen",
        (2, 100),
        (4, 100),
        (5, 200),
        sample_size=1,
    )


def test_best_value_cars_uses_latest_prediction(check):
    predictions = [
        (1, 1, day(2), 150),
        (2, 1, day(1), 900),
        (3, 2, day(1), 900),
        (4, 2, day(1), 150),
        (5, 3, day(1), 101),
    ]
    predictions += [(6, 4, day(1), 100), (7, 5, day(1), 900)]
    tables = {
        "cars": cars("model_name", ["m"], ["m"], ["m"], ["n"], [None], maker="A"),
        "predictions": rows(
            "prediction_id car_id predicted_at predicted_yen", *predictions
        ),
    }
    check(
        "best_value_cars",
        tables,
        "car_id value_rank saving_yen",
        (1, 1, 50),
        (2, 2, 50),
        cars_per_model=2,
    )


def test_integrity_findings(check):
    tables = SCORED_TABLES | {
        "cars": cars("maker", ["A"], ["A"]),
        "prices": SCORED_TABLES["prices"] + prices((9, day(1), None)),
    }
    expected = [
        (1, "conflicting_prices", 1),
        (2, "no_price", 0),
        (2, "no_prediction", 0),
    ]
    expected += [(9, "orphan_prices", 2), (9, "orphan_predictions", 1)]
    check("store_integrity", tables, "car_id finding n_rows", *expected)


def test_reverted_price_starts_a_new_validity_period(check):
    first_seen = day(1, hour=23)
    tables = {
        "prices": prices(
            (1, first_seen, 5),
            (1, day(2), 0),
            (1, day(2), 5),
            (1, day(3), 4),
            (1, day(3), 5),
        )
    }
    check(
        "price_change_history",
        tables,
        "price_id total_price_yen previous_price_yen valid_from valid_to n_observations",
        (1, 5, None, first_seen, day(3), 2),
        (4, 4, 5, day(3), day(3), 1),
        (5, 5, 4, day(3), None, 1),
    )
    summary_cols = "n_observations first_price_yen last_price_yen min_price_yen n_changes n_cuts days_listed"
    check("price_summary_per_car", tables, summary_cols, (4, 5, 5, 4, 2, 1, 2))


def test_quality_gates(check):
    edge_cases = [
        (" ", 2020, 0),
        ("a  b", 2026, 0),
        (" a b", 1949, 0),
        ("A b", None, 0),
        ("c", None, -1),
    ]
    car_rows = cars(
        "title model_year mileage_km",
        *edge_cases,
        *((str(n), 1950, 0) for n in range(35)),
    )
    check(
        "quality_gates",
        {"cars": car_rows},
        "check_name n_failing passed",
        ("enough_rows", 460, False),
        ("missing_title", 1, True),
        ("missing_price", 0, True),
        ("missing_year", 2, False),
        ("missing_mileage", 0, True),
        ("price_range", 0, True),
        ("year_range", 1, False),
        ("mileage_range", 1, False),
        ("duplicates", 1, False),
    )


def test_profile_counts_empty_strings_and_interpolates_quartiles(check):
    check(
        "profile_cars",
        {
            "cars": cars(
                "color mileage_km displacement_cc",
                ("", -2, 660),
                ("", 0, None),
                (None, 2, None),
            )
        },
        "field_name n_values n_nulls n_distinct std_value p25",
        ("color", 2, 1, 1, None, None),
        ("mileage_km", 3, 0, 3, 2.0, -1.0),
        ("displacement_cc", 1, 2, 1, None, 660.0),
        where="field_name IN ('color', 'mileage_km', 'displacement_cc')",
    )


def test_national_median_includes_cars_with_unknown_prefecture(check):
    values = [
        ("東県", 10),
        ("東県", 10),
        ("東県", 30),
        ("東県", 70),
        (None, 50),
        ("?", 90),
    ]
    check(
        "price_by_prefecture",
        {
            "cars": cars("prefecture total_price_yen", *values),
            "prefectures": PREFECTURES,
        },
        "prefecture n_cars mean_price_yen median_price_yen price_index",
        ("東県", 4, 30.0, 20.0, 0.5),
        ("東山県", 0, None, None, None),
    )


def test_yearly_change_requires_consecutive_ages(check):
    check(
        "depreciation_curve",
        {
            "cars": cars(
                "model_year total_price_yen",
                (2026, 100),
                (2025, 70),
                (2025, 90),
                (2023, 40),
                maker="A",
            )
        },
        "car_age median_price_yen yearly_change retained_share",
        (-1, 100.0, None, 1.0),
        (0, 80.0, -0.2, 0.8),
        (2, 40.0, None, 0.4),
    )


def test_cube_includes_all_subtotals_and_grand_total(check):
    check(
        "mileage_transmission_cube",
        {
            "cars": cars(
                "mileage_km transmission total_price_yen",
                (100_000, "at", 10),
                (-1, None, 0),
            )
        },
        "mileage_label transmission_label car_share mean_price_yen",
        *(
            (band, transmission, 0.5, 10.0)
            for band, transmission in [
                ("100k+", "other"),
                ("100k+", "all"),
                ("all", "other"),
            ]
        ),
        *(
            (band, transmission, 0.5, None)
            for band, transmission in [
                ("unknown", "unknown"),
                ("unknown", "all"),
                ("all", "unknown"),
            ]
        ),
        ("all", "all", 1.0, 10.0),
    )


def test_spread_compares_auction_midpoints_with_retail_base_prices(check):
    price_ranges = [(1.0, 3.0), (1.0, 3.0), (4.0, None), (0.0, 0.0)]
    tables = {
        "auction_records": make_records(
            "price_low price_high",
            *price_ranges,
            maker="Ao",
            title="m",
            model_year="R2",
        ),
        "cars": cars(
            "model_name base_price_yen", ("m", 45_000), ("m", None), ("n", 1), maker="A"
        ),
        "makers": MAKERS,
    }
    check(
        "auction_retail_spread",
        tables,
        "n_lots n_cars auction_median_yen retail_ratio",
        (2, 1, 3e4, 1.5),
    )


def test_monthly_trend_deduplicates_cars_and_compares_only_consecutive_months(check):
    observations = [
        (1, day(9), 999),
        (1, day(9), 100),
        (2, day(1), 300),
        (1, day(1, 2), 90),
        (1, day(2, 2), 0),
    ]
    observations += [(2, day(1, 4), 200), (3, day(1), 5), (4, day(1), 5)]
    check(
        "monthly_price_trend",
        {"cars": cars("maker", ["A"], ["A"], [None]), "prices": prices(*observations)},
        "month_start n_cars median_price_yen n_continuing same_car_ratio",
        (JAN, 2, 200.0, 0, None),
        (FEB, 1, 90.0, 1, 0.9),
        (APR, 1, 200.0, 0, None),
    )
