"""Tests that approximate reports stay within their error bounds and that reports handle extreme values."""

from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean

from forecourt.plans import evaluation, reports
from tests.support.tables import (
    run_sql_definition,
    get_final_plan,
    read_rows,
    write_tables,
)


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    prices_by_site_week = defaultdict(list)
    for row in run_sql_definition(data_dir, "plausible_prices").to_pylist():
        day = row["observed_at"].date()
        prices_by_site_week[row["site"], day - timedelta(day.weekday())].append(
            row["total_price_yen"]
        )
    for site, week_start, n_observations, *quantiles in reports.approx_price_quantiles(
        spark, data_dir
    ).collect():
        prices = prices_by_site_week.pop((site, week_start))
        assert n_observations == len(prices) and quantiles == sorted(quantiles)
        for probability, value in zip([0.1, 0.5, 0.9], quantiles):
            assert value in prices
            assert fmean(price < value for price in prices) <= probability + 0.01
            assert fmean(price <= value for price in prices) >= probability - 0.01
    assert not prices_by_site_week


def test_approx_distinct_car_counts_are_within_five_percent(spark, data_dir):
    car_ids_by_site_day = defaultdict(list)
    for row in read_rows(data_dir, "prices"):
        car_ids_by_site_day[row["site"], row["observed_at"].date()].append(
            row["car_id"]
        )
    actual = reports.approx_cars_on_offer(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(car_ids)) for key, car_ids in car_ids_by_site_day.items()
    )
    for site, day, _, *estimates in actual:
        for n_days, estimate in zip([1, 30], estimates):
            exact = len(
                {
                    car_id
                    for lag in range(n_days)
                    for car_id in car_ids_by_site_day[site, day - timedelta(lag)]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_final_plan(reports.price_rollup_by_maker_year(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(total_price_yen)" in plan and "title" not in plan


def test_reports_handle_residuals_that_overflow_int64(spark, tmp_path):
    day = datetime(2025, 1, 1)
    price = {"price_id": 1, "car_id": 1, "observed_at": day, "total_price_yen": 5}
    prediction = {
        "prediction_id": 1,
        "car_id": 1,
        "estimator": "x",
        "predicted_at": day,
        "predicted_yen": -(2**63),
    }
    input_dir = write_tables(tmp_path, prices=[price], predictions=[prediction])
    assert evaluation.residual_histogram(spark, input_dir).collect() == [
        ("x", None, 1, 1.0)
    ]
    assert evaluation.residuals_by_price_decile(spark, input_dir).first().mae == 2.0**63
