"""Tests for store versioning, the jobs that publish versions, and exports."""

import csv
import hashlib
from collections import defaultdict
from datetime import date, datetime
from operator import itemgetter

import pytest
from forecourt.plans import store as jobs
from forecourt.sources import files
from forecourt.sources.schemas import CAR_FIELDS, TABLE_SCHEMAS
from forecourt.sources.store import Store
from forecourt.sources.tables import read_table
from tests.support import plain_pages
from tests.support.tables import (
    assert_matches_sql_definition,
    assert_same_rows,
    run_sql_definition,
    select_fields,
    read_rows,
    to_rows,
    write_tables,
)

VEHICLE_KEY = ("title", "model_year", "mileage_km")
CRAWL_TABLES = ("portal_records", "market_records", "makers", "prefectures")


def read_store_rows(spark, out_dir, table_name):
    return to_rows(read_table(spark, f"{out_dir}/store", table_name))


def group_listings_by_vehicle(data_dir, scratch_dir, **table_overrides):
    """Group cleaned retail listings by vehicle key, oldest first, adding the resolved maker and model as `names`."""
    write_tables(
        scratch_dir,
        **{name: read_rows(data_dir, name) for name in (*CRAWL_TABLES, "cars")}
        | table_overrides,
    )
    write_tables(scratch_dir, auction_records=[])
    names = {
        (row["site"], row["record_id"]): row
        for row in run_sql_definition(scratch_dir, "resolve_model_names").to_pylist()
    }
    listings_by_vehicle = defaultdict(list)
    listings = run_sql_definition(scratch_dir, "clean_listings").to_pylist()
    for row in sorted(
        listings, key=lambda row: (row["scraped_at"], row["site"], row["record_id"])
    ):
        row["names"] = select_fields(
            names[row["site"], row["record_id"]], "maker", "model_name"
        )
        listings_by_vehicle[tuple(select_fields(row, *VEHICLE_KEY).values())].append(
            row
        )
    return listings_by_vehicle


def index_car_ids_by_vehicle(cars):
    return {
        (
            " ".join((car["title"] or "").split()),
            car["model_year"],
            car["mileage_km"],
        ): car["car_id"]
        for car in sorted(cars, key=lambda car: -car["car_id"])
    }


def test_crawl_load_upserts_cars_and_appends_prices(spark, data_dir, tmp_path, out_dir):
    report = jobs.store_new_crawl(spark, data_dir, out_dir)
    old_cars = {car["car_id"]: car for car in read_rows(data_dir, "cars")}
    old_prices = read_rows(data_dir, "prices")
    new_cars = read_store_rows(spark, out_dir, "cars")
    new_prices = read_store_rows(spark, out_dir, "prices")
    car_id_by_vehicle = index_car_ids_by_vehicle(new_cars)

    outcomes = []
    expected_cars = dict(old_cars)
    added_prices = []
    for vehicle_key, listings in group_listings_by_vehicle(
        data_dir, tmp_path / "retail"
    ).items():
        latest, car_id = listings[-1], car_id_by_vehicle[vehicle_key]
        match = old_cars.get(car_id, dict.fromkeys(TABLE_SCHEMAS["cars"].names))
        outcome = (
            "insert"
            if car_id not in old_cars
            else "update" if latest["scraped_at"] > match["updated_at"] else "skip"
        )
        outcomes.append(
            select_fields(latest, *VEHICLE_KEY, "total_price_yen", "scraped_at")
            | {"outcome": outcome, "n_prices": len(listings)}
            | {
                "matched_car_id": match["car_id"],
                "old_price_yen": match["total_price_yen"],
            }
        )
        if outcome != "skip":
            updates = {
                name: latest[name]
                for name in CAR_FIELDS
                if latest.get(name) is not None
            }
            updates |= (
                select_fields(latest["names"], "model_name")
                if outcome == "insert"
                else {}
            )
            expected_cars[car_id] = (
                match | updates | {"car_id": car_id, "updated_at": latest["scraped_at"]}
            )
        for row in listings:
            observation = {"car_id": car_id, "observed_at": row["scraped_at"]}
            added_prices.append(
                observation
                | select_fields(row, "site", "total_price_yen", "base_price_yen")
            )

    assert_same_rows(report, outcomes)
    assert_same_rows(new_cars, expected_cars.values())
    assert (expected_cars.keys() - old_cars).isdisjoint(
        row["car_id"] for row in old_prices
    )
    old_ids = {row["price_id"] for row in old_prices}
    assert len({row["price_id"] for row in new_prices}) == len(new_prices)
    assert_same_rows(
        [row for row in new_prices if row["price_id"] in old_ids], old_prices
    )
    appended = [
        select_fields(row, *added_prices[0])
        for row in new_prices
        if row["price_id"] not in old_ids
    ]
    assert_same_rows(appended, added_prices)


def test_crawl_load_is_atomic_restartable_and_idempotent(
    spark, tiny_dir, tmp_path, out_dir, monkeypatch
):
    initial_cars = to_rows(jobs.apply_car_changes(spark, tiny_dir, out_dir))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_json", lambda *args: 1 / 0)
        jobs.store_new_crawl(spark, tiny_dir, out_dir)
    assert_same_rows(read_store_rows(spark, out_dir, "cars"), initial_cars)
    assert_same_rows(
        read_store_rows(spark, out_dir, "prices"), read_rows(tiny_dir, "prices")
    )

    report = to_rows(jobs.store_new_crawl(spark, tiny_dir, out_dir))
    cars = read_store_rows(spark, out_dir, "cars")
    prices = read_store_rows(spark, out_dir, "prices")
    assert len(cars) > len(initial_cars)
    assert_same_rows(jobs.store_new_crawl(spark, tiny_dir, out_dir), report)

    redelivered_tables = {
        name: [row | {"file_id": 0} for row in read_rows(tiny_dir, name)]
        for name in CRAWL_TABLES
    }
    rerun_report = jobs.store_new_crawl(
        spark, write_tables(tmp_path, **redelivered_tables), out_dir
    )
    assert {row.outcome for row in rerun_report.collect()} == {"skip"}
    assert_same_rows(read_store_rows(spark, out_dir, "cars"), cars)
    assert_same_rows(read_store_rows(spark, out_dir, "prices"), prices)


def expected_records_by_call(data_dir):
    """Return the retail records expected from each of the three calls, with IDs in run, page and position order."""
    calls = [{"portal_records": [], "market_records": []} for _ in range(3)]
    for run in sorted(
        (
            run
            for run in plain_pages.read_crawl_runs(data_dir)
            if run["site"] != "auction"
        ),
        key=itemgetter("run_id"),
    ):
        for index, page in enumerate(run["accepted"]):
            ready_at = max(
                prior_page["landed_at"] for prior_page in run["accepted"][: index + 1]
            )
            table = calls[sum(ready_at >= datetime(2025, 12, day) for day in (10, 20))][
                f"{run['site']}_records"
            ]
            for row in page["records"]:
                table.append(
                    row | {"scraped_at": page["fetched_at"], "record_id": len(table)}
                )
    return calls


def test_apply_car_changes_is_idempotent_and_quarantines_unknown_kinds(
    spark, awkward_dir, out_dir
):
    jobs.apply_car_changes(spark, awkward_dir, out_dir)
    assert_matches_sql_definition(
        jobs.apply_car_changes(spark, awkward_dir, out_dir),
        awkward_dir,
        "apply_car_changes",
    )
    changes = read_rows(awkward_dir, "car_changes")
    unknown_changes = {
        row["change_id"]: row
        for row in changes
        if row["change_kind"] in ("UPDATE", "relist")
    }
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/quarantine/car_changes"),
        unknown_changes.values(),
    )


def test_merging_duplicates_remaps_car_ids_in_all_history_rows(
    spark, awkward_dir, out_dir
):
    car_id_map = {
        row.car_id: row.kept_car_id
        for row in jobs.merge_duplicate_cars(spark, awkward_dir, out_dir).collect()
    }
    surviving_cars = [
        car for car in read_rows(awkward_dir, "cars") if car["car_id"] not in car_id_map
    ]
    assert_same_rows(read_store_rows(spark, out_dir, "cars"), surviving_cars)
    for name in ("prices", "predictions"):
        remapped = [
            row | {"car_id": car_id_map.get(row["car_id"], row["car_id"])}
            for row in read_rows(awkward_dir, name)
        ]
        assert remapped != read_rows(awkward_dir, name)
        assert_same_rows(read_store_rows(spark, out_dir, name), remapped)


def test_store_opens_latest_version_and_rejects_stale_writer(spark, tiny_dir, out_dir):
    initial_store = store = Store.open(spark, out_dir, start_from=tiny_dir)
    for version in range(1, 12):
        store = store.publish(notes={"last": version})
        assert Store.open(spark, out_dir).notes == {"last": version}
    with pytest.raises(FileExistsError):
        initial_store.publish(notes={"last": 0})


def test_relocated_store_can_seed_new_store(spark, tiny_dir, tmp_path):
    source_store = Store.open(spark, tmp_path / "first", start_from=tiny_dir)
    source_store.publish(append={"makers": source_store.read("makers")})
    relocated_dir = (tmp_path / "first").rename(tmp_path / "moved here")
    new_store = Store.open(
        spark, tmp_path / "second", start_from=relocated_dir
    ).publish()
    assert_same_rows(new_store.read("makers"), read_rows(tiny_dir, "makers") * 2)
    assert_same_rows(new_store.read("cars"), read_rows(tiny_dir, "cars"))


def as_text(value):
    if isinstance(value, datetime):
        return value.isoformat(" ", "microseconds")
    return str(value).lower() if isinstance(value, bool) else value
