"""Load cleaned listings into the store: upsert their cars and append their prices.

For loads of up to a million listings, the join keys are broadcast so that only the affected cars and prices are
shuffled. All other cars are copied without a shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import local_time
from forecourt.functions.text import tidy
from forecourt.operators.joins import MAX_BROADCAST_KEYS, lookup_join
from forecourt.operators.ranking import with_ids_above
from forecourt.plans.cleaning.listings import deduplicate_listings, get_valid_listings
from forecourt.plans.cleaning.model_names import known_models, with_model_names
from forecourt.session import run_concurrently, create_small_df
from forecourt.sources.parquet import read_parquet
from forecourt.sources.schemas import (
    BIGINT,
    CAR_FIELDS,
    INT,
    LOCAL_TIME,
    STRING,
    TABLE_SCHEMAS,
    schema,
)
from forecourt.sources.store import Store
from forecourt.sources.tables import (
    RETAIL_SITES,
    read_records,
    read_table,
    site_priority,
)
from forecourt.sources.workspace import materialize, resolve_output_dir

VEHICLE_KEY = ["mileage_km", "model_year", "title"]
OBSERVATION_COLUMNS = [
    "car_id",
    "site",
    "observed_at",
    "total_price_yen",
    "base_price_yen",
]
LOAD_REPORT_SCHEMA = schema(
    title=STRING,
    model_year=INT,
    mileage_km=BIGINT,
    outcome=STRING,
    matched_car_id=BIGINT,
    old_price_yen=BIGINT,
    total_price_yen=BIGINT,
    scraped_at=LOCAL_TIME,
    n_prices=BIGINT,
    car_id=BIGINT,
)
_SUMMARY_SCHEMA = schema(car_id=BIGINT, price_id=BIGINT, observed_at=LOCAL_TIME)

JoinHint = Callable[[DataFrame], DataFrame]


def _match_vehicles(
    listings: DataFrame,
    cars: DataFrame,
    tiebreakers: Sequence[str],
    join_hint: JoinHint,
) -> DataFrame:
    """Return each vehicle's latest listing, matching stored car and outcome (insert, update or skip)."""
    fields = [
        name
        for name in listings.columns
        if name in CAR_FIELDS and name not in VEHICLE_KEY
    ]
    latest_listing = F.max_by(
        F.struct("scraped_at", *fields),
        F.struct("scraped_at", -site_priority(), *tiebreakers),
    )
    vehicles = listings.groupBy(*VEHICLE_KEY).agg(
        latest_listing.alias("latest"), F.count("*").alias("n_prices")
    )
    lowest_id_car = F.expr("min(struct(car_id, total_price_yen, updated_at)) AS stored")
    normalized_cars = cars.withColumn("title", tidy(F.col("title")))
    key_hash = F.xxhash64(*VEHICLE_KEY)
    candidate_cars = normalized_cars.join(
        join_hint(listings.select(key_hash.alias("digest"))),
        key_hash == F.col("digest"),
        "left_semi",
    )
    existing_cars = candidate_cars.groupBy(*VEHICLE_KEY).agg(lowest_id_car)
    return vehicles.join(existing_cars, VEHICLE_KEY, "left").selectExpr(
        *VEHICLE_KEY,
        "latest.*",
        "n_prices",
        "stored.car_id AS matched_car_id",
        "stored.total_price_yen AS old_price_yen",
        """CASE WHEN stored IS NULL THEN 'insert'
                WHEN latest.scraped_at > stored.updated_at THEN 'update'
                ELSE 'skip' END AS outcome""",
    )


def _history_summaries(store: Store) -> dict[str, dict]:
    """Return the maximum `car_id`, `price_id` and `observed_at` for each prices and predictions directory.

    Published directories are immutable and their summaries are cached in `store.notes`, so each is summarized once.
    """

    def summarize(path: str) -> dict:
        max_exprs = (
            "max(car_id) AS car_id",
            "max(price_id) AS price_id",
            "string(max(observed_at)) AS observed_at",
        )
        return (
            read_parquet(store.spark, _SUMMARY_SCHEMA, path)
            .selectExpr(*max_exprs)
            .first()
            .asDict()
        )

    summaries = store.notes.get("history", {})
    paths = [
        path
        for name in filter(store.has, ("prices", "predictions"))
        for path in store.paths(name)
    ]
    uncached_paths = [path for path in paths if path not in summaries]
    summaries = summaries | dict(
        zip(
            uncached_paths,
            run_concurrently(
                store.spark, [partial(summarize, path) for path in uncached_paths]
            ),
        )
    )
    return {path: summaries[path] for path in paths}


def _read_prices_between(
    store: Store,
    summaries: dict[str, dict],
    start: datetime | None,
    end: datetime | None,
) -> DataFrame:
    """Read prices in the range, pruning older directories since Parquet filter pushdown cannot use TIMESTAMP_NTZ."""
    max_timestamps = {
        path: datetime.fromisoformat(summary["observed_at"])
        for path, summary in summaries.items()
        if summary["observed_at"]
    }
    if not (
        paths := [
            path
            for path, max_timestamp in max_timestamps.items()
            if start and max_timestamp >= start
        ]
    ):
        return create_small_df(store.spark, [], TABLE_SCHEMAS["prices"])
    prices = read_parquet(store.spark, TABLE_SCHEMAS["prices"], *paths)
    return prices.where(
        F.col("observed_at").between(local_time(start), local_time(end))
    )


def _with_car_ids(vehicles: DataFrame, max_car_id: int) -> DataFrame:
    with_ids = with_ids_above(
        vehicles, "car_id", ["matched_car_id", *VEHICLE_KEY], max_car_id
    )  # New cars sort first
    return with_ids.withColumn("car_id", F.coalesce("matched_car_id", "car_id"))


def _with_model_names_for_inserts(
    vehicles: DataFrame, cars: DataFrame, makers: DataFrame
) -> DataFrame:
    if "model_name" in vehicles.columns:
        return vehicles
    inserts = with_model_names(
        vehicles.where("outcome = 'insert'"),
        known_models(cars),
        makers,
        fill_maker=False,
    )
    return inserts.unionByName(
        vehicles.where("outcome <> 'insert'"), allowMissingColumns=True
    )


def _upsert_cars(
    cars: DataFrame, vehicles: DataFrame, join_hint: JoinHint
) -> DataFrame:
    fields = [name for name in CAR_FIELDS if name in vehicles.columns]
    upserts = vehicles.where("outcome <> 'skip'").select(
        "car_id", F.struct("scraped_at", *fields).alias("fresh")
    )
    merged_cols = {name: F.coalesce(f"fresh.{name}", name) for name in fields}
    merged_cols["updated_at"] = F.coalesce("fresh.scraped_at", "updated_at")
    matched_cars, unchanged_cars = (
        cars.join(join_hint(upserts.select("car_id")), "car_id", join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return unchanged_cars.unionByName(
        matched_cars.join(upserts, "car_id", "full")
        .withColumns(merged_cols)
        .drop("fresh")
    )


def _find_new_prices(
    listings: DataFrame,
    vehicles: DataFrame,
    existing_prices: DataFrame,
    max_price_id: int,
) -> DataFrame:
    """Return the listings' price observations that are not already in `existing_prices`."""
    observations = lookup_join(
        listings, vehicles.select(*VEHICLE_KEY, "car_id"), VEHICLE_KEY
    )
    observations = observations.withColumnRenamed("scraped_at", "observed_at").dropna(
        subset=["total_price_yen"]
    )
    new_prices = lookup_join(
        observations.select(*OBSERVATION_COLUMNS),
        existing_prices.select(*OBSERVATION_COLUMNS).distinct(),
        OBSERVATION_COLUMNS,
        "left_anti",
    )
    with_ids = with_ids_above(new_prices, "price_id", OBSERVATION_COLUMNS, max_price_id)
    return with_ids.withColumn("recorded_at", local_time(datetime.now())).select(
        *TABLE_SCHEMAS["prices"].names
    )


class LoadPlan(NamedTuple):
    """An unpublished load: per-vehicle outcomes, the full updated cars table, prices to append and store metadata."""

    vehicles: DataFrame
    cars: DataFrame
    prices: DataFrame
    notes: dict


def plan_load(
    store: Store, listings: DataFrame, makers: DataFrame, tiebreakers: Sequence[str]
) -> LoadPlan:
    """Build a load plan without publishing it. If `listings` lacks `model_name`, new cars derive it from the title."""
    cars = store.read_or_empty("cars")
    listing_stats = listings.agg(F.count("*"), F.min("scraped_at"), F.max("scraped_at"))
    actions = [
        listing_stats.first,
        cars.agg(F.max("car_id")).first,
        partial(_history_summaries, store),
    ]
    (n_listings, *time_range), (max_car_id,), summaries = run_concurrently(
        store.spark, actions
    )
    join_hint = F.broadcast if n_listings <= MAX_BROADCAST_KEYS else lambda df: df

    # Deleted cars are still referenced by the history tables, so their IDs must not be reused.
    max_car_id = max(
        [max_car_id or 0, *(summary["car_id"] or 0 for summary in summaries.values())]
    )
    max_price_id = max(
        [0, *(summary["price_id"] or 0 for summary in summaries.values())]
    )
    vehicles = materialize(
        _with_car_ids(
            _match_vehicles(listings, cars, tiebreakers, join_hint), max_car_id
        )
    )
    existing_prices = _read_prices_between(store, summaries, *time_range).join(
        join_hint(vehicles.select("car_id")), "car_id", "left_semi"
    )
    return LoadPlan(
        vehicles.select(*LOAD_REPORT_SCHEMA.names),
        _upsert_cars(
            cars, _with_model_names_for_inserts(vehicles, cars, makers), join_hint
        ),
        _find_new_prices(listings, vehicles, existing_prices, max_price_id),
        {"history": summaries},
    )


def load_listings(
    store: Store, listings: DataFrame, makers: DataFrame, tiebreakers: Sequence[str]
) -> tuple[Store, DataFrame]:
    """Publish cars and prices atomically, and return the new store version and a report of per-vehicle outcomes.

    `listings` is read several times. The load is idempotent: the report is published with the tables, keyed by
    the listings' fingerprint, so reloading the same listings is a no-op that returns the same report.
    """
    fingerprint = listings.selectExpr(
        "count(*)", "hex(coalesce(bit_xor(xxhash64(struct(*))), 0))"
    ).first()
    report_table = "loads/{}-{}".format(*fingerprint)
    if not store.has(report_table):
        load_plan = plan_load(store, listings, makers, tiebreakers)
        store = store.publish(
            {"cars": load_plan.cars, report_table: load_plan.vehicles},
            {"prices": load_plan.prices},
            load_plan.notes,
        )
    return store, store.read(report_table, LOAD_REPORT_SCHEMA)


def store_new_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the retail records, load them into the store in `out_dir`, and return each vehicle's outcome.

    Title, year and mileage form a vehicle's natural key. A vehicle is inserted if it has no match in the store,
    updated if its listing is newer than the stored car, and skipped otherwise. A new store is initialized from
    the cars and prices in `data_dir`.
    """
    listings = get_valid_listings(read_records(spark, data_dir, RETAIL_SITES), data_dir)
    store = Store.open(
        spark, f"{resolve_output_dir(spark, out_dir)}/store", start_from=data_dir
    )
    listings = materialize(deduplicate_listings(listings, ["record_id"]))
    makers = read_table(spark, data_dir, "makers")
    _, report = load_listings(store, listings, makers, ["record_id"])
    return report.drop("car_id")
