"""Detect price changes as observations arrive, and correct them for late-arriving data.

A batch's cost scales with what it changes. An in-order observation needs only its car's latest observation; a late one
needs that car's observations from its event time onward. Spark's keyed state holds the latest `PRICE_HISTORY_DEPTH`
observations per car, which covers both cases without a table read. Only an observation older than all of those requires
a history lookup. History is sorted by day and car, so Parquet pages for earlier days or for cars outside the affected
ID ranges are skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import local_time
from forecourt.functions.rules import is_plausible_price
from forecourt.operators.joins import broadcast_if_small, lookup_join, make_key_filter
from forecourt.operators.ordered import with_running_aggregates
from forecourt.session import run_concurrently
from forecourt.sources.parquet import write_table
from forecourt.sources.revisions import MergeOnReadTable, get_latest_revisions
from forecourt.sources.schemas import BIGINT, DATE, LOCAL_TIME, schema
from forecourt.sources.store import Store
from forecourt.sources.tables import read_stream
from forecourt.sources.workspace import resolve_output_dir
from forecourt.streaming.recent import NEW, RECALLED, TOO_LATE, with_recent_rows
from forecourt.streaming.runner import (
    FILES_PER_BATCH,
    build_incremental_writer,
    publishes_versions,
    run_streams,
)

PRICE_HISTORY_DEPTH = 16

_OBSERVATION_FIELDS = {
    "car_id": BIGINT,
    "observed_at": LOCAL_TIME,
    "price_id": BIGINT,
    "new_price_yen": BIGINT,
}
_CAR_KEY = ["car_id"]
_DAY_CAR_PRICE_COLUMNS = [
    "observed_on",
    "car_id",
    "price_id",
]  # price_id lets one car's rows for a day span partitions


def _select_observations(prices: DataFrame) -> DataFrame:
    plausible_prices = prices.where(is_plausible_price(F.col("total_price_yen")))
    return (
        plausible_prices.withColumnRenamed("total_price_yen", "new_price_yen")
        .select(*_OBSERVATION_FIELDS)
        .dropna()
    )


def _build_timeline(new_prices: DataFrame, context: DataFrame | None) -> DataFrame:
    timeline = new_prices.withColumn("is_new", F.lit(True))
    return (
        timeline
        if context is None
        else timeline.union(context.withColumn("is_new", F.lit(False)))
    )


def _get_latest_per_car(observations: DataFrame) -> DataFrame:
    latest = F.max(F.struct("observed_at", "price_id", "new_price_yen")).alias("last")
    return observations.groupBy("car_id").agg(latest).select("car_id", "last.*")


def _with_observation_date(df: DataFrame) -> DataFrame:
    return df.withColumn("observed_on", F.col("observed_at").cast("date"))


def _compute_price_revisions(timeline: DataFrame) -> DataFrame:
    """Return new observations that change the price and existing ones with a new predecessor, with the previous price."""
    with_previous = timeline.withColumn(
        "before", F.struct("observed_at", "price_id", "new_price_yen", "is_new")
    )
    with_previous = with_running_aggregates(
        with_previous,
        _CAR_KEY,
        ["observed_at", "price_id"],
        {"before": F.max},
        include_row=False,
    )
    revisions = with_previous.where(
        "if(is_new, before.new_price_yen IS DISTINCT FROM new_price_yen, before.is_new)"
    )
    return revisions.selectExpr(
        *_OBSERVATION_FIELDS, "before.new_price_yen AS old_price_yen"
    )


@dataclass(frozen=True)
class _History:
    """Price history tables: all `observations`, and `steps` with each car's first price and every change.

    A step with equal old and new prices marks a retracted change. A stream of store versions has no rows to key state
    by, so it also persists each car's latest observation in `last`. Only earlier batches are read, so retries are
    idempotent.
    """

    observations: MergeOnReadTable
    last: MergeOnReadTable
    steps: MergeOnReadTable
    scratch: str

    @classmethod
    def kept_in(cls, spark: SparkSession, out_dir: str) -> "_History":
        def open_date_sorted_table(name: str, **columns) -> MergeOnReadTable:
            columns = schema(**_OBSERVATION_FIELDS, observed_on=DATE, **columns)
            return MergeOnReadTable(
                spark,
                f"{out_dir}/{name}",
                columns,
                ["price_id"],
                sort_by=_DAY_CAR_PRICE_COLUMNS,
            )

        latest_prices = MergeOnReadTable(
            spark,
            f"{out_dir}/last_prices",
            schema(**_OBSERVATION_FIELDS),
            _CAR_KEY,
            sort_by=_CAR_KEY,
        )
        steps = open_date_sorted_table("price_steps", old_price_yen=BIGINT)
        return cls(
            open_date_sorted_table("price_observations"),
            latest_prices,
            steps,
            f"{out_dir}/_batches",
        )

    def _overtaken(self, late_cars: DataFrame, batch_id: int) -> list[DataFrame]:
        """For each car with late data, return its observations from `since` onward and a sentinel row for the prior price."""
        earliest = late_cars.agg(F.min("since")).first()[0]
        if earliest is None:
            return []
        filter_to_late_cars, late_cars = make_key_filter(
            late_cars.select("car_id")
        ), broadcast_if_small(late_cars)

        def read_since(table: MergeOnReadTable) -> DataFrame:
            recent = filter_to_late_cars(table.revisions(batch_id)).where(
                F.col("observed_on") >= earliest.date()
            )
            return lookup_join(recent, late_cars, _CAR_KEY, "inner").where(
                "observed_at >= since"
            )

        later_prices = read_since(self.observations).select(*_OBSERVATION_FIELDS)
        first_per_car = later_prices.groupBy("car_id").agg(
            F.min(F.struct("observed_at", "price_id", "new_price_yen")).alias("first")
        )
        steps = get_latest_revisions(read_since(self.steps), ["price_id"]).select(
            "price_id", "old_price_yen", "batch_id"
        )
        # An observation's previous price is its step's old price, or its own price if it has no step.
        previous_prices = (
            first_per_car.select("car_id", "first.*")
            .join(steps, "price_id", "left")
            .withColumns(
                {
                    "observed_at": local_time(datetime.min),
                    "new_price_yen": F.expr(
                        "if(batch_id IS NULL, new_price_yen, old_price_yen)"
                    ),
                }
            )
        )
        return [
            later_prices,
            previous_prices.dropna(subset="new_price_yen").select(*_OBSERVATION_FIELDS),
        ]

    def _context(
        self, recent_prices: DataFrame, late_cars: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return previously processed observations that may directly precede or follow the new ones."""
        dfs = [
            recent_prices.select(*_OBSERVATION_FIELDS),
            *self._overtaken(late_cars.select("car_id", "since"), batch_id),
        ]
        return write_table(
            reduce(DataFrame.union, dfs), f"{self.scratch}/price_context"
        )

    def _writes(
        self, new_prices: DataFrame, timeline: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        def save_steps() -> None:
            steps = write_table(
                _with_observation_date(_compute_price_revisions(timeline)),
                f"{self.scratch}/steps",
            )
            self.steps.revise(
                steps.repartitionByRange(*_DAY_CAR_PRICE_COLUMNS), batch_id
            )

        return [
            lambda: self.observations.revise(
                _with_observation_date(new_prices), batch_id
            ),
            save_steps,
        ]

    def add_arrivals(self, batch: DataFrame, batch_id: int) -> None:
        """Process a batch containing new observations and their cars' recent observations from keyed state."""
        batch, context = write_table(batch, f"{self.scratch}/prices"), None
        new_prices, recent_prices, late_cars = (
            batch.where(F.col("role") == role).drop("role")
            for role in (NEW, RECALLED, TOO_LATE)
        )
        if batch_id:
            context = self._context(
                recent_prices,
                late_cars.withColumnRenamed("observed_at", "since"),
                batch_id,
            )
        run_concurrently(
            new_prices.sparkSession,
            self._writes(new_prices, _build_timeline(new_prices, context), batch_id),
        )

    def add_published(self, prices: DataFrame, batch_id: int) -> None:
        """Process the prices appended by one or more store versions."""
        new_prices = write_table(_select_observations(prices), f"{self.scratch}/prices")
        context = None
        if batch_id:
            start_times = new_prices.groupBy("car_id").agg(
                F.min("observed_at").alias("since")
            )
            start_times = write_table(start_times, f"{self.scratch}/starts")
            latest_prices = _get_latest_per_car(
                make_key_filter(start_times.select("car_id"))(
                    self.last.revisions(batch_id)
                )
            )
            cars = write_table(
                latest_prices.join(start_times, "car_id"), f"{self.scratch}/priced_cars"
            )
            context = self._context(
                cars.where("since > observed_at"),
                cars.where("since <= observed_at"),
                batch_id,
            )
        timeline = _build_timeline(new_prices, context)

        def save_latest_prices() -> None:
            self.last.revise(
                _get_latest_per_car(timeline).repartitionByRange(*_CAR_KEY), batch_id
            )

        run_concurrently(
            new_prices.sparkSession,
            [*self._writes(new_prices, timeline, batch_id), save_latest_prices],
        )


def read_current_price_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the price changes as of the latest batch. Safe to call while the stream is running."""
    changes = (
        _History.kept_in(spark, out_dir)
        .steps.current()
        .where("old_price_yen <> new_price_yen")
    )
    is_cut = "new_price_yen < old_price_yen AS is_cut"
    return changes.selectExpr(
        "price_id", "car_id", "observed_at", "old_price_yen", "new_price_yen", is_cut
    )


def stream_price_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the price changes table. A late observation may insert, update or retract changes.

    If the data folder is a store, its prices are processed incrementally as versions are published.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    history = _History.kept_in(spark, out_dir)
    if publishes_versions(Store.open(spark, data_dir)):
        writer = build_incremental_writer(
            spark, data_dir, "prices", files_per_batch, history.add_published
        )
    else:
        observations = _select_observations(
            read_stream(spark, data_dir, "prices", files_per_batch)
        )
        writer = with_recent_rows(
            observations, PRICE_HISTORY_DEPTH
        ).writeStream.foreachBatch(history.add_arrivals)
    run_streams(spark, {"price_changes": writer}, out_dir, every)
    return read_current_price_changes(spark, out_dir)
