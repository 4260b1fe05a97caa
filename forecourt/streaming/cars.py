"""Maintain the cars table from a stream of out-of-order change records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.operators.copies import deduplicate
from forecourt.operators.joins import broadcast_if_small
from forecourt.plans.store.changes import (
    is_known_change,
    compute_net_changes,
    resolve_changes,
)
from forecourt.sources.parquet import write_table
from forecourt.sources.revisions import MergeOnReadTable
from forecourt.sources.schemas import BOOLEAN, TABLE_SCHEMAS
from forecourt.sources.store import Store
from forecourt.sources.tables import read_stream, read_table
from forecourt.sources.workspace import resolve_output_dir
from forecourt.streaming.runner import FILES_PER_BATCH, build_append_writer, run_streams

_CAR_REVISION_SCHEMA = StructType([*TABLE_SCHEMAS["cars"]]).add("is_present", BOOLEAN)


def stream_car_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply inserts, updates and deletes as they arrive, and return the current state of every affected car.

    State is one row of net changes per car, regardless of the number or order of its changes. Each batch writes only
    the affected cars and publishes them as revisions in `live_store`. Any job that uses that store as
    its data folder sees all cars, with all columns, as of the latest batch.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    live_store = Store.open(spark, f"{out_dir}/live_store", start_from=data_dir)
    if not live_store.version:
        live_store.publish(
            replace=(
                {"cars": live_store.read("cars")}
                if "cars_revisions" in live_store.tables
                else None
            )
        )
    revisions_table = MergeOnReadTable(
        spark, f"{live_store.folder}/cars_revisions", _CAR_REVISION_SCHEMA, ["car_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        net_changes = write_table(batch, f"{out_dir}/_batches/net_car_changes")
        changed_ids = broadcast_if_small(net_changes.select("car_id"))
        cars = read_table(net_changes.sparkSession, data_dir, "cars").join(
            changed_ids, "car_id", "left_semi"
        )
        revisions_table.revise(resolve_changes(cars, net_changes, "right"), batch_id)
        Store.open(spark, live_store.folder).link(
            {"cars_revisions": revisions_table.folders(batch_id + 1)}
        )

    changes = read_stream(spark, data_dir, "car_changes", files_per_batch)
    unknown_changes = deduplicate(changes.where(~is_known_change()), ["change_id"])
    writers = {
        "car_changes": compute_net_changes(changes)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch),
        "unknown_car_changes": build_append_writer(
            unknown_changes, f"{out_dir}/quarantine/streamed_car_changes"
        ),
    }
    run_streams(spark, writers, out_dir, every)
    return revisions_table.current().select(
        "car_id", "is_present", "title", "mileage_km", "total_price_yen", "updated_at"
    )
