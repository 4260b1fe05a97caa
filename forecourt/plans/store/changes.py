"""Apply a change data capture (CDC) feed of inserts, partial updates and deletes to the cars table.

Replaying a car's changes in order would require processing them all in one task. However, the final state depends
only on its last insert or delete and the last update of each field. These are max aggregations, so they support
partial aggregation before the shuffle and are unaffected by out-of-order or duplicate changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.parquet import write_table
from forecourt.sources.schemas import CAR_FIELDS, TABLE_SCHEMAS
from forecourt.sources.store import Store
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import resolve_output_dir

CHANGE_KINDS = ("insert", "update", "delete")


def is_known_change() -> Column:
    """Check whether `change_kind` exactly matches "insert", "update" or "delete"."""
    return F.col("change_kind").isin(*CHANGE_KINDS)


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Return each car's `last_reset` (insert or delete), `last_update` and last non-null update of each field."""
    sequence_key = "struct(changed_at, change_id) AS turn"
    field_list = ", ".join(CAR_FIELDS)
    agg_specs = {
        "last_reset": (
            "change_kind IN ('insert', 'delete')",
            f"{sequence_key}, change_kind, {field_list}",
        ),
        "last_update": ("change_kind = 'update'", sequence_key),
    }
    for name in CAR_FIELDS:
        agg_specs[f"last_{name}"] = (
            f"change_kind = 'update' AND {name} IS NOT NULL",
            f"{sequence_key}, {name} AS value",
        )
    agg_exprs = (
        F.expr(f"max(if({condition}, struct({fields}), NULL)) AS {name}")
        for name, (condition, fields) in agg_specs.items()
    )
    return changes.groupBy("car_id").agg(*agg_exprs)


def resolve_changes(
    cars: DataFrame, net_changes: DataFrame, join_type: str
) -> DataFrame:
    """Join cars to their net changes using `join_type` and return their final state with an `is_present` flag.

    An update applies if it follows the last insert, or if the car already exists and has no insert or delete.
    """

    def build_merge_expr(
        update_col: str, update_field: str, insert_field: str, target_col: str
    ) -> str:
        return f"""CASE WHEN NOT is_present THEN NULL
            WHEN {update_col} IS NOT NULL AND (last_reset IS NULL OR {update_col}.turn > last_reset.turn)
                THEN {update_col}.{update_field}
            WHEN last_reset IS NOT NULL THEN last_reset.{insert_field}
            ELSE {target_col} END AS {target_col}"""

    is_present = F.expr(
        "coalesce(last_reset.change_kind = 'insert', updated_at IS NOT NULL)"
    )
    return (
        cars.join(net_changes, "car_id", join_type)
        .withColumn("is_present", is_present)
        .selectExpr(
            "car_id",
            "is_present",
            *(
                build_merge_expr(f"last_{name}", "value", name, name)
                for name in CAR_FIELDS
            ),
            build_merge_expr(
                "last_update", "turn.changed_at", "turn.changed_at", "updated_at"
            ),
        )
    )


def apply_net_changes(cars: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Return the full cars table with the net changes applied."""
    return (
        resolve_changes(cars, net_changes, "full")
        .where("is_present")
        .select(*TABLE_SCHEMAS["cars"].names)
    )


def apply_car_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change feed in event-time order and publish the new cars table."""
    out_dir = resolve_output_dir(spark, out_dir)
    changes = read_table(spark, data_dir, "car_changes")
    write_table(
        changes.where(~is_known_change()).distinct(),
        f"{out_dir}/quarantine/car_changes",
    )
    store = Store.open(spark, f"{out_dir}/store", start_from=data_dir)
    return store.publish(
        replace={
            "cars": apply_net_changes(store.read("cars"), compute_net_changes(changes))
        }
    ).read("cars")
