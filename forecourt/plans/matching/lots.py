"""Link auction lots to the retail listings that may be the same car."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.ordered import with_running_aggregates
from forecourt.plans.cleaning.listings import read_lots
from forecourt.plans.cleaning.normalize import with_key_fields, with_maker
from forecourt.sources.tables import (
    RETAIL_SITES,
    read_records,
    read_table,
    site_priority,
)
from forecourt.sources.workspace import materialize

MILEAGE_STEP_KM = 10_000
MODEL_KEY = ["maker", "model_name", "model_year", "mileage_step"]
_MILEAGE_STEP = f"mileage_km div {MILEAGE_STEP_KM} - int(mileage_km % {MILEAGE_STEP_KM} < 0) AS mileage_step"


def _explode_offers_by_model(retail: DataFrame, lots: DataFrame) -> DataFrame:
    """Explode each retail record into one row per distinct title token that matches a lot's model name."""
    models = materialize(lots.select("maker", "model_name").distinct())
    tokens = retail.selectExpr(
        "*", _MILEAGE_STEP, "explode(split(title, ' ')) AS model_name"
    )
    offers = tokens.select(*MODEL_KEY, "site", "record_id", "base_price_yen")
    return offers.join(models, ["maker", "model_name"], "left_semi").dropna().distinct()


def match_price_ranges(lots: DataFrame, offers: DataFrame) -> DataFrame:
    """For each lot, count the offers with the same model key within its price range and find the cheapest.

    A sweep line avoids a range join. Each model's prices are scanned in descending order with a running offer
    count and minimum. A lot's match count is the difference between the counts at the start and end of its range.
    """

    def to_events(df: DataFrame, price_column: str, event_type: int) -> DataFrame:
        return df.withColumns(
            {"falling_price": F.bitwise_not(price_column), "step": F.lit(event_type)}
        )

    start_event, offer_event, end_event = (
        0,
        1,
        2,
    )  # Tie-break order at equal prices; makes both bounds inclusive
    offer = F.struct("base_price_yen", site_priority(), "record_id", "site")
    events = (
        to_events(
            offers.withColumns({"n_passed": F.lit(1), "cheapest": offer}),
            "base_price_yen",
            offer_event,
        )
        .unionByName(
            to_events(lots, "price_high_yen", start_event), allowMissingColumns=True
        )
        .unionByName(
            to_events(lots, "price_low_yen", end_event), allowMissingColumns=True
        )
        .select(
            *MODEL_KEY, "falling_price", "step", "record_id", "n_passed", "cheapest"
        )
        .where("falling_price IS NOT NULL")
    )
    order = ["falling_price", "step", "record_id"]
    cumulative = with_running_aggregates(
        materialize(events), MODEL_KEY, order, {"n_passed": F.sum, "cheapest": F.min}
    )
    unpriced_lots = lots.where("price_low_yen IS NULL").select("record_id")
    return (
        cumulative.where(F.col("step") != offer_event)
        .unionByName(unpriced_lots, allowMissingColumns=True)
        .groupBy("record_id")
        .agg(
            F.expr(
                f"coalesce(sum(if(step = {end_event}, n_passed, -n_passed)), 0) AS n_matches"
            ),
            F.min("cheapest").alias("cheapest"),
        )
        .withColumn("cheapest", F.expr("if(n_matches > 0, cheapest, NULL)"))
    )


def match_lots_to_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of matching retail records and the cheapest match for each auction lot.

    A record matches if it has the same maker, year and 10,000 km mileage bucket, its title contains the
    lot's model name, and its price excluding fees is within the lot's range.
    """
    lots = read_lots(spark, data_dir).selectExpr(
        "*", "title AS model_name", _MILEAGE_STEP
    )
    lots = materialize(
        lots.select(*MODEL_KEY, "record_id", "price_low_yen", "price_high_yen")
    )
    retail = with_key_fields(read_records(spark, data_dir, RETAIL_SITES))
    retail = with_maker(retail, read_table(spark, data_dir, "makers"))
    return match_price_ranges(lots, _explode_offers_by_model(retail, lots)).selectExpr(
        "record_id AS lot_record_id",
        "n_matches",
        "cheapest.site AS match_site",
        "cheapest.record_id AS match_record_id",
        "cheapest.base_price_yen AS match_price_yen",
    )
