"""Data quality checks on raw records: rule violations, missing key fields and unparseable values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import month_end, western_year
from forecourt.functions.rules import (
    KEY_FIELDS,
    MAX_MISSING_RATE,
    get_rule_violations,
    is_valid_listing,
)
from forecourt.functions.specs import (
    TRANSMISSIONS,
    accident_flag,
    displacement_cc,
    transmission_class,
)
from forecourt.functions.text import strip
from forecourt.plans.cleaning.normalize import RECORD_KEY, with_key_fields, with_region
from forecourt.sources.parquet import write_table
from forecourt.sources.tables import read_records, read_table
from forecourt.sources.workspace import resolve_output_dir


def quarantine_invalid(
    records: DataFrame, out_dir: str, name: str = "records"
) -> DataFrame:
    """Write records that fail validation to a quarantine table, with their raw values and all failure `reasons`."""
    invalid = with_key_fields(records.selectExpr("*", "struct(*) AS raw")).where(
        ~is_valid_listing()
    )
    rejected = invalid.select(
        "raw.*", get_rule_violations().alias("reasons")
    ).distinct()
    return write_table(rejected, f"{out_dir}/quarantine/{name}")


def rejected_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine records that lack a title or a plausible price, year or mileage, and return the rejection reasons."""
    rejected = quarantine_invalid(
        read_records(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    return rejected.select(*RECORD_KEY, "reasons")


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key field's null rate per site and scrape date, and check it against the 5% threshold."""
    records = with_key_fields(read_records(spark, data_dir))
    null_flags = (f"{name} IS NULL AS {name}" for name in KEY_FIELDS)
    return (
        records.selectExpr(*RECORD_KEY, "date(scraped_at) AS scrape_date", *null_flags)
        .distinct()
        .groupBy("site", "scrape_date")
        .agg(
            F.count("*").alias("n_records"),
            *(F.count_if(name).alias(name) for name in KEY_FIELDS),
        )
        .unpivot(
            ["site", "scrape_date", "n_records"],
            list(KEY_FIELDS),
            "field_name",
            "n_missing",
        )
        .select("site", "scrape_date", "field_name", "n_records", "n_missing")
        .withColumn("missing_rate", F.col("n_missing") / F.col("n_records"))
        .withColumn("passed", F.col("missing_rate") < MAX_MISSING_RATE)
    )


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that fail to parse, with counts, to show which normalization rules need extending."""
    failure_conditions = {
        "model_year": (F.col("site") != "portal")
        & western_year(F.col("model_year")).isNull(),
        "inspection": month_end(F.col("inspection")).isNull(),
        "accident_history": accident_flag(F.col("accident_history")).isNull(),
        "displacement": displacement_cc(F.col("displacement")).isNull(),
        "transmission": ~transmission_class(F.col("transmission")).isin(*TRANSMISSIONS),
        "region_text": F.col("prefecture").isNull(),
    }
    return (
        with_region(
            read_records(spark, data_dir), read_table(spark, data_dir, "prefectures")
        )
        .withColumns(
            {
                name: F.when(condition, F.col(name))
                for name, condition in failure_conditions.items()
            }
        )
        .unpivot(RECORD_KEY, list(failure_conditions), "field_name", "raw_text")
        .where(strip(F.col("raw_text")) != "")
        .distinct()
        .groupBy("site", "field_name", "raw_text")
        .agg(
            F.count("*").alias("n_records"),
            F.min("record_id").alias("example_record_id"),
        )
    )
