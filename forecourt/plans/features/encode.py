"""Label and one-hot encoding of categorical features. Encodings are saved for reuse at inference time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.arrays import string_array
from forecourt.functions.features import transmission_flags
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordered import with_row_number
from forecourt.sources import files
from forecourt.sources.parquet import write_table
from forecourt.sources.schemas import INT, STRING, schema
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import materialize, resolve_output_dir

CODED_COLUMNS = ["maker", "color", "prefecture"]
CODE_COLUMNS = [f"{name}_code" for name in CODED_COLUMNS]
CODE_LISTS_SCHEMA = schema(column_name=STRING, value=STRING, code=INT)
MAX_INDICATORS = 10_000


def save_code_lists(cars: DataFrame, path: str) -> DataFrame:
    """Save zero-based label codes for each categorical column, in code point order and with no cardinality limit."""
    values = materialize(
        cars.unpivot([], CODED_COLUMNS, "column_name", "value").dropna().distinct()
    )
    numbered = with_row_number(values, ["column_name"], ["value"], "number")
    return write_table(
        numbered.selectExpr("column_name", "value", "int(number - 1) AS code"), path
    )


def with_codes(cars: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add `maker_code`, `color_code` and `prefecture_code`. Null or unseen values get a null code."""
    for name in CODED_COLUMNS:
        codes = code_lists.where(F.col("column_name") == name)
        cars = lookup_join(
            cars, codes.selectExpr(f"value AS {name}", f"code AS {name}_code"), [name]
        )
    return cars


def label_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode each car's maker, colour and prefecture. Codes depend only on the set of distinct values."""
    cars = read_table(spark, data_dir, "cars")
    code_lists = save_code_lists(
        cars, f"{resolve_output_dir(spark, out_dir)}/features/label_codes"
    )
    return with_codes(cars, code_lists).select("car_id", *CODE_COLUMNS)


def one_hot_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode each car's prefecture and transmission. Unknown values are encoded as all zeros."""
    prefectures = (
        read_table(spark, data_dir, "prefectures")
        .select("prefecture")
        .take(MAX_INDICATORS + 1)
    )
    if len(prefectures) > MAX_INDICATORS:
        raise ValueError(
            f"over {MAX_INDICATORS} prefectures are too many for indicators; use label_codes"
        )
    names = sorted(row.prefecture for row in prefectures)
    flags = transmission_flags()
    indicator_order = {"prefecture_flags": names, "transmission_flags": list(flags)}
    files.write_json(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/features/indicators.json",
        indicator_order,
    )

    indicators = F.transform(
        string_array(names),
        lambda name: name.eqNullSafe(F.col("prefecture")).cast("int"),
    )
    cars = read_table(spark, data_dir, "cars").withColumns(
        {"prefecture_flags": indicators} | flags
    )
    return cars.select("car_id", "prefecture_flags", *flags)
