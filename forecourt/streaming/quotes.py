"""Validate and price quote requests as they arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.features import DEFAULT_AS_OF
from forecourt.ml.baseline import Baseline
from forecourt.operators.copies import deduplicate
from forecourt.plans.models.quotes import validate_requests
from forecourt.sources import files
from forecourt.sources.parquet import read_parquet
from forecourt.sources.tables import read_stream, read_usable_cars
from forecourt.sources.workspace import resolve_output_dir
from forecourt.streaming.runner import FILES_PER_BATCH, build_append_writer, run_streams


def stream_quotes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one row per quote request with its validation verdict and the baseline model's predicted price.

    The stream trains and saves its own baseline on the first run, so restarts use the same model.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    model_path = f"{out_dir}/models/streamed_quotes.json"
    output_path = f"{out_dir}/streamed_quotes"
    if not files.exists(spark, model_path):
        Baseline.train(read_usable_cars(spark, data_dir), as_of).save(spark, model_path)

    requests = read_stream(spark, data_dir, "quote_requests", files_per_batch)
    predictions = Baseline.load(spark, model_path).predict(validate_requests(requests))
    quotes = deduplicate(
        predictions.select("request_id", "verdict", "predicted_yen"), ["request_id"]
    )
    run_streams(
        spark, {"quotes": build_append_writer(quotes, output_path)}, out_dir, every
    )
    return read_parquet(spark, quotes.schema, output_path)
