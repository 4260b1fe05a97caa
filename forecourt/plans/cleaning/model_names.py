"""Resolve each record's car model so that new cars are included in per-model features and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import tidy
from forecourt.operators.joins import lookup_join, lookup_by_prefix
from forecourt.operators.ranking import keep_first
from forecourt.plans.cleaning.normalize import RECORD_KEY, with_maker, with_title
from forecourt.sources.tables import read_records, read_table
from forecourt.sources.workspace import materialize


def known_models(cars: DataFrame) -> DataFrame:
    """Return each normalized `model_name` with its most frequent maker as `usual_maker`.

    Ties go to the maker that sorts first. Names are normalized after aggregation to avoid repeated work. Blank
    names are dropped last; otherwise predicate pushdown would make Spark normalize the name on every input row.
    """
    spellings = (
        cars.groupBy("model_name", "maker")
        .count()
        .withColumn("model_name", tidy(F.col("model_name")))
    )
    counts = spellings.groupBy("model_name", "maker").agg(F.sum("count").alias("count"))
    top_makers = keep_first(
        counts, ["model_name"], [F.col("maker").isNull(), -F.col("count"), "maker"]
    )
    return materialize(
        top_makers.selectExpr("model_name", "maker AS usual_maker")
    ).dropna(subset="model_name")


def _find_first_mentions(titles: DataFrame, models: DataFrame) -> DataFrame:
    """Return each title's earliest whole-word model name match as `mentioned`, preferring the longest on ties."""
    names = models.selectExpr(
        "model_name AS mentioned", "split(model_name, ' ') AS sought"
    )
    words = titles.selectExpr("title", "split(title, ' ') AS words").selectExpr(
        "*", "posexplode(words) AS (at, word)"
    )
    mentions = words.join(
        names,
        F.expr("word = sought[0] AND slice(words, at + 1, size(sought)) = sought"),
    )
    return keep_first(
        mentions.select("title", "at", "mentioned"),
        ["title"],
        ["at", -F.length("mentioned")],
    ).drop("at")


def with_model_names(
    records: DataFrame, models: DataFrame, makers: DataFrame, fill_maker: bool = True
) -> DataFrame:
    """Add `model_name` and `is_known`. If `fill_maker` is set, fill null makers with the model's `usual_maker`.

    Titles must already be normalized. Auction records use the title as the model name. Retail records use the
    first known model in the title, falling back to the word after the maker if the title starts with one.
    Each distinct title is searched once. `records` is read twice.
    """
    titles = records.where("site <> 'auction'").select("title").distinct()
    joined = lookup_join(records, _find_first_mentions(titles, models), ["title"])
    spellings = makers.selectExpr("spelling AS prefix", "spelling")
    joined = lookup_by_prefix(
        joined, "title", spellings, ties=["spelling"], ignore_ascii_case=True
    )
    fallback = (
        "nullif(split_part(ltrim(substr(title, length(prefix) + 1)), ' ', 1), '')"
    )
    resolved = joined.withColumn(
        "model_name",
        F.expr(f"if(site = 'auction', title, coalesce(mentioned, {fallback}))"),
    )
    flagged = lookup_join(
        resolved, models.withColumn("is_known", F.lit(True)), ["model_name"]
    ).fillna(False, ["is_known"])
    filled = (
        flagged.withColumn("maker", F.coalesce("maker", "usual_maker"))
        if fill_maker
        else flagged
    )
    return filled.select(*records.columns, "model_name", "is_known")


def resolve_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's maker and model name, and flag whether the model exists in the `cars` table."""
    makers = read_table(spark, data_dir, "makers")
    records = with_maker(with_title(read_records(spark, data_dir)), makers).select(
        *RECORD_KEY, "title", "maker"
    )
    models = known_models(read_table(spark, data_dir, "cars"))
    return with_model_names(records, models, makers).drop("title").distinct()
