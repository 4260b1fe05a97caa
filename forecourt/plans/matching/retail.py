"""Match retail records that describe the same car but are not exact duplicates."""

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import folded_words
from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup_join
from forecourt.operators.linkage import link_records
from forecourt.operators.similarity import jaccard_join
from forecourt.plans.cleaning.normalize import RECORD_KEY, with_key_fields, with_region
from forecourt.sources import files
from forecourt.sources.parquet import write_table
from forecourt.sources.tables import (
    RETAIL_SITES,
    read_records,
    read_table,
    site_priority,
)
from forecourt.sources.workspace import materialize, resolve_output_dir

SAME_CAR_KEY = ["model_year", "mileage_km", "prefecture"]

# Stable fields stay constant while a car is listed. Volatile fields can change, but only one at a time.
STABLE_FIELDS = ["model_year", "prefecture", "inspection_date"]
VOLATILE_FIELDS = ["title", "price_yen", "mileage_km"]


def _read_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    records = with_key_fields(read_records(spark, data_dir, RETAIL_SITES))
    return with_region(records, read_table(spark, data_dir, "prefectures"))


def similar_title_matches(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.7
) -> DataFrame:
    """Return all portal/market record pairs with the same year, mileage and prefecture and a similar title.

    Titles are compared by the Jaccard similarity of their words, ignoring case, character width and word order.
    """
    records = (
        _read_retail(spark, data_dir)
        .select(*RECORD_KEY, *SAME_CAR_KEY, "title")
        .distinct()
    )
    titles = materialize(
        records.withColumn("words", folded_words(F.col("title"))).drop("title")
    )
    portal, market = (
        titles.where(F.col("site") == site).selectExpr(
            *SAME_CAR_KEY, "words", "record_id AS id"
        )
        for site in ("portal", "market")
    )
    pairs = jaccard_join(portal, market, SAME_CAR_KEY, min_similarity)
    return pairs.toDF("portal_record_id", "market_record_id", "similarity")


def _build_match_edges(records: DataFrame) -> DataFrame:
    """Build edges between records that match on all stable fields and at least two volatile fields.

    Records that share a match key are connected to the group's lowest node ID instead of pairwise. This
    produces the same connected components with one edge per record and key.
    """

    def build_key_struct(pair: tuple[str, ...]) -> str:
        values = ", ".join(
            f"{name if name in pair else 'NULL'} AS {name}" for name in VOLATILE_FIELDS
        )
        return f"struct({values}, {' AND '.join(f'{name} IS NOT NULL' for name in pair)} AS is_known)"

    key_structs = ", ".join(map(build_key_struct, combinations(VOLATILE_FIELDS, 2)))
    linkable = records.dropna(subset=["model_year", "prefecture"])
    keyed = linkable.selectExpr(
        "node", *STABLE_FIELDS, f"inline(array({key_structs}))"
    ).where("is_known")
    match_key = STABLE_FIELDS + VOLATILE_FIELDS
    hubs = (
        keyed.groupBy(*match_key)
        .agg(F.min("node").alias("hub"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return lookup_join(keyed, hubs, match_key).selectExpr(
        "node AS a", "coalesce(hub, node) AS b"
    )


def vehicle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records of the same physical car across crawls and sites despite price, title and mileage changes.

    Returns each retail record with the first member and size of its cluster. A cluster is a connected
    component, so it includes all transitively linked records.
    """
    records = (
        _read_retail(spark, data_dir)
        .select(*RECORD_KEY, *STABLE_FIELDS, *VOLATILE_FIELDS)
        .distinct()
    )
    # Only records with equal stable fields can be linked, so co-locate them to assign adjacent node IDs.
    records = records.hint("rebalance", *STABLE_FIELDS).sortWithinPartitions(
        *STABLE_FIELDS
    )
    records = materialize(records.withColumn("node", F.monotonically_increasing_id()))
    members = records.join(
        connected_components(_build_match_edges(records)), "node", "left"
    )
    members = materialize(
        members.selectExpr(*RECORD_KEY, "coalesce(component, node) AS cluster")
    )
    clusters = members.groupBy("cluster").agg(
        F.min(F.struct(site_priority(), "record_id", "site")).alias("first"),
        F.count("*").alias("cluster_size"),
    )
    return lookup_join(members, clusters, ["cluster"]).selectExpr(
        *RECORD_KEY,
        "first.site AS cluster_site",
        "first.record_id AS cluster_record_id",
        "cluster_size",
    )


def link_retail_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_agreeing: int = 4,
    n_iterations: int = 10,
    min_probability: float = 0.5,
) -> DataFrame:
    """Link each market record to its most likely portal match using unsupervised probabilistic record linkage.

    Candidate pairs agree on at least `min_agreeing` of title, year, mileage, price, inspection date and prefecture,
    so a single missing or mistyped field does not prevent a match. `is_link` is true if the best candidate reaches
    `min_probability`. Writes the results to `links/retail`, and the prior and per-field match weights to
    `reports/linkage_weights.json`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    fields = STABLE_FIELDS + VOLATILE_FIELDS
    records = _read_retail(spark, data_dir).withColumnRenamed("record_id", "id")
    portal, market = (
        records.where(F.col("site") == site) for site in ("portal", "market")
    )
    best_matches, weights = link_records(
        portal, market, fields, min_agreeing, n_iterations
    )
    best_matches = best_matches.toDF(
        "market_record_id", "n_candidates", "portal_record_id", "match_probability"
    )
    is_link = F.coalesce(F.col("match_probability") >= min_probability, F.lit(False))
    links = write_table(
        best_matches.withColumn("is_link", is_link), f"{out_dir}/links/retail"
    )

    by_field = {
        name: {
            "m": m,
            "u": u,
            "bits_if_agreeing": math.log2(m / u),
            "bits_if_differing": math.log2((1 - m) / (1 - u)),
        }
        for name, m, u in zip(fields, weights.m, weights.u)
    }
    files.write_json(
        spark,
        f"{out_dir}/reports/linkage_weights.json",
        {"prior": weights.prior, "fields": by_field},
    )
    return links


def merge_linked_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    links_dir: str | None = None,
) -> DataFrame:
    """Merge linked market records into their portal record, filling its null fields.

    Each null is filled from the most probable match that has a value, breaking ties by lowest ID. `filled` lists
    those fields, and `disputed` lists fields with conflicting values. Unlinked records from both sites pass through
    unchanged. `links_dir` is the output directory of `link_retail_records`; if omitted, linkage runs first.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    fields = STABLE_FIELDS + VOLATILE_FIELDS
    if links_dir is None:
        link_retail_records(spark, data_dir, links_dir := out_dir)
    links = (
        spark.read.parquet(f"{links_dir}/links/retail")
        .where("is_link")
        .selectExpr(
            "'market' AS site",
            "market_record_id AS record_id",
            "portal_record_id",
            "match_probability",
        )
    )
    records = (
        _read_retail(spark, data_dir)
        .select(*RECORD_KEY, *fields)
        .dropDuplicates(RECORD_KEY)
    )
    members = records.join(links, RECORD_KEY, "left").selectExpr(
        "if(portal_record_id IS NULL, site, 'portal') AS site",
        "coalesce(portal_record_id, record_id) AS record_id",
        "struct(portal_record_id IS NOT NULL AS is_linked, -match_probability, record_id) AS precedence",
        *fields,
    )

    def list_fields_where(condition: str) -> str:
        name_exprs = (
            f"if({condition.format(name)}, '{name}', NULL)" for name in fields
        )
        return f"array_compact(array({', '.join(name_exprs)}))"

    merged = members.groupBy(*RECORD_KEY).agg(
        *(
            F.expr(
                f"min_by({name}, precedence) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            )
            for name in fields
        ),
        F.expr("count(*) - 1 AS n_linked"),
        F.expr(
            list_fields_where(
                "every(precedence.is_linked) FILTER (WHERE {} IS NOT NULL)"
            )
        ).alias("filled"),
        F.expr(list_fields_where("min({0}) <> max({0})")).alias("disputed"),
    )
    return write_table(merged, f"{out_dir}/cleaned/linked_records")
