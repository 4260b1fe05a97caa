"""Tests that the skew-safe operators match their reference implementations and split large groups."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.operators import components, joins, ordered
from forecourt.operators.quantiles import column_quantiles, exact_quantiles
from forecourt.operators.ranking import keep_first, top_k
from forecourt.operators.regression import least_squares
from forecourt.operators.similarity import jaccard_join
from forecourt.session import create_small_df
from forecourt.sources.schemas import BIGINT, DOUBLE, INT, STRING, schema
from tests.support.plain import find_connected_components
from tests.support.tables import assert_same_rows, get_final_plan, settings


def ordered_window():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture(scope="module", params=[0, 1, 3000], ids=lambda n: f"{n} rows")
def events(request, spark):
    """Build skewed events: about half have the hot key, a sixth a null key, and half of each key's rows tie on time."""
    rng = random.Random(3)
    rows = []
    for row_id in rng.sample(range(10**6), request.param):
        key = rng.choice(
            ["hot"] * 3 + [None, *(str(rng.randrange(200)) for _ in range(2))]
        )
        rows.append(
            (
                key,
                rng.choice([50, rng.randrange(99)]),
                row_id,
                rng.choice([1] * 9 + [2]),
            )
        )
    return create_small_df(
        spark, rows, schema(key=STRING, time=INT, id=BIGINT, value=BIGINT)
    )


def test_range_slices_split_hot_key_with_tied_timestamps(spark):
    df = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "0 AS time", "id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        slice_sizes = (
            ordered.with_range_slices(df, ["key"], ["time", "id"])
            .groupBy("key", "_slice")
            .count()
        )
    assert slice_sizes.agg(F.max("count")).first()[0] < 5_000


@pytest.mark.parametrize("include_row", [True, False])
def test_running_aggregates(events, include_row):
    running_window = ordered_window().rowsBetween(
        Window.unboundedPreceding, 0 if include_row else -1
    )
    events = events.withColumn("lowest", F.col("id"))
    actual = ordered.with_running_aggregates(
        events, ["key"], ["time", "id"], {"value": F.sum, "lowest": F.min}, include_row
    )
    expected = events.withColumns(
        {
            "value": F.sum("value").over(running_window),
            "lowest": F.min("id").over(running_window),
        }
    )
    assert_same_rows(actual, expected)


def test_row_number_without_partition_keys(events):
    actual = (
        ordered.with_row_number(events, [], ["id"], "number")
        .select("number", "id")
        .collect()
    )
    assert sorted(actual) == list(
        enumerate(sorted(row.id for row in events.collect()), start=1)
    )


def test_ntile(events):
    actual = ordered.with_ntile(events, ["key"], ["time", "id"], 10, "tile")
    assert_same_rows(
        actual, events.withColumn("tile", F.ntile(10).over(ordered_window()))
    )


def test_as_of_join(events):
    probes = events.where("id % 3 = 0").selectExpr(
        "key", "id AS probe_id", "time AS asked_at"
    )
    history = events.where("id % 3 > 0")
    sorted_history = sorted(
        (row.time, row.id, row.value, row.key) for row in history.collect()
    )
    expected = []
    for probe in probes.collect():
        candidates = [
            row
            for row in sorted_history
            if row[3] == probe.key and row[0] <= probe.asked_at
        ]
        expected.append(
            probe.asDict()
            | dict(
                zip(
                    ["time", "id", "value"],
                    candidates[-1] if candidates else [None] * 3,
                )
            )
        )
    assert_same_rows(
        ordered.as_of_join(probes, history, "key", "asked_at", ["time", "id"]), expected
    )


def test_collapse_to_periods(events):
    expected = []
    for row in sorted(
        events.collect(), key=lambda row: (str(row.key), row.time, row.id)
    ):
        last = (
            expected[-1]
            if expected and expected[-1]["key"] == row.key
            else {"value": None}
        )
        if last["value"] == row.value:
            last.update(n_rows=last["n_rows"] + 1, last_at=row.time)
        else:
            last["next_at"] = row.time
            times = {"first_at": row.time, "last_at": row.time, "next_at": None}
            period = {
                "key": row.key,
                "value": row.value,
                "id": row.id,
                "previous_value": last["value"],
                "n_rows": 1,
            }
            expected.append(period | times)
    assert_same_rows(
        ordered.collapse_to_periods(events, "key", "time", "id", "value"), expected
    )


def test_top_k_and_keep_first(events):
    ranked = events.withColumn("rank", F.row_number().over(ordered_window()))
    assert_same_rows(
        top_k(events, ["key"], ["time", "id"], 3), ranked.where("rank <= 3")
    )
    assert_same_rows(
        keep_first(events, ["key"], ["time", "id"]),
        ranked.where("rank = 1").drop("rank"),
    )


def test_exact_quantiles(spark):
    rng = random.Random(5)
    groups = {
        "one": [4.0],
        "far apart": [-1e18, 1e18],
        "ties": [7.0] * 50 + [8.0] * 50,
        "one bucket": [1e9 + step for step in range(999)],
        None: [rng.gauss(0, 10 ** rng.randrange(8)) for _ in range(1000)],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    quantiles = {"low": 0.0, "quarter": 0.25, "median": 0.5, "p90": 0.9, "high": 1.0}
    expected = [
        {"key": key, "n_values": len(values)}
        | {name: float(np.quantile(values, q)) for name, q in quantiles.items()}
        for key, values in groups.items()
    ]
    df = create_small_df(spark, rows, schema(key=STRING, value=DOUBLE))
    assert_same_rows(exact_quantiles(df, ["key"], "value", quantiles), expected)


@pytest.mark.parametrize("quantile", [0.0, 0.5, 0.9, 1.0])
def test_column_quantiles_are_exact_regardless_of_value_spacing(spark, quantile):
    rng = np.random.default_rng(5)
    columns = {
        "crowded": 0.25 + rng.integers(10**5, size=20_000) * 2.0**-54,
        "wide": rng.normal(size=20_000) * 10.0 ** rng.integers(-300, 300, 20_000),
        "tied": rng.integers(-1, 2, 20_000).astype(float),
    }
    rows = [(*row, None) for row in zip(*columns.values())] + [
        (None, np.nan, np.inf, None)
    ]
    df = create_small_df(
        spark, rows, schema(crowded=DOUBLE, wide=DOUBLE, tied=DOUBLE, empty=DOUBLE)
    )
    expected = {name: np.quantile(values, quantile) for name, values in columns.items()}
    assert column_quantiles(df, df.columns, quantile) == pytest.approx(
        expected, rel=1e-15, abs=0
    )


def test_lookup_join_against_aggregate_splits_hot_key(spark):
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(joined.agg(F.max("load"), F.sum("count")))


@pytest.mark.parametrize(
    "limit", [joins.MAX_NAMES_IN_PATTERN, 2], ids=["as a pattern", "as a join"]
)
def test_lookup_by_prefix(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_NAMES_IN_PATTERN", limit)
    codes = [("a", 1), ("a b", 3), ("a b", 2), (".*", 4), ("🚗", 5)]
    lookup_df = create_small_df(spark, codes, schema(prefix=STRING, code=INT))
    expected = {
        "a": 1,
        "a bc": 2,
        "A B": 2,
        "Ａ": None,
        "a c": 1,
        "ba": None,
        ".*x": 4,
        "🚗🚗": 5,
        "": None,
        None: None,
    }
    df = create_small_df(spark, [(text,) for text in expected] * 2, schema(text=STRING))
    actual = joins.lookup_by_prefix(
        df, "text", lookup_df, ties=["code"], ignore_ascii_case=True
    )
    assert_same_rows(
        actual.drop("prefix"),
        [{"text": text, "code": code} for text, code in expected.items()] * 2,
    )


@pytest.mark.parametrize("n_nodes", [0, 400])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, n_nodes
):
    monkeypatch.setattr(
        components, "NEIGHBOURHOOD_BITS", 0
    )  # Spread nodes across partitions to simulate a large graph
    rng = random.Random(7)
    edges = [(node, node + 1) for node in range(n_nodes)] + [
        (-1, -2 - node) for node in range(n_nodes)
    ]
    edges += [tuple(rng.sample(range(1000, 2000), 2)) for _ in range(n_nodes)]
    edges_df = create_small_df(
        spark, [*edges, *edges, (9999, 9999)], schema(a=BIGINT, b=BIGINT)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = components.connected_components(edges_df)
    groups = (
        actual.groupBy("component").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in groups) == sorted(
        map(sorted, find_connected_components(edges))
    )


@pytest.mark.parametrize(
    "threshold, sets_per_lane", [(0.3, 2000), (0.7, 2000), (0.7, 3), (1.0, 2000)]
)
def test_jaccard_join_finds_every_pair(spark, monkeypatch, threshold, sets_per_lane):
    monkeypatch.setattr(
        "forecourt.operators.similarity.MAX_SETS_PER_LANE", sets_per_lane
    )
    rng = random.Random(9)

    def sample_words():
        size = rng.choice([0, 1, 1, 2, 3, 7, 10, 28, 29, 40, 41, 55])
        return sorted(
            f"w{word}" for word in rng.sample(range(size + rng.randrange(4)), size)
        )

    left, right = (
        [(rng.choice([1, 1, 2, None]), sample_words(), row_id) for row_id in range(200)]
        for _ in range(2)
    )
    expected = [
        {"left_id": a_id, "right_id": b_id, "similarity": similarity}
        for (a_key, a, a_id), (b_key, b, b_id) in product(left, right)
        if a
        and a_key
        and a_key == b_key
        and (similarity := len({*a} & {*b}) / len({*a, *b})) >= threshold
    ]
    input_dfs = (
        spark.createDataFrame(rows, "key int, words array<string>, id bigint")
        for rows in (left, right)
    )
    assert_same_rows(jaccard_join(*input_dfs, ["key"], threshold), expected)


def test_least_squares_returns_weights_only_for_full_rank_groups(spark):
    feature_fns = {
        "free": lambda n: n % 7 * 1e6,
        "constant": lambda n: 0.1,
        "dependent": lambda n: 3 - 0.7 * n,
    }
    rows = [
        (name, float(n), b(n), 2 + 0.5 * n - 1e-6 * b(n))
        for name, b in feature_fns.items()
        for n in range(50)
    ]
    rows += [("too few", 1.0, 2.0, 3.0), ("too few", 2.0, 7.0, 1.0)]
    df = create_small_df(spark, rows, schema(name=STRING, a=DOUBLE, b=DOUBLE, y=DOUBLE))
    fits = least_squares(df, ["a", "b"], "y", by="name")
    assert fits.pop("free").weights == pytest.approx(
        {"intercept": 2, "a": 0.5, "b": -1e-6}
    )
    assert [fit.weights for fit in fits.values()] == [None] * 3
