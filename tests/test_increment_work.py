"""Tests that incremental ingestion avoids redundant parsing and shuffles. All pages and cars are synthetic."""

import random

import pyarrow as pa

from forecourt.functions import markup
from forecourt.plans.cleaning.model_names import known_models
from forecourt.plans.crawl import incremental
from forecourt.sources.tables import read_records, read_table
from tests.support.crawls import page, run, collect_titles, make_valid_card
from tests.support.tables import write_tables
from tests.support.work import measured


def test_splitting_ready_and_pending_vehicles_adds_no_shuffle(spark, tmp_path, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    titles = [random.Random(run_id).randbytes(20_000).hex() for run_id in range(50)]
    pages = [
        page(run_id, 1, html=make_valid_card(title))
        for run_id, title in enumerate(titles)
    ]
    input_dir = write_tables(
        tmp_path / "data",
        crawl_runs=[run(run_id) for run_id in range(40)],
        landed_pages=pages,
    )
    with measured(session, tmp_path / "events") as metrics:
        incremental.ingest_landed_until(session, input_dir, out_dir)
    assert collect_titles(read_records(session, out_dir)) == sorted(titles[:40])
    # Expect three shuffles: to repartition the single input file, find the ready pages, and write by site and day.
    assert metrics["bytes_shuffled"] < 3.5 * sum(map(len, titles))


def test_file_with_only_duplicate_pages_is_not_parsed(
    spark, tmp_path, out_dir, monkeypatch
):
    pages_df = read_table(
        spark,
        write_tables(tmp_path / "all", landed_pages=[page(1, 1), page(1, 2)]),
        "landed_pages",
    )
    input_dir = write_tables(tmp_path / "data", crawl_runs=[run(1, page_count=0)])
    runs_df = read_table(spark, input_dir, "crawl_runs")
    pages_df.write.parquet(f"{input_dir}/landed_pages.parquet")
    assert (
        incremental.ingest_for_runs(
            runs_df.limit(0), input_dir, out_dir, incremental.IngestCall()
        ).version
        == 1
    )

    pages_df.write.mode("append").parquet(f"{input_dir}/landed_pages.parquet")
    monkeypatch.setattr(incremental, "with_vehicles", lambda pages_df: 1 / 0)
    assert (
        incremental.ingest_for_runs(
            runs_df, input_dir, out_dir, incremental.IngestCall()
        ).version
        == 1
    )


def test_repeated_tag_is_parsed_once_per_batch(monkeypatch):
    parsed_tags = []
    monkeypatch.setattr(
        markup,
        "attributes",
        lambda tag, original=markup.attributes: parsed_tags.append(tag)
        or original(tag),
    )
    monkeypatch.setattr(markup.F, "arrow_udf", lambda function, return_type: function)
    bodies = pa.array([b'<p class="shared">%d</p>' % number for number in range(200)])
    texts = markup.select_html(
        bodies, pa.array(["utf-8"] * 200), markup.Text("p.shared")
    )
    assert texts.to_pylist() == [
        str(number) for number in range(200)
    ] and parsed_tags == ['<p class="shared">']


def test_known_models_aggregates_counts_by_normalized_name(spark):
    cars = (
        [("A 1", "x")] * 3
        + [("A  1", "y"), (" A 1", "y")] * 2
        + [("B", None), (" ", "x"), (None, "x")]
    )
    models_df = known_models(
        spark.createDataFrame(cars, "model_name string, maker string")
    )
    assert sorted(map(tuple, models_df.collect())) == [("A 1", "y"), ("B", None)]
