"""Test the command-line interface."""

from datetime import date

import pytest

from forecourt import cli
from tests.support.tables import write_tables


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("quote_prices --data . --estimator lineer", "invalid choice"),
        ("numeric_features --data . --as-of 2025-13-01", "invalid iso_date"),
        ("export_store_sql --url jdbc:derby:x", "required: --data"),
        ("train_price_models --data . --settings {forest}", "argument --settings"),
        ("clean_listings --data /no/such/folder", "no data folder"),
    ],
)
def test_invalid_arguments_fail_fast_with_error_message(
    spark, monkeypatch, capsys, arguments, complaint
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert complaint in capsys.readouterr().err


def test_runs_job_and_writes_output(spark, tmp_path, out_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    input_dir = write_tables(
        tmp_path, cars=[{"car_id": 1, "model_year": 2020, "maker": "アオバ"}]
    )
    cli.main(
        [
            "numeric_features",
            "--data",
            input_dir,
            "--out",
            out_dir,
            "--as-of",
            "2030-01-01",
        ]
    )
    cli.main(["label_codes", "--data", input_dir, "--out", out_dir])
    assert "car_age" in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{out_dir}/results/numeric_features").first().car_age == 10
    )
    assert spark.read.parquet(f"{out_dir}/features/label_codes").collect() == [
        ("maker", "アオバ", 0)
    ]
