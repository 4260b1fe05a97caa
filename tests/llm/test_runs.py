"""Tests for which pipeline stages are rerun or skipped after a failure or a change to the input or stages."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from forecourt.llm.runs import run_stages
from tests.llm.support import table


@pytest.fixture
def corpus(spark, tmp_path):
    table(spark, [(n,) for n in range(6)], "doc_id long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


@pytest.fixture
def run_filters(spark, corpus, out_dir):
    """Run one filter stage per keyword argument and return the executed stage names and remaining document IDs."""

    def run(**conditions):
        executed_stages = []

        def make_stage(name):
            def apply_filter(spark, docs, data_dir):
                executed_stages.append(name)
                return docs.where(conditions[name])

            return name, apply_filter

        result = run_stages(spark, corpus, map(make_stage, conditions), out_dir)
        return executed_stages, sorted(row.doc_id for row in result.collect())

    return run


def test_resumes_from_stage_with_failed_write(run_filters, out_dir):
    with pytest.raises(PySparkException):
        run_filters(even="doc_id % 2 = 0", positive="assert_true(doc_id < 4) IS NULL")
    assert run_filters(even="doc_id % 2 = 0", positive="doc_id > 0") == (
        ["positive"],
        [2, 4],
    )
    assert run_filters(even="doc_id % 2 = 0", positive="doc_id > 0") == ([], [2, 4])
    report = json.loads(Path(out_dir, "stages.json").read_text())
    assert [(entry["stage"], entry["n_rows"]) for entry in report] == [
        ("input", 6),
        ("even", 3),
        ("positive", 2),
    ]


def test_new_input_or_stage_reruns_downstream_stages(spark, corpus, run_filters):
    run_filters(even="doc_id % 2 = 0", positive="doc_id > 0")
    table(spark, [(8,)], "doc_id long").write.mode("append").parquet(
        f"{corpus}/documents.parquet"
    )
    assert run_filters(even="doc_id % 2 = 0", positive="doc_id > 0") == (
        ["even", "positive"],
        [2, 4, 8],
    )
    assert run_filters(even="doc_id % 2 = 0", none="false", positive="doc_id > 0") == (
        ["none", "positive"],
        [],
    )
