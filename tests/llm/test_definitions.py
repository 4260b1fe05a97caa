"""Test that the exact corpus jobs match their reference SQL definitions."""

import math

import numpy as np
import pytest

from forecourt.llm import jobs
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support.tables import assert_matches_sql_definition, run_sql_definition

EXACT_JOBS = [
    jobs.near_duplicate_documents,
    jobs.nearest_embeddings,
    jobs.near_duplicate_embeddings,
]


@pytest.fixture(scope="module")
def chained_dir(spark, tmp_path_factory):
    """Directory of synthetic chains (similar neighbours, dissimilar endpoints) plus edge-case and duplicate rows."""
    input_dir = tmp_path_factory.mktemp("chained")
    words = [f"Word{n}" for n in range(40)]
    texts = [" ".join(words[start : start + 11]) for start in (0, 1, 2, 4)] + [
        "Two É",
        "two\té",
        "TWO  É",
        *EDGE_CASE_TEXTS,
    ]
    docs = [*enumerate(texts), (0, texts[0]), (1, None), (None, texts[0])]
    table(spark, docs, "doc_id long, text string").write.parquet(
        f"{input_dir}/documents.parquet"
    )

    chain = [
        [math.cos(angle), math.sin(angle)]
        for angle in np.cumsum([0.3, 0.3, 0.33, 0.0] * 6)
    ]
    vectors = [
        *enumerate([*chain, None, [0.0, 0.0], [math.nan, 1.0], [None, 1.0]]),
        (0, chain[0]),
        (None, chain[0]),
    ]
    table(spark, vectors, "vec_id long, embedding array<float>").write.parquet(
        f"{input_dir}/embeddings.parquet"
    )
    return str(input_dir)


@pytest.mark.parametrize("job", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["sample_dir", "chained_dir"])
def test_job_matches_sql_definition(spark, request, job, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql_definition(job(spark, input_dir), input_dir, job.__name__)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(chained_dir):
    groups = run_sql_definition(chained_dir, "near_duplicate_documents").sort_by(
        "doc_id"
    )
    assert groups["component_id"].to_pylist()[:7] == [0, 0, 0, 3, 4, 5, 4]
