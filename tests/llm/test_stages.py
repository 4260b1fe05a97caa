"""Tests for the corpus pipeline: per-stage handling of synthetic documents and the final packed sequences."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.llm import jobs, stages
from forecourt.llm.toxicity import ExtremeValueParams, ToxicityModel
from forecourt.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    table,
)
from tests.support.tables import read_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_filters_deduplicates_redacts_and_packs_documents(
    spark, sample_dir, tmp_path
):
    docs = jobs.read_corpus_table(spark, sample_dir, "documents")
    clean_ids = {
        row["doc_id"]
        for row in read_rows(sample_dir, "labels")
        if (row["quality"], row["toxic"]) == (1, 0)
    }
    english_texts = [
        doc.text
        for doc in docs.collect()
        if doc.doc_id in clean_ids and doc.lang == "en"
    ]
    words = [
        word
        for word in " ".join(english_texts).split()
        if word.isalpha() and len(word) < 5
    ]
    rng = random.Random(1)
    first, second, third = (" ".join(rng.choices(words, k=200)) for _ in range(3))
    # Synthetic documents to inject into the corpus; the insults and credentials are fake.
    injected_texts = {
        -1: "12345 +++ 678",
        -2: "это совсем другой язык",
        -3: f"{first} idiot moron stupid loser",
        -4: second,
        -5: second.upper(),
        -6: f"{second} and more",
        -7: f"{third} password = hunter2hunter2 and q8Zr2LxV0pTf6WnB4yKc1HsD",
    }
    injected_df = table(spark, injected_texts.items(), "doc_id long, text string")
    docs.unionByName(injected_df, allowMissingColumns=True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    os.symlink(f"{sample_dir}/labels.parquet", tmp_path / "labels.parquet")

    chunks = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.PACKING_VOCABULARY))
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1])
        for row in chunks
        if row.doc_id < 0
    }
    assert decoded_texts == {
        -6: injected_texts[-6],
        -7: f"{third} password = <SECRET> and <SECRET>",
    }

    deduplicated_df = jobs.near_duplicate_documents(spark, sample_dir).where("kept")
    expected_ids = clean_ids & {row.doc_id for row in deduplicated_df.collect()}
    assert len(expected_ids - {row.doc_id for row in chunks}) <= 0.01 * len(
        expected_ids
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language", [5, 6, 7, None]),
        ("toxicity", [0, 1, 2, 3, 3, 4, 5, 6, 7, None]),
        ("near_duplicates", [0, 1, 2, 3, 4, 5, 6, 7, None]),
        ("secrets", [0, 1, 2, 3, 3, 4, 5, 6, 7, None]),
    ],
)
def test_stage_leaves_retained_edge_case_rows_unchanged(spark, tiny_dir, name, kept):
    docs = make_edge_case_documents(
        spark, "score", "passages", "secrets", "kept", "lang_pred"
    ).withColumn("n_chars", F.lit(7))
    if name == "language":
        docs = docs.withColumn(
            "text", F.expr("if(doc_id IN (5, 6), 'the in and of', text)")
        )
    result = STAGES[name](spark, docs, tiny_dir)
    input_by_id = {row.doc_id: row for row in docs.collect()}
    assert result.dtypes == docs.dtypes
    assert sorted(result.collect(), key=lambda row: str(row.doc_id)) == [
        input_by_id[doc_id] for doc_id in kept
    ]


def test_document_at_toxicity_threshold_is_dropped_only_with_toxic_passage(
    spark, tiny_dir, monkeypatch
):
    constant_model = ToxicityModel(
        {"snarx": 9.0},
        ExtremeValueParams(decay=1.0, log_rate=0.0),
        intercept=0.0,
        slope=0.0,
    )
    monkeypatch.setattr(stages, "fit_toxicity", lambda docs, labels: constant_model)
    docs = make_documents(
        spark, ["you snarx", "you there"]
    )  # "snarx" is a synthetic insult
    assert STAGES["toxicity"](spark, docs, tiny_dir).collect() == [(1, "you there")]


def test_packing_handles_edge_case_rows(spark, tiny_dir):
    packed_df = STAGES["packing"](
        spark, make_edge_case_documents(spark, "ids", "offset"), tiny_dir
    )
    assert packed_df.where("piece = 0").count() == len(EDGE_CASE_TEXTS) + 2


def test_redaction_updates_n_chars(spark, tiny_dir):
    docs = table(
        spark,
        [(1, "token: made-up-value", 20)],
        "doc_id long, text string, n_chars long",
    )
    assert STAGES["secrets"](spark, docs, tiny_dir).collect() == [
        (1, "token: <SECRET>", 15)
    ]


def test_empty_corpus_produces_no_sequences(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        jobs.read_corpus_table(spark, tiny_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job", [jobs.toxicity_scores, jobs.quality_scores, jobs.document_languages]
)
def test_held_out_labels_do_not_leak_into_results(spark, tiny_dir, tmp_path, job):
    baseline = sorted(job(spark, tiny_dir).collect())
    is_held_out = F.col("doc_id").isin([row.doc_id for row in baseline if row.held_out])
    overrides = {
        "documents": {"lang": F.lit("xx")},
        "labels": {name: 1 - F.col(name) for name in ("toxic", "quality")},
    }
    for name, columns in overrides.items():
        updates = {
            column: F.when(is_held_out, value).otherwise(F.col(column))
            for column, value in columns.items()
        }
        jobs.read_corpus_table(spark, tiny_dir, name).withColumns(
            updates
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(job(spark, str(tmp_path)).collect()) == baseline
