"""Tests for secret detection: regex rules are compared with Python's re, and Markov chains run on unseen tokens.

All keys, tokens and passwords in this file are synthetic test data.
"""

import hashlib
import math
import random
import re
import string
import sysconfig
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from forecourt.llm import jobs
from forecourt.llm.secret_samples import generate_labelled_tokens
from forecourt.llm.secrets import SecretModel, find_secrets, fit_secret_model, redacted
from tests.llm.support import (
    assert_rows_pass_through,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    table,
)
from tests.support.tables import get_final_plan, read_rows

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
IDENTIFIERS = """getElementsByTagName AbstractSingletonProxyFactoryBean MAX_CONNECTION_RETRIES internationalization
    src/main/resources/application user-profile-settings-v2 calculate_monthly_payment DEFAULT_BUFFER_SIZE_64
    backup-archive-2024-11-30 4111-1111-1111-1111 ---------------------- onBeforeUnloadHandler""".split()


def reference_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def make_adversarial_texts():
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "ſecret",
        "PASSWD",
        "=",
        " : ",
        '"',
        "AKIA",
        "Z9" * 8,
        "a1" * 6,
    ]
    fragments += ["😀", "\ufeff", " ", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    return [*texts, "token=token : abcdefg", "é " * 50_000 + "secret=abcdef " * 20_000]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_secret_model(
        generate_labelled_tokens(jobs.read_corpus_table(spark, sample_dir, "documents"))
    )


def test_pattern_spans_and_redaction(spark, model):
    scanned_df = find_secrets(make_documents(spark, make_adversarial_texts()), model)
    for row in scanned_df.withColumn(
        "clean", redacted(F.col("text"), F.col("secrets"), "#")
    ).collect():
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == reference_spans(row.text)
        characters = list(row.text)
        for _, start, end in row.secrets:
            characters[start:end] = "#" * (end - start)
        assert row.clean == re.sub("#+", "#", "".join(characters))


def test_log_likelihood_ratio_sums_over_transitions(spark):
    model = SecretModel(tuple(float(transition) for transition in range(128 * 128)))
    log_ratio = (
        make_documents(spark, ["ab"])
        .select(model.log_likelihood_ratio(F.col("text")))
        .first()[0]
    )
    assert log_ratio == ord("a") + (128 * ord("a") + ord("b"))


def test_transitions_are_learned_from_labelled_samples(spark):
    samples = [("ab", True)] * 10_000 + [("ab", False), ("ac", False)] * 10_000
    samples += [(None, True), ("ad", None), ("", True)]
    model = fit_secret_model(table(spark, samples, "token string, is_secret boolean"))
    assert model.log_ratios[128 * ord("a") + ord("b")] == pytest.approx(
        math.log(2), abs=0.01
    )


def test_flags_random_strings_but_not_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    rows_by_id = collect_by_id(
        find_secrets(
            make_documents(spark, [f"é {token}." for token in keys + IDENTIFIERS]),
            model,
        )
    )
    assert (
        fmean(
            rows_by_id[n].secrets == [("random", 2, 2 + len(key))]
            for n, key in enumerate(keys)
        )
        > 0.98
    )
    assert [
        name
        for n, name in enumerate(IDENTIFIERS, start=len(keys))
        if rows_by_id[n].secrets
    ] == []


def test_does_not_flag_paths_versions_or_non_english_words(spark, model):
    hard_negatives = """/usr/lib/jvm/java-17-openjdk-amd64 libstdc++-v3/src/c++11 przyzwyczajeniach nejneobhospodarovavatelnejsi
        numpy-2.1.0-cp313-cp313-manylinux_2_17_x86_64.manylinux2014_x86_64.whl lentokonesuihkuturbiinimoottori"""
    assert (
        find_secrets(make_documents(spark, [hard_negatives]), model).first().secrets
        == []
    )
    site_packages = Path(sysconfig.get_path("purelib"))
    paths = [
        str(path.relative_to(site_packages))
        for path in site_packages.rglob("*")
        if path.suffix != ".pyc"
    ]
    paths = [path for path in paths if re.search("[A-Za-z0-9+/_-]{16}", path)]
    assert find_secrets(make_documents(spark, paths), model).where(
        "size(secrets) > 0"
    ).count() < 0.01 * len(paths)


def test_random_spans_are_tokens_meeting_threshold_outside_pattern_spans(spark, model):
    def compute_log_ratio(token):
        return sum(
            model.log_ratios[128 * ord(a) + ord(b)] for a, b in zip(f"\0{token}", token)
        )

    n_random = 0
    for row in find_secrets(
        make_documents(spark, make_adversarial_texts()[:1000]), model
    ).collect():
        tokens = (
            match
            for match in re.finditer("[A-Za-z0-9+/_-]{16,}={0,2}", row.text)
            if compute_log_ratio(match[0]) >= 10
        )
        candidate_spans = [
            token.span() for token in tokens if re.search("[A-Za-z]", token[0])
        ]
        pattern_spans = reference_spans(row.text)
        expected = [
            (a, b)
            for a, b in candidate_spans
            if not any(start <= a and b <= end for _, start, end in pattern_spans)
        ]
        assert [span[1:] for span in row.secrets if span.kind == "random"] == expected
        n_random += len(expected)
    assert n_random > 100


def test_handles_edge_case_rows(spark, model):
    rows = assert_rows_pass_through(
        lambda docs: find_secrets(docs, model), spark, "secrets"
    )
    assert [row.secrets for row in rows] == [[]] * len(rows)
    for docs in (
        make_edge_case_documents(spark, "words", "token"),
        make_documents(spark, []),
    ):
        assert any(
            fit_secret_model(
                generate_labelled_tokens(docs, n_program_names=10)
            ).log_ratios
        )


def test_scans_corpus_without_python_udfs_or_shuffle(spark, sample_dir):
    result = jobs.secret_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_final_plan(result))
    rows_by_id = collect_by_id(result)
    for doc in read_rows(sample_dir, "documents"):
        spans = reference_spans(doc["text"], whole_matches=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in RULES]
        assert rows_by_id[doc["doc_id"]][1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_reported_assignment_spans_start_at_keyword(spark, tmp_path):
    texts = ["😀 Token: 'abcdef'", "password = short", *make_adversarial_texts()[:1000]]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = collect_by_id(jobs.secret_spans(spark, str(tmp_path)))
    assert [rows_by_id[0].spans, rows_by_id[1].spans] == ["assign:2:16", ""]
    for doc_id, text in enumerate(texts):
        spans = reference_spans(text, whole_matches=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in RULES]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
