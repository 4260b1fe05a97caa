"""Test language identification against reference rank-order n-gram profiles and for held-out accuracy."""

import random
import zlib
from collections import Counter
from statistics import fmean

import pytest
import regex

from forecourt.llm import jobs
from forecourt.llm.language import (
    WINDOW_LENGTH,
    fit_language_profiles,
    identify_languages,
)
from tests.llm.support import (
    assert_rows_pass_through,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    make_vocabulary,
)
from tests.support.tables import read_rows

# Vocabularies for synthetic test languages.
WORDS_BY_LANGUAGE = {
    "aa": make_vocabulary(200),
    "bb": make_vocabulary(200, "sch är en ung te ö"),
    "cc": make_vocabulary(200, "か き る ま の"),
}


def reference_ngram_profile(text, size):
    counts = Counter()
    for word in regex.findall(r"\p{L}+", text.lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        (generate_text(rng, words, 50).title(), lang)
        for lang, words in WORDS_BY_LANGUAGE.items()
        for _ in range(20)
    ]


@pytest.fixture(scope="module")
def profiles(spark, examples):
    rows = [*examples, (None, "aa"), ("qqq qqq", None)]
    return fit_language_profiles(
        table(spark, rows, "text string, lang string").repartition(3), size=120
    )


def test_distances_match_reference_profiles(spark, examples, profiles):
    reference_profiles = {
        lang: reference_ngram_profile(
            " ".join(text for text, label in examples if label == lang), 120
        )
        for lang in WORDS_BY_LANGUAGE
    }
    rng = random.Random(2)
    texts = [
        generate_text(rng, WORDS_BY_LANGUAGE[lang] + WORDS_BY_LANGUAGE["aa"][:40], n)
        + "!"
        for lang in WORDS_BY_LANGUAGE
        for n in (1, 4, 300)
    ]
    texts.append(
        generate_text(rng, WORDS_BY_LANGUAGE["aa"], WINDOW_LENGTH // 8)
        + generate_text(rng, WORDS_BY_LANGUAGE["bb"], WINDOW_LENGTH // 2)
    )
    rows_by_id = collect_by_id(
        identify_languages(make_documents(spark, texts), profiles, text_profile_size=50)
    )
    for doc_id, text in enumerate(texts):
        doc_profile = reference_ngram_profile(text, 50)
        distances = {
            lang: fmean(
                abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 120
                for rank, ngram in enumerate(doc_profile)
            )
            / 120
            for lang, lang_profile in reference_profiles.items()
        }
        assert rows_by_id[doc_id].lang_pred == min(distances, key=distances.get)
        assert rows_by_id[doc_id].score == pytest.approx(1 - min(distances.values()))
    assert rows_by_id[len(texts) - 1].lang_pred == "bb"


def test_unknown_script_has_zero_score_and_margin(spark, profiles):
    assert identify_languages(make_documents(spark, ["привет"]), profiles).first()[
        2:
    ] == ("aa", 0, 0)


def test_handles_edge_case_rows(spark, profiles):
    output_columns = ("lang_pred", "score", "margin")
    rows = assert_rows_pass_through(
        lambda df: identify_languages(df, profiles), spark, *output_columns
    )
    assert [(row.lang_pred, row.score) for row in rows[:5]] == [("und", 0)] * 5
    assert all(
        row.lang_pred in WORDS_BY_LANGUAGE and 0 <= row.score <= 1 for row in rows[5:8]
    )


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(table(spark, [], "text string, lang string"))
    assert (
        identify_languages(make_documents(spark, ["words"]), profiles).first().lang_pred
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    rows_by_id = collect_by_id(jobs.document_languages(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        doc
        for doc in read_rows(sample_dir, "documents")
        if rows_by_id[doc["doc_id"]].held_out
    ]
    assert (
        fmean(rows_by_id[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out)
        > 0.98
    )
