"""Test byte-level BPE against tiktoken on unchunked texts and with exact round trips."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import jobs
from forecourt.llm.byte_pairs import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    split_at_token_boundaries,
)
from forecourt.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    assert_rows_pass_through,
    collect_by_id,
    make_documents,
    table,
)
from tests.support.tables import read_rows

RANKS_PATH = vocabulary_path(jobs.ENCODING_VOCABULARY)
TEXT_FRAGMENTS = [*" \n\t\r\u00a0\u3000\x85\x1c'.、。1", "  ", "'s", "'ll", "a", "The"]
TEXT_FRAGMENTS += ["é", "e\u0301", "車", "の", "😀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def plain_ids():
    lines = map(bytes.split, Path(RANKS_PATH).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), st.integers(1, 6))
def test_chunking_preserves_split_pattern_matches(text, length):
    matches = [
        match
        for chunk in split_at_token_boundaries(text, length)
        for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_chunks_texts_with_and_without_spaces():
    assert all(
        max(map(len, split_at_token_boundaries(phrase * 1000, 100))) < 110
        for phrase in ("some words ", "車を売る。")
    )


def test_small_chunks_match_unchunked_encoding(spark, plain_ids):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(2000)
    ]
    encoded_df = encode_texts(make_documents(spark, texts), RANKS_PATH, chunk_length=3)
    rows = decode_ids(encoded_df, RANKS_PATH).collect()
    assert [(row.ids, row.decoded) for row in rows] == [
        (plain_ids(text), text.encode()) for text in texts
    ]


def test_long_texts_without_safe_boundary_match_unchunked_encoding(spark, plain_ids):
    new_unicode_letter = "\u0558"
    whitespace_runs = [" " * 140_000, "\u3000\n" * 70_000, "\n" * 140_000 + " "]
    texts = [
        f"{new_unicode_letter}'s" + "é1" * 70_000,
        *(f"{padding}{new_unicode_letter}'s{padding}" for padding in whitespace_runs),
    ]
    assert [
        row.ids
        for row in encode_texts(make_documents(spark, texts), RANKS_PATH).collect()
    ] == list(map(plain_ids, texts))


def test_round_trips_millions_of_spaces(spark):
    text = f"a{' ' * 2_000_000}b"
    assert (
        encode_texts(make_documents(spark, [text]), RANKS_PATH, round_trip=True)
        .first()
        .decoded
        == text.encode()
    )


def test_decoding_returns_raw_bytes_or_null_for_invalid_ids(spark, plain_ids):
    ids = [plain_ids("𠮷")[:4], b"", None, b"\1\0", b"\xff\xff\xff\xff"]
    decoded = [
        row.decoded
        for row in decode_ids(
            table(spark, zip(ids), "ids binary"), RANKS_PATH
        ).collect()
    ]
    assert decoded == [b"\xf0", b"", None, None, None]


def test_handles_edge_case_rows(spark, plain_ids):
    output_columns = ("n_tokens", "ids", "decoded")
    for row in assert_rows_pass_through(
        lambda df: encode_texts(df, RANKS_PATH, round_trip=True), spark, *output_columns
    ):
        assert (row.ids, row.decoded) == (
            plain_ids(row.text),
            (row.text or "").encode(),
        )
        assert 4 * row.n_tokens == len(row.ids)


def test_malformed_bytes_are_encoded_as_replacement_characters(spark):
    malformed_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert (
        encode_texts(malformed_df, RANKS_PATH, round_trip=True)
        .select("decoded")
        .first()[0]
        == "a\ufffd".encode()
    )


def test_round_trips_sample_corpus(spark, sample_dir, plain_ids):
    rows_by_id = collect_by_id(jobs.token_round_trips(spark, sample_dir))
    for doc in read_rows(sample_dir, "documents"):
        ids = plain_ids(doc["text"])
        digests = [
            hashlib.sha256(value).hexdigest() for value in (ids, doc["text"].encode())
        ]
        assert rows_by_id[doc["doc_id"]][1:] == (len(ids) // 4, *digests)
