"""Tests for chunking (compared with full-text tokenization) and bin packing (checked against all possible swaps)."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import jobs
from forecourt.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve_by_swaps,
    pack_pieces,
    pack_pieces_in_place,
)
from forecourt.llm.pieces import cut_into_pieces
from forecourt.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support.tables import read_rows
from tests.support.work import measured

VOCABULARY_PATH = vocabulary_path(jobs.PACKING_VOCABULARY)


def reference_chunks(docs, capacity):
    tokenizer = Tokenizer.from_file(VOCABULARY_PATH)
    tokenizer.encode_special_tokens = True
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def count_gapless_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
def test_swap_search_reaches_local_optimum(lengths, from_best_fit):
    initial_bins = (
        best_fit_decreasing(lengths, 30)
        if from_best_fit
        else [[length] for length in lengths]
    )
    bins = improve_by_swaps(initial_bins, 30)
    assert sorted(sum(bins, [])) == sorted(lengths) and len(bins) <= len(initial_bins)
    assert all(0 < sum(items) <= 30 for items in bins)
    for bin_a, bin_b in permutations(bins, 2):
        for n_from_a, n_from_b in ((0, 1), (1, 1), (2, 1), (1, 2)):
            deltas = {
                sum(b) - sum(a)
                for a in combinations(bin_a, n_from_a)
                for b in combinations(bin_b, n_from_b)
            }
            assert not any(
                delta > 0 and sum(bin_b) < sum(bin_a) + delta <= 30 for delta in deltas
            )


def test_swaps_reduce_best_fit_bin_count():
    lengths = [4, 4, 3, 3, 3, 3] * 50
    assert len(best_fit_decreasing(lengths, 10)) == 117
    assert len(improve_by_swaps(best_fit_decreasing(lengths, 10), 10)) == 100


def test_per_word_tokenization_matches_full_text_tokenization(spark):
    rng = random.Random(1)
    fragments = [*" \n\t\r\u00a0\u3000\u2003\x85\x1c", "  ", "'s", "'", "a", "the"]
    fragments += ["à", "Å", "車", "😀", "1", ".", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)]
    assert cut_into_pieces(
        make_documents(spark, texts), VOCABULARY_PATH, capacity=16
    ).collect() == list(reference_chunks(enumerate(texts), 16))


def test_packs_and_assembles_all_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "piece", "length", "ids")
    packed_df = pack_pieces(cut_into_pieces(docs, VOCABULARY_PATH), shard_size=40)
    rows = packed_df.collect()
    expected = reference_chunks([row[:2] for row in docs.collect()], 2048)
    assert sorted((row[:5] for row in rows), key=repr) == sorted(expected, key=repr)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(rows, 2048)
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_packs_tables_without_text(spark, texts):
    packed_df = pack_pieces(
        cut_into_pieces(make_documents(spark, texts), VOCABULARY_PATH)
    )
    assert [row.ids for row in packed_df.collect()] == [bytes(4)] * len(texts)


def test_identical_chunks_are_distributed_across_shards_and_keep_extra_columns(spark):
    chunks_df = with_conflicting_columns(
        table(spark, [(5,)] * 1000 + [(None,), (0,)], "length int"), "offset"
    )
    rows = pack_pieces(chunks_df, capacity=10, shard_size=100).collect()
    assert len(rows) == 1000 and 500 <= count_gapless_sequences(rows, 10) <= 505
    assert len({row.sequence_id % 10 for row in rows}) == 10 and {
        row["a.b"] for row in rows
    } == {"extra"}


def test_uniformly_distributed_chunks_pack_tightly_without_shuffle(spark, tmp_path):
    length_expr = "pmod(xxhash64(id), 1500) + 1 AS length"
    chunks_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id", length_expr, "sha2(string(id), 512) AS ids"
    )
    with measured(spark, tmp_path / "events") as metrics:
        packed_df = pack_pieces_in_place(chunks_df)
        rows = packed_df.collect()
    assert (
        sorted(row[:3] for row in rows) == sorted(chunks_df.collect())
        and metrics["rows_shuffled"] < 10
    )
    assert count_gapless_sequences(rows, 2048) <= 1.001 * math.ceil(
        sum(row.length for row in rows) / 2048
    )
    assert sorted(packed_df.where("id % 7 = 0").collect()) == sorted(
        row for row in rows if row.id % 7 == 0
    )


def test_length_sorted_chunks_are_packed_across_partitions(spark):
    chunks_df = spark.range(0, 400, 1, 2).selectExpr("if(id < 200, 7, 3) AS length")
    assert (
        count_gapless_sequences(
            pack_pieces_in_place(chunks_df, capacity=10).collect(), 10
        )
        == 200
    )


def test_in_place_packing_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    chunks_df = with_conflicting_columns(
        cut_into_pieces(docs, VOCABULARY_PATH), "offset", "place"
    )
    rows = pack_pieces_in_place(chunks_df, shard_size=40, max_excess=100).collect()
    expected = reference_chunks([row[:2] for row in docs.collect()], 2048)
    assert sorted((row[:5] for row in rows), key=repr) == sorted(expected, key=repr)
    assert count_gapless_sequences(rows, 2048) and {row.place for row in rows} == {
        "extra"
    }
    assert (
        pack_pieces_in_place(table(spark, [(None,), (0,)], "length int")).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        cut_into_pieces(make_documents(spark, []), vocabulary_path("word_bpe_49k.json"))


def test_packing_job_uses_minimum_number_of_sequences(spark, sample_dir):
    rows = jobs.packed_pieces(spark, sample_dir).collect()
    expected = reference_chunks(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")],
        2048,
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert count_gapless_sequences(rows, 2048) == math.ceil(
        sum(row.length for row in rows) / 2048
    )
