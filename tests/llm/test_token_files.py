"""Lossless round-trip tests for compressed token files, compared with the tokenizer and a scalar reference decoder."""

import json
import struct
import zlib
from bisect import bisect_right
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from forecourt.llm import jobs
from forecourt.llm.rans import (
    BLOCK_IDS,
    N_LANES,
    SEGMENT_IDS,
    Coder,
    scaled_frequencies,
    segments_of,
)
from forecourt.llm.token_files import (
    read_token_files,
    write_token_files,
    write_token_ids,
)
from forecourt.llm.vocabularies import vocabulary_path
from tests.llm.support import make_edge_case_documents, table
from tests.support.tables import get_final_plan, read_rows

LENGTHS = [0, 1, 3, 4, 5, SEGMENT_IDS - 1, SEGMENT_IDS, SEGMENT_IDS + 1, BLOCK_IDS, 700]


def generate_zipf_ids(seed, lengths, vocab_size=50_000):
    rng = np.random.default_rng(seed)
    return [(rng.zipf(1.2, length) % vocab_size).astype("<u4") for length in lengths]


def build_coder(id_arrays):
    return Coder(scaled_frequencies(np.bincount(np.concatenate(id_arrays))))


def reference_decode(block, frequencies):
    """Decode a whole block according to the documented layout, using only its first checkpoint."""
    n_ids, *states = struct.unpack_from(f"<I{N_LANES}q", block)
    words = struct.iter_unpack(
        "<I", block[4 + -(-n_ids // SEGMENT_IDS) * (8 * N_LANES + 8) :]
    )
    cumulative_freqs = [0, *accumulate(frequencies)]
    for position in range(n_ids):
        quotient, slot = divmod(states[position % N_LANES], cumulative_freqs[-1])
        token = bisect_right(cumulative_freqs, slot) - 1
        state = frequencies[token] * quotient + slot - cumulative_freqs[token]
        states[position % N_LANES] = (
            state if state >= 2**31 else state << 32 | next(words)[0]
        )
        yield token


def expected_documents(rows, end_id):
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.PACKING_VOCABULARY))
    start = 0
    tokenizer.encode_special_tokens = True
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@pytest.mark.parametrize("n_values", [1, 2, 300, 200_000])
def test_blocks_decode_in_full_and_from_every_checkpoint(n_values):
    id_arrays = generate_zipf_ids(n_values, LENGTHS, n_values)
    coder = build_coder(id_arrays)
    for ids, block in zip(id_arrays, coder.encode(id_arrays), strict=True):
        assert block == next(coder.encode([ids]))
        assert (
            not len(ids)
            or list(reference_decode(block, coder.frequencies.tolist())) == ids.tolist()
        )
        decoded_segments = [
            next(coder.decode([segment])) for segment in segments_of(block)
        ]
        assert list(chain.from_iterable(decoded_segments)) == ids.tolist()


def test_compressed_size_is_near_entropy_and_rare_ids_keep_nonzero_frequency():
    id_arrays = generate_zipf_ids(1, [BLOCK_IDS] * 40)
    counts = np.bincount(np.concatenate(id_arrays))
    entropy_bytes = -(counts * np.log2(np.maximum(counts, 1) / counts.sum())).sum() / 8
    assert (
        entropy_bytes
        < sum(map(len, build_coder(id_arrays).encode(id_arrays)))
        < 1.03 * entropy_bytes
    )
    assert scaled_frequencies(np.array([10**15, 0, 1])).tolist() == [65_535, 0, 1]
    with pytest.raises(ValueError, match="no frequency"):
        list(Coder([65_535, 0, 1]).encode([np.array([1])]))


def test_corruption_is_detected_and_never_yields_wrong_ids():
    id_arrays = generate_zipf_ids(2, [SEGMENT_IDS + 100])
    coder, n_detected = build_coder(id_arrays), 0
    block = next(coder.encode(id_arrays))
    # Simulate corruption with bit flips and truncation.
    bit_flipped = [
        block[:i] + bytes([block[i] ^ 16]) + block[i + 1 :]
        for i in range(0, len(block), 23)
    ]
    for corrupted in [*bit_flipped, block[:-9], block[:30], b""]:
        try:
            assert (
                b"".join(coder.decode(list(segments_of(corrupted))))
                == id_arrays[0].tobytes()
            )
        except ValueError:
            n_detected += 1
    assert n_detected > len(bit_flipped)


def test_edge_case_documents_round_trip_in_order(spark, tmp_path):
    docs = make_edge_case_documents(spark, "ids", "key", "start", "shard")
    vocab_path = vocabulary_path(jobs.PACKING_VOCABULARY)
    write_token_files(
        docs.repartition(3), str(tmp_path), vocab_path, end_id=70_000, shard_ids=10
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert actual == list(
        expected_documents([row[:2] for row in docs.collect()], 70_000)
    )

    assert (
        write_token_files(docs.limit(0), str(tmp_path), vocab_path, end_id=2)["n_ids"]
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_shards_are_balanced_and_ordered_with_skewed_doc_ids(spark, tmp_path):
    doc_ids = [7 if n % 3 == 0 else n * 7919 % 1000 - 500 for n in range(900)]
    rows = [
        *zip(doc_ids, map(np.ndarray.tobytes, generate_zipf_ids(3, [100] * 900))),
        (600, None),
    ]
    write_token_ids(
        table(spark, rows, "doc_id long, ids binary"), str(tmp_path), shard_ids=10_000
    )
    shards = [
        pq.read_table(path) for path in sorted(tmp_path.glob("shards-*/*.parquet"))
    ]
    assert list(map(len, shards)) == [100] * 9 + [1]
    assert pa.concat_tables(shards)["start"].to_pylist() == list(range(0, 90_001, 100))
    actual = (
        read_token_files(spark, str(tmp_path))
        .orderBy("start")
        .select("doc_id", "ids")
        .collect()
    )
    assert actual == [
        (doc_id, ids or b"") for doc_id, ids in sorted(rows, key=lambda row: row[0])
    ]


def test_range_reads_use_predicate_pushdown_and_corrupt_files_raise(spark, tmp_path):
    id_arrays = generate_zipf_ids(4, [5, 3 * BLOCK_IDS + 9, 40, 3000])
    tokens_df = table(
        spark, enumerate(map(np.ndarray.tobytes, id_arrays)), "doc_id long, ids binary"
    )
    write_token_ids(tokens_df, str(tmp_path), shard_ids=BLOCK_IDS)
    all_ids = np.concatenate(id_arrays)
    for token_range in (
        range(3, 4),
        range(BLOCK_IDS + SEGMENT_IDS + 9, 3 * BLOCK_IDS + 99),
        range(10**9),
        range(9, 9),
    ):
        range_df = read_token_files(spark, str(tmp_path), within=token_range)
        ids = b"".join(row.ids for row in sorted(range_df.collect()))
        assert ids == all_ids[token_range.start : token_range.stop].tobytes()
    plan = get_final_plan(read_token_files(spark, str(tmp_path), within=range(3, 4)))
    assert "GreaterThan(end,3)" in plan and "Exchange" not in plan

    header = json.loads((tmp_path / "header.json").read_text())
    shard_rows = pq.read_table(tmp_path / header["shards"]).sort_by("start").to_pylist()
    truncated_rows = [
        *shard_rows[:1],
        shard_rows[1] | {"blocks": shard_rows[1]["blocks"][:-1]},
        *shard_rows[2:],
    ]
    for name, corrupted_rows in {
        "lost_row": shard_rows[1:],
        "lost_block": truncated_rows,
    }.items():
        (tmp_path / name / header["shards"]).mkdir(parents=True)
        (tmp_path / name / "header.json").write_text(json.dumps(header))
        pq.write_table(
            pa.Table.from_pylist(corrupted_rows),
            tmp_path / name / header["shards"] / "part.parquet",
        )
        with pytest.raises((ValueError, PythonException), match="is damaged"):
            read_token_files(spark, str(tmp_path / name)).collect()


def test_token_files_job_round_trips_documents(spark, sample_dir, out_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_documents(rows, 2)
    ]
    assert sorted(jobs.token_files(spark, sample_dir, out_dir).collect()) == expected
