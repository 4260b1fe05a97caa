"""Compressed, random-access storage for a tokenised corpus, sorted by `doc_id`.

    header.json               corpus sizes, the global frequency table, and the name of the shard folder
    shards-*/part-*.parquet   one row per document: `doc_id`, `start` and `end` token offsets, and rANS `blocks`

Documents are compressed in their input partitions, so the one large shuffle that sorts them moves about ten bits per
token. Parquet is only a container: it lets executors read and write on any file system and seek to an offset.
"""

import math
import uuid
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm.pieces import map_token_ids
from forecourt.llm.rans import (
    BLOCK_IDS,
    N_LANES,
    SEGMENT_IDS,
    Coder,
    scaled_frequencies,
    segments_of,
)
from forecourt.operators.ordered import with_running_aggregates
from forecourt.sources import files
from forecourt.sources.workspace import materialize

FORMAT = {
    "codec": "rans64",
    "lanes": N_LANES,
    "segment_ids": SEGMENT_IDS,
    "block_ids": BLOCK_IDS,
}
SHARD_IDS = 1 << 25
MAX_SHARDS = 100_000  # shard size increases to stay within this limit
MAX_ID = 1 << 22  # bounds the frequency table size; larger token ids are rejected

_SHARD_SCHEMA = "doc_id long, start long, end long, blocks array<binary>"
_SORT_COLUMNS = ["key", "row"]


def _build_frequency_table(df: DataFrame, id_type: str) -> np.ndarray:
    """Build the corpus-wide token frequency table. Each task emits one partial count per distinct token id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type)
            if int(ids.max(initial=0)) > MAX_ID:
                raise ValueError(f"token ids above {MAX_ID} cannot be written")
            previous_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        df.select("ids")
        .mapInArrow(count_tokens, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    return scaled_frequencies(
        np.bincount(*(column.to_numpy() for column in totals.columns))
    )


def _compute_shard_starts(df: DataFrame, shard_ids: int) -> list[np.ndarray]:
    """Return `key`, `row` and `start` for each shard's first document. Sorts document lengths, not token data."""
    offsets_df = with_running_aggregates(
        df.selectExpr(*_SORT_COLUMNS, "n_ids AS start"),
        [],
        _SORT_COLUMNS,
        {"start": F.sum},
        include_row=False,
    )
    by_shard = offsets_df.fillna(0, ["start"]).groupBy(F.expr(f"start DIV {shard_ids}"))
    boundaries = (
        by_shard.agg(F.min(F.struct(*_SORT_COLUMNS, "start")).alias("first"))
        .select("first.*")
        .toArrow()
    )
    return [column.to_numpy() for column in boundaries.sort_by("start").columns]


def _build_shards(
    df: DataFrame, id_type: str, frequencies: np.ndarray, shard_ids: int
) -> DataFrame:
    """Encode documents into output rows, with one partition per shard."""
    *boundary_keys, shard_starts = _compute_shard_starts(df, shard_ids)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        boundaries = np.rec.fromarrays(boundary_keys)
        for batch in batches:
            documents = (
                np.frombuffer(ids, id_type) for ids in batch["ids"].to_pylist()
            )
            doc_chunks = [
                [ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
                for ids in documents
            ]
            encoded = coder.encode(list(chain.from_iterable(doc_chunks)))
            blocks = pa.array(
                [list(islice(encoded, len(chunks))) for chunks in doc_chunks],
                pa.list_(pa.binary()),
            )
            shards = (
                boundaries.searchsorted(
                    np.rec.fromarrays(
                        [batch[name].to_numpy() for name in _SORT_COLUMNS]
                    ),
                    "right",
                )
                - 1
            )
            new_columns = {
                "shard": shards.astype(np.int32),
                "shard_start": shard_starts[shards],
                "blocks": blocks,
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *_SORT_COLUMNS, "n_ids")}
                | new_columns
            )

    schema = "doc_id long, key long, row long, n_ids long, shard int, shard_start long, blocks array<binary>"
    partitioned_df = df.mapInArrow(encode, schema).repartitionById(
        len(shard_starts) or 1, "shard"
    )
    running_window = (
        Window.partitionBy("shard")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = partitioned_df.withColumn(
        "end", F.col("shard_start") + F.sum("n_ids").over(running_window)
    )
    return offsets_df.selectExpr("doc_id", "`end` - n_ids AS start", "`end`", "blocks")


def write_token_ids(
    df: DataFrame, path: str, *, id_type: str = "<u4", shard_ids: int = SHARD_IDS
) -> dict:
    """Write the binary `ids` column, of NumPy dtype `id_type`, in `doc_id` order and return the header.

    Each row is one document. Rows with a null `doc_id` sort first, and ties keep their input order.
    A null `ids` value is written as an empty document. Other columns are ignored, and empty input produces an empty
    corpus. Each shard holds about `shard_ids` token ids, and documents are never split across shards.

    The header is written last and points to a new shard folder, so an interrupted write leaves any existing corpus
    at the same path readable. The caller is responsible for deleting old shards.
    """
    doc_id = F.col("doc_id").cast("long")
    ids = F.coalesce("ids", F.lit(b""))
    n_ids = (F.length(ids) / np.dtype(id_type).itemsize).cast("long")
    df = df.select(
        doc_id,
        F.coalesce(doc_id, F.lit(-(2**63))),
        F.monotonically_increasing_id(),
        n_ids,
        ids,
    )
    df = materialize(
        df.toDF("doc_id", *_SORT_COLUMNS, "n_ids", "ids"), compression="zstd"
    )

    n_documents, total_ids = df.selectExpr(
        "count(*)", "coalesce(sum(n_ids), 0)"
    ).first()
    frequencies = _build_frequency_table(df, id_type)
    folder = f"shards-{uuid.uuid4().hex}"
    shards_df = _build_shards(
        df, id_type, frequencies, max(shard_ids, math.ceil(total_ids / MAX_SHARDS))
    )
    shards_df.write.option("parquet.enable.dictionary", "false").parquet(
        f"{path}/{folder}", compression="none"
    )

    sizes = {"n_documents": n_documents, "n_ids": total_ids}
    header = {
        "format": FORMAT,
        "shards": folder,
        **sizes,
        "frequencies": frequencies.tolist(),
    }
    files.write_json(df.sparkSession, f"{path}/header.json", header)
    return header


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_ids: int = SHARD_IDS,
) -> dict:
    """Tokenise each `text` without truncation, append `end_id`, and write the result with `write_token_ids`.

    Null or empty text produces a document containing only `end_id`. Special-token strings are treated as plain text.
    """
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    def split_by_document(
        doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        documents = np.split(ids.astype(id_type), np.cumsum(counts)[:-1])
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "ids": pa.array(map(np.ndarray.tobytes, documents), pa.binary()),
            }
        )

    tokens_df = map_token_ids(
        docs, tokenizer_path, end_id, split_by_document, "ids binary"
    )
    return write_token_ids(tokens_df, path, id_type=id_type, shard_ids=shard_ids)


def read_token_files(
    spark: SparkSession, path: str, *, within: range | None = None
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus token offset), `n_tokens` and `ids` (little-endian uint32).

    If `within` is given, only tokens in that range of corpus offsets are returned. Other files and pages are skipped,
    and decoding starts at the nearest checkpoint. No shuffle is required. A corrupt block or a missing file fails
    the job.
    """
    header = files.read_json(spark, f"{path}/header.json")
    if header["format"] != FORMAT:
        raise ValueError(f"{path} is in the format {header['format']}, not {FORMAT}")
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/{header['shards']}")
    frequencies = header["frequencies"]
    if (n_documents := shards_df.count()) != header["n_documents"]:
        raise ValueError(
            f"{path} is damaged: it holds {n_documents} of {header['n_documents']} documents"
        )
    start, stop = (
        (0, header["n_ids"]) if within is None else (within.start, within.stop)
    )
    if within is not None:
        shards_df = shards_df.where(
            (F.col("end") > start) & (F.col("start") < stop) & F.lit(start < stop)
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            offsets = batch["start"].to_numpy()
            lows, highs = (
                np.maximum(offsets, start) - offsets,
                np.minimum(batch["end"].to_numpy(), stop) - offsets,
            )
            doc_segments = [
                list(
                    islice(
                        chain.from_iterable(map(segments_of, blocks)),
                        low // SEGMENT_IDS,
                        -(-high // SEGMENT_IDS),
                    )
                )
                for blocks, low, high in zip(
                    batch["blocks"].to_pylist(), lows.tolist(), highs.tolist()
                )
            ]
            decoded = coder.decode(list(chain.from_iterable(doc_segments)))
            ids = [
                b"".join(islice(decoded, len(segments)))[
                    4 * n_skip : 4 * (n_skip + n_ids)
                ]
                for segments, n_skip, n_ids in zip(
                    doc_segments, (lows % SEGMENT_IDS).tolist(), (highs - lows).tolist()
                )
            ]
            if [len(id_bytes) // 4 for id_bytes in ids] != (highs - lows).tolist():
                raise ValueError("a document is damaged: some of its ids are missing")
            columns = [
                batch["doc_id"],
                offsets + lows,
                highs - lows,
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return shards_df.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )
