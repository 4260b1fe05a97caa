"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, the format that training
code memory-maps. Encoding runs map-side and requires no shuffle.
"""

import base64
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import WHITE_SPACE
from forecourt.llm.frames import sanitize_text, make_text_udf, with_struct_fields
from forecourt.llm.vocabularies import broadcast_vocabulary
from forecourt.llm.windows import split_into_windows

# Pre-tokenization pattern for GPT-2 style vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match ends regardless of later text: before whitespace and after a run of
# letters. Only letters and symbols classified the same way in all Unicode versions are listed.
_SAFE_BOUNDARY = r"\S(?=[ \t\r\n])|[A-Za-zぁ-ゔァ-ヺ一-龥](?=[!-@、。，])"
_LONG_WHITE_SPACE = f"(?<![{WHITE_SPACE}])[{WHITE_SPACE}]{{1000,}}"

ID_TYPE = "<u4"
CHUNK_LENGTH = 1 << 16


def split_at_token_boundaries(text: str, length: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `length` characters, preserving its tokenization."""
    return split_into_windows(text, regex.compile(_SAFE_BOUNDARY), length)


class _Codec:
    """Per-task BPE encoder and decoder."""

    def __init__(self, rank_file: str, chunk_length: int = CHUNK_LENGTH):
        entries = (line.rpartition(" ") for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        self.chunk_length = chunk_length
        self.splitting = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self.chunk_length:
            return self.splitting.encode_ordinary(chunk)
        # A very long whitespace run would overflow the stack of tiktoken's regex engine. The run is a single
        # match (excluding its last character if more text follows), so it can be encoded separately.
        ids, offset = [], 0
        for run in regex.finditer(_LONG_WHITE_SPACE, chunk):
            ids += self.splitting.encode_ordinary(chunk[offset : run.start()])
            offset = run.end() - (run.end() < len(chunk))
            ids += self.unsplit.encode_ordinary(chunk[run.start() : offset])
        return ids + self.splitting.encode_ordinary(chunk[offset:])

    def encode(self, text: str, round_trip: bool) -> dict:
        packed, decoded = [], []
        for ids in map(
            self._encode_chunk, split_at_token_boundaries(text, self.chunk_length)
        ):
            packed.append(np.array(ids, ID_TYPE))
            if round_trip:
                decoded.append(self.splitting.decode_bytes(ids))
        return {
            "n_tokens": sum(map(len, packed)),
            "ids": b"".join(packed),
            "decoded": b"".join(decoded),
        }

    def decode(self, packed: bytes | None) -> bytes | None:
        if packed is None or len(packed) % 4:
            return None
        ids = np.frombuffer(packed, ID_TYPE)
        chunks = np.split(ids, range(self.chunk_length, len(ids), self.chunk_length))
        try:
            return b"".join(
                self.splitting.decode_bytes(chunk.tolist()) for chunk in chunks
            )
        except KeyError:
            return None


def encode_texts(
    docs: DataFrame,
    rank_path: str,
    *,
    text: str = "text",
    round_trip: bool = False,
    chunk_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Tokenize each row's full text and add the token `ids` and their count, `n_tokens`.

    With `round_trip`, the same pass also decodes the ids into a binary `decoded` column. Special token strings
    are treated as ordinary text. Null or empty text yields no tokens. Long texts are encoded in chunks of about
    `chunk_length` characters, which does not affect the ids. Duplicate rows are preserved, empty input gives
    empty output, and existing columns with the same names as the output columns are replaced.
    """
    rank_file = broadcast_vocabulary(docs.sparkSession, rank_path)

    def make_encoder():
        codec = _Codec(rank_file.value, chunk_length)
        return lambda value: codec.encode(value, round_trip)

    encode_udf = make_text_udf(
        make_encoder, "n_tokens long, ids binary" + ", decoded binary" * round_trip
    )
    return with_struct_fields(docs, encode_udf(sanitize_text(text)))


def decode_ids(df: DataFrame, rank_path: str, *, ids: str = "ids") -> DataFrame:
    """Decode token ids to raw bytes, adding or replacing the `decoded` column. The bytes may be invalid UTF-8.

    The result is null if the ids are null, end with a truncated integer, or include an out-of-vocabulary id.
    """
    rank_file = broadcast_vocabulary(df.sparkSession, rank_path)
    decode_udf = make_text_udf(lambda: _Codec(rank_file.value).decode, "binary")
    return df.withColumn("decoded", decode_udf(F.col(ids)))
