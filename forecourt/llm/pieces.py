"""Turning documents into pieces of token ids that each fit into one training sequence."""

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from forecourt.llm.frames import TEXT_BATCH_SIZE, sanitize_text
from forecourt.llm.vocabularies import broadcast_vocabulary

PIECE_SCHEMA = "piece int, start long, length long, ids binary"
WORDS_PER_CALL = 256
BYTES_PER_CHUNK = 32 << 20  # of text: the more, the rarer a word that is new

_SPACE_ENDINGS = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
# By pair of byte values: no token reaches from the first to the second, whatever stands around them.
_IS_WORD_BOUNDARY = np.zeros((256, 256), bool)
_IS_WORD_BOUNDARY[np.ix_(np.setdiff1d(range(256), _SPACE_ENDINGS), list(b" \n"))] = True
_IS_WORD_BOUNDARY[
    np.ix_(
        list(string.ascii_letters.encode()),
        list((string.punctuation + string.digits).encode()),
    )
] = True


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts, with the end last."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _from_byte_buffer(octets: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(octets)
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the white space before it, and the number of each text's first word."""
    octets, bounds = _to_byte_buffer(texts)
    is_cut = np.zeros(len(octets) + 1, bool)
    is_cut[1:-1] = _IS_WORD_BOUNDARY[octets[:-1], octets[1:]]
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    return _from_byte_buffer(octets, cuts), np.searchsorted(cuts, bounds)


def _concatenate_words(words: pa.Array) -> list[str]:
    """The words in longer texts, joined only where that changes no token. Fewer calls encode them faster."""
    octets, bounds = _to_byte_buffer(words)
    is_cut = np.ones(len(bounds), bool)
    is_cut[1:-1] = ~_IS_WORD_BOUNDARY[octets[bounds[1:-1] - 1], octets[bounds[1:-1]]]
    is_cut[::WORDS_PER_CALL] = True
    return _from_byte_buffer(octets, bounds[is_cut]).to_pylist()


class _WordEncoder:
    """Encodes each distinct word of many texts once. No byte-level token reaches over the end of a word."""

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.end_id = end_id
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        encoded = (encode([text])[0].ids for text in _concatenate_words(words))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        firsts = np.searchsorted(
            _offsets(self.token_bytes[ids]),
            _offsets(pc.binary_length(words).to_numpy()),
        )
        return pa.LargeListArray.from_arrays(firsts, ids)

    def encode(self, parts: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each array of texts: all their ids in a row, each text closed by the end id, and their counts."""
        words, first_words = zip(*map(_split_into_words, parts))
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids_by_word = self._encode_words(words.dictionary)
        start = 0
        for bounds in first_words:
            encoded = ids_by_word.take(words.indices[start : start + bounds[-1]])
            ends = encoded.offsets.to_numpy()[bounds]
            start = start + bounds[-1]
            yield np.insert(encoded.flatten().to_numpy(), ends[1:], self.end_id).astype(
                "<u4"
            ), np.diff(ends) + 1


def _group_batches_by_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Lists of small batches with about `BYTES_AT_ONCE` in all."""
    parts, n_bytes = [], 0
    for batch in batches:
        parts += (
            batch.slice(start, TEXT_BATCH_SIZE)
            for start in range(0, len(batch), TEXT_BATCH_SIZE)
        )
        n_bytes += batch.nbytes
        if n_bytes >= BYTES_PER_CHUNK:
            yield parts
            parts, n_bytes = [], 0
    if parts:
        yield parts


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // capacity)
    owners = np.repeat(np.arange(len(counts)), n_pieces)
    numbers = np.arange(len(owners)) - _offsets(n_pieces)[owners]
    ends = counts[owners] - capacity * (n_pieces[owners] - 1 - numbers)
    starts = np.maximum(ends - capacity, 0)
    packed = [
        ids[low:high].tobytes()
        for low, high in pairwise(_offsets(ends - starts).tolist())
    ]
    columns = [
        doc_ids.take(owners),
        numbers.astype(np.int32),
        starts,
        ends - starts,
        pa.array(packed, pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _require_byte_level(definition: dict) -> None:
    splitter = definition.get("pre_tokenizer") or {}
    splits_plainly = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    adds_words = any(
        not token["special"] for token in definition.get("added_tokens", [])
    )
    if (
        not splits_plainly
        or splitter["add_prefix_space"]
        or definition.get("normalizer")
        or adds_words
    ):
        raise ValueError(
            "packing needs a byte-level BPE tokenizer that leaves the text as it is"
        )


def map_token_ids(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    convert: Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
    columns: str,
) -> DataFrame:
    """Tokenise every whole `text` where it is scanned, and append `end_id`.

    `convert` gets the `doc_id` of some documents, all their ids in a row and how many each has. It returns rows
    of `doc_id` and the further `columns`.
    """
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    _require_byte_level(json.loads(definition.value))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for parts in _group_batches_by_size(batches):
            encoder = encoder or _WordEncoder(definition.value, end_id)
            for part, (ids, counts) in zip(
                parts, encoder.encode([part["text"] for part in parts]), strict=True
            ):
                yield convert(part["doc_id"], ids, counts)
            pa.default_memory_pool().release_unused()

    texts = docs.select("doc_id", sanitize_text("text")).toDF("doc_id", "text")
    return texts.mapInArrow(
        convert_batches,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(columns)]),
    )


def cut_into_pieces(
    docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise every whole `text`, append `end_id`, and cut only the documents that exceed `capacity` ids.

    Their pieces have exactly `capacity` ids, except that the first may be shorter. Returns `doc_id`, `piece`
    (from 0), `start` (the document's ids before it), `length` and `ids` (little-endian unsigned 32-bit).

    A null or empty text is one piece that holds only `end_id`. The strings of special tokens are ordinary text.
    Every row counts as a document, even if its id is null or repeated. Other columns are ignored, and an empty
    table gives no pieces.
    """
    return map_token_ids(
        docs,
        tokenizer_path,
        end_id,
        partial(_build_piece_batch, capacity=capacity),
        PIECE_SCHEMA,
    )
