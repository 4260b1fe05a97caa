"""Decode Japanese pages in any of four encodings, with or without a charset header.

If no charset is declared, the body is decoded with each candidate and the most likely result is selected. Scores come
from a Markov chain over character classes: Japanese is mostly kana and common kanji, and classes tend to occur in
runs. Decoding with the wrong charset produces rare kanji, half-width kana and errors. A few invalid bytes penalise
all candidates about equally, so minor corruption does not affect detection.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.batches import map_pages
from forecourt.functions.charset import CP932, REPLACEMENT, UTF_8

EUC_JP = "euc-jp"
ISO_2022_JP = "iso-2022-jp"

# Header aliases for each encoding, with hyphens and underscores removed.
CHARSET_NAMES = {
    UTF_8: ("utf8",),
    CP932: (
        "cp932",
        "csshiftjis",
        "ms932",
        "mskanji",
        "shiftjis",
        "sjis",
        "windows31j",
        "xsjis",
    ),
    EUC_JP: ("cseucpkdfmtjapanese", "eucjp", "xeucjp"),
    ISO_2022_JP: ("csiso2022jp", "iso2022jp"),
}
SELF_TRANSITION_PROBABILITY = (
    0.6  # Probability that a character inherits the previous character's class
)
SURE_CONTINUATIONS = 16  # Other encodings do not produce this many valid UTF-8 continuation bytes by chance

_ESCAPE = b"\x1b"
_DECLARATION = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_DECODED_SCHEMA = (
    "charset_used string, is_declared boolean, is_damaged boolean, text string"
)


def jis_rows(rows: Iterable[int]) -> str:
    """Return the characters in the given rows of JIS X 0208, which groups kanji into common and rare levels."""
    return "".join(
        bytes([0xA0 + row, 0xA0 + cell]).decode(EUC_JP, "ignore")
        for row in rows
        for cell in range(1, 95)
    )


def _get_character_class_priors() -> list[tuple[float, Iterable[int]]]:
    """Return each character class's approximate frequency and code points. Later classes override earlier ones."""
    return [
        (
            1e-3,
            range(0x10001),
        ),  # fallback class; the last entry represents all code points beyond 16 bits
        (0.02, range(0xA0, 0x180)),  # Latin letters and symbols
        (0.48, [*range(0x20, 0x7F), *b"\t\n\r"]),
        (0.14, map(ord, jis_rows([4]))),  # hiragana
        (
            0.05,
            map(ord, jis_rows([1, 3]) + "～－"),
        ),  # punctuation, full-width letters and digits
        (0.10, map(ord, jis_rows([5]) + "ー")),  # katakana
        (
            3e-3,
            map(ord, jis_rows([2, 6, 7, 8])),
        ),  # symbols, Greek, Cyrillic, box drawing
        (0.19, map(ord, jis_rows(range(16, 48)))),  # common kanji
        (5e-3, map(ord, jis_rows(range(48, 85)))),  # rare kanji
        (0.01, range(0xFF66, 0xFFA0)),  # half-width katakana
        (1e-7, [ord(REPLACEMENT), *_ESCAPE]),
    ]


class CharsetDetector:
    """Detects which of the four supported encodings a page uses by scoring its entire body."""

    def __init__(self):
        priors, class_code_points = zip(*_get_character_class_priors())
        self.kind_of = np.zeros(0x10001, np.uint8)
        for class_id, code_points in enumerate(class_code_points):
            self.kind_of[list(code_points)] = class_id
        transitions = SELF_TRANSITION_PROBABILITY * np.eye(len(priors)) + (
            1 - SELF_TRANSITION_PROBABILITY
        ) * np.array(priors)
        transitions[-1] = priors  # Treat decoding errors as independent
        self.log_chances = np.log(transitions / np.bincount(self.kind_of))

    def log_likelihood(self, text: str) -> float:
        """Return the log-likelihood of the text, conditioned on a preceding space."""
        class_ids = self.kind_of.take(
            np.frombuffer(f" {text}".encode("utf-32-le"), "<u4"), mode="clip"
        )
        return self.log_chances.take(
            class_ids[:-1] * len(self.log_chances) + class_ids[1:]
        ).sum()

    def detect(self, body: bytes) -> str:
        """Return the most likely encoding, or UTF-8 for an empty or plain ASCII body."""
        as_utf8 = body.decode(UTF_8, "replace")
        if (
            REPLACEMENT not in as_utf8
            and _ESCAPE not in body
            and not 0 < len(body) - len(as_utf8) < SURE_CONTINUATIONS
        ):
            return UTF_8

        def score_charset(charset: str) -> float:
            is_candidate = charset != ISO_2022_JP or _ESCAPE in body
            return (
                self.log_likelihood(body.decode(charset, "replace"))
                if is_candidate
                else -math.inf
            )

        return max(CHARSET_NAMES, key=score_charset)


def declared_charset(content_type: str | None) -> str | None:
    """Return the header's charset, or None if missing or unsupported, such as the server default iso-8859-1."""
    match = _DECLARATION.search(content_type or "")
    name = match and re.sub("[-_]", "", match[1].lower())
    return next(
        (charset for charset, aliases in CHARSET_NAMES.items() if name in aliases), None
    )


def decode_any(body: Column, content_type: Column) -> Column:
    """Decode a body into a struct of `charset_used`, `is_declared`, `is_damaged` and `text`; null for a null body.

    Use the declared encoding if present, otherwise detect it. Undecodable bytes become U+FFFD instead of raising.
    """

    def decode_page(
        raw: bytes | None, header: str | None, detector: CharsetDetector
    ) -> dict | None:
        if raw is None:
            return None
        declared = declared_charset(header)
        charset = declared or detector.detect(raw)
        text = raw.decode(charset, "replace")
        has_errors = REPLACEMENT in text and text != raw.decode(charset, "ignore")
        return {
            "charset_used": charset,
            "is_declared": bool(declared),
            "is_damaged": has_errors,
            "text": text,
        }

    @F.arrow_udf(_DECODED_SCHEMA)
    def decode_pages(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        decode = partial(decode_page, detector=CharsetDetector())
        fields = {
            "charset_used": pa.string(),
            "is_declared": pa.bool_(),
            "is_damaged": pa.bool_(),
            "text": pa.string(),
        }
        for bodies, headers in batches:
            yield map_pages(decode, pa.struct(fields), bodies, headers)

    return decode_pages(body, content_type)
