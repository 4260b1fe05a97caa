"""Decode page bodies as UTF-8 or Windows code page 932, which older Japanese sites use."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

UTF_8 = "utf-8"
CP932 = "cp932"
REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

# Aliases for code page 932 in Content-Type headers.
CP932_NAMES = ("shift_jis", "cp932", "ms932")

_ASCII = bytes(range(128))


def resolve_charset(body: Column, content_type: Column) -> Column:
    """Return the charset declared in the header, falling back to UTF-8 if the body is valid UTF-8, else cp932."""
    return (
        F.when(content_type.rlike(f"(?i){'|'.join(CP932_NAMES)}"), CP932)
        .when(content_type.rlike(f"(?i){UTF_8}"), UTF_8)
        .when(F.is_valid_utf8(body.cast("string")), UTF_8)
        .otherwise(CP932)
    )


def _is_unlikely_utf8(bodies: pa.Array) -> pa.Array:
    def exceeds_error_threshold(body: bytes) -> bool:
        n_invalid_bytes = len(body) - len(body.decode(UTF_8, "ignore").encode())
        return 10 * n_invalid_bytes > len(body.translate(None, _ASCII))

    return pa.array(
        [
            body is not None and exceeds_error_threshold(body)
            for body in bodies.to_pylist()
        ],
        pa.bool_(),
    )


def guess_charset(body: Column) -> Column:
    """Infer the charset without a header: cp932 if over 10% of non-ASCII bytes are invalid UTF-8, else UTF-8.

    The threshold stops a few invalid bytes from garbling a whole page. Valid UTF-8 bodies stay in the JVM.
    """
    invalid_body = F.when(~F.is_valid_utf8(body.cast("string")), body)
    return F.when(
        F.arrow_udf(_is_unlikely_utf8, BooleanType())(invalid_body), CP932
    ).otherwise(UTF_8)


def _decode_cp932(bodies: pa.Array) -> pa.Array:
    texts = [
        None if body is None else body.decode(CP932, "replace")
        for body in bodies.to_pylist()
    ]
    return pa.array(texts, pa.string())


def decode(body: Column, charset: Column) -> Column:
    """Decode a page body, replacing undecodable bytes with U+FFFD. Only cp932 bodies are sent to Python."""
    cp932_text = F.arrow_udf(_decode_cp932, StringType())(
        F.when(charset == CP932, body)
    )
    return F.coalesce(cp932_text, F.make_valid_utf8(body.cast("string")))


def has_decoding_errors(body: Column, charset: Column, text: Column) -> Column:
    """Check for undecodable bytes. U+FFFD only implies an error for cp932, since valid UTF-8 can contain it."""
    is_valid_utf8 = F.is_valid_utf8(body.cast("string"))
    return F.when(charset == CP932, text.contains(REPLACEMENT)).otherwise(
        ~is_valid_utf8
    )
