"""Normalise whitespace, character width and case in Japanese listing text."""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters with the Unicode White_Space property: six control characters and all separators.
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    char
    for char in map(chr, range(0x3001))
    if unicodedata.category(char).startswith("Z")
)
FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends. Spark's `trim` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: Column) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def squeeze(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\p{IsWhite_Space}+", " ")
    )


def tidy(text: Column) -> Column:
    """Collapse and trim whitespace for comparing titles and names; return null if the result is empty."""
    return F.nullif(squeeze(text), F.lit(""))


def plain_spaces(text: Column) -> Column:
    """Replace non-breaking spaces with regular spaces and trim. Empty input becomes null."""
    return F.when(text != "", strip(F.replace(text, F.lit("\xa0"), F.lit(" "))))


def ascii_digits(text: Column) -> Column:
    """Convert full-width digits to ASCII. The full-width dot is not a decimal point and is left unchanged."""
    return F.translate(text, FULL_WIDTH_DIGITS, string.digits)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    normalized = [
        text and unicodedata.normalize("NFKC", text).lower()
        for text in texts.to_pylist()
    ]
    return pa.array(normalized, pa.string())


def folded_words(text: Column) -> Column:
    """Return sorted distinct words after NFKC normalisation and lowercasing. Uses a UDF because Spark lacks NFKC."""
    normalized = F.arrow_udf(_normalize_texts, StringType())(text)
    words = F.regexp_extract_all(normalized, F.lit(r"\P{IsWhite_Space}+"), 0)
    return F.sort_array(F.array_distinct(words))
