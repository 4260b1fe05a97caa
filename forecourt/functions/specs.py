"""Parse scraped accident history, transmission and displacement strings into typed values."""

import json
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import strip

# Values the source sites use to indicate whether a car has had accident repairs.
ACCIDENT_WORDS = ("あり", "有", "有り")
NO_ACCIDENT_WORDS = ("なし", "無", "無し")

# Keywords for each transmission class. The first matching class takes precedence.
TRANSMISSION_WORDS = {
    "CVT": ("CVT",),
    "AT": ("AT", "オートマ"),
    "MT": ("MT", "マニュアル"),
}
TRANSMISSIONS = ("AT", "MT", "CVT")

_DISPLACEMENT = r"^[0-9]+(?:\.[0-9]+)?(?:cc|l)?\z"
_DISPLACEMENT_CHARACTERS = frozenset("0123456789., clCL")


def accident_flag(text: Column) -> Column:
    """Parse accident history as a boolean; null for unrecognised values."""
    text = strip(text)
    return F.when(text.isin(*ACCIDENT_WORDS), True).when(
        text.isin(*NO_ACCIDENT_WORDS), False
    )


def transmission_class(text: Column) -> Column:
    """Normalise a transmission to CVT, AT or MT. Unmatched values are returned trimmed and uppercased."""
    text = F.upper(strip(text))
    classes = [
        F.when(text.contains(word), name)
        for name, words in TRANSMISSION_WORDS.items()
        for word in words
    ]
    return F.coalesce(*classes, text)


@cache
def _compatibility_forms() -> str:
    """Return a JSON map of NFKC forms for characters that can appear in a displacement, such as １, ㏄ and ℓ."""
    forms = (
        (chr(code), unicodedata.normalize("NFKC", chr(code)))
        for code in range(0x80, 0x20000)
    )
    return json.dumps(
        {
            char: form
            for char, form in forms
            if _DISPLACEMENT_CHARACTERS.issuperset(form)
        }
    )


def displacement_cc(text: Column) -> Column:
    """Parse '1,500cc', '１５００ｃｃ', '1.5 L' or '1500' into cc, rounding half up; null if unparseable."""
    nfkc_map = F.from_json(F.lit(_compatibility_forms()), "map<string,string>")
    normalized_chars = F.transform(
        F.split(text, ""),
        lambda char: F.coalesce(F.try_element_at(nfkc_map, char), char),
    )
    text = F.when(
        text.rlike(r"\P{ASCII}"), F.array_join(normalized_chars, "")
    ).otherwise(text)
    matched_text = F.regexp_substr(
        F.translate(strip(text), "CL, ", "cl"), F.lit(_DISPLACEMENT)
    )
    number = F.replace(F.replace(matched_text, F.lit("cc")), F.lit("l"), F.lit("e3"))
    return number.try_cast("decimal(10,0)").try_cast(
        "int"
    )  # Use decimal to avoid floating-point rounding error
