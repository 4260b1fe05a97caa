"""Parser for the retail portal: `div` cards with a title, two prices, labelled specs and the seller's region."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.amounts import read_mileage, read_price
from forecourt.functions.dates import leading_year, month_after_full_year
from forecourt.functions.markup import Each, Fields, Text, select_html
from forecourt.functions.text import plain_spaces
from forecourt.sites.labels import get_last_parsed_value, get_last_text

# CSS selectors for each part of a portal card.
CARDS = Each(
    "div.cassette, div.js_listTableCassette",
    Fields(
        title=Text(".cassetteMain__title a"),
        total_text=Text(".totalPrice__content"),
        base_text=Text(".basePrice__content"),
        areas=Each(".cassetteSub__area p"),
        specs=Each(
            ".cassetteMain__specInfo dl.specList .specList__detailBox",
            Fields(
                label=Text(".specList__title", separator=""),
                text=Text(".specList__data"),
            ),
        ),
    ),
)

# Field names mapped to their labels on the portal.
SPEC_LABELS = {
    "model_year": "年式",
    "mileage_km": "走行距離",
    "inspection": "車検",
    "accident_history": "修復歴",
    "warranty": "保証",
    "maintenance": "整備",
    "displacement": "排気量",
    "transmission": "ミッション",
}


def _extract_card_texts(card: Column) -> Column:
    return F.struct(
        plain_spaces(card["title"]).alias("title"),
        card["total_text"].alias("total_text"),
        card["base_text"].alias("base_text"),
        F.trim(F.array_join(card["areas"], " ")).alias("region_text"),
        F.filter(
            card["specs"],
            lambda spec: spec["label"].isNotNull() & spec["text"].isNotNull(),
        ).alias("specs"),
    )


def read_page(body: Column, charset: Column) -> Column:
    """Extract each card's `title`, `total_text`, `base_text`, `region_text` and `specs`, in document order."""
    return F.transform(select_html(body, charset, CARDS), _extract_card_texts)


def vehicles(page: Column) -> Column:
    """Return all cards as vehicles, including nested cards. Cleaning later removes the duplicates."""
    return page


def get_numeric_texts(card: Column) -> dict[str, Column]:
    """Return the card's unparsed price and mileage strings."""
    return {
        "total_price": card["total_text"],
        "base_price": card["base_text"],
        "mileage_km": get_last_text(card["specs"], SPEC_LABELS["mileage_km"]),
    }


def record_fields(card: Column, thousands: bool) -> dict[str, Column]:
    """Parse the card's prices, year, mileage and inspection month, and keep the other fields as raw text."""
    specs = card["specs"]
    raw_specs = {
        field: get_last_text(specs, label) for field, label in SPEC_LABELS.items()
    }
    return raw_specs | {
        "title": card["title"],
        "model_year": get_last_parsed_value(
            specs, SPEC_LABELS["model_year"], leading_year
        ),
        "mileage_km": get_last_parsed_value(
            specs, SPEC_LABELS["mileage_km"], partial(read_mileage, thousands=thousands)
        ),
        "inspection": month_after_full_year(raw_specs["inspection"]),
        "total_price": read_price(card["total_text"], thousands),
        "base_price": read_price(card["base_text"], thousands),
        "region_text": card["region_text"],
    }
