"""Parser for the retail marketplace: `article` cards with an amounts block and a specifications block."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.amounts import read_mileage, read_price
from forecourt.functions.dates import month_after_short_year
from forecourt.functions.markup import Each, Fields, Text, select_html
from forecourt.sites.labels import get_last_parsed_value, get_last_text

# CSS selectors for each part of a marketplace card.
_ITEMS = Each(
    "li.meta-item",
    Fields(
        label=Text(".label"),
        number=Text("strong", separator=""),
        unit=Text("small"),
        value=Text(".text-sm"),
        whole=Text(),
    ),
)
CARDS = Each(
    "article.exhibited-car, article.exhibited-car-overview, article.card",
    Fields(
        title=Text("header .card-title"),
        blocks=Each("div.card-body > div.meta-items", Each("ul", _ITEMS)),
    ),
)

# Field names mapped to their labels on the marketplace.
AMOUNT_LABELS = {
    "total_price": "支払総額",
    "base_price": "本体価格",
    "other_fee": "諸費用",
}
SPEC_LABELS = {
    "model_year": "年式",
    "mileage_km": "走行距離",
    "inspection": "車検",
    "bodywork_history": "板金歴",
    "region_text": "出品地域",
    "estimated_delivery": "予定納期",
}


def _extract_amount(item: Column) -> Column:
    number_with_unit = F.trim(F.concat_ws(" ", item["number"], item["unit"]))
    text = F.when(item["number"].isNull(), item["whole"]).otherwise(number_with_unit)
    return F.struct(item["label"].alias("label"), text.alias("text"))


def _extract_spec(item: Column) -> Column:
    return F.struct(item["label"].alias("label"), item["value"].alias("text"))


def _get_labelled_items(card: Column, block_no: int) -> Column:
    """Return the labelled items in the first list of block `block_no` (1-based); empty if either is missing."""
    item_lists = F.flatten(F.slice(card["blocks"], block_no, 1))
    return F.filter(
        F.flatten(F.slice(item_lists, 1, 1)), lambda item: item["label"] != ""
    )


def _extract_card_texts(card: Column) -> Column:
    return F.struct(
        card["title"].alias("title"),
        F.transform(_get_labelled_items(card, 1), _extract_amount).alias("amounts"),
        F.transform(_get_labelled_items(card, 2), _extract_spec).alias("specs"),
    )


def read_page(body: Column, charset: Column) -> Column:
    """Extract each card's `title`, `amounts` and `specs`, in document order."""
    return F.transform(select_html(body, charset, CARDS), _extract_card_texts)


def vehicles(page: Column) -> Column:
    """Return all cards as vehicles, including adverts. Cleaning later rejects those without a price."""
    return page


def get_numeric_texts(card: Column) -> dict[str, Column]:
    """Return the card's unparsed price and mileage strings."""
    return {
        "total_price": get_last_text(card["amounts"], AMOUNT_LABELS["total_price"]),
        "base_price": get_last_text(card["amounts"], AMOUNT_LABELS["base_price"]),
        "mileage_km": get_last_text(card["specs"], SPEC_LABELS["mileage_km"]),
    }


def record_fields(card: Column, thousands: bool) -> dict[str, Column]:
    """Parse the card's amounts, mileage and inspection month, and keep the other fields as raw text."""
    amounts, specs = card["amounts"], card["specs"]
    prices = {
        field: read_price(get_last_text(amounts, label), thousands)
        for field, label in AMOUNT_LABELS.items()
    }
    raw_specs = {
        field: get_last_text(specs, label) for field, label in SPEC_LABELS.items()
    }
    parsed_specs = {
        "mileage_km": get_last_parsed_value(
            specs, SPEC_LABELS["mileage_km"], partial(read_mileage, thousands=thousands)
        ),
        "inspection": month_after_short_year(raw_specs["inspection"]),
    }
    return {"title": card["title"]} | prices | raw_specs | parsed_specs
