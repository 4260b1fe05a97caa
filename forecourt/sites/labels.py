"""Lookups on a card's label-value lists: arrays of (`label`, `text`) structs that may have duplicate labels."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _get_label_texts(entries: Column, label: str) -> Column:
    return F.filter(entries, lambda entry: entry["label"] == label)["text"]


def get_last_text(entries: Column, label: str) -> Column:
    """Return the text of the last entry with `label`, or null if the label is absent."""
    return F.try_element_at(_get_label_texts(entries, label), F.lit(-1))


def get_last_parsed_value(
    entries: Column, label: str, parser: Callable[[Column], Column]
) -> Column:
    """Apply `parser` to the text of each entry with `label` and return the last non-null result."""
    values = F.transform(_get_label_texts(entries, label), lambda text: parser(text))
    return F.try_element_at(F.array_compact(values), F.lit(-1))
