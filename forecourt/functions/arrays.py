"""Helpers for array columns."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array(values: Iterable[str]) -> Column:
    """Build a constant string array, sent to Spark as a single literal regardless of its length."""
    return F.from_json(
        F.lit(json.dumps(list(values), ensure_ascii=False)), "array<string>"
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter how often `func` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def position_of_max(values: Column) -> Column:
    """Return the 1-based index of the first maximum, or null for an empty array."""
    return let(values, lambda arr: F.array_position(arr, F.array_max(arr)).cast("int"))


def take_while(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the elements before the first one for which `predicate` is false."""

    def take_prefix(arr: Column) -> Column:
        first_false = F.array_position(
            F.array_append(F.transform(arr, predicate), False), False
        )
        return F.slice(arr, 1, first_false.cast("int") - 1)

    return let(items, take_prefix)
