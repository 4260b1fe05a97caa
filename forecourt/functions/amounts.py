"""Parse scraped price and mileage strings and convert the values to integer units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import ascii_digits

TEN_THOUSAND = 10_000  # 万, the unit the source sites use for prices and mileages
TEN_THOUSAND_KM = "万km"
NUMBER = r"[0-9]+(?:\.[0-9]+)?"
_SIGNED_NUMBER_ALONE = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _strip_thousands_separators(text: Column, thousands: bool) -> Column:
    return F.replace(text, F.lit(",")) if thousands else text


def _extract_first_number(
    text: Column, pattern: str, thousands: bool = False
) -> Column:
    return F.regexp_substr(
        ascii_digits(_strip_thousands_separators(text, thousands)), F.lit(pattern)
    ).cast("double")


def read_price(text: Column, thousands: bool = False) -> Column:
    """Parse the first unsigned number in a price string, in units of 10,000 yen, ignoring spaces.

    Unless `thousands` is set, parsing stops at a comma, so '1,280' returns 1.
    """
    return _extract_first_number(F.replace(text, F.lit(" ")), NUMBER, thousands)


def parse_price_range(text: Column, thousands: bool = False) -> tuple[Column, Column]:
    """Parse the first two ASCII numbers of a range like '12 ～ 15', in input order; one number sets both bounds."""
    numbers = F.regexp_extract_all(
        _strip_thousands_separators(text, thousands), F.lit(NUMBER), 0
    ).cast("array<double>")
    first = F.get(numbers, 0)
    return first, F.coalesce(F.get(numbers, 1), first)


def read_mileage(text: Column, thousands: bool = False) -> Column:
    """Parse a leading mileage such as '3.5万km' or '8000km' into km. Commas are handled as in `read_price`."""
    multiplier = F.when(text.contains(TEN_THOUSAND_KM), TEN_THOUSAND).otherwise(1)
    return _extract_first_number(text, f"^{NUMBER}", thousands) * multiplier


def read_lot_mileage(cell: Column) -> Column:
    """Convert a strictly numeric auction cell from units of 10,000 km to km."""
    return _extract_first_number(cell, _SIGNED_NUMBER_ALONE) * TEN_THOUSAND


def whole_units(amount: Column) -> Column:
    """Truncate a double toward zero; return null for NaN, infinity or 64-bit overflow."""
    return F.when(amount < 2.0**63, amount).try_cast("bigint")


def whole_yen(price: Column) -> Column:
    """Convert units of 10,000 yen to yen, truncating after floating-point multiplication (0.57 returns 5699)."""
    return whole_units(price * TEN_THOUSAND)
