"""Helpers for model years, Japanese eras, inspection expiry months and timezone-naive timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import ascii_digits, strip

# Maps each era's name pattern to its offset: the Gregorian year before the era's first year.
ERA_BASES = {"令和|[Rr]": 2018, "平成|[Hh]": 1988, "昭和|[Ss]": 1925}
FIRST_ERA_YEAR = "元"
SHORT_YEAR_BASE = 2000
_MONTHS_1950_TO_2099 = r"^(19[5-9][0-9]|20[0-9]{2})(0[1-9]|1[0-2])\z"


def leading_year(text: Column) -> Column:
    """Extract the leading four-digit year from a string like '2020(R02)'."""
    return F.regexp_substr(ascii_digits(text), F.lit("^[0-9]{4}")).cast("int")


def western_year(text: Column) -> Column:
    """Parse '2019年', '平成30年', 'r02' or '令和元年' as a Gregorian year; null if unparseable. No range check."""
    text = ascii_digits(strip(text))
    year = F.when(
        text.rlike(r"^([0-9]{4}|[0-9]{1,3}\z)"), F.substring(text, 1, 4).try_cast("int")
    )
    era_year = F.regexp_extract(text, f"[0-9]+|{FIRST_ERA_YEAR}", 0)
    era_year = F.translate(era_year, FIRST_ERA_YEAR, "1").try_cast("int")
    for era, base in ERA_BASES.items():
        year = year.when(
            text.rlike(f"^({era})[0-9{FIRST_ERA_YEAR}]"),
            F.try_add(era_year, F.lit(base)),
        )
    return year


def month_after_full_year(text: Column) -> Column:
    """Extract YYYYMM from a string with a leading four-digit year and a month, like '2026(R08)年1月'."""
    text, pattern = ascii_digits(text), r"(?s)^([0-9]{4}).*?([0-9]{1,2})月"
    year, month = (F.regexp_extract(text, pattern, group) for group in (1, 2))
    return F.when(text.rlike(pattern), F.concat(year, F.lpad(month, 2, "0")))


def month_after_short_year(text: Column) -> Column:
    """Extract YYYYMM from a string like '26年1月'. The year is always an offset from 2000, however large."""
    text, pattern = ascii_digits(text), "^([0-9]+)年([0-9]+)月"
    year, month = (
        F.regexp_extract(text, pattern, group).try_cast("decimal(37,0)")
        for group in (1, 2)
    )
    padding = F.when(month < 10, "0").otherwise("")
    year_month = F.concat(
        (year + SHORT_YEAR_BASE).cast("string"), padding, month.cast("string")
    )
    return F.when(text.rlike(pattern), year_month)


def month_end(yyyymm: Column) -> Column:
    """Return the last day of a YYYYMM month from 1950 to 2099, or null for any other input."""
    year, month = (
        F.substring(yyyymm, start, length).try_cast("int")
        for start, length in ((1, 4), (5, 2))
    )
    return F.when(
        yyyymm.rlike(_MONTHS_1950_TO_2099),
        F.last_day(F.make_date(year, month, F.lit(1))),
    )


def local_time(timestamp: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. Passing a datetime to `lit` would apply the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a local timestamp."""
    return F.trunc(timestamp.cast("date"), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a local timestamp to the hour. `date_trunc` would convert it through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )
