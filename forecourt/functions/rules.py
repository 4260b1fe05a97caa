"""Quality rules and thresholds for listings, stored cars and price models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_RANGE_YEN = (1, 99_999_999)
MODEL_YEAR_RANGE = (1950, 2026)
KEY_FIELDS = ("title", "price_yen", "model_year", "mileage_km")
MIN_LISTINGS = 500
MAX_MISSING_RATE = 0.05
MIN_R2 = 0.7


def is_plausible_price(price_yen: Column) -> Column:
    """Check that a price is in range, rejecting seller placeholders such as zero or a long run of nines."""
    return price_yen.between(*PRICE_RANGE_YEN)


def is_plausible_year(year: Column) -> Column:
    """Check that a year is in range, rejecting placeholders such as 1900 and 9999 and era years with no era prefix."""
    return year.between(*MODEL_YEAR_RANGE)


def is_plausible_vehicle() -> Column:
    """Check that `model_year` and `mileage_km` are valid inputs for pricing."""
    return is_plausible_year(F.col("model_year")) & (F.col("mileage_km") >= 0)


def is_usable_car() -> Column:
    """Check that a car's price, year and mileage are valid for training and reporting."""
    return is_plausible_price(F.col("total_price_yen")) & is_plausible_vehicle()


def _listing_rules() -> list[Column]:
    """Return one column per rule on the normalised `KEY_FIELDS`: the rule name if violated, otherwise null."""
    title, price_yen, model_year, mileage_km = map(F.col, KEY_FIELDS)
    violation_conditions = {
        "no_title": title.isNull(),
        "no_price": price_yen.isNull(),
        "price_out_of_range": ~is_plausible_price(price_yen),
        "no_year": model_year.isNull(),
        "year_out_of_range": ~is_plausible_year(model_year),
        "no_mileage": mileage_km.isNull(),
        "negative_mileage": mileage_km < 0,
    }
    return [F.when(condition, name) for name, condition in violation_conditions.items()]


def get_rule_violations() -> Column:
    """Return the names of all rules the row violates."""
    return F.array_compact(F.array(*_listing_rules()))


def is_valid_listing() -> Column:
    """Check that the row passes all listing rules."""
    return F.coalesce(*_listing_rules()).isNull()


def meets_r2_threshold() -> Column:
    """Check that `r2` meets the model acceptance threshold; false if it is null."""
    return F.coalesce(F.col("r2") >= MIN_R2, F.lit(False))


def count_nulls(*columns: str) -> Column:
    """Count nulls per row across the given columns. A lower count means a more complete row."""
    return F.expr(" + ".join(f"int(`{column}` IS NULL)" for column in columns) or "0")
