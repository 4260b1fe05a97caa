"""Row-level vehicle features. Time-dependent features use an explicit as-of date, never the current date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.specs import TRANSMISSIONS

DEFAULT_AS_OF = date(2025, 12, 31)

# Inclusive lower bound of each band, starting at band 0.
MILEAGE_BAND_STARTS_KM = (0, 30_000, 60_000, 100_000)
DISPLACEMENT_BAND_STARTS_CC = (1, 661, 1001, 1501, 2001, 3001)


def _band(column: str, lower_bounds: Sequence[int]) -> Column:
    cases = [
        f"WHEN `{column}` >= {lower_bound} THEN {band}"
        for band, lower_bound in enumerate(lower_bounds)
    ]
    return F.expr(f"CASE {' '.join(reversed(cases))} END")


def car_age(as_of: date) -> Column:
    """Return the as-of year minus `model_year`. Next year's models have a negative age."""
    return F.try_subtract(F.lit(as_of.year), F.col("model_year"))


def mileage_band() -> Column:
    """Bin `mileage_km` into bands 0 to 3; return null for negative mileage."""
    return _band("mileage_km", MILEAGE_BAND_STARTS_KM)


def numeric_columns(as_of: date) -> dict[str, Column]:
    """Return age, mileage band, displacement band and log price (null unless the price is positive)."""
    return {
        "car_age": car_age(as_of),
        "mileage_band": mileage_band(),
        "displacement_band": _band("displacement_cc", DISPLACEMENT_BAND_STARTS_CC),
        "log_price": F.ln("total_price_yen"),
    }


def derived_columns(as_of: date) -> dict[str, Column]:
    """Return price per km, km per year, a valid-inspection flag and months until the inspection expires."""
    price = F.col("total_price_yen")
    km = F.col("mileage_km")
    expiry = F.col("inspection_date")
    age = car_age(as_of)
    months_left = (F.year(expiry) - as_of.year) * 12 + F.month(expiry) - as_of.month
    return {
        "price_per_km": F.when((price > 0) & (km > 0), price / km),
        "km_per_year": F.when(
            (km >= 0) & age.isNotNull(), km / F.greatest(age, F.lit(1))
        ),
        "has_inspection": F.coalesce(expiry >= F.lit(as_of), F.lit(False)),
        "inspection_months_left": F.greatest(months_left, F.lit(0)),
    }


def transmission_flags() -> dict[str, Column]:
    """One-hot encode `transmission` as `is_at`, `is_mt` and `is_cvt`; all are 0 for null or unknown values."""
    return {
        f"is_{name.lower()}": F.expr(f"int(transmission <=> '{name}')")
        for name in TRANSMISSIONS
    }
