"""Data quality reports and aggregate tables for market dashboards and maps."""

from forecourt.plans.reports.market import (
    auction_retail_spread,
    depreciation_curve,
    mileage_transmission_cube,
    price_by_prefecture,
    price_rollup_by_maker_year,
)
from forecourt.plans.reports.quality import profile_cars, quality_gates
from forecourt.plans.reports.trends import (
    approx_cars_on_offer,
    approx_price_quantiles,
    monthly_price_trend,
)

__all__ = [
    "quality_gates",
    "profile_cars",
    "price_by_prefecture",
    "price_rollup_by_maker_year",
    "depreciation_curve",
    "mileage_transmission_cube",
    "auction_retail_spread",
    "monthly_price_trend",
    "approx_price_quantiles",
    "approx_cars_on_offer",
]
