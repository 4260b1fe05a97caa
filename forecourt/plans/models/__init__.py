"""Models: train, compare and tune price models, and predict prices for cars and quote requests."""

from forecourt.plans.models.adaptive import (
    adaptive_price_intervals,
    quote_adaptive_intervals,
)
from forecourt.plans.models.boosted import (
    explain_valuations,
    leafwise_boosting,
    second_order_boosting,
    tune_boosted_model,
)
from forecourt.plans.models.linear import (
    cross_validate_baseline,
    linear_baseline,
    linear_fit_per_car_model,
    prediction_intervals,
    rescore_stale_cars,
)
from forecourt.plans.models.matrix_model import train_on_feature_matrix
from forecourt.plans.models.publishing import store_model_valuations
from forecourt.plans.models.quotes import quote_prices, validate_quote_requests
from forecourt.plans.models.training import (
    boosted_price_model,
    boosting_training_log,
    feature_importance,
    forest_price_model,
    train_price_models,
)
from forecourt.plans.models.tuning import (
    cross_validate_models,
    tune_by_grid_search,
    tune_by_random_search,
)

__all__ = [
    "linear_baseline",
    "cross_validate_baseline",
    "linear_fit_per_car_model",
    "prediction_intervals",
    "rescore_stale_cars",
    "train_price_models",
    "train_on_feature_matrix",
    "forest_price_model",
    "boosted_price_model",
    "boosting_training_log",
    "second_order_boosting",
    "leafwise_boosting",
    "feature_importance",
    "explain_valuations",
    "cross_validate_models",
    "tune_by_grid_search",
    "tune_by_random_search",
    "tune_boosted_model",
    "adaptive_price_intervals",
    "store_model_valuations",
    "validate_quote_requests",
    "quote_prices",
    "quote_adaptive_intervals",
]
