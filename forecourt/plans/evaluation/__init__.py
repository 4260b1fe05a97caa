"""Evaluation: compare stored predictions with the asking prices at prediction time."""

from forecourt.plans.evaluation.residuals import (
    predicted_vs_actual_sample,
    residual_histogram,
    residuals_by_price_decile,
)
from forecourt.plans.evaluation.scores import (
    best_value_cars,
    error_by_segment,
    evaluate_stored_models,
    interval_coverage,
    predictions_with_actuals,
)

__all__ = [
    "predictions_with_actuals",
    "evaluate_stored_models",
    "error_by_segment",
    "interval_coverage",
    "residual_histogram",
    "residuals_by_price_decile",
    "predicted_vs_actual_sample",
    "best_value_cars",
]
