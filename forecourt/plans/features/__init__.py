"""Feature engineering: derive, encode, impute and select features for the price models."""

from forecourt.plans.features.derive import (
    depreciation_rates,
    derived_features,
    feature_correlations,
    numeric_features,
    split_and_folds,
)
from forecourt.plans.features.encode import label_codes, one_hot_features
from forecourt.plans.features.fill import fill_missing_values
from forecourt.plans.features.matrix import build_feature_matrix

__all__ = [
    "numeric_features",
    "derived_features",
    "depreciation_rates",
    "one_hot_features",
    "label_codes",
    "fill_missing_values",
    "feature_correlations",
    "split_and_folds",
    "build_feature_matrix",
]
