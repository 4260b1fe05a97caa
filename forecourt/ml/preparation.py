"""Preprocessing stages that convert vehicle attributes to a feature vector and are saved with the model."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Literal

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from forecourt.functions.features import DEFAULT_AS_OF
from forecourt.session import run_concurrently

FEATURES = "features"
MAX_CATEGORIES = 1_000_000  # Total across all columns; exceeding it raises an error rather than truncating

# Attributes available on quote requests, stored cars and listings.
REQUEST_ATTRIBUTES = (
    "model_year",
    "mileage_km",
    "displacement_cc",
    "accident_history",
    "transmission",
    "maker",
    "prefecture",
    "color",
)
CAR_ATTRIBUTES = (
    "model_year",
    "mileage_km",
    "displacement_cc",
    "accident_history",
    "maker",
    "grade",
)
LISTING_ATTRIBUTES = (*CAR_ATTRIBUTES, "site", "model_name")
OptionalAttribute = Literal[
    "model_name", "transmission", "prefecture", "color", "warranty", "site"
]


def _numeric_inputs(as_of: date) -> dict[str, str]:
    return {
        "model_year": f"{as_of.year} - double(model_year)",
        "mileage_km": "mileage_km / 1e4",
        "displacement_cc": "ln(displacement_cc / 1e3)",
        "accident_history": "double(accident_history)",
    }


def _fit_numeric_imputer(train: DataFrame, inputs: dict[str, str]) -> SQLTransformer:
    """Fit a stage that imputes nulls with the training mean. Values outside the training range are not clipped."""
    means = train.selectExpr(
        *(f"round(avg({expr}), 6)" for expr in inputs.values())
    ).first()
    columns = [
        f"coalesce({inputs[name]}, {mean or 0.0!r}D) AS {name}_input"
        for name, mean in zip(inputs, means)
    ]
    columns.append("asinh(model_year_input / 10) AS damped_age")
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def _fit_category_encoder(train: DataFrame, names: list[str]) -> Transformer:
    """Fit a string indexer on the categorical columns. Null, empty and unseen values share one extra index."""
    categories_df = (
        train.unpivot([], names, "name", "value").where("value <> ''").distinct()
    )
    arrow_table = categories_df.limit(MAX_CATEGORIES + 1).toArrow()
    if len(arrow_table) > MAX_CATEGORIES:
        raise ValueError(
            f"{', '.join(names)} hold more than {MAX_CATEGORIES} different values, too many for a model"
        )
    categories_df = train.sparkSession.createDataFrame(arrow_table)
    indexer = StringIndexer(
        inputCols=names,
        outputCols=[f"{name}_input" for name in names],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    return indexer.fit(
        categories_df.selectExpr(
            *(f"if(name = '{name}', value, NULL) AS {name}" for name in names)
        )
    )


class Preparation:
    """Imputation values and category indices fitted on the training data, without using prices."""

    def __init__(
        self, train: DataFrame, attributes: Sequence[str], as_of: date = DEFAULT_AS_OF
    ):
        numeric = {
            name: expr
            for name, expr in _numeric_inputs(as_of).items()
            if name in attributes
        }
        self.attributes = list(attributes)
        self._categories = [name for name in attributes if name not in numeric]
        self._numbers = [f"{name}_input" for name in numeric]
        jobs = [
            partial(_fit_numeric_imputer, train, numeric),
            partial(_fit_category_encoder, train, self._categories),
        ]
        self._stages = run_concurrently(train.sparkSession, jobs)
        self._indexed = self._stages[1].transform(train)

    def for_algorithm(self, algorithm: type[Estimator]) -> PipelineModel:
        """Return the preprocessing pipeline that builds `features` for the given algorithm.

        Trees split on categories directly and get one feature per attribute, in order. A linear model gets
        one-hot encoded categories, plus a damped age term so that depreciation can flatten out.
        """
        if algorithm is not LinearRegression:
            input_cols = [f"{name}_input" for name in self.attributes]
            return PipelineModel(
                [
                    *self._stages,
                    VectorAssembler(inputCols=input_cols, outputCol=FEATURES),
                ]
            )
        one_hot_cols = [f"{name}_indicators" for name in self._categories]
        index_cols = [f"{name}_input" for name in self._categories]
        encoder = OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, dropLast=False
        ).fit(self._indexed)
        assembler = VectorAssembler(
            inputCols=[*self._numbers, "damped_age", *one_hot_cols], outputCol=FEATURES
        )
        return PipelineModel([*self._stages, encoder, assembler])
