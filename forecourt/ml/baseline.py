"""Linear baseline: an exact least-squares fit of log price on age, mileage, displacement and accident history."""

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.features import car_age
from forecourt.functions.rules import is_plausible_vehicle
from forecourt.functions.splits import in_split
from forecourt.ml.intervals import calibrate, price_with_interval
from forecourt.operators.regression import LinearFit, least_squares
from forecourt.sources import files

INPUTS = ("car_age", "mileage_10k", "litres", "accident")


def baseline_inputs(as_of: date) -> dict[str, Column]:
    """Return the baseline's feature expressions, which apply to both cars and quote requests."""
    sql_expressions = (
        "mileage_km / 1e4",
        "displacement_cc / 1e3",
        "int(accident_history <=> true)",
    )
    return dict(zip(INPUTS, [car_age(as_of), *map(F.expr, sql_expressions)]))


def prepare_baseline_rows(usable_cars: DataFrame, as_of: date) -> DataFrame:
    """Drop cars with a missing displacement, and add the feature columns and `log_price`."""
    cars = usable_cars.dropna(subset=["displacement_cc"])
    return cars.withColumns(
        baseline_inputs(as_of) | {"log_price": F.ln("total_price_yen")}
    )


@dataclass(frozen=True)
class Baseline:
    """A fitted baseline model. Predictions are plain column expressions, so they work in batch and streaming."""

    fit: LinearFit
    as_of: date
    margin: float | None = None

    @classmethod
    def train(cls, usable_cars: DataFrame, as_of: date) -> "Baseline":
        """Fit the model on the train split."""
        train_df = prepare_baseline_rows(usable_cars, as_of).where(in_split("train"))
        return cls(
            least_squares(train_df, INPUTS, "log_price", by="split_name").get(
                "train", LinearFit()
            ),
            as_of,
        )

    def calibrated(self, usable_cars: DataFrame, coverage: float) -> "Baseline":
        """Return a copy with the prediction interval margin calibrated to `coverage` on the validation split."""
        validation_df = prepare_baseline_rows(usable_cars, self.as_of).where(
            in_split("validation")
        )
        return replace(
            self,
            margin=calibrate(
                validation_df, F.col("log_price"), self.fit.predict(), coverage
            ),
        )

    def predict(self, vehicles: DataFrame) -> DataFrame:
        """Add the predicted price and interval; null if year or mileage is implausible or displacement is missing."""
        prediction_columns = price_with_interval(
            F.when(is_plausible_vehicle(), self.fit.predict()), self.margin
        )
        return (
            vehicles.withColumns(baseline_inputs(self.as_of))
            .withColumns(prediction_columns)
            .drop(*INPUTS)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights and the margin as one JSON document."""
        files.write_json(spark, path, asdict(self) | {"as_of": self.as_of.isoformat()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Baseline":
        """Load a saved baseline model from `path`."""
        saved = files.read_json(spark, path)
        return cls(
            LinearFit(**saved["fit"]),
            date.fromisoformat(saved["as_of"]),
            saved["margin"],
        )
