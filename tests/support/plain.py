"""Single-machine references for logic SQL cannot express: connected components, strict JSON and the linear baseline."""

import json
import math
from collections import defaultdict

import numpy as np

from tests.support.tables import run_sql_definition

REQUEST_TYPES = {
    "maker": str,
    "model_year": int,
    "mileage_km": int,
    "displacement_cc": int,
    "transmission": str,
    "accident_history": bool,
    "prefecture": str,
    "color": str,
}


def find_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    while neighbours:
        component = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        yield component


def validate_request(payload):
    """Validate a JSON request and return its verdict and attributes. Attributes are None if it is invalid."""
    try:
        request = json.loads(payload, parse_constant=int)
        values = {name: request.get(name) for name in REQUEST_TYPES}
    except (ValueError, TypeError, AttributeError):
        return {"verdict": "malformed"} | dict.fromkeys(REQUEST_TYPES)

    def matches_type(value, field_type):
        return value is None or (
            type(value) is field_type
            and (field_type is not int or -(2**31) <= value < 2**31)
        )

    if not all(
        matches_type(values[name], field_type)
        for name, field_type in REQUEST_TYPES.items()
    ):
        verdict = "wrong_type"
    elif None in (values["model_year"], values["mileage_km"]):
        verdict = "incomplete"
    else:
        verdict = (
            "ok"
            if 1950 <= values["model_year"] <= 2026 and values["mileage_km"] >= 0
            else "out_of_range"
        )
    return {"verdict": verdict} | (values if verdict == "ok" else dict.fromkeys(values))


def usable_cars(data_dir, split=None):
    return [
        car
        for car in run_sql_definition(data_dir, "usable_cars").to_pylist()
        if split in (None, car["split_name"])
    ]


def read_baseline_cars(data_dir, split):
    return [
        car
        for car in usable_cars(data_dir, split)
        if car["displacement_cc"] is not None
    ]


def baseline_inputs(car):
    had_accident = car["accident_history"] is True
    return [
        1,
        2025 - car["model_year"],
        car["mileage_km"] / 1e4,
        car["displacement_cc"] / 1e3,
        had_accident,
    ]


def fit_baseline_weights(cars):
    return np.linalg.lstsq(
        np.array(list(map(baseline_inputs, cars))), [car["log_price"] for car in cars]
    )[0]


def predict_baseline_price(weights, car):
    if None in (car["model_year"], car["mileage_km"], car["displacement_cc"]):
        return None
    if not 1950 <= car["model_year"] <= 2026 or car["mileage_km"] < 0:
        return None
    log_price = weights @ baseline_inputs(car)
    return math.exp(log_price) if log_price < 709 else math.inf


def errors(actual, predicted):
    actual = np.array(actual, dtype=float)
    residuals = actual - predicted
    return {
        "rmse": math.sqrt(np.mean(residuals**2)),
        "mae": float(np.mean(abs(residuals))),
        "r2": float(1 - np.mean(residuals**2) / actual.var()),
        "mape": float(np.mean(abs(residuals[actual != 0] / actual[actual != 0]))),
    }
