"""Parse strict JSON quote requests into typed vehicle attributes and a validation status, entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.rules import is_plausible_vehicle

# Supported request fields and their required types.
ATTRIBUTES = {
    "maker": "string",
    "model_year": "int",
    "mileage_km": "int",
    "displacement_cc": "int",
    "transmission": "string",
    "accident_history": "boolean",
    "prefecture": "string",
    "color": "string",
}

# Values are parsed as strings, which would make 12 and "12" indistinguishable. To preserve the type, every JSON
# string (including keys) is first prefixed with a marker that no other value can start with.
_STRING_MARKER = "s"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_SCHEMA = ", ".join(f"{_STRING_MARKER}{name} string" for name in ATTRIBUTES)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether a string is exactly one strictly valid JSON object.

    Spark's parser ignores anything after the first value. To reject trailing content, require the string
    to parse both as the only element of an array and as a member of an object.
    """
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), "array<struct<>>", _STRICT_JSON_OPTIONS
    )
    keys = F.json_object_keys(F.concat(F.lit('{"member":'), text, F.lit("}")))
    return elements.eqNullSafe(F.expr("array(struct())")) & keys.isNotNull()


def parse_request(payload: Column) -> Column:
    """Parse `ATTRIBUTES` into a struct with string markers. Ignore other keys and keep a duplicate key's last value."""
    marked = F.from_json(
        F.regexp_replace(payload, _JSON_STRING, f'"{_STRING_MARKER}$1"'), _SCHEMA
    )
    return marked.cast(f"struct<{', '.join(f'{name}: string' for name in ATTRIBUTES)}>")


def typed_attributes(parsed_col: str) -> dict[str, Column]:
    """Extract typed `ATTRIBUTES` from a parsed request column. Missing values and type mismatches become null."""
    converters = {
        "string": lambda text: F.when(
            text.startswith(_STRING_MARKER),
            F.substr(text, F.lit(len(_STRING_MARKER) + 1)),
        ),
        "int": lambda text: F.when(text.rlike("^-?[0-9]+$"), text.try_cast("int")),
        "boolean": lambda text: F.when(text.isin("true", "false"), text == "true"),
    }
    return {
        name: converters[data_type](F.col(parsed_col)[name])
        for name, data_type in ATTRIBUTES.items()
    }


def get_validation_status(payload: Column, parsed_col: str) -> Column:
    """Return malformed, wrong_type, incomplete, out_of_range or ok. Requires the `typed_attributes` columns."""
    has_wrong_type = F.expr(
        " OR ".join(
            f"{parsed_col}.{name} IS NOT NULL AND {name} IS NULL" for name in ATTRIBUTES
        )
    )
    return (
        F.when(~is_json_object(payload), "malformed")
        .when(has_wrong_type, "wrong_type")
        .when(F.expr("model_year IS NULL OR mileage_km IS NULL"), "incomplete")
        .when(~is_plausible_vehicle(), "out_of_range")
        .otherwise("ok")
    )
