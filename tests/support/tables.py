"""Helpers to write and read tables as lists of dicts, and to compare them ignoring row order."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.definitions import sql_definition
from forecourt.sources.schemas import TABLE_SCHEMAS


def write_rows(path, table_name, rows):
    """Write rows to a single Parquet file using the table's declared schema. Missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        write_rows(Path(data_dir) / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def to_rows(table):
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def query(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir, name):
    """Run the named SQL definition and return an Arrow table."""
    return query(data_dir, sql_definition(name))


def select_fields(row, *names):
    return {name: row[name] for name in names}


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(
            _values_match(a[name], b[name]) for name in a
        )
    return a == b


def assert_same_rows(actual, expected):
    """Assert that both tables have the same rows, including duplicates, ignoring order and float rounding error."""
    actual, expected = to_rows(actual), to_rows(expected)
    approx_cols = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, (float, list))
    }

    def sort_key(row):
        rounded = [
            f"{row[name] + 0.0:.6g}" if isinstance(row[name], (int, float)) else ""
            for name in sorted(approx_cols)
        ]
        return [
            repr(row[name]) for name in sorted(row) if name not in approx_cols
        ], rounded

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"of {len(actual)} and {len(expected)} rows:\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql_definition(result, data_dir, name):
    """Assert that the result has the same columns, types and rows as the named SQL definition."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql_definition(data_dir, name)

    def get_column_types(table):
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
