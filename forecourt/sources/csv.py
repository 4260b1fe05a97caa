"""Lossless CSV I/O: null is written as an empty field, and an empty string as a pair of quotes."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable on read, so keep them small.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header row, overwriting any previous export."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read files written by `write_csv`, failing on a header mismatch or a malformed record."""
    # The reader treats both empty fields and `nullValue` as null, so use a sentinel that never occurs in the data.
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)
