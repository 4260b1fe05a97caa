"""Deterministic train, validation and test splits, based only on a hash of each row's key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_PERCENT = 70
VALIDATION_PERCENT = 15
N_FOLDS = 5


def split_columns(key: Column) -> dict[str, Column]:
    """Return `split_bucket` (0 to 99, from the key's MD5 hash), `split_name` and `fold` (training rows only)."""
    key_hash = F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast(
        "bigint"
    )
    bucket = (key_hash % 100).cast("int")
    is_train = bucket < TRAIN_PERCENT
    name = F.when(is_train, "train").when(
        bucket < TRAIN_PERCENT + VALIDATION_PERCENT, "validation"
    )
    return {
        "split_bucket": bucket,
        "split_name": name.otherwise("test"),
        "fold": F.when(is_train, bucket % N_FOLDS),
    }


def in_split(name: str) -> Column:
    """Check whether the row belongs to the given split."""
    return F.col("split_name") == name
