"""Batched top-k search of a table using exact integer inner products.

The table is never shuffled. Queries are broadcast in batches of bounded size, each task scores its partition against
them, and only its top hits are shuffled. Vectors are integer-valued. Most are multiplied as doubles, which is exact
below the safe norm limit; the rare larger ones are handled separately and multiplied as Python integers.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.vectors import as_matrix
from forecourt.session import get_shuffle_partitions
from forecourt.sources.workspace import materialize, materialize_all

# A score that overflows 64 bits is clamped to the long range, and `excess` is a string that preserves its sort order.
SCORE_SCHEMA = "score long, excess string"

_SAFE_NORM_LIMIT = (
    2.0**26
)  # if both vectors have a smaller L1 norm, all partial scores stay below 2**52
_NO_EXCESS = "0"
_BELOW_ALL = "-"
_EXCESS_DIGITS = 640
_LONGS = np.iinfo(np.int64)

Search = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(`scale` * x). The result stays a double so large floats cannot overflow."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.rint(x) - (F.rint(x) > x).cast("double"))


def exceeds_safe_norm(vector: Column) -> Column:
    """Check whether the vector's L1 norm is large enough for its scores to lose precision as doubles."""
    return (
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.abs(x.cast("double")))
        >= _SAFE_NORM_LIMIT
    )


def to_exact_matrix(
    vectors: pa.ChunkedArray, width: int, use_bigint: bool
) -> np.ndarray:
    """Build a matrix with one row per vector, using a dtype that keeps products exact."""
    if use_bigint:
        return np.frompyfunc(int, 1, 1)(as_matrix(vectors, width, object))
    return as_matrix(vectors, width, float)


def encode_scores(scores: np.ndarray) -> dict[str, pa.Array]:
    """Encode exact scores as the `SCORE_SCHEMA` columns."""
    if scores.dtype != object:
        return {
            "score": pa.array(scores.astype(np.int64)),
            "excess": pa.repeat(_NO_EXCESS, len(scores)),
        }
    clamped_scores = np.clip(scores, _LONGS.min, _LONGS.max)
    excess = [
        (
            _NO_EXCESS
            if score == clamped
            else _BELOW_ALL if score < clamped else f"{score:0{_EXCESS_DIGITS}d}"
        )
        for score, clamped in zip(scores, clamped_scores)
    ]
    return {
        "score": pa.array(clamped_scores.astype(np.int64)),
        "excess": pa.array(excess, pa.string()),
    }


def decode_scores(hits: pa.Table) -> list[int]:
    """Decode scores from the `SCORE_SCHEMA` columns. Scores below the long range stay clamped to its minimum."""
    pairs = zip(hits["score"].to_pylist(), hits["excess"].to_pylist())
    return [int(excess) if excess > _NO_EXCESS else score for score, excess in pairs]


def checked_score(score_column: str, excess_column: str) -> Column:
    """Return the score column with an overflow check. The job fails only if a returned score overflows 64 bits."""
    overflow_error = F.raise_error("a score of the result does not fit into 64 bits")
    return F.when(F.col(excess_column) == _NO_EXCESS, F.col(score_column)).otherwise(
        overflow_error
    )


def select_top_k_hits(hits: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the `k` highest-scoring hits per key with a 1-based `rank`. Ties go to the smaller `id`."""
    window = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("excess"), "id")
    return hits.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def search_in_batches(
    queries: DataFrame,
    keys: Sequence[str],
    table: DataFrame,
    search: Search,
    k: int,
    batch_size: int,
) -> DataFrame:
    """Return the top `k` hits per query: its `keys` (unique, of type long), `id`, the `SCORE_SCHEMA` columns and `rank`.

    `search` receives about `batch_size` queries and one task's record batches of `table`, and returns at most `k` hits
    per query. The task count depends on cluster size, not table size, so the shuffle grows only with the queries.
    Both inputs are read several times.
    """
    spark = queries.sparkSession
    n_batches = math.ceil(queries.count() / max(batch_size, 1)) or 1
    batched = queries.withColumn("wave", F.pmod(F.xxhash64(*keys), F.lit(n_batches)))
    if n_batches > 1:
        batched = materialize(batched.repartition("wave"), ["wave"])
    table = table.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
    schema = ", ".join([*(f"{name} long" for name in (*keys, "id")), SCORE_SCHEMA])

    def iter_batch_hits() -> Iterator[DataFrame]:
        for batch_id in range(n_batches):
            query_batch = spark.sparkContext.broadcast(
                batched.where(F.col("wave") == batch_id).toArrow().combine_chunks()
            )
            yield select_top_k_hits(
                table.mapInArrow(
                    lambda batches: search(query_batch.value, batches), schema
                ),
                keys,
                k,
            )
            query_batch.destroy()

    return materialize_all(iter_batch_hits())
