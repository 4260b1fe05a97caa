"""DataFrame helpers shared by multiple operators."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from forecourt.operators.components import connected_components
from forecourt.operators.joins import broadcast_if_small, lookup_join
from forecourt.sources.workspace import materialize

TEXT_BATCH_SIZE = 256  # values converted to Python objects at once; the rest stay in Arrow's compact format


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def make_text_udf(
    func_factory: Callable[[], Callable[[Any], Any]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF. Each task calls `func_factory` once and applies the returned function to every value."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            chunks = (
                texts[start : start + TEXT_BATCH_SIZE]
                for start in range(0, len(texts) or 1, TEXT_BATCH_SIZE)
            )
            yield pa.concat_arrays(
                [
                    pa.array(list(map(func, chunk.to_pylist())), arrow_type)
                    for chunk in chunks
                ]
            )

    return F.arrow_udf(process_batches, data_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if both a downstream filter and a projection use it.
    """
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_columns = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*other_columns, fields)


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) the rows whose id appears in `ids`.

    `ids` should have a single column and be cheap to count. If small, it is broadcast to avoid shuffling `df`;
    otherwise a shuffle join is used.
    """
    return df.join(broadcast_if_small(ids), ids.columns, how)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents labelled 0 or 1 by id hash, returning `doc_id`, `label` and `text`.

    Rows are deduplicated by id, keeping the maximum label and the maximum text.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .where("label IN (0, 1)")
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(
        F.max(sanitize_text("text")).alias("text")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list `a`, `b` with its `component_id`, the smallest id in its component."""
    components = materialize(connected_components(edges))
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return lookup_join(components, component_ids, ["component"], "inner").drop(
        "component"
    )
