"""Main content extraction from web pages using gradient-boosted trees over DOM nodes and hierarchical decoding.

The model is trained on a bounded sample to predict whether a node's subtree contains main content. Inference runs
map-side, so neither pages nor nodes are shuffled. Decoding selects the most likely set of nodes, subject to the
constraint that the ancestors of every selected node are also selected.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.boosting import BoostedTrees, fit_boosted_trees
from forecourt.llm.dom import DomTrees, node_features
from forecourt.llm.frames import sanitize_text, with_struct_fields

PAGE_BATCH_SIZE = 64


def select_content_nodes(
    parents: Sequence[int], log_odds: Sequence[float]
) -> list[bool]:
    """Return the node mask with the highest total log-odds, where selecting a node requires selecting its parent.

    Parents must precede their children, and a root is its own parent.
    """
    gains = list(log_odds)
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    is_selected = []
    for node, parent in enumerate(parents):
        is_selected.append(gains[node] > 0 and (parent == node or is_selected[parent]))
    return is_selected


def _parse_page_batches(pages: pa.Array) -> Iterator[DomTrees]:
    return (
        DomTrees(pages[start : start + PAGE_BATCH_SIZE].to_pylist())
        for start in range(0, len(pages), PAGE_BATCH_SIZE)
    )


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for trees in _parse_page_batches(batch.column(0)):
            matrix = node_features(trees)
            features = pa.ListArray.from_arrays(
                np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
            )
            yield pa.record_batch(
                {"features": features, "label": trees.labels().astype(float)}
            )


def fit_extractor(
    labelled_pages: DataFrame,
    *,
    html: str = "html",
    max_training_nodes: int = 150_000,
    n_trees: int = 80,
    depth: int = 6,
    seed: int = 0,
) -> BoostedTrees:
    """Train on pages whose main content is labelled `data-main="1"`, as in `layouts.generate_synthetic_pages`.

    Node features are computed on the executors. The model is fitted on the driver to a hash-based sample of at most
    `max_training_nodes` nodes, about 45 MB by default. The same pages and seed give the same model on any cluster.
    Raises ValueError if the input is empty.
    """
    nodes = labelled_pages.select(sanitize_text(html)).mapInArrow(
        _extract_labelled_nodes, "features array<float>, label double"
    )
    sample = (
        nodes.withColumn("lot", F.xxhash64("features", "label"))
        .orderBy("lot")
        .limit(max_training_nodes)
        .toArrow()
    )
    if not len(sample):
        raise ValueError("there are no pages to learn from")
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    )
    return fit_boosted_trees(
        feature_matrix, sample["label"].to_numpy(), n_trees, depth, seed
    )


def _predict_main_texts(trees: DomTrees, model: BoostedTrees) -> list[str]:
    is_selected = select_content_nodes(
        trees.parents, model.log_odds(node_features(trees)).tolist()
    )
    page_indices = (
        np.searchsorted(trees.roots, [node for node, *_ in trees.pieces], side="right")
        - 1
    )
    texts = [[] for _ in trees.roots]
    for page_idx, (node, text, *_) in zip(page_indices.tolist(), trees.pieces):
        texts[page_idx].append(text if is_selected[node] else " ")
    return [" ".join("".join(fragments).split()) for fragments in texts]


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, *, html: str = "html"
) -> DataFrame:
    """Add or replace `text` with the main content of each full page, excluding boilerplate, ads, forms and comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document order with a single
    space. Nodes with even odds are dropped. Null, empty and boilerplate-only pages yield an empty string. Malformed
    or deeply nested markup never raises an error. Duplicate rows are preserved, and empty input gives empty output.
    """

    @F.arrow_udf("string")
    def main_text_udf(batch: pa.Array) -> pa.Array:
        chunks = [
            pa.array(_predict_main_texts(trees, model), pa.string())
            for trees in _parse_page_batches(batch)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return with_struct_fields(
        pages, F.struct(main_text_udf(sanitize_text(html)).alias("text"))
    )
