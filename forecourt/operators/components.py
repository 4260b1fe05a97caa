"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.sources.workspace import materialize

NEIGHBOURHOOD_BITS = (
    16  # nodes whose ids differ only in these low bits share a partition key
)
BATCHES_PER_CHUNK = (
    200  # maximum Arrow batches a task holds in memory (10,000 edges each by default)
)


def _contract_edges(
    batches: Iterator[pa.RecordBatch], pass_no: int
) -> Iterator[pa.RecordBatch]:
    """Map each `node` in a chunk to its `root`: the node with the lowest hash (`lot`) in its local component."""
    multiplier = (
        np.random.default_rng(pass_no).integers(2**63) | 1
    )  # odd, so hashes cannot collide
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        hashes, first_indices, inverse = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        (a, b), roots = np.split(inverse, 2), np.arange(len(hashes))
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "lot": hashes[roots]}
        )


def _parts(edges: DataFrame, pass_no: int) -> DataFrame:
    """Shuffle edges by both endpoints and find local components. High-degree nodes are split across tasks."""
    partition_keys = F.array_distinct(
        F.array(*(F.shiftright(endpoint, NEIGHBOURHOOD_BITS) for endpoint in "ab"))
    )
    shuffled = (
        edges.withColumn("home", F.explode(partition_keys))
        .hint("rebalance", "home")
        .sortWithinPartitions("home")
    )
    return shuffled.drop("home").mapInArrow(
        partial(_contract_edges, pass_no=pass_no), "node long, root long, lot long"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` and its `component`, given edges between bigint nodes `a` and `b`.

    In each pass, every task contracts each of its local components to a single root. Roots that share a
    node form the edges of the next pass. The graph shrinks by a constant factor per pass, so even long
    chains converge quickly. If adjacent nodes mostly have nearby ids, one pass does almost all the work.
    """
    edges, label_history = edges.where("a <> b"), []
    while not label_history or not edges.isEmpty():
        local_roots = materialize(_parts(edges, len(label_history)))
        labels = local_roots.groupBy("node").agg(
            F.min_by("root", "lot").alias("leader"), F.count("*").alias("n_roots")
        )
        label_history.append(labels.select("node", "leader"))
        shared_nodes = lookup_join(
            local_roots, labels.where("n_roots > 1"), ["node"], "inner"
        )
        edges = materialize(
            shared_nodes.selectExpr("root AS a", "leader AS b")
            .where("a <> b")
            .distinct()
        )

    components = label_history.pop()
    for labels in reversed(label_history):
        joined = lookup_join(labels, components.toDF("leader", "final"), ["leader"])
        components = joined.selectExpr("node", "coalesce(final, leader) AS leader")
    return components.toDF("node", "component")
