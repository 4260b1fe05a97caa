"""Exact similarity join for documents in crowded LSH forest buckets, where the forest returns only a few neighbours.

Uses prefix filtering (Xiao et al., 2008): with shingles ordered from rare to common, two similar sets must share
a shingle in their prefixes. Documents that share only boilerplate have unique shingles in their prefixes and are
pruned immediately. Near-duplicates are first compared with a representative document, which connects nearly all
of them. The remaining cross-component pairs are processed in rounds: for each shingle, a few documents are compared
with all the others and need no further rounds. Components are merged between rounds, and documents in the largest
one need not be selected. As a result, pages from the same template, which all share their shingles, are no longer
compared once they are connected.
"""

import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.forest import compute_run_lengths, iter_sorted_chunks
from forecourt.llm.frames import make_text_udf
from forecourt.llm.vectors import as_matrix, rebatch_by_key
from forecourt.operators.joins import lookup_join
from forecourt.session import get_shuffle_partitions

PARITY_WORDS, FINE_PARITY_WORDS = 8, 32
FIRST_QUOTA, QUOTA_GROWTH = (
    64,
    8,
)  # documents per shingle in the first round, and the growth factor per round
TILE_SIDE = (
    1024  # postings per side of a tile, a block of comparisons processed by one task
)
N_PRECEDING_SHINGLES = 16  # preceding shingles stored per posting, used to skip pairs covered by an earlier shingle

_HIGH_FREQUENCY = 1 << 20


def parity_bits(shingles: np.ndarray, n_words: int = PARITY_WORDS) -> np.ndarray:
    """Build a bitmap with one bit per hash bucket, set if the bucket holds an odd number of shingles.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    """
    n_buckets = 64 * n_words
    return np.packbits(np.bincount(shingles % n_buckets, minlength=n_buckets) & 1).view(
        np.int64
    )


def _find_shared_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose shingle occurs in multiple documents and add its `frequency`. Input must be sorted by shingle.

    A run at a chunk boundary may continue in another chunk. It is assigned a high frequency on both sides so
    that all documents use the same shingle order, which is sufficient for an exact result.
    """
    for shingles, ids in iter_sorted_chunks(batches):
        frequencies = compute_run_lengths(shingles[1:] == shingles[:-1])
        frequencies[(shingles == shingles[0]) | (shingles == shingles[-1])] = (
            _HIGH_FREQUENCY
        )
        yield pa.record_batch(
            {"shingle": shingles, "id": ids, "frequency": frequencies}
        ).filter(frequencies > 1)


def build_prefix_postings(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a posting for each shingle that could be the first one a set shares with a similar set.

    Expects columns `id`, `n`, `shingles` and `parity`. In the output, `reach` is the largest set size that can
    still meet the threshold if this is the first shared shingle, and `typicality` measures how common the
    document's shingles are.
    """
    occurrences = shingle_sets.select(
        F.explode("shingles").alias("shingle"), "id"
    ).repartitionByRange("shingle", "id")
    sorted_occurrences = occurrences.sortWithinPartitions("shingle")
    shared = sorted_occurrences.mapInArrow(
        _find_shared_shingles, "shingle long, id long, frequency long"
    )
    doc_window = Window.partitionBy("id")
    ranked = shared.join(shingle_sets.select("id", "n", "parity"), "id").withColumns(
        {
            "n_left": F.row_number()
            .over(doc_window.orderBy(F.desc("frequency"), "shingle"))
            .cast("long"),
            "typicality": F.sum(F.floor(F.log2("frequency"))).over(doc_window)
            / F.col("n"),
        }
    )
    p, q = threshold.numerator, threshold.denominator
    max_size = F.expr(f"n_left * {p + q} DIV {p} - n").alias("reach")
    return ranked.where(f"n_left * {q} >= n * {p}").select(
        "shingle", "typicality", "id", "n", max_size, "parity"
    )


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Return a predicate that checks whether postings `x` and `y` pass the positional and parity filters."""
    hamming = " + ".join(
        f"bit_count(x.parity[{word}] ^ y.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    p, q = threshold.numerator, threshold.denominator
    return F.expr(
        f"x.n <= y.reach AND y.n <= x.reach AND ({hamming}) * {q + p}L <= (x.n + y.n) * {q - p}"
    )


def _posting_struct(name: str) -> Column:
    return F.struct("typicality", "id", "n", "reach", "parity").alias(name)


def pair_with_representatives(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each document `a` with at most one representative `b`, the most typical document for one of its shingles."""
    representatives = postings.groupBy("shingle").agg(
        F.max(_posting_struct("y")).alias("y")
    )
    joined = lookup_join(
        postings.select("shingle", _posting_struct("x")),
        representatives,
        ["shingle"],
        "inner",
    )
    candidates = joined.where(_is_candidate_pair(threshold)).where("x.id <> y.id")
    return candidates.groupBy(F.col("x.id").alias("a")).agg(
        F.max(F.struct("y.typicality", "y.id"))["id"].alias("b")
    )


def find_cross_component_positions(postings: DataFrame) -> DataFrame:
    """For each `id`, collect into `places` the prefix positions whose shingle spans multiple components.

    Postings must have a `component` column. Shingles that occur in exactly the same documents, such as those
    from a single phrase, are deduplicated to the first one.
    """
    by_shingle = postings.groupBy("shingle").agg(
        F.expr("struct(bit_xor(xxhash64(0, id)), bit_xor(xxhash64(1, id))) AS members"),
        F.expr(
            "min(component) <> max(component) AND max(reach - n) >= 0 AS is_contested"
        ),
        F.max("reach").alias("reach"),
    )
    deduped = (
        by_shingle.where("is_contested")
        .groupBy("members")
        .agg(F.max_by("shingle", "reach").alias("shingle"))
    )
    positions = F.sort_array(
        F.collect_list(F.struct("reach", "shingle")), asc=False
    ).alias(
        "places"
    )  # bounded by prefix size
    return postings.join(deduped, "shingle", "left_semi").groupBy("id").agg(positions)


def build_unresolved_postings(documents: DataFrame) -> DataFrame:
    """Explode each set's cross-component `places` into postings with a wider `parity` and the `earlier` shingles."""
    fine_parity_udf = make_text_udf(
        lambda: lambda shingles: parity_bits(np.array(shingles), FINE_PARITY_WORDS),
        "array<long>",
    )
    earlier_sql = f"slice(places, greatest(at - {N_PRECEDING_SHINGLES}, 0) + 1, least(at, {N_PRECEDING_SHINGLES})).shingle AS earlier"
    exploded = F.expr(
        f"inline(transform(places, (place, at) -> struct(place.shingle, place.reach, {earlier_sql})))"
    )
    return documents.select(
        "id", "n", "places", fine_parity_udf("shingles").alias("parity")
    ).select("id", "n", "parity", exploded.alias("shingle", "reach", "earlier"))


def select_next_round_postings(unresolved: DataFrame, quota: int) -> DataFrame:
    """Keep postings of shingles that still have cross-component pairs, and flag about `quota` per shingle.

    Every such pair has a member outside the shingle's largest component and a member that can be the smaller set,
    so it is enough to sample from whichever group has fewer postings. Expects a `component` column. Adds
    `is_picked` and the dimensions of the shingle's tile grid, `n_columns` and `n_rows`.
    """
    counts = F.count("*").alias("size"), F.expr("count_if(reach >= n) AS n_smaller")
    shingle_stats = (
        unresolved.groupBy("shingle", "component")
        .agg(*counts)
        .groupBy("shingle")
        .agg(
            F.expr("max(struct(size, component)).component AS largest"),
            F.expr("sum(size) - max(size) <= sum(n_smaller) AS picks_outsiders"),
            F.expr("least(sum(size) - max(size), sum(n_smaller)) AS n_due"),
            F.expr(f"ceil(sum(size) / {TILE_SIDE}) AS n_columns"),
        )
    )
    is_sampled = f"pmod(xxhash64(id), {2**32}) / {2**32} * n_due < {quota}"
    return lookup_join(
        unresolved, shingle_stats.where("n_due > 0"), ["shingle"], "inner"
    ).selectExpr(
        *unresolved.columns,
        f"if(picks_outsiders, component <> largest, reach >= n) AND {is_sampled} AS is_picked",
        "n_columns",
        f"ceil(least(n_due, {quota}) / {TILE_SIDE}) AS n_rows",
    )


def _find_pairs_in_tile(tile: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    """Prefilter all pairs in a tile on their XOR-folded parity bitmaps, then apply the remaining filters."""
    names = ("id", "n", "reach", "component", "is_picked", "has_turn")
    ids, sizes, max_sizes, components, is_picked, is_probe = (
        tile[name].to_numpy() for name in names
    )
    bitmaps = as_matrix(tile["parity"], FINE_PARITY_WORDS, np.int64).view(np.uint64).T
    p, q = threshold.numerator, threshold.denominator

    def may_match(parity: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        hamming = sum(
            np.bitwise_count(word[x] ^ word[y]).astype(np.int16) for word in parity
        )
        return (components[x] != components[y]) & (
            hamming * np.int64(q + p) <= (sizes[x] + sizes[y]) * (q - p)
        )

    x, y = np.flatnonzero(~is_probe), np.flatnonzero(is_probe)
    rows, columns = np.nonzero(
        may_match(
            np.bitwise_xor.reduce(bitmaps.reshape(-1, PARITY_WORDS, len(ids))),
            x[:, None],
            y,
        )
    )
    x, y = x[rows], y[columns]
    is_candidate = (
        (sizes[x] <= max_sizes[y])
        & (sizes[y] <= max_sizes[x])
        & (~is_picked[x] | (ids[x] < ids[y]))
    )
    x, y = np.compress(is_candidate & may_match(bitmaps, x, y), [x, y], axis=1)
    earlier = as_matrix(tile["earlier"], N_PRECEDING_SHINGLES, np.int64)
    for shingles in earlier.T:
        x, y = np.compress(
            (shingles[x] == 0) | (shingles[x, None] != earlier[y]).all(axis=1),
            [x, y],
            axis=1,
        )
    return pa.record_batch({"a": ids[x], "b": ids[y]})


def pairs_of_turn(round_postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate one round's candidate pairs `a`, `b` between flagged postings and postings from other components.

    Pairs that share an `earlier` shingle are skipped. A hot shingle has little data but needs many comparisons,
    so its tiles are explicitly repartitioned across tasks.
    """

    def assign_tiles(
        postings: DataFrame, is_probe: bool, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        coords = (
            f"pmod(xxhash64(1, id), n_{hash_axis}s) AS tile_{hash_axis}",
            f"explode(sequence(0, n_{replica_axis}s - 1)) tile_{replica_axis}",
        )
        tiled = postings.selectExpr("*", *coords).withColumn(
            "tile", F.xxhash64("shingle", "tile_row", "tile_column")
        )
        columns = (
            "tile",
            "id",
            "n",
            "reach",
            "parity",
            "earlier",
            "component",
            "is_picked",
        )
        return tiled.select(*columns, F.lit(is_probe).alias("has_turn"))

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filter(
            len,
            (
                _find_pairs_in_tile(tile, threshold)
                for tile in rebatch_by_key(batches, "tile", sys.maxsize)
            ),
        )

    tiles = assign_tiles(round_postings, False, "column", "row").union(
        assign_tiles(round_postings.where("is_picked"), True, "row", "column")
    )
    partitioned = tiles.repartition(
        get_shuffle_partitions(round_postings.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(find_pairs, "a long, b long")
