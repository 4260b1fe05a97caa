"""Exact Jaccard similarity join on word sets, using rare words to generate candidate pairs.

Implements prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) with two-word signatures (Wang, Li and
Feng, SIGMOD 2012). The words of every set are sorted in one global order, rarest first. If a set of n words
shares at least m with another, their first shared word is among its first n - m + 1, and their first two are
among its first n - m + 2. Similar sets therefore always share a signature, while few dissimilar sets do.
Candidate pairs are then verified by computing similarity on the full sets.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import string_array
from forecourt.operators.joins import lookup_join
from forecourt.sources.workspace import materialize

N_COMMON_WORDS = 256  # All other words are treated as equally rare
MAX_WORDS_FOR_PAIRS = (
    40  # Larger sets would generate too many pairs, so they use single-word signatures
)
MAX_SETS_PER_LANE = 2_000


def _sort_words_by_rarity(sets: DataFrame) -> DataFrame:
    word_counts = sets.select(F.explode("words").alias("word")).groupBy("word").count()
    common_words = [
        row.word
        for row in word_counts.orderBy(F.desc("count"), "word").take(N_COMMON_WORDS)
    ]
    rarest_first = string_array(reversed(common_words))
    ranked = F.transform(
        "words",
        lambda word: F.struct(F.array_position(rarest_first, word), word.alias("word")),
    )
    return sets.withColumn("_ordered", F.sort_array(ranked)["word"])


def _explode_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and signature.

    `_most_shared` is an upper bound on the overlap when that signature is the first one two sets share.
    """
    max_unmatched = f"int(size(words) * {threshold.denominator - threshold.numerator} div {threshold.denominator})"
    singles = f"""transform(sequence(0, {max_unmatched}), i ->
        struct(xxhash64(_ordered[i]) AS _signature, size(words) - i AS _most_shared))"""
    pairs = f"""flatten(transform(sequence(1, least({max_unmatched} + 1, size(words) - 1)), j ->
        transform(sequence(0, j - 1), i ->
            struct(xxhash64(_ordered[i], _ordered[j]) AS _signature, size(words) - j + 1 AS _most_shared))))"""
    needs_singles = f"size(words) - {max_unmatched} < 2 OR size(words) > {int(MAX_WORDS_FOR_PAIRS * threshold)}"
    needs_pairs = f"size(words) BETWEEN 2 AND {MAX_WORDS_FOR_PAIRS}"
    signatures = f"concat(if({needs_singles}, {singles}, array()), if({needs_pairs}, {pairs}, array()))"
    return sets.selectExpr("*", f"inline({signatures})").drop("_ordered")


def _salt_skewed_blocks(signatures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `_lane` salt column to split blocks where many left sets share the same keys and signature.

    Each left set gets one salt value, and the right sets are replicated across all of them. A skewed block is
    small in bytes but quadratic in comparisons, so adaptive query execution would not split it.
    """
    block_key = ["_signature", *keys]
    salt_counts = (
        signatures.where("_is_left")
        .groupBy(*block_key)
        .agg(F.ceil(F.count("*") / MAX_SETS_PER_LANE).alias("_n_lanes"))
    )
    skewed = materialize(salt_counts.where("_n_lanes > 1"))
    if skewed.isEmpty():
        return signatures.withColumn("_lane", F.lit(0))
    salt = F.expr(
        "explode(if(_is_left, array(pmod(xxhash64(_set), _n_lanes)), sequence(0, _n_lanes - 1)))"
    )
    return (
        lookup_join(signatures, skewed, block_key)
        .fillna(1, ["_n_lanes"])
        .withColumn("_lane", salt)
        .drop("_n_lanes")
    )


def jaccard_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return all pairs with equal `keys` whose `words` have a Jaccard similarity of at least `threshold`.

    Both inputs must have the join keys, an `id` and `words` (a sorted array of distinct words), and are read
    more than once. The result has `left_id`, `right_id` and `similarity`. Rows are deduplicated on keys and
    words before comparison, and only matching sets are joined back to their ids.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    exact_threshold = Fraction(str(threshold))
    rows = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    rows = rows.dropna(subset=list(keys)).where("size(words) > 0")
    set_key = ["_is_left", *keys, "words"]
    sets = _sort_words_by_rarity(rows.select(*set_key).distinct())
    sets = materialize(sets.withColumn("_set", F.monotonically_increasing_id()))

    def select_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
        side_df = df.where(F.col("_is_left") == (side == "left")).drop("_is_left")
        return side_df.withColumnsRenamed(
            {column: f"{side}_{column.lstrip('_')}" for column in columns}
        )

    def meets_threshold(overlap: str) -> str:
        union_size = f"size(left_words) + size(right_words) - {overlap}"
        return f"{overlap} * {exact_threshold.denominator}L >= ({union_size}) * {exact_threshold.numerator}L"

    salted = _salt_skewed_blocks(_explode_signatures(sets, exact_threshold), keys)
    left_salted, right_salted = (
        select_side(salted, side, "_set", "words", "_most_shared")
        for side in ("left", "right")
    )
    overlap = "size(array_intersect(left_words, right_words))"
    matches = (
        # Force a sort-merge join: Spark's size estimates ignore the signature explode and could trigger a broadcast.
        left_salted.join(right_salted.hint("merge"), ["_signature", "_lane", *keys])
        .where(meets_threshold("least(left_most_shared, right_most_shared)"))
        .where(meets_threshold(overlap))
        .selectExpr(
            "left_set",
            "right_set",
            f"{overlap} / (size(left_words) + size(right_words) - {overlap}) AS similarity",
        )
        .distinct()
    )

    set_members = lookup_join(rows, sets.drop("_ordered"), set_key).select(
        "_is_left", "_set", "id"
    )
    with_left_ids = matches.join(
        select_side(set_members, "left", "_set", "id"), "left_set"
    )
    return with_left_ids.join(
        select_side(set_members, "right", "_set", "id"), "right_set"
    ).select("left_id", "right_id", "similarity")
