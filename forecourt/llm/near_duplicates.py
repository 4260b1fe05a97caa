"""Near-duplicate document detection by the Jaccard similarity of word shingles.

1. Sketch every document in one pass over the texts, and deduplicate identical shingle sets.
2. Generate candidate pairs with an LSH forest (`forest`), and search dense regions exactly (`crowds`).
3. Re-read only the candidate documents, and verify every pair against their full shingle sets.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from forecourt.llm.crowds import (
    FIRST_QUOTA,
    QUOTA_GROWTH,
    find_cross_component_positions,
    select_next_round_postings,
    pairs_of_turn,
    pair_with_representatives,
    parity_bits,
    build_prefix_postings,
    build_unresolved_postings,
)
from forecourt.llm.forest import LSHForest
from forecourt.llm.frames import (
    filter_by_ids,
    sanitize_text,
    find_connected_components,
    make_text_udf,
)
from forecourt.llm.shingles import shingle_set
from forecourt.operators.joins import lookup_join
from forecourt.sources.workspace import materialize


def _summarize_shingle_sets(
    texts: DataFrame, n_words: int, **array_builders
) -> DataFrame:
    """Return each `id`'s `n_rows` and the size `n`, `digest` and named derived arrays of its largest shingle set."""

    def summarize(text: bytes) -> tuple:
        shingles = shingle_set(text, n_words)
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            *(build(shingles) for build in array_builders.values()),
        )

    schema = ", ".join(
        ["n long", "digest binary", *(f"{name} array<long>" for name in array_builders)]
    )
    summaries = texts.select(
        "id",
        make_text_udf(lambda: summarize, schema)(sanitize_text("text").cast("binary")),
    )
    largest = (
        summaries.toDF("id", "set")
        .groupBy("id")
        .agg(F.max("set").alias("set"), F.count("*").alias("n_rows"))
    )
    return materialize(largest.select("id", "set.*", "n_rows"))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct pairs whose full shingle sets have a Jaccard similarity of at least `threshold`."""
    candidates = (
        pairs.where("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    for side in "ab":
        candidates = lookup_join(
            candidates,
            sets.select(F.col("id").alias(side), F.col("shingles").alias(f"of_{side}")),
            [side],
            "inner",
        )
    p, q = threshold.numerator, threshold.denominator
    meets_threshold = f"size(array_intersect(of_a, of_b)) * {p + q}L >= (size(of_a) + size(of_b)) * {p}L"
    return materialize(candidates.where(meets_threshold).select("a", "b"))


def _with_component(postings: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(postings, components.withColumnRenamed("node", "id"), ["id"])
    return joined.selectExpr(
        *postings.columns, "coalesce(component_id, id) AS component"
    )


def _find_duplicate_components(
    texts: DataFrame,
    distinct_sketches: DataFrame,
    threshold: Fraction,
    n_words: int,
    forest: LSHForest,
) -> DataFrame:
    """Return `node` and `component_id` for each distinct shingle set that has a near duplicate."""
    candidates = materialize(forest.candidates(distinct_sketches, threshold))
    candidate_texts = filter_by_ids(
        texts, candidates.select(F.explode(F.array("a", "b")).alias("id")), "left_semi"
    )
    sets = _summarize_shingle_sets(
        candidate_texts, n_words, shingles=lambda shingles: shingles, parity=parity_bits
    )
    dense_region_sets = filter_by_ids(
        sets, candidates.where("a = b").selectExpr("a AS id"), "left_semi"
    )
    postings = materialize(build_prefix_postings(dense_region_sets, threshold))

    edges = _verify_candidate_pairs(
        candidates.union(pair_with_representatives(postings, threshold)),
        sets,
        threshold,
    )
    return _merge_remaining_components(
        materialize(find_connected_components(edges)), postings, sets, threshold
    )


def _merge_remaining_components(
    components: DataFrame, postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Merge components in rounds until every cross-component pair of postings has been checked."""
    positions = materialize(
        find_cross_component_positions(_with_component(postings, components))
    )
    if positions.isEmpty():
        return components
    sets = materialize(
        filter_by_ids(sets, positions.select("id"), "left_semi").join(positions, "id")
    )
    unresolved = materialize(build_unresolved_postings(sets))
    quota = FIRST_QUOTA
    while not (
        round_postings := materialize(
            select_next_round_postings(_with_component(unresolved, components), quota)
        )
    ).isEmpty():
        new_edges = _verify_candidate_pairs(
            pairs_of_turn(round_postings, threshold), sets, threshold
        )
        if not new_edges.isEmpty():
            components = materialize(
                find_connected_components(new_edges.union(components))
            )
        unresolved = round_postings.where("NOT is_picked").select(*unresolved.columns)
        quota = quota * QUOTA_GROWTH
    return components


def group_near_duplicates(
    docs: DataFrame,
    *,
    text: str = "text",
    threshold: float = 0.75,
    n_words: int = 5,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Group documents whose sets of `n_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its connected component),
    `kept` (true for that id) and `n_rows` (the input row count for the id). There are no false positives. A pair at
    the threshold is missed with the probability documented in `LSHForest`; lower thresholds need more trees.

    Texts are not truncated. A text shorter than `n_words` words is a single shingle; a null or blank text has no
    shingles and matches nothing. Duplicate ids keep their largest shingle set, and rows with a null id are dropped.
    Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = (
        docs.select(F.col("doc_id").cast("long"), text)
        .toDF("id", "text")
        .dropna(subset="id")
    )
    sketches = _summarize_shingle_sets(texts, n_words, signature=forest.signature)
    representatives = (
        sketches.where("n > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("id", "n", "signature")).alias("first"))
    )
    distinct_sketches = materialize(representatives.select("digest", "first.*"))

    components = _find_duplicate_components(
        texts, distinct_sketches, ratio, n_words, forest
    ).withColumnRenamed("node", "id")
    component_by_digest = distinct_sketches.join(components, "id", "left").selectExpr(
        "digest", "coalesce(component_id, id) AS component_id"
    )
    return lookup_join(
        sketches.drop("signature"), component_by_digest, ["digest"]
    ).selectExpr(
        "id AS doc_id",
        "n AS n_shingles",
        "coalesce(component_id, id) AS component_id",
        "coalesce(component_id, id) = id AS kept",
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate `docs` to one row per component in `groups` (from `group_near_duplicates`), keeping all columns.

    If several rows share the kept id, the one with the greatest hash is retained, as are all rows with a null id.
    Only rows with a duplicated kept id are shuffled, provided the ids to drop are few enough to broadcast.
    """
    affected = materialize(
        groups.where("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    unaffected_docs = filter_by_ids(docs, affected.select("doc_id"), "left_anti")
    duplicate_ids = affected.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicates = (
        filter_by_ids(docs, duplicate_ids, "left_semi")
        .select("doc_id", F.struct("*"))
        .toDF("doc_id", "row")
    )
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.max_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unaffected_docs.union(deduplicated.select("row.*"))
