"""Probabilistic record linkage (Fellegi and Sunter, 1969) with weights fitted by EM, without enumerating record pairs.

A pair's match probability depends only on its *agreement pattern*, two bitmasks: the fields that are non-null on both
sides (`compared`), and those that are also equal (`agreeing`). Each right record therefore needs only the count and
lowest id of the left records per pattern. Left records are blocked and counted on every sufficiently large set of
fields. This counts the records that agree on *at least* those fields, and inclusion-exclusion gives the number that
agree on *exactly* those fields. Partial aggregation reduces even a million-record block to one row before the shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.session import run_concurrently, create_small_df
from forecourt.sources.schemas import DOUBLE, INT, schema
from forecourt.sources.workspace import materialize

MAX_FIELDS = 10  # each record is exploded into one block per subset of fields

Pattern = tuple[int, int]
_PATTERN = ["agreeing", "compared"]
_BLOCK = ["agreeing", "block_high", "block_low"]


@dataclass(frozen=True)
class LinkageWeights:
    """The prior match probability, and each field's probability of agreeing in a match (`m`) and by chance (`u`)."""

    prior: float
    m: Sequence[float]
    u: Sequence[float]

    def odds(self, pattern: Pattern) -> float:
        """Return the posterior odds that a pair with this agreement pattern is a match."""
        (agreeing, compared), by_field = pattern, enumerate(zip(self.m, self.u))
        ratios = [
            m / u if agreeing >> i & 1 else (1 - m) / (1 - u)
            for i, (m, u) in by_field
            if compared >> i & 1
        ]
        return math.prod(
            sorted(ratios), start=self.prior / (1 - self.prior)
        )  # sorted so rounding cannot break ties


def _smoothed_ratio(count: float, total: float) -> float:
    """Return a Laplace-smoothed ratio that is never 0 or 1, so no single field can rule out a match."""
    return min((count + 1) / (total + 2), math.nextafter(1, 0))


def fit_weights(
    counts: Mapping[Pattern, int], u: Sequence[float], n_pairs: int, n_iterations: int
) -> LinkageWeights:
    """Fit weights by expectation maximisation. Candidates are initialised as matches; other pairs never match."""
    expected_matches = dict(counts)

    def sum_matches(field: int, mask_index: int) -> float:
        return math.fsum(
            n
            for pattern, n in expected_matches.items()
            if pattern[mask_index] >> field & 1
        )

    for _ in range(n_iterations):
        m = [
            _smoothed_ratio(sum_matches(field, 0), sum_matches(field, 1))
            for field in range(len(u))
        ]
        weights = LinkageWeights(
            _smoothed_ratio(math.fsum(expected_matches.values()), n_pairs), m, u
        )
        expected_matches = {
            pattern: n / (1 + 1 / weights.odds(pattern))
            for pattern, n in counts.items()
        }
    return weights


def _bitmask_sql(conditions: Sequence[str]) -> str:
    return " + ".join(
        f"if({condition}, {1 << i}, 0)" for i, condition in enumerate(conditions)
    )


def _hash_fields(df: DataFrame, fields: Sequence[str], is_left: bool) -> DataFrame:
    """Hash each field to 128 bits to bound its size, and add `known`, a bitmask of the non-null fields."""
    hashes_sql = ", ".join(f"unhex(md5(string(`{name}`)))" for name in fields)
    non_null_mask = _bitmask_sql([f"`{name}` IS NOT NULL" for name in fields])
    return df.selectExpr(
        f"{is_left} AS is_left",
        "id",
        f"array({hashes_sql}) AS values",
        f"{non_null_mask} AS known",
    )


def _estimate_chance_agreement(
    records: DataFrame, n_fields: int
) -> tuple[list[float], int]:
    """Return each field's `u` probability and the total pair count, from the value frequencies on each side."""
    values = records.selectExpr(
        "is_left", "posexplode(array_append(values, X'00')) AS (field, value)"
    ).dropna()
    freqs = values.groupBy("field", "value").agg(
        F.count_if("is_left").alias("a"), F.expr("count_if(NOT is_left) AS b")
    )
    pairs = freqs.groupBy("field").agg(
        F.sum(F.col("a").cast("decimal(19)") * F.col("b")), F.sum("a"), F.sum("b")
    )
    totals = {
        field: (int(n_agreeing), n_left * n_right)
        for field, n_agreeing, n_left, n_right in pairs.collect()
    }
    *by_field, (n_pairs, _) = (
        totals.get(field, (0, 0)) for field in range(n_fields + 1)
    )
    return [_smoothed_ratio(*counts) for counts in by_field], n_pairs


def _explode_blocking_keys(records: DataFrame, field_masks: Sequence[int]) -> DataFrame:
    """Return one row per record and fully non-null field set, with a 128-bit hash of its values as the blocking key."""

    def blocking_key_sql(mask: int) -> str:
        values = ", ".join(
            f"values[{i}]" for i in range(mask.bit_length()) if mask >> i & 1
        )
        return f"{mask}, xxhash64(0, {values}), xxhash64(1, {values})"

    stack_sql = f"stack({len(field_masks)}, {', '.join(map(blocking_key_sql, field_masks))}) AS ({', '.join(_BLOCK)})"
    return records.selectExpr("id", "values", "known", stack_sql).where(
        "known & agreeing = agreeing"
    )


def _count_agreement_patterns(
    left: DataFrame, right: DataFrame, field_masks: Sequence[int]
) -> DataFrame:
    """Count candidate pairs as `n_pairs` per `right_id` and agreement pattern.

    `left_id` is the lowest id that agrees on at least the pattern's fields; `shared` holds all fields it agrees on.
    """
    blocks = left.groupBy(*_BLOCK, "known").agg(
        F.count("*").alias("n"), F.min("id").alias("left_id")
    )
    # Force a sort-merge join: Spark's size estimates ignore the fan-out into blocks, so a broadcast is unsafe.
    joined = right.join(blocks.hint("merge"), _BLOCK).selectExpr(
        "right_id",
        "known & right_known AS compared",
        "n",
        "left_id",
        "agreeing AS shared",
    )
    subsets = F.expr(
        f"explode(filter(array({', '.join(map(str, field_masks))}), fields -> fields & shared = fields))"
    )
    counts = (
        joined.withColumn("agreeing", subsets)
        .groupBy("right_id", *_PATTERN)
        .agg(
            F.expr("sum(if(bit_count(shared ^ agreeing) % 2 = 0, n, -n)) AS n_pairs"),
            F.expr("min(struct(left_id, -shared AS negated)) AS first"),
        )
    )
    return counts.where("n_pairs > 0").selectExpr(
        "* EXCEPT (first)", "first.left_id", "-first.negated AS shared"
    )


def _advance_candidates(
    pending: DataFrame, left: DataFrame, right: DataFrame, n_fields: int
) -> DataFrame:
    """Advance each `left_id` to the lowest id that agrees on none of the extra fields matched by candidates so far.

    The excluded values come from those left records, so each block needs only a few distinct lookups.
    """
    probes = pending.join(right, ["right_id", "agreeing"]).withColumn(
        "unwanted", F.expr("unwanted | shared ^ agreeing")
    )
    excluded_values = F.transform(
        "right_values", lambda value, i: F.when(F.getbit("unwanted", i) == 1, value)
    )
    probes = probes.withColumn("avoided", excluded_values)
    join_keys = [*_BLOCK, "compared", "right_known", "avoided"]
    candidates = left.join(probes.select(*join_keys).distinct().hint("merge"), _BLOCK)
    conflict_mask = _bitmask_sql(
        [f"values[{i}] = avoided[{i}]" for i in range(n_fields)]
    )
    valid = candidates.where(f"known & right_known = compared AND {conflict_mask} = 0")
    joined = lookup_join(
        probes,
        valid.groupBy(*join_keys).agg(F.expr("min(struct(id, values)) AS first")),
        join_keys,
    )
    shared_mask = _bitmask_sql(
        [f"first.values[{i}] = right_values[{i}]" for i in range(n_fields)]
    )
    return joined.withColumns(
        {"left_id": F.col("first.id"), "shared": F.expr(shared_mask)}
    ).select(*pending.columns)


def _find_first_exact_pattern(
    best_patterns: DataFrame, left: DataFrame, right: DataFrame, n_fields: int
) -> DataFrame:
    """Set `left_id` to the lowest id with the exact pattern. It only changes if agreement can lower the odds."""
    attempts = [best_patterns.withColumn("unwanted", F.lit(0))]
    while not (pending := attempts[-1].where("shared <> agreeing")).isEmpty():
        attempts.append(
            materialize(_advance_candidates(pending, left, right, n_fields))
        )
    return reduce(DataFrame.union, attempts).where("shared = agreeing")


def link_records(
    left: DataFrame,
    right: DataFrame,
    fields: Sequence[str],
    min_agreeing: int,
    n_iterations: int = 10,
) -> tuple[DataFrame, LinkageWeights]:
    """Return the best `left_id`, its `probability` and `n_candidates` per `right_id`, along with the fitted weights.

    Both inputs need `fields` and an `id` column; duplicate rows count once. Candidates must agree on at least
    `min_agreeing` fields, and nulls count as neither agreement nor disagreement. Ties are broken by the lowest id.
    `left_id` is null if there are no candidates.
    """
    if not 1 <= min_agreeing <= len(fields) <= MAX_FIELDS or n_iterations < 1:
        raise ValueError(
            f"linking needs an iteration, and from 1 to all of at most {MAX_FIELDS} fields to agree"
        )
    spark = left.sparkSession
    field_masks = [
        mask for mask in range(1 << len(fields)) if mask.bit_count() >= min_agreeing
    ]
    records = materialize(
        _hash_fields(left, fields, True)
        .union(_hash_fields(right, fields, False))
        .distinct()
    )
    left, right = (
        _explode_blocking_keys(records.where(side), field_masks)
        for side in ("is_left", "NOT is_left")
    )
    right = right.withColumnsRenamed(
        {name: f"right_{name}" for name in ("id", "values", "known")}
    )

    patterns, (u, n_pairs) = run_concurrently(
        spark,
        [
            lambda: materialize(_count_agreement_patterns(left, right, field_masks)),
            lambda: _estimate_chance_agreement(records, len(fields)),
        ],
    )
    counts = {
        (agreeing, compared): n
        for agreeing, compared, n in patterns.groupBy(*_PATTERN)
        .sum("n_pairs")
        .collect()
    }
    weights = fit_weights(counts, u, n_pairs, n_iterations)

    odds = [(*pattern, weights.odds(pattern)) for pattern in counts]
    scored = patterns.join(
        F.broadcast(
            create_small_df(
                spark, odds, schema(agreeing=INT, compared=INT, odds=DOUBLE)
            )
        ),
        _PATTERN,
    )
    window = Window.partitionBy("right_id")  # one row per pattern
    scored = scored.withColumns(
        {
            "n_candidates": F.sum("n_pairs").over(window),
            "best_odds": F.max("odds").over(window),
        }
    )
    top_candidates = _find_first_exact_pattern(
        materialize(scored.where("odds = best_odds")), left, right, len(fields)
    )
    best_matches = top_candidates.groupBy("right_id", "n_candidates", "odds").agg(
        F.min("left_id").alias("left_id")
    )
    linked = (
        records.where("NOT is_left")
        .selectExpr("id AS right_id")
        .join(best_matches, "right_id", "left")
    )
    columns = [
        "right_id",
        "coalesce(n_candidates, 0) AS n_candidates",
        "left_id",
        "odds / (1 + odds) AS probability",
    ]
    return linked.selectExpr(*columns), weights
