"""Detect and redact secrets using only column expressions.

Three regexes match credential assignments, access key ids and long hexadecimal strings. Every other long token
is scored by two character-level Markov chains, one trained on random strings and one on ordinary identifiers.
It is classified as a secret if it is much more likely under the first.
"""

import json
import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import let, string_array
from forecourt.llm.frames import sanitize_text, with_struct_fields


@dataclass(frozen=True)
class SecretPattern:
    """Regex rule. `group` captures the secret, which must end the match and have at least `min_length` characters."""

    pattern: str
    group: int
    min_length: int


PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": SecretPattern(r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
KINDS = (*PATTERNS, RANDOM_KIND)
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
PLACEHOLDER = "<SECRET>"

_N_STATES = 128  # one per ASCII character; 0 is the start state
_SMOOTHING = (
    20.0  # pseudo-counts per state, distributed in proportion to character frequency
)


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio (random string vs. identifier) for each transition between ASCII characters."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII token under the random-string and identifier models."""
        log_ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")

        def add_transition(acc: Column, character: Column) -> Column:
            total = (
                acc["total"] + log_ratios[acc["last"] * _N_STATES + F.ascii(character)]
            )
            return F.struct(F.ascii(character).alias("last"), total.alias("total"))

        initial = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
        return F.aggregate(F.split(token, ""), initial, add_transition)["total"]


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit the model by counting character transitions in `token` for each `is_secret` class.

    Rows with a null in either column and non-ASCII characters are ignored. At most 2 * 128**2 counts are
    collected to the driver. Without samples, every token has a log ratio of 0 and none is classified as a secret.
    """
    labelled = samples.select(
        "token", F.col("is_secret").cast("boolean").alias("is_secret")
    ).dropna()
    codes = F.transform(
        F.regexp_extract_all("token", F.lit("[!-~]"), 0),
        lambda character: F.ascii(character),
    )
    transitions = let(
        codes,
        lambda arr: F.transform(
            arr, lambda code, i: _previous_element(arr, i, 0) * _N_STATES + code
        ),
    )
    counts = np.zeros((2, _N_STATES, _N_STATES))
    for is_secret, transition, n in (
        labelled.select("is_secret", F.explode(transitions))
        .groupBy("is_secret", "col")
        .count()
        .collect()
    ):
        counts[int(is_secret), *divmod(transition, _N_STATES)] = n

    unigram_counts = counts.sum(axis=1, keepdims=True) + 1
    smoothed = counts + _SMOOTHING * unigram_counts / unigram_counts.sum(
        axis=2, keepdims=True
    )
    identifier_log_probs, random_log_probs = np.log(
        smoothed / smoothed.sum(axis=2, keepdims=True)
    )
    return SecretModel(
        tuple((random_log_probs - identifier_log_probs).round(3).ravel().tolist())
    )


def _previous_element(items: Column, index: Column, default: int) -> Column:
    return F.coalesce(F.get(items, index - 1), F.lit(default))


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers in O(n log n) by doubling the stride on each pass."""

    def scan_pass(totals: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, _previous_element(totals, i + 1 - stride, 0)
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_pass,
        )

    return let(numbers, scan)


def _find_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return `start`, kind index and `end` of the secrets satisfying `predicate` in leftmost non-overlapping matches.

    With `whole_matches`, each span covers the entire match instead of just the secret.
    """

    def extract_secret(match: Column) -> Column:
        return F.regexp_extract(match, pattern, group) if group else match

    def get_lengths(match: Column) -> Column:
        span_length = F.when(
            predicate(extract_secret(match)),
            F.length(match if whole_matches else extract_secret(match)),
        )
        return F.struct(F.length(match).alias("whole"), span_length.alias("own"))

    def build_span(match: Column, end: Column) -> Column:
        span = F.struct(end - match["own"], F.lit(KINDS.index(kind)), end)
        return F.when(
            match["own"].isNotNull(),
            span.cast("struct<start: int, kind: int, end: int>"),
        )

    def locate_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + match["whole"]
            ),
            operator.add,
        )
        spans = F.array_compact(F.zip_with(matches, ends, build_span))
        # Most texts contain no secrets and can skip the second scan that computes offsets.
        return F.when(F.array_max(matches["own"]).isNotNull(), spans).otherwise(
            F.array()
        )

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), get_lengths),
        locate_spans,
    )


def _map_with_previous_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to each sorted span and the maximum end of the preceding spans (-1 for the first span)."""
    max_ends = _prefix_scan(spans["end"], F.greatest)
    return let(
        max_ends,
        lambda ends: F.transform(
            spans, lambda span, i: func(span, _previous_element(ends, i, -1))
        ),
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    text: str = "text",
    min_length: int = 16,
    min_log_ratio: float = 10.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace `secrets`, listing the `kind`, `start` and exclusive `end` (in code points) of every secret.

    Spans are sorted by start, with ties in `KINDS` order; spans of different kinds may overlap. A token has kind
    `random` if it has at least `min_length` characters, contains a letter, scores at least `min_log_ratio` and is not
    contained in another span. The default flags over 99% of random keys and under 1% of the paths on a Linux system.
    Null or empty text has no secrets. Duplicate rows are preserved, and empty input gives an empty result.

    An `assign` span covers only the value, which is what redaction removes. With `whole_matches` it starts at the
    keyword, as in `token = value`. In both cases the minimum length applies to the value.
    """

    def find_pattern_spans(value: Column, kind: str) -> Column:
        rule = PATTERNS[kind]
        return _find_spans(
            value,
            kind,
            rule.pattern,
            rule.group,
            lambda secret: F.length(secret) >= rule.min_length,
            whole_matches,
        )

    def looks_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (
            model.log_likelihood_ratio(token) >= min_log_ratio
        )

    def find_all_spans(value: Column) -> Column:
        random_spans = _find_spans(
            value,
            RANDOM_KIND,
            f"{TOKEN_CHARACTER}{{{min_length},}}={{0,2}}",
            0,
            looks_random,
        )
        return F.sort_array(
            F.concat(
                *(find_pattern_spans(value, kind) for kind in PATTERNS), random_spans
            )
        )

    def label_span(span: Column, prev_max_end: Column) -> Column:
        kind = string_array(KINDS)[span["kind"]]
        secret = F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )
        return F.when((kind != RANDOM_KIND) | (span["end"] > prev_max_end), secret)

    secrets = let(
        let(sanitize_text(text), find_all_spans),
        lambda spans: F.array_compact(_map_with_previous_max_end(spans, label_span)),
    )
    return with_struct_fields(docs, F.struct(secrets.alias("secrets")))


def redacted(text: Column, secrets: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each run of overlapping or adjacent spans with one placeholder. Text without spans is unchanged."""

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        # UTF-32 is fixed-width, so slicing needs no scan from the start. Decode one extra leading character
        # and then drop it, because the decoder strips a leading byte order mark.
        return F.substr(
            F.decode(F.substr(encoded, 4 * start + 1, 4 * (end - start + 1)), "UTF-32"),
            F.lit(2),
        )

    def replace_spans(encoded: Column) -> Column:
        def get_preceding_text(span: Column, prev_max_end: Column) -> Column:
            return F.when(
                span["start"] > prev_max_end,
                slice_utf32(encoded, F.greatest(prev_max_end, F.lit(0)), span["start"]),
            )

        trailing_text = slice_utf32(
            encoded, F.array_max(secrets["end"]), (F.length(encoded) / 4).cast("int")
        )
        return F.array_join(
            F.array_append(
                _map_with_previous_max_end(secrets, get_preceding_text), trailing_text
            ),
            placeholder,
        )

    padded = F.encode(F.concat(F.lit(" "), F.make_valid_utf8(text)), "UTF-32")
    return F.when(F.size(secrets) > 0, let(padded, replace_spans)).otherwise(text)
