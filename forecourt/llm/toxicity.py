"""Toxic passage detection using maximal-scoring segments of token log-odds.

1. Each token is scored by its log-odds ratio between toxic and clean documents under a Dirichlet prior (Monroe,
   Colaresi and Quinn, 2008), minus a small penalty so that ordinary text has a negative expected score.
2. A single linear scan finds all maximal segments of a text (Ruzzo and Tompa, 1999).
3. In n clean tokens, K n exp(-lambda s) segments are expected to reach score s (Karlin and Altschul, 1990).
   This determines which passages are significant and controls false positives in long documents. The formula
   assumes independent tokens, so consecutive duplicate tokens and repeated lines count once in evidence and length.
"""

import math
import re
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import let
from forecourt.llm.frames import (
    sample_labelled_docs,
    sanitize_text,
    make_text_udf,
    with_struct_fields,
)
from forecourt.llm.shingles import shingle_set
from forecourt.llm.windows import split_into_windows
from forecourt.operators.ranking import keep_first
from forecourt.sources.workspace import materialize

N_FOLDS = 5
TOKEN_COST = 0.1
STEM_LENGTH = 5  # words without log-odds fall back to their prefix of this length
FLAT_PRIOR = (
    0.5  # pseudo-count per token, split between the classes in proportion to their size
)
INFORMATIVE_PRIOR = 0.001  # additional pseudo-count per document containing the token
MIN_G_STATISTIC = 10.83  # p < 0.001; tokens below this threshold have log-odds 0
MAX_EXPECTED = 0.1  # significance cutoff on the E-value: expected segments scoring as high in equally long clean text
REPEAT_CONTEXT = 3  # context tokens that must also match for two identical passages to count as duplicates

_UNSPACED = "\u3040-\u30ff\u3400-\u9fff"  # kana and ideographs, tokenised one character at a time
_TOKEN = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]")
_TOKEN_BOUNDARY = re.compile(rf"[\W{_UNSPACED}]")
_SCAN_SCHEMA = "n_tokens long, segments array<struct<start: long, end: long, score: double, is_repeat: boolean>>"


class _Segment(NamedTuple):
    first: int
    end: int
    total_before: float
    total_after: float
    lower: int  # index of the nearest earlier segment with a lower `total_before`


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and score of every maximal-scoring segment, in linear time."""
    totals = np.concatenate([[0], np.cumsum(scores)])
    segments = []
    for position in np.flatnonzero(scores > 0).tolist():
        start = position
        total_before = totals[position]
        total_after = totals[position + 1]
        prev_idx = len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].total_before >= total_before:
                prev_idx = segments[prev_idx].lower
            if prev_idx < 0 or segments[prev_idx].total_after >= total_after:
                break
            prev_segment = segments[prev_idx]
            del segments[prev_idx:]
            start = prev_segment.first
            total_before = prev_segment.total_before
            prev_idx = prev_segment.lower
        segments.append(
            _Segment(start, position + 1, total_before, total_after, prev_idx)
        )
    return [
        (segment.first, segment.end, float(segment.total_after - segment.total_before))
        for segment in segments
    ]


def _casefolded_windows(text: str) -> Iterator[str]:
    return filter(
        None,
        (
            " ".join(_TOKEN.findall(window)).casefold()
            for window in split_into_windows(text, _TOKEN_BOUNDARY)
        ),
    )


def _tokenize(text: str) -> Iterator[str]:
    return chain.from_iterable(map(str.split, _casefolded_windows(text)))


def _tokens_and_stems(text: str) -> list[str]:
    tokens = dict.fromkeys(_tokenize(text))
    return list(tokens | dict.fromkeys(f"{token[:STEM_LENGTH]}-" for token in tokens))


def _locate_segments(
    text: str, hashes: np.ndarray, bounds: np.ndarray, segments: list[tuple]
) -> Iterator[tuple]:
    """Yield each segment's character offsets, score and repeat flag.

    A segment is a repeat if an earlier one has the same tokens and the same left or right context.
    """
    n_spans = bounds[segments[-1][1]] if segments else 0
    spans = np.fromiter(map(re.Match.span, _TOKEN.finditer(text)), (int, 2), n_spans)
    seen = set()
    for start, end, score in segments:
        contexts = (
            hashes[max(start - REPEAT_CONTEXT, 0) : end],
            hashes[start : end + REPEAT_CONTEXT],
        )
        context_keys = set(map(np.ndarray.tobytes, contexts))
        yield spans[bounds[start], 0], spans[
            bounds[end] - 1, 1
        ], score, not seen.isdisjoint(context_keys)
        seen |= context_keys


def _count_non_repeated_tokens(hashes: np.ndarray) -> int:
    """Count tokens that are not part of a previously seen n-gram of length `REPEAT_CONTEXT` + 1."""
    ngrams = hashes[REPEAT_CONTEXT:]
    for offset in range(REPEAT_CONTEXT):
        ngrams = ngrams * 1_000_003 + hashes[offset : offset + len(ngrams)]
    sorted_ngrams = np.sort(ngrams)
    if (sorted_ngrams[1:] != sorted_ngrams[:-1]).all():
        return len(hashes)
    repeat_starts = np.delete(
        np.arange(len(ngrams)), np.unique(ngrams, return_index=True)[1]
    )
    return (
        len(hashes)
        - np.minimum(
            np.diff(repeat_starts, append=len(hashes)), REPEAT_CONTEXT + 1
        ).sum()
    )


def _scan(
    text: str, log_odds: Mapping[str, float]
) -> tuple[int, list[tuple[int, int, float, bool]]]:
    """Return the non-repeated token count and the maximal segments with their character offsets.

    Consecutive duplicate tokens count as one.
    """
    get_log_odds = log_odds.get
    hashes = array("q")
    scores = array("d")
    for tokens in map(str.split, _casefolded_windows(text)):
        hashes.extend(map(hash, tokens))
        scores.extend(
            [
                get_log_odds(token) or get_log_odds(f"{token[:STEM_LENGTH]}-", 0.0)
                for token in tokens
            ]
        )
    hashes = np.frombuffer(hashes, np.int64)
    scores = np.frombuffer(scores)
    run_starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    segments = maximal_segments(scores[run_starts] - TOKEN_COST)
    segment_spans = _locate_segments(
        text, hashes[run_starts], np.append(run_starts, len(hashes)), segments
    )
    return _count_non_repeated_tokens(hashes[run_starts]), list(segment_spans)


def _drop_repeated_segments(segments: Column) -> Column:
    return F.filter(segments, lambda segment: ~segment["is_repeat"])


@dataclass(frozen=True)
class ExtremeValueParams:
    """Karlin-Altschul parameters for segment scores in clean text: `decay` is lambda and `log_rate` is log K."""

    decay: float
    log_rate: float

    def passages(self, scan: Column) -> Column:
        """Return a scan's significant segments, each with a `surprise` field holding its negative log E-value."""
        log_kn = self.log_rate + F.log(scan["n_tokens"])
        scored = F.transform(
            scan["segments"],
            lambda s: s.withField("surprise", self.decay * s["score"] - log_kn),
        )
        return F.filter(
            scored, lambda segment: segment["surprise"] > -math.log(MAX_EXPECTED)
        )


def _evidence_score(passages: Column) -> Column:
    """Return the square root of the total surprise above the significance threshold, excluding repeats.

    On clean text, its distribution is independent of document length.
    """
    surprises = _drop_repeated_segments(passages)["surprise"]
    return F.sqrt(
        F.aggregate(
            surprises, F.lit(0.0), lambda acc, x: acc + (x + math.log(MAX_EXPECTED))
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds, the null distribution of segment scores, and a logistic mapping from evidence to probability."""

    log_odds: dict[str, float]
    extremes: ExtremeValueParams
    intercept: float
    slope: float


def _token_statistics(counts: Sequence[Column], totals: Sequence[int]) -> Column:
    """Compute a token's `log_odds` and G-test `statistic` from its counts in the clean and toxic classes."""
    pooled = counts[0] + counts[1]
    logits = []
    statistic = F.lit(0.0)
    for count, total in zip(counts, totals):
        class_share = (total + 1) / (sum(totals) + 2)
        posterior = count + class_share * (FLAT_PRIOR + INFORMATIVE_PRIOR * pooled)
        logits.append(
            F.log(posterior / ((total + 1) * (1 + INFORMATIVE_PRIOR) - posterior))
        )
        statistic += F.when(
            count > 0, 2 * count * F.log(F.try_divide(count, class_share * pooled))
        ).otherwise(0.0)
    log_odds = F.when(statistic >= MIN_G_STATISTIC, logits[1] - logits[0])
    return F.struct(statistic.alias("statistic"), log_odds.alias("log_odds"))


def _learn_log_odds(examples_df: DataFrame) -> list[dict[str, float]]:
    """Fit one log-odds table per held-out fold, then one on all folds. Tokens count once per document."""
    sizes = (
        examples_df.groupBy("fold", "label")
        .agg(F.sum(F.size("tokens")).alias("n"))
        .collect()
    )
    fold_labels = [(fold, label) for fold in range(N_FOLDS) for label in (0, 1)]
    tokens_df = examples_df.select("fold", "label", F.explode("tokens").alias("token"))
    counts_df = tokens_df.groupBy("token").agg(
        *(
            F.expr(f"count_if(fold = {fold} AND label = {label}) AS n_{fold}_{label}")
            for fold, label in fold_labels
        )
    )

    def compute_stats(held_out_fold: int) -> Column:
        folds = [fold for fold in range(N_FOLDS) if fold != held_out_fold]
        return _token_statistics(
            [
                F.expr(" + ".join(f"n_{fold}_{label}" for fold in folds))
                for label in (0, 1)
            ],
            [
                sum(row.n for row in sizes if row.label == label and row.fold in folds)
                for label in (0, 1)
            ],
        )

    stats_df = counts_df.select(
        "token",
        F.explode(F.array(F.array(*map(compute_stats, range(N_FOLDS + 1))))).alias(
            "by_fold"
        ),
    )
    scored_df = stats_df.select(
        "token", "by_fold.log_odds", F.array_max("by_fold.statistic").alias("statistic")
    )
    significant = scored_df.where(F.col("statistic") >= MIN_G_STATISTIC).collect()
    return [
        {row.token: row.log_odds[fold] for row in significant if row.log_odds[fold]}
        for fold in range(N_FOLDS + 1)
    ]


def _fit_extremes(clean_scans_df: DataFrame) -> ExtremeValueParams:
    """Fit an exponential tail to the highest segment scores in clean text.

    The prior is one pseudo-observation with lambda = 1, the theoretical value for true log-odds.
    """
    n_docs, n_tokens = clean_scans_df.agg(F.count("*"), F.sum("scan.n_tokens")).first()
    n_peaks = math.ceil(MAX_EXPECTED * n_docs)
    scores_df = clean_scans_df.select(
        F.explode(_drop_repeated_segments(F.col("scan.segments"))["score"]).alias(
            "score"
        )
    )
    peaks = [row.score for row in scores_df.orderBy(F.desc("score")).take(n_peaks + 1)]
    threshold = peaks.pop() if len(peaks) > n_peaks else 0.0
    decay = (len(peaks) + 1) / (sum(peaks) - threshold * len(peaks) + 1)
    return ExtremeValueParams(
        decay, math.log((len(peaks) + 1) / ((n_tokens or 0) + 1)) + decay * threshold
    )


def _fit_curve(evidence: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression's intercept and slope by Newton's method. A weak ridge penalty keeps both finite."""
    features = np.column_stack([np.ones(len(labels)), evidence])
    weights = np.zeros(2)
    ridge = 0.1
    for _ in range(50):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + ridge * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + ridge * (weights - [-1, 1])
        )
    return weights.tolist()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_training_rows: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the `text` of up to `max_training_rows` documents, joined to 0/1 `labels` on `doc_id`.

    Documents are deduplicated by minimum shingle and label, so a heavily duplicated text does not make its ordinary
    words look toxic. The model keeps every token that is significant in the sample and is calibrated on
    out-of-fold scans. Without toxic examples, it classifies nothing as toxic.
    """
    min_shingle_udf = make_text_udf(
        lambda: lambda text: min(shingle_set(text.encode(), 3)[:1], default=0), "long"
    )
    distinct_tokens_udf = make_text_udf(lambda: _tokens_and_stems, "array<string>")
    sample_df = sample_labelled_docs(docs, labels, label, max_training_rows).withColumn(
        "family", min_shingle_udf("text")
    )
    deduped_df = keep_first(sample_df, ["family", "label"], ["doc_id"])
    fold = F.pmod("family", F.lit(N_FOLDS)).alias("fold")
    examples_df = materialize(
        deduped_df.select(
            fold, "label", "text", distinct_tokens_udf("text").alias("tokens")
        )
    )

    *fold_log_odds, log_odds = _learn_log_odds(examples_df)
    scan_udf = make_text_udf(
        lambda: lambda row: _scan(row["text"], fold_log_odds[row["fold"]]), _SCAN_SCHEMA
    )
    scans_df = materialize(
        examples_df.select("label", scan_udf(F.struct("text", "fold")).alias("scan"))
    )
    extremes = _fit_extremes(scans_df.where("label = 0"))
    calibration = scans_df.select(
        _evidence_score(extremes.passages(F.col("scan"))).alias("evidence"), "label"
    ).toArrow()
    calibration = calibration.sort_by(
        [("evidence", "ascending"), ("label", "ascending")]
    )
    return ToxicityModel(
        log_odds,
        extremes,
        *_fit_curve(*(column.to_numpy() for column in calibration.columns)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add `score`, the document-level toxicity probability, and the significant `passages` to each row.

    Each passage has `start` and exclusive `end` offsets in code points, `score` (summed log-odds) and `surprise`.
    Passages that duplicate an earlier passage and its context are flagged with `is_repeat`. Repeated words and lines
    count towards neither evidence nor length, so they cannot dilute the score. Segments with tied scores are not
    merged. Null and empty texts get the same score as any text without passages. Duplicate rows are kept, empty
    input produces empty output, and existing `score` and `passages` columns are overwritten.
    """

    def build_prediction(passages: Column) -> Column:
        probability = 1 / (
            1 + F.exp(-model.intercept - model.slope * _evidence_score(passages))
        )
        return F.struct(probability.alias("score"), passages.alias("passages"))

    scan_udf = make_text_udf(
        lambda: lambda value: _scan(value, model.log_odds), _SCAN_SCHEMA
    )
    scanned_df = with_struct_fields(
        docs, F.struct(scan_udf(sanitize_text(text)).alias("passages"))
    )
    return with_struct_fields(
        scanned_df, let(model.extremes.passages(F.col("passages")), build_prediction)
    )
