"""Synthetic test texts and edge-case rows that every operator must handle."""

import random
import re

import numpy as np
from pyspark.sql.types import StructType

from forecourt.session import create_small_df

LONG_TEXT = "Plain words, one after another; and then some more. " * 12_000

# Synthetic edge cases: null, blank strings, symbols, control characters, a very long word and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 + 34 = 46",
    "\0\x1c\ufeff\u2028",
    "😀 İß ǅ é",
    "x" * 70_000,
    LONG_TEXT,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "id a b n row _row doc set label fold family vector block shingle digest component a.b".split()


def table(spark, rows, schema_ddl):
    return create_small_df(spark, rows, StructType.fromDDL(schema_ddl))


def make_documents(spark, texts):
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def make_edge_case_documents(spark, *extra_columns):
    """Build a DataFrame of the edge-case texts keyed by index, plus a duplicate row and a row with a null ID."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), *extra_columns
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def assert_rows_pass_through(operator, spark, *output_columns):
    """Assert that `operator` keeps all edge-case rows, overwrites only `output_columns`, and handles empty input."""
    docs_df = make_edge_case_documents(spark, *output_columns)
    result_df = operator(docs_df)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    rows = result_df.collect()
    assert [(row.doc_id, row.text) for row in rows] == [
        row[:2] for row in docs_df.collect()
    ]
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    assert all(
        row[name] not in ("extra", None) for row in rows for name in output_columns
    )
    assert operator(docs_df.where("doc_id < 0")).collect() == []
    return rows


def make_vocabulary(size, syllables="ba de ki lo mu na re si tu", seed=0):
    rng, words = random.Random(seed), set()
    while len(words) < size:
        words.add("".join(rng.choices(syllables.split(), k=rng.randint(1, 5))))
    return sorted(words)


def generate_text(rng, words, n_words):
    return " ".join(rng.choices(words, k=n_words))


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in ids}


def find_repeats_brute_force(words, min_length=6):
    """Return (start, length, smallest period) for each run of at least four repetitions by trying every period."""
    word_ids, periods_by_span = {}, {}
    words = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    for period in range(1, len(words) // 4 + 1):
        for match in re.finditer(b"\1+", (words[period:] == words[:-period]).tobytes()):
            if (length := len(match[0]) + period) >= max(min_length, 4 * period):
                periods_by_span.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in periods_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_repeats_brute_force(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in dropped_indices)
