"""Tests that windowing long texts preserves content and word boundaries, with memory use close to the text size."""

import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.boosting import BoostedTrees
from forecourt.llm.dom import DomTrees, node_features
from forecourt.llm.shingles import shingle_set
from forecourt.llm.windows import WINDOW_LENGTH, split_into_windows
from tests.llm.support import generate_text, make_vocabulary


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def long_text():
    return generate_text(
        random.Random(1), make_vocabulary(400), WINDOW_LENGTH * 2
    ).encode()


@given(st.text("ab \n"), st.integers(1, 6))
def test_windows_preserve_text_and_word_boundaries(text, length):
    windows = list(split_into_windows(text, re.compile(r"\s"), length))
    assert "".join(windows) == text
    assert [word for window in windows for word in window.split()] == text.split()


def test_shingles_are_independent_of_window_boundaries(long_text):
    assert np.array_equal(
        shingle_set(long_text, 5), shingle_set(b" " * 1001 + long_text.upper(), 5)
    )


def test_shingling_peak_memory_is_under_five_times_text_size(long_text):
    assert measure_peak_bytes(lambda: shingle_set(long_text, 5)) < 5 * len(long_text)


def test_scoring_large_page_uses_under_one_kilobyte_per_node():
    trees = DomTrees(["<div><p>some words</p><a href='/'>a link</a></div>" * 10_000])
    model = BoostedTrees(np.zeros((50, 64), int), np.zeros((50, 64)), np.ones((50, 64)))
    assert measure_peak_bytes(
        lambda: model.log_odds(node_features(trees))
    ) < 1000 * len(trees.parents)
