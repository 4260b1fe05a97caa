"""Windowed processing of long texts, so only one window's words are held as Python objects at a time."""

import re
from collections.abc import Iterator
from typing import AnyStr

WINDOW_LENGTH = 1 << 17


def split_into_windows(
    text: AnyStr, separator: re.Pattern[AnyStr], length: int = WINDOW_LENGTH
) -> Iterator[AnyStr]:
    """Yield the full text in windows, splitting after the first separator once a window reaches `length` characters."""
    start = 0
    while len(text) - start > length and (
        match := separator.search(text, start + length - 1)
    ):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]
