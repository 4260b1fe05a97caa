"""Streaming counterparts of the batch jobs. Results do not depend on how arriving files are batched.

Each job processes all available data, returns its output table, and resumes from its checkpoint when rerun
with the same output folder. Pass a trigger interval as `every`, such as "1 minute", to keep it running instead.
"""

from forecourt.streaming.cars import stream_car_changes
from forecourt.streaming.pages import (
    stream_drop_repeats,
    stream_hourly_crawl_log,
    stream_ingest_pages,
)
from forecourt.streaming.prices import stream_price_changes
from forecourt.streaming.quotes import stream_quotes

__all__ = [
    "stream_ingest_pages",
    "stream_drop_repeats",
    "stream_hourly_crawl_log",
    "stream_price_changes",
    "stream_car_changes",
    "stream_quotes",
]
