"""Polite page fetching inside tasks: one request at a time per site, with a pause before each."""

import logging
import socket
import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.sources.schemas import TABLE_SCHEMAS
from forecourt.sources.tables import SITES, site_priority

log = logging.getLogger(__name__)

REQUEST_DELAY_SECONDS = 3.0
TIMEOUT_SECONDS = 30.0
BYTES_PER_READ = 1 << 16
REQUEST_HEADERS = {"User-Agent": "forecourt/0.1", "Accept-Language": "ja"}


class Response(NamedTuple):
    """What a site answered; all null if it did not."""

    http_status: int | None = None
    content_type: str | None = None
    page_bytes: bytes | None = None


@dataclass(frozen=True)
class RateLimitedClient:
    """Waits before every request, so that the spacing also holds across batches and task retries."""

    pause: float = REQUEST_DELAY_SECONDS
    timeout: float = TIMEOUT_SECONDS
    headers: dict[str, str] = field(default_factory=REQUEST_HEADERS.copy)

    def can_reach(self, scheme: str, host: str | None) -> bool:
        """The address is a web address whose host name resolves."""
        try:
            return scheme in ("http", "https") and bool(
                host and socket.getaddrinfo(host, None)
            )
        except OSError:
            return False

    def send(self, url: str) -> Response:
        """One GET request. An error status is an answer like any other; a body that takes too long is none."""
        deadline = time.monotonic() + self.timeout
        request = Request(quote(url, safe="%/:=&?~#+!$,;'@()*[]"), headers=self.headers)
        try:
            answer = urlopen(request, timeout=self.timeout)
        except HTTPError as error:
            answer = error
        with answer:
            body = bytearray()
            while received := answer.read1(BYTES_PER_READ):
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"the answer took more than {self.timeout} seconds"
                    )
                body += received
            return Response(
                answer.status, answer.headers.get("Content-Type"), bytes(body)
            )

    def wait(self) -> None:
        """Let the pause pass."""
        time.sleep(self.pause)

    def get(self, url: str) -> tuple[datetime, Response]:
        """The time of the request and its response. This never raises, and one failure says nothing of the next."""
        requested_at = datetime.now()
        try:
            address = urlsplit(url)
            if self.can_reach(
                address.scheme, address.hostname
            ):  # otherwise no site is bothered
                self.wait()
                requested_at = datetime.now()
                return requested_at, self.send(url)
        except (OSError, ValueError, HTTPException) as error:
            log.warning("no response from %s: %s", url, error)
        return requested_at, Response()


def is_reachable(url: Column, client: RateLimitedClient) -> Column:
    """The client would send a request to the address. Finding that out bothers no site, so any task may do it."""

    def check(address: str | None) -> bool:
        try:
            parts = urlsplit(address)
            return bool(client.can_reach(parts.scheme, parts.hostname))
        except (OSError, ValueError, HTTPException):
            return False

    @F.arrow_udf("boolean")
    def check_all(addresses: pa.Array) -> pa.Array:
        return pa.array(list(map(check, addresses.to_pylist())), pa.bool_())

    return check_all.asNondeterministic()(url)


def fetch_pages(planned: DataFrame, client: RateLimitedClient) -> DataFrame:
    """Fetch a batch of planned pages as rows of `landed_pages`, not yet landed. Each site gets one task."""
    schema = TABLE_SCHEMAS["landed_pages"]
    arrow_schema = to_arrow_schema(schema)

    def fetch_site(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                fetched_at, response = client.get(page["url"])
                fetched = page | response._asdict() | {"fetched_at": fetched_at}
                yield pa.RecordBatch.from_pylist([fetched], arrow_schema)

    by_site = planned.select("run_id", "page_no", "site", "url").repartitionById(
        len(SITES), site_priority()
    )
    return by_site.sortWithinPartitions("run_id", "page_no").mapInArrow(
        fetch_site, schema
    )
