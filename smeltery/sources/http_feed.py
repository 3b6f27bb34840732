"""HTTP reader for the paginated feed.

A pull requests its first page, reads the page count from the response, and fetches the remaining pages in Spark
tasks. Every attempt, including failures, is returned as a response so that feed health can be reported.
"""

from __future__ import annotations

import http.client
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from smeltery.functions.exact_json import JsonValue
from smeltery.functions.times import as_timestamp_ntz
from smeltery.operators.responses import HTTP_OK, HTTP_SERVER_ERROR, HTTP_THROTTLED
from smeltery.schemas import CYCLE, RESPONSES
from smeltery.session import distribute_package

MAX_PAGE_SIZE = 100
MAX_ATTEMPTS = 10
MAX_PAGES = 10**8 - 1


@dataclass(frozen=True)
class PullOptions:
    """The page range, page size and maximum attempts per page for a pull."""

    first_page: int = 1
    last_page: int | None = None
    page_size: int = MAX_PAGE_SIZE
    attempts: int = 3

    def __post_init__(self) -> None:
        if self.first_page < 1 or (
            self.last_page is not None and self.last_page < self.first_page
        ):
            raise ValueError("the page range must start at 1 or later and not be empty")
        if not 1 <= self.page_size <= MAX_PAGE_SIZE:
            raise ValueError(f"page_size must be from 1 to {MAX_PAGE_SIZE}")
        if not 1 <= self.attempts <= MAX_ATTEMPTS:
            raise ValueError(f"attempts must be from 1 to {MAX_ATTEMPTS}")


@dataclass(frozen=True)
class Response:
    """The HTTP status and body for one request. Both are ``None`` if no response was received."""

    status: int | None
    body: str | None

    @cached_property
    def _document(self) -> JsonValue | None:
        return JsonValue.parse_object(self.body)

    @property
    def is_answer(self) -> bool:
        """Whether the request succeeded: HTTP 200 with a single complete JSON object as the body."""
        return self.status == HTTP_OK and self._document is not None

    @property
    def is_worth_retrying(self) -> bool:
        """Whether this is a transient failure: throttling, a network or server error, or a malformed body."""
        transient = (
            self.status in (None, HTTP_OK, HTTP_THROTTLED)
            or self.status >= HTTP_SERVER_ERROR
        )
        return transient and not self.is_answer

    def count_at(self, *path: str) -> int | None:
        """Return the JSON value at ``path`` if it is a non-negative 32-bit integer, otherwise ``None``."""
        value = self._document
        for name in path:
            value = value and value.members().get(name)
        is_count = (
            value
            and re.fullmatch(r"\d{1,10}", value.compact)
            and int(value.compact) < 2**31
        )
        return int(value.compact) if is_count else None


@dataclass(frozen=True)
class FeedClient:
    """HTTP client for the feed. ``connections`` limits the number of concurrent fetch tasks."""

    url: str
    token: str = field(repr=False)
    options: PullOptions = PullOptions()
    connections: int = 8
    timeout_seconds: float = 30

    def fetch(self, page: int) -> list[Response]:
        """Fetch a page and return every attempt. Retries honor ``retry_after``, or else use exponential backoff."""
        attempts = [self.send(page)]
        while attempts[-1].is_worth_retrying and len(attempts) < self.options.attempts:
            retry_after = attempts[-1].count_at("retry_after")
            self.wait(2 ** (len(attempts) - 1) if retry_after is None else retry_after)
            attempts.append(self.send(page))
        return attempts

    def send(self, page: int) -> Response:
        """Send a single request for a page. Failures are returned as a ``Response`` rather than raised."""
        query = urllib.parse.urlencode({"page": page, "limit": self.options.page_size})
        request = urllib.request.Request(
            f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        )
        # Use an unredirected header so the token is not forwarded to redirect targets.
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with self._open(request) as response:
                return Response(
                    response.status, response.read().decode(errors="replace")
                )
        except (OSError, http.client.HTTPException):
            return Response(None, None)

    def wait(self, seconds: float) -> None:
        """Sleep before the next attempt."""
        time.sleep(seconds)

    def _open(self, request: urllib.request.Request):
        try:
            return urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as error_response:
            return error_response


def pull_feed(spark: SparkSession, client: FeedClient, cycle_at: datetime) -> DataFrame:
    """Return the responses of one pull. Each evaluation calls the feed again, so materialize them before use.

    ``pull_id`` is the cycle time in epoch seconds; ``response_id`` appends the page and attempt numbers to it.
    """
    distribute_package(spark)
    first_page = client.options.first_page
    first_page_attempts = client.fetch(first_page)
    total_pages = (
        first_page_attempts[-1].count_at("meta", "total_pages")
        if first_page_attempts[-1].is_answer
        else None
    )
    last_page = max(
        first_page, min(total_pages or 1, client.options.last_page or sys.maxsize)
    )
    if last_page > MAX_PAGES:
        raise ValueError(
            f"the feed announces {last_page} pages, more than one pull can number"
        )

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "page": "int32",
                "attempt": "int32",
                "http_status": "int32",
                "body": "string",
            }
        )
        for batch in batches:
            for page in batch.column(0).to_pylist():
                attempts = enumerate(
                    first_page_attempts if page == first_page else client.fetch(page)
                )
                rows = [
                    dict(zip(schema.names, (page, n, response.status, response.body)))
                    for n, response in attempts
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    pull_id = lit((cycle_at - datetime(1970, 1, 1)) // timedelta(seconds=1)).cast(
        "bigint"
    )
    response_id = (pull_id * (MAX_PAGES + 1) + col("page")) * MAX_ATTEMPTS + col(
        "attempt"
    )
    num_partitions = min(client.connections, last_page - first_page + 1)
    return (
        spark.range(first_page, last_page + 1, numPartitions=num_partitions)
        .mapInArrow(fetch_pages, "page int, attempt int, http_status int, body string")
        .withColumns(
            {
                "response_id": response_id,
                "pull_id": pull_id,
                CYCLE: as_timestamp_ntz(cycle_at),
            }
        )
        .select(*RESPONSES.columns)
    )
