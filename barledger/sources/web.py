"""Fetch data from web services on the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barledger.schemas import BOOLEAN, TIMESTAMP, INT, LONG, TEXT, build_schema

OK = 200
NOT_FOUND = 404
_MAX_RESPONSES_PER_BATCH = 256
_MAX_CHARS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Request:
    """A single request attempt (1-based). `row` is the input row used to build the URL."""

    url: str
    headers: Mapping[str, str] = field(repr=False)
    attempt: int
    row: Mapping[str, Any]


@dataclass(frozen=True)
class Response:
    """The result of a request attempt.

    `status` is None on timeout. A missing response ID or fetch time is filled in later.
    """

    status: int | None
    body: str | None
    has_next: bool | None = None
    response_id: int | None = None
    fetched_at: datetime | None = None

    def as_row(self, request: Mapping[str, Any], keys: Sequence[str]) -> dict[str, Any]:
        fetched_at = self.fetched_at or datetime.now(timezone.utc)
        return (
            {key: request[key] for key in keys}
            | vars(self)
            | {"fetched_at": fetched_at}
        )


# A transport returns None when no more attempts are possible.
Transport = Callable[[Request], Response | None]


@dataclass(frozen=True)
class HttpTransport:
    """HTTP GET transport with exponential backoff between retries."""

    timeout_seconds: float = 30.0
    pause_seconds: float = 1.0

    def __call__(self, request: Request) -> Response:
        if request.attempt > 1:
            time.sleep(self.pause_seconds * 2 ** (request.attempt - 2))
        http_request = urllib.request.Request(request.url)
        for name, value in request.headers.items():
            # Credentials must not follow a redirect to another host.
            is_sensitive = name.lower() in ("authorization", "cookie")
            (
                http_request.add_unredirected_header
                if is_sensitive
                else http_request.add_header
            )(name, value)
        try:
            return self._get(http_request)
        except (OSError, HTTPException):
            return Response(status=None, body=None)

    def _get(self, http_request: urllib.request.Request) -> Response:
        try:
            response = urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode("utf-8", errors="replace")
            has_next = 'rel="next"' in response.headers.get("Link", "")
            # A `file:` URL, such as a mounted mirror, returns no status code.
            status = response.status or OK
            return Response(status, body, has_next if status == OK else None)


@dataclass(frozen=True)
class Service:
    """A web service client. `url_pattern` uses column placeholders, such as `/users/{owner}`."""

    url_pattern: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = HttpTransport()
    max_tries: int = 3
    connections: int | None = None

    def try_once(
        self, row: Mapping[str, Any], keys: Sequence[str], attempt: int
    ) -> Response | None:
        url = self.url_pattern.format_map(
            {key: quote(str(row[key]), safe="") for key in keys}
        )
        return self.transport(Request(url, self.headers, attempt, row))

    def ask(self, row: Mapping[str, Any], keys: Sequence[str]) -> dict[str, Any]:
        """Retry until HTTP 200 or attempts are exhausted, and return the last response as a row."""
        attempts = 0
        last_response = Response(status=None, body=None)
        while last_response.status != OK and attempts < self.max_tries:
            response = self.try_once(row, keys, attempts + 1)
            if response is None:
                break
            attempts, last_response = attempts + 1, response
        return last_response.as_row(row, keys) | {
            "tries": attempts,
            "ok": last_response.status == OK,
        }


def fetch(requests: DataFrame, keys: Sequence[str], service: Service) -> DataFrame:
    """Call `service` for each row of `requests`, returning `keys` and the last raw response."""
    schema = build_schema(
        requests.select(*keys).schema,
        tries=INT,
        response_id=LONG,
        status=INT,
        body=TEXT,
        ok=BOOLEAN,
        has_next=BOOLEAN,
        fetched_at=TIMESTAMP,
    )
    return fetch_on_executors(
        requests, keys, service, lambda row: [service.ask(row, keys)], schema
    )


def fetch_on_executors(
    requests: DataFrame,
    keys: Sequence[str],
    service: Service,
    fetch_fn: Callable[[dict[str, Any]], Iterable[dict[str, Any]]],
    schema: StructType,
) -> DataFrame:
    """Apply `fetch_fn` to each row and return the responses, generating any missing IDs.

    Runs `service.connections` tasks (default: one per core), each sending one request at a time.
    Every action on the result repeats the requests, so materialize it before use.
    """
    arrow_schema = to_arrow_schema(schema)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Convert one row at a time: large rows take several times more memory as Python objects.
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for chunk in _batch_responses(
            response for row in rows for response in fetch_fn(row)
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    num_partitions = (
        service.connections or requests.sparkSession.sparkContext.defaultParallelism
    )
    responses_df = requests.repartition(num_partitions, *keys).mapInArrow(
        fetch_batches, schema
    )
    generated_id = F.xxhash64(*(name for name in schema.names if name != "body"))
    return responses_df.withColumn(
        "response_id", F.coalesce("response_id", generated_id)
    )


def _batch_responses(
    responses: Iterable[dict[str, Any]],
) -> Iterator[list[dict[str, Any]]]:
    """Yield batches of responses, limited by count and total body length."""
    chunk, char_count = [], 0
    for response in responses:
        chunk.append(response)
        char_count += len(response["body"] or "")
        if len(chunk) == _MAX_RESPONSES_PER_BATCH or char_count >= _MAX_CHARS_PER_BATCH:
            yield chunk
            chunk, char_count = [], 0
    if chunk:
        yield chunk
