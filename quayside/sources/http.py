"""Call web APIs from the executors with rate limiting and retries, persisting every attempt before it is parsed."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Takes a URL, headers and a timeout. Returns the status and body, both None if no response was received.
Transport = Callable[[str, Mapping[str, str], float], tuple[int | None, bytes | None]]

# Takes a request and returns a predicate that is called on each page body in order to check for a next page.
Pager = Callable[[Mapping], Callable[[bytes], bool]]

REQUEST_ID_HEADER = "X-Request-Id"

# Retried in addition to timeouts and server errors, because APIs use both status codes for throttling.
THROTTLED_STATUS_CODES = (403, 429)

# A response ID is the arrival time in microseconds times MAX_WORKERS, plus the worker's partition ID.
MAX_WORKERS = 1_000

_RESPONSE_SCHEMA = """run_id bigint, page int, attempt int, fetched_at timestamp, http_status int, body binary,
                       path string, parameters map<string,string>"""


def http_get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int | None, bytes | None]:
    """Send a GET request (the default transport). Headers may contain secrets, so they are not forwarded on redirects."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urlopen(request, timeout=timeout)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read()
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class ApiConfig:
    """Connection settings for an API.

    Attributes:
        base_url: URL that request paths are appended to.
        parameters: Query parameters sent with every request.
        retry_waits: Delay in seconds before each retry.
        timeout: Request timeout in seconds.
        workers: Number of concurrent fetch tasks.
        requests_per_second: Combined rate limit across all workers.
        secret_variable: Name of the executor environment variable that holds the credential. Reading it on the
            executors keeps it out of query plans, logs and persisted responses.
        secret_parameter: Query parameter used to send the credential. If unset, it is sent as a bearer token.
        read_secret: Function that resolves ``secret_variable`` on an executor. Defaults to an environment lookup.
    """

    base_url: str
    parameters: Mapping[str, str] = field(default_factory=dict)
    retry_waits: tuple[float, ...] = (60,)
    timeout: float = 30
    workers: int = 8
    requests_per_second: float = 10
    secret_variable: str | None = None
    secret_parameter: str | None = None
    read_secret: Callable[[str], str | None] = os.getenv
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if not 1 <= self.workers <= MAX_WORKERS:
            raise ValueError(f"workers must be from 1 to {MAX_WORKERS}")


class _RateLimitedClient:
    """A per-task API client that stays within its share of the overall rate limit."""

    def __init__(self, api: ApiConfig):
        self._api = api
        self._next_turn = 0.0
        self._last_arrival = datetime.now(UTC)
        self._headers = {}
        self._parameters = dict(api.parameters)
        if api.secret_variable:
            secret = api.read_secret(api.secret_variable)
            if not secret:
                raise RuntimeError(
                    f"the executors have no environment variable {api.secret_variable}"
                )
            if api.secret_parameter:
                self._parameters[api.secret_parameter] = secret
            else:
                self._headers["Authorization"] = f"Bearer {secret}"

    def attempts(
        self, run_id: int, page: int, path: str, parameters: Mapping[str, object]
    ) -> list[dict]:
        """Send a request until it succeeds, fails permanently or exhausts its retries. Return one row per attempt."""
        query_params = {
            name: str(value) for name, value in parameters.items() if value is not None
        }
        url = f"{self._api.base_url.rstrip('/')}/{path}?{urlencode({**query_params, **self._parameters})}"
        rows = []
        for attempt, delay in enumerate((0, *self._api.retry_waits), start=1):
            time.sleep(max(delay, self._next_turn - time.monotonic()))
            self._next_turn = (
                time.monotonic() + self._api.workers / self._api.requests_per_second
            )
            headers = {**self._headers, REQUEST_ID_HEADER: f"{run_id}/{page}/{attempt}"}
            status, content = self._api.transport(url, headers, self._api.timeout)
            self._last_arrival = max(
                datetime.now(UTC), self._last_arrival + timedelta(microseconds=1)
            )
            rows.append(
                dict(
                    run_id=run_id,
                    page=page,
                    attempt=attempt,
                    fetched_at=self._last_arrival,
                    http_status=status,
                    body=content,
                    path=path,
                    parameters=query_params,
                )
            )
            if (
                status is not None
                and status < 500
                and status not in THROTTLED_STATUS_CODES
            ):
                break
        return rows


def fetch(
    requests: DataFrame,
    api: ApiConfig,
    landing_dir: str,
    page_parameter: str | None = None,
    pager: Pager | None = None,
) -> DataFrame:
    """Send ``requests`` (``run_id``, ``page``, ``path`` and a ``parameters`` map) and return one row per attempt.

    Responses are first written to a new subdirectory of ``landing_dir``, so downstream steps never call the API again.
    If a ``pager`` is given, each request paginates for as long as it reports a next page. ``body`` holds the raw
    response bytes, ``parameters`` never includes the credential, and ``response_id`` increases in arrival order.
    """
    schema = StructType.fromDDL(_RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _RateLimitedClient(api)
        for request in (
            row
            for batch in batches
            for row in batch.to_pylist(maps_as_pydicts="strict")
        ):
            has_next = pager(request) if pager else lambda _: False
            for page in count(request["page"]):
                page_params = {page_parameter: page} if page_parameter else {}
                rows = client.attempts(
                    request["run_id"],
                    page,
                    request["path"],
                    {**request["parameters"], **page_params},
                )
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                if rows[-1]["http_status"] != 200 or not has_next(
                    rows[-1]["body"] or b""
                ):
                    break

    response_id = F.unix_micros("fetched_at") * MAX_WORKERS + F.spark_partition_id()
    responses = requests.repartition(api.workers).mapInArrow(fetch_partition, schema)
    responses = responses.select(response_id.alias("response_id"), "*")
    output_dir = (
        f"{landing_dir}/{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    )
    responses.write.parquet(output_dir)
    return requests.sparkSession.read.schema(responses.schema).parquet(output_dir)
