"""Client for calling the monitoring service from Spark tasks.

A transport is any callable that takes a ``ServiceRequest`` and returns a ``ServiceResponse``. ``HttpTransport`` uses
JSON over HTTP with an OAuth 2 password grant; a service with other conventions only needs a different transport.
"""

import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from itertools import count, islice
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode, urljoin
from urllib.request import Request, urlopen
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# The service endpoint for each stored table.
ROUTES = {
    "stored_stations": "/stations/",
    "stored_water": "/surface-water/",
    "stored_climate": "/climate/",
}

# Outcomes of a paginated request.
COMPLETE = "complete"
FAILED = "failed"
TOO_LONG = "too_long"

# Sentinel status for a request that received no response.
NO_RESPONSE = 0

_PAGE_SCHEMA = (
    "request_url STRING, attempt STRING, page_url STRING, body STRING, outcome STRING"
)
_RECEIPT_SCHEMA = "call_id STRING, status INT, accepted BOOLEAN, error STRING"
_ROWS_PER_BATCH = 256

# Endpoint costs vary widely. To limit skew, each connection gets this many ranges spread across the sorted URLs.
_PARTITIONS_PER_CONNECTION = 12


class ServiceRequest(NamedTuple):
    method: str
    url: str
    body: str | None = None
    idempotency_key: str | None = None


class ServiceResponse(NamedTuple):
    status: int
    body: str

    @property
    def is_success(self) -> bool:
        return HTTPStatus.OK <= self.status < HTTPStatus.MULTIPLE_CHOICES

    @property
    def is_worth_retrying(self) -> bool:
        is_server_error = self.status >= HTTPStatus.INTERNAL_SERVER_ERROR
        return is_server_error or self.status in (
            NO_RESPONSE,
            HTTPStatus.TOO_MANY_REQUESTS,
        )


@dataclass
class HttpTransport:
    """HTTP transport that authenticates once per task.

    ``credentials`` holds ``username``, ``password``, ``client_id`` and ``client_secret``.
    """

    base_url: str
    credentials: Mapping[str, str] = field(repr=False)
    token_path: str = "/oauth/token/"
    timeout_seconds: float = 60
    open_url: Callable = field(default=urlopen, repr=False)
    _token: str | None = field(default=None, init=False, repr=False)

    def __call__(self, request: ServiceRequest) -> ServiceResponse:
        response = self._authorised(request)
        if response.status == HTTPStatus.UNAUTHORIZED:
            self._token = None
            response = self._authorised(request)
        return response

    def _authorised(self, request: ServiceRequest) -> ServiceResponse:
        headers = {"Content-Type": "application/json"}
        if request.idempotency_key:
            headers["Idempotency-Key"] = request.idempotency_key
        http_request = Request(
            self._address(request.url),
            request.body and request.body.encode(),
            headers,
            method=request.method,
        )
        self._token = self._token or self._sign_in()
        http_request.add_unredirected_header("Authorization", f"Bearer {self._token}")
        return self._exchange(http_request)

    def _sign_in(self) -> str:
        form = urlencode({"grant_type": "password", **self.credentials}).encode()
        response = self._exchange(Request(self._address(self.token_path), form))
        if not response.is_success:
            error_class = (
                ConnectionError if response.is_worth_retrying else RuntimeError
            )
            raise error_class(
                f"signing in to {self.base_url} failed with status {response.status}"
            )
        return json.loads(response.body)["access_token"]

    def _address(self, url: str) -> str:
        """Resolve ``url`` against ``base_url``, rejecting URLs outside it.

        Links come from response bodies, and the token must never be sent to another host.
        """
        base = self.base_url.rstrip("/") + "/"
        resolved_url = urljoin(base, url.lstrip("/"))
        if not resolved_url.startswith(base):
            raise ValueError(f"{url} is not an address of {self.base_url}")
        return resolved_url

    def _exchange(self, request: Request) -> ServiceResponse:
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return ServiceResponse(response.status, response.read().decode())
        except HTTPError as error:
            return ServiceResponse(error.code, error.read().decode(errors="replace"))


@dataclass(frozen=True)
class Service:
    """Client that wraps a transport with a concurrency limit and a retry policy."""

    transport: Callable[[ServiceRequest], ServiceResponse]
    connections: int = 8
    attempts: int = 4
    first_pause_seconds: float = 1.0

    def call(self, request: ServiceRequest) -> ServiceResponse:
        """Send a request and return its response, retrying transient failures with exponential backoff."""
        for attempt in count(1):
            try:
                response = self.transport(request)
            except (OSError, HTTPException) as error:
                response = ServiceResponse(NO_RESPONSE, repr(error))
            if attempt >= self.attempts or not response.is_worth_retrying:
                return response
            time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))

    def fetch_pages(
        self, requests: DataFrame, max_records: int | None = None
    ) -> DataFrame:
        """Fetch all pages of each ``request_url``. Materialise the result at once: every evaluation calls the service.

        Returns one row per page, with ``outcome`` set on the last page of each ``attempt``. A request that reports more
        than ``max_records`` stops after one page as 'too_long', so that the caller can split it.

        Adjacent URLs are requested in order over the same connection, so a service that reads its records in blocks
        does not have to reread every block for every connection.
        """

        def fetch_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            urls = (url for batch in batches for url in batch["request_url"])
            return _batch_rows(
                page for url in urls for page in self._pages(url, max_records)
            )

        urls = requests.select("request_url")
        url_ranges = urls.repartitionByRange(
            self.connections * _PARTITIONS_PER_CONNECTION, "request_url"
        )
        assigned_df = url_ranges.withColumn(
            "connection", spark_partition_id() % self.connections
        )
        partitioned_df = assigned_df.repartitionById(
            self.connections, "connection"
        ).drop("connection")
        return partitioned_df.sortWithinPartitions("request_url").mapInPandas(
            fetch_partition, _PAGE_SCHEMA
        )

    def send(self, requests: DataFrame) -> DataFrame:
        """Send each request (``method``, ``url``, ``body``, ``call_id``) and return its receipt.

        Materialise the result at once. A retried task resends its requests, so each uses its ``call_id`` as an
        idempotency key.
        """

        def send_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return _batch_rows(
                self._receipt(ServiceRequest(*row))
                for batch in batches
                for row in batch.itertuples(index=False)
            )

        partitioned_df = requests.select(
            "method", "url", "body", "call_id"
        ).repartition(self.connections, "call_id")
        return partitioned_df.mapInPandas(send_partition, _RECEIPT_SCHEMA)

    def _pages(self, request_url: str, max_records: int | None) -> Iterator[tuple]:
        attempt_id = uuid4().hex
        visited = set()
        url = request_url
        outcome = None
        while outcome is None:
            visited.add(url)
            response = self.call(ServiceRequest("GET", url))
            page = _parse_page(response)
            if page is None or page.get("next") in visited:
                outcome = FAILED
            elif page.get("next") is None:
                outcome = COMPLETE
            elif max_records and (page.get("count") or 0) > max_records:
                outcome = TOO_LONG
            yield request_url, attempt_id, url, response.body, outcome
            url = page and page.get("next")

    def _receipt(self, request: ServiceRequest) -> tuple:
        response = self.call(request)
        return (
            request.idempotency_key,
            response.status,
            response.is_success,
            None if response.is_success else response.body,
        )


def _parse_page(response: ServiceResponse) -> dict | None:
    try:
        page = json.loads(response.body)
    except ValueError:
        return None
    is_page = (
        response.is_success
        and isinstance(page, dict)
        and isinstance(page.get("results"), list)
    )
    return page if is_page and isinstance(page.get("next"), str | None) else None


def _batch_rows(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pd.DataFrame(batch)
