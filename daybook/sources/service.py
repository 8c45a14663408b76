"""Report service client that fetches daily reports on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit

from daybook.functions.forms import DAY_FORMAT
from daybook.layouts import REQUEST_KEY
from daybook.shipping import ship_package

# Maps each query parameter to the request column that supplies its value.
_PARAMETERS = {
    "action": "action",
    "userId": "user_id",
    "reportId": "report_id",
    "startDate": "start_date",
    "endDate": "end_date",
}
_ACTION = "report_json"

# This order keeps consecutive requests in the same landing partition, clustered by user.
SENDING_ORDER = ["report_id", "query_date", "user_id"]

_RESPONSE_SCHEMA = "user_id bigint, report_id int, query_date date, http_status int, body string, error string"
_RESPONSE_ARROW_TYPES = {
    "http_status": pa.int32(),
    "body": pa.string(),
    "error": pa.string(),
}
_CHARACTERS_PER_BATCH = 16_000_000


class Answer(NamedTuple):
    http_status: int | None
    body: str | None
    error: str | None = None


# Sends one request: (URL, query parameters, headers, timeout in seconds) -> response.
Transport = Callable[[str, Mapping[str, str], Mapping[str, str], float], Answer]


class HttpTransport:
    """Sends GET requests over one connection per task. Requires the ``requests`` package."""

    @cached_property
    def _session(self):
        import requests

        return requests.Session()

    def __call__(
        self,
        url: str,
        params: Mapping[str, str],
        headers: Mapping[str, str],
        timeout: float,
    ) -> Answer:
        response = self._session.get(
            url, params=params, headers=headers, timeout=timeout
        )
        if "charset" not in response.headers.get("Content-Type", "").lower():
            response.encoding = "utf-8-sig"
        return Answer(response.status_code, response.text)


@dataclass(frozen=True)
class ReportService:
    """Client and connection settings for the report service.

    ``token`` is the Basic auth credential and is redacted from response bodies and errors.
    ``max_connections`` limits concurrent requests and defaults to one per cluster core.
    """

    url: str
    token: str = field(repr=False)
    timeout_s: float = 300
    max_connections: int | None = None
    transport: Transport = field(default_factory=HttpTransport)

    def __post_init__(self) -> None:
        if not self.token or self.token != "".join(self.token.split()):
            raise ValueError("The token must not be empty or hold white space")

    def n_connections(self, spark: SparkSession) -> int:
        return self.max_connections or spark.sparkContext.defaultParallelism

    def fetch(self, requests: DataFrame, n_shards: int | None = None) -> DataFrame:
        """Fetch each (``user_id``, ``report_id``, ``query_date``), returning errors as rows.

        By default, requests are range-partitioned by user, with one partition per connection. If
        ``n_shards`` is set, the ``share`` column (a shard ID below ``n_shards``) assigns requests
        to tasks instead; ``max_connections`` still caps the task count.
        Every action on the result resends the requests, so write it to storage before using it.
        """
        spark = requests.sparkSession
        ship_package(spark)
        if n_shards is None:
            df = requests.repartitionByRange(self.n_connections(spark), *REQUEST_KEY)
        else:
            n_tasks = min(n_shards, self.max_connections or n_shards)
            df = requests.repartitionById(n_tasks, col("share").cast("int"))
        sorted_df = with_parameters(
            df.select(REQUEST_KEY).sortWithinPartitions(SENDING_ORDER)
        )
        return sorted_df.mapInArrow(self._answer_all, _RESPONSE_SCHEMA)

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_schema = batch.select(REQUEST_KEY).schema
            schema = pa.schema([*key_schema, *_RESPONSE_ARROW_TYPES.items()])
            rows, n_chars = [], 0
            for request in batch.to_pylist():
                response = self._ask(request)
                rows.append(request | response._asdict())
                n_chars += len(response.body or "")
                if n_chars > _CHARACTERS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_chars = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _ask(self, request: Mapping[str, object]) -> Answer:
        params = {name: str(request[column]) for name, column in _PARAMETERS.items()}
        headers = {"Accept": "application/json", "Authorization": f"Basic {self.token}"}
        try:
            status, body, error = self.transport(
                self.url, params, headers, self.timeout_s
            )
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if error is None and status is None:
            error = "no reply"
        elif error is None and status >= 400:
            error = f"HTTP {status}"
        return Answer(status, self._without_token(body), self._without_token(error))

    def _without_token(self, text: str | None) -> str | None:
        return text and text.replace(self.token, "[token]")


def with_parameters(requests: DataFrame) -> DataFrame:
    """Add the ``action``, ``start_date`` and ``end_date`` columns that the service requires."""
    day = date_format("query_date", DAY_FORMAT)
    return requests.withColumns(
        {"action": lit(_ACTION), "start_date": day, "end_date": day}
    )
