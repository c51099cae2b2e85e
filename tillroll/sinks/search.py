"""Search index sink for an Elasticsearch-style ``_bulk`` API."""

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from functools import partial
from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.encoding import bulk_action
from tillroll.functions.times import epoch_millis
from tillroll.schemas import INDEX, POSITION_COLUMNS
from tillroll.settings import Search
from tillroll.sinks.folder_table import FolderTable
from tillroll.sinks.refusals import to_rejected_records
from tillroll.sinks.retry import with_retries

Transport = Callable[[Search, bytes], dict]

_MAX_LOG_PARTITIONS = 1 << 16
_MAX_ID_BYTES = 512


class NonRetryableRequestError(RuntimeError):
    """The search cluster rejected an entire request with a non-retryable error."""


def post_bulk(search: Search, body: bytes) -> dict:
    """Send one bulk request over HTTP and return the parsed response."""
    headers = {"Content-Type": "application/x-ndjson"}
    if search.authorization:
        headers["Authorization"] = search.authorization
    request = urllib.request.Request(f"{search.url.rstrip('/')}/_bulk", body, headers)
    try:
        with urllib.request.urlopen(
            request, timeout=search.timeout_seconds
        ) as response:
            return json.load(response)
    except urllib.error.HTTPError as error:
        if _is_retryable(error.code):
            raise
        raise NonRetryableRequestError(
            f"the bulk request was answered with {error.code} {error.reason}"
        ) from error


class SearchIndex:
    """A search index that the executors write to directly. Rejected documents go to ``rejected_table``."""

    spec = INDEX

    def __init__(
        self,
        search: Search,
        rejected_table: FolderTable,
        transport: Transport = post_bulk,
    ):
        self._search = search
        self._refusals = rejected_table
        self._transport = transport

    def create(self) -> None:
        """No-op: the cluster creates the index automatically when the first document is written."""

    def write(self, documents: DataFrame) -> None:
        """Index ``documents``, which must include the arrival columns of their source messages.

        The external version is derived from message time and log partition, so the cluster itself rejects
        stale documents. Equal versions come from the same log partition, in order.
        """
        version = epoch_millis("msg_time") * _MAX_LOG_PARTITIONS + F.col(
            "msg_partition"
        )
        action = bulk_action(
            self._search.index,
            "doc_id",
            version=version,
            version_type=F.lit("external_gte"),
        )
        # A single empty or oversized id would fail the entire bulk request.
        reason = F.when(
            ~F.octet_length("doc_id").between(1, _MAX_ID_BYTES), "unusable_id"
        )
        requests_df = documents.select(
            *POSITION_COLUMNS,
            *INDEX.columns,
            action.alias("action"),
            reason.alias("reason"),
        )
        send_partition = partial(_send_all, self._search, self._transport)
        rejected_df = requests_df.repartition(self._search.connections).mapInArrow(
            send_partition, requests_df.schema
        )
        self._refusals.write(to_rejected_records(rejected_df, INDEX))


def send_bulk(
    search: Search, transport: Transport, requests: list[str]
) -> list[str | None]:
    """Send ``requests``, retrying transient failures, and return each one's rejection reason or None."""

    def send() -> list[str | None]:
        results = [
            item["index"]
            for item in transport(search, "".join(requests).encode())["items"]
        ]
        if retryable_count := sum(
            _is_retryable(result["status"]) for result in results
        ):
            raise ConnectionError(
                f"the search cluster was too busy for {retryable_count} documents"
            )
        errors = (
            None if result["status"] == HTTPStatus.CONFLICT else result.get("error")
            for result in results
        )
        return [error and json.dumps(error) for error in errors]

    return with_retries(send, (OSError,), search.retries, search.retry_seconds)


def _send_all(
    search: Search, transport: Transport, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index the rows with no rejection ``reason``, and yield those rejected by validation or by the cluster."""
    for chunk in chunks:
        rows = chunk.to_pylist()
        valid_rows = [row for row in rows if not row["reason"]]
        for start in range(0, len(valid_rows), search.batch_size):
            batch_rows = valid_rows[start : start + search.batch_size]
            reasons = send_bulk(
                search,
                transport,
                [f"{row['action']}\n{row['doc']}\n" for row in batch_rows],
            )
            for row, reason in zip(batch_rows, reasons, strict=True):
                row["reason"] = reason
        yield pa.RecordBatch.from_pylist(
            [row for row in rows if row["reason"]], chunk.schema
        )


def _is_retryable(status: int) -> bool:
    return (
        status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
