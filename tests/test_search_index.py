"""Tests for the search index sink, with mocked HTTP calls."""

import io
import json
import urllib.error
import urllib.request
import uuid
from dataclasses import replace

import pytest

from tests.support import make_df, make_message, rows, make_sale
from tillroll.operators.decode import select_accepted, decode
from tillroll.operators.documents import to_documents
from tillroll.schemas import ARRIVAL_COLUMNS, INDEX, MESSAGE_SCHEMA
from tillroll.settings import Search
from tillroll.sinks.folder_table import FolderTable
from tillroll.sinks.refusals import refusals_spec
from tillroll.sinks.search import (
    NonRetryableRequestError,
    SearchIndex,
    post_bulk,
    send_bulk,
)

# Dummy URL and API key for testing.
ADDRESS = "http://search.invalid:9200/"
KEY = "ApiKey made-up"
SEARCH = Search(
    ADDRESS, authorization=KEY, connections=2, batch_size=3, retry_seconds=0
)


def make_bulk_response(*statuses: int) -> dict:
    results = (
        {"_id": "t", "status": status} | ({"error": "no"} if status >= 300 else {})
        for status in statuses
    )
    return {"items": [{"index": result} for result in results]}


@pytest.fixture
def refusals(spark, tmp_path_factory):
    return FolderTable(
        spark, str(tmp_path_factory.mktemp("refusals")), refusals_spec(INDEX)
    )


def test_executors_send_batches_versioned_by_arrival_order(spark, tmp_path, refusals):
    def capture_request(search, body):
        (tmp_path / uuid.uuid4().hex).write_bytes(body)
        return make_bulk_response(*[201] * (body.count(b"\n") // 2))

    messages = [
        make_message(
            n, make_sale(n, f"t{n}"), partition=n % 2, time=f"2024-01-0{1 + n // 2}"
        )
        for n in range(10)
    ]
    documents_df = to_documents(
        select_accepted(decode(make_df(spark, MESSAGE_SCHEMA, messages))),
        *ARRIVAL_COLUMNS,
    )
    SearchIndex(replace(SEARCH, index="shop"), refusals, capture_request).write(
        documents_df
    )

    ids_by_version = {}
    for path in tmp_path.iterdir():
        lines = [json.loads(line) for line in path.read_text().splitlines()]
        assert path.read_text().endswith("\n") and len(lines) <= 2 * SEARCH.batch_size
        for action, document in zip(lines[::2], lines[1::2], strict=True):
            metadata = action["index"]
            doc_id = document["transactionId"]
            ids_by_version[metadata.pop("version")] = doc_id
            assert metadata == {
                "_index": "shop",
                "_id": doc_id,
                "version_type": "external_gte",
            }
    assert [ids_by_version[version] for version in sorted(ids_by_version)] == [
        f"t{n}" for n in range(10)
    ]


def send_single_document(responses: list) -> list:
    return send_bulk(
        SEARCH, lambda search, body: responses.pop(0), ["action\ndocument\n"]
    )


def test_retries_transient_errors_and_ignores_version_conflicts():
    responses = [
        make_bulk_response(201, 429),
        make_bulk_response(503),
        make_bulk_response(200, 409),
    ]
    assert send_single_document(responses) == [None, None]
    assert responses == []


def test_raises_when_retries_are_exhausted():
    responses = [make_bulk_response(429)] * 7
    with pytest.raises(ConnectionError):
        send_single_document(responses)
    assert len(responses) == 1


def test_quarantines_rejected_documents_once_and_indexes_the_rest(spark, refusals):
    def mock_post_bulk(search, body):
        doc_ids = [json.loads(line)["index"]["_id"] for line in body.splitlines()[::2]]
        assert all(1 <= len(doc_id.encode()) <= 512 for doc_id in doc_ids)
        return make_bulk_response(
            *(400 if doc_id == "unmappable" else 201 for doc_id in doc_ids)
        )

    doc_ids = ["fine", "", "\N{ELECTRIC PLUG}" * 129, "unmappable"]
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [make_message(n, make_sale(n, doc_id)) for n, doc_id in enumerate(doc_ids)],
    )
    for _ in range(2):
        SearchIndex(SEARCH, refusals, mock_post_bulk).write(
            to_documents(select_accepted(decode(messages_df)), *ARRIVAL_COLUMNS)
        )
    assert rows(refusals.read(), "msg_offset", "reason") == [
        (1, "unusable_id"),
        (2, "unusable_id"),
        (3, '"no"'),
    ]


def test_post_bulk_sends_expected_http_request(monkeypatch):
    sent = []
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda request, timeout: sent.append(request) or io.BytesIO(b"{}"),
    )
    assert post_bulk(SEARCH, b"body\n") == {}
    assert (sent[0].get_method(), sent[0].full_url, sent[0].data) == (
        "POST",
        f"{ADDRESS}_bulk",
        b"body\n",
    )
    assert sent[0].headers == {
        "Content-type": "application/x-ndjson",
        "Authorization": SEARCH.authorization,
    }


@pytest.mark.parametrize(
    ("status", "error"), [(401, NonRetryableRequestError), (503, OSError)]
)
def test_http_errors(monkeypatch, status, error):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(request.full_url, status, "no", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    with pytest.raises(error):
        post_bulk(SEARCH, b"")
