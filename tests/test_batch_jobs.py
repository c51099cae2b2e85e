"""Tests for batch job outputs and idempotency. Invalid messages are synthetic test data."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    expected_rows,
    make_df,
    make_message,
    read_records,
    rows,
    make_sale,
    write_file,
)
from tillroll.batch import ingest
from tillroll.batch.backfill import restored_spec, run_backfill, run_restore
from tillroll.batch.exports import JSON_ARCHIVE, run_archive_export
from tillroll.plans import trial
from tillroll.schemas import (
    FEED_SCHEMA,
    INDEX,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    QUARANTINE,
    SALES_PER_DAY,
    TOTALS,
    TRANSACTION_SCHEMA,
    TRANSACTIONS,
)
from tillroll.session import session_options
from tillroll.settings import Settings, Topic
from tillroll.sinks.exports import (
    read_archive,
    read_bulk_requests,
    write_archive,
    write_bulk_requests,
)
from tillroll.sinks.folder_table import FolderTable
from tillroll.sinks.targets import open_folder_table
from tillroll.sources import dataset
from tillroll.streaming.sales import run_sales_stream

TARGETS = (TRANSACTIONS, INDEX, *TOTALS)


@pytest.fixture
def with_input(tmp_path):
    def make_settings(schema, records) -> Settings:
        return Settings(
            str(tmp_path / "output"),
            input=write_file(tmp_path / "input.parquet", schema, records),
        )

    return make_settings


def test_ingest_stores_each_message_exactly_once_after_rerun(spark, awkward_dir):
    settings = trial.build_table_settings(spark, awkward_dir, dataset.MESSAGES)
    for _ in range(2):
        ingest.run_ingest(spark, settings)
    decoded = rows(
        open_folder_table(spark, settings, ingest.DECODED).read(), *POSITION_COLUMNS
    )
    quarantined = rows(
        open_folder_table(spark, settings, QUARANTINE).read(), *POSITION_COLUMNS
    )
    messages = read_records(awkward_dir, dataset.MESSAGES)
    assert sorted(decoded + quarantined) == sorted(
        {
            (row["msg_partition"], row["msg_offset"])
            for row in messages
            if row["msg_value"] != b" null "
        }
    )


def test_recovery_releases_only_repairable_messages_from_quarantine(spark, with_input):
    settings = with_input(
        MESSAGE_SCHEMA,
        [
            make_message(1, make_sale(1, product_quantity="3")),
            make_message(2, "{"),
            make_message(3, make_sale(3)),
        ],
    )
    run_sales_stream(
        spark, replace(settings, topic=Topic(folder=settings.input), targets=[])
    )
    for _ in range(2):
        ingest.run_recovery(spark, settings)
        recovered_df, quarantined_df = (
            open_folder_table(spark, settings, spec).read()
            for spec in (ingest.RECOVERED, QUARANTINE)
        )
        assert rows(recovered_df, "msg_offset", "product_quantity") == [(1, 3)]
        assert rows(quarantined_df, "msg_offset", "reason") == [(2, "malformed")]


def test_strict_ingest_reports_invalid_message_and_keeps_earlier_records(
    spark, with_input
):
    records = [
        make_message(1, make_sale(1)),
        make_message(2, "null"),
        make_message(3, "{}"),
        make_message(4, make_sale(4)),
        make_message(9, make_sale(9), 1),
    ]
    settings = with_input(MESSAGE_SCHEMA, records)
    with pytest.raises(
        ingest.InvalidMessage, match="partition 0, offset 3: missing_field"
    ):
        ingest.run_strict_ingest(spark, replace(settings, strict=True))
    assert rows(
        open_folder_table(spark, settings, ingest.DECODED).read(), *POSITION_COLUMNS
    ) == [(0, 1), (1, 9)]
    assert rows(ingest.run_strict_ingest(spark, settings)) == [
        (0, 3, 1, 10.0, 2),
        (1, None, 1, 10.0, 0),
    ]


def test_backfill_can_be_rerun_after_partial_failure(spark, awkward_dir, monkeypatch):
    original_write = FolderTable.write

    def fail_on_daily_sales_write(table, *args):
        if table.spec == SALES_PER_DAY:
            raise ConnectionError
        return original_write(table, *args)

    settings = trial.build_table_settings(spark, awkward_dir, dataset.MESSAGES)
    targets = {
        spec: trial.create_seeded_target(spark, awkward_dir, settings, spec)
        for spec in TARGETS
    }
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FolderTable, "write", fail_on_daily_sales_write)
        run_backfill(spark, settings)
    run_backfill(spark, settings)

    assert_same_rows(
        targets[TRANSACTIONS].read(),
        expected_rows("stream_upsert_transactions", awkward_dir),
    )
    assert_same_rows(
        targets[INDEX].read(), expected_rows("indexed_documents", awkward_dir)
    )
    for spec in TOTALS:
        assert_same_rows(
            targets[spec].read(), expected_rows(f"stream_{spec.name}", awkward_dir)
        )
    quarantined_df = open_folder_table(spark, settings, QUARANTINE).read()
    assert (
        quarantined_df.count() == expected_rows("ingest_rejects", awkward_dir).num_rows
    )


def test_restore_does_not_modify_live_table(spark, with_input):
    message_before_cutoff = make_message(
        1, make_sale(1, amount=1.0), time="2024-05-31 23:59:59.999"
    )
    settings = replace(
        with_input(
            MESSAGE_SCHEMA,
            [message_before_cutoff, make_message(2, make_sale(2), time="2024-06-01")],
        ),
        as_of=parse_timestamp("2024-06-01"),
    )
    live_table = open_folder_table(spark, settings, TRANSACTIONS)
    live_table.create(make_df(spark, TRANSACTION_SCHEMA, [make_sale(2)]))
    run_restore(spark, settings)
    assert rows(
        open_folder_table(spark, settings, restored_spec(settings.as_of)).read(),
        "total_amount",
    ) == [(1.0,)]
    assert rows(live_table.read(), "total_amount") == [(10.0,)]


def test_bulk_files_contain_complete_action_document_pairs_and_are_overwritten_on_rerun(
    spark, tmp_path
):
    write_bulk_requests(
        make_df(spark, TRANSACTION_SCHEMA, [make_sale(0, "earlier")]), str(tmp_path)
    )
    ids = [f'line\n{{"index":{number}' for number in range(200)]
    transactions_df = make_df(
        spark,
        TRANSACTION_SCHEMA,
        (make_sale(0, transaction_id) for transaction_id in ids),
    ).repartition(3)
    folder = write_bulk_requests(transactions_df, str(tmp_path))

    written_ids = []
    for path in Path(folder).glob("part-*"):
        *lines, trailing_bytes = path.read_bytes().split(b"\n")
        assert trailing_bytes == b""
        for action, document in zip(lines[::2], lines[1::2], strict=True):
            written_ids.append(json.loads(document)["transactionId"])
            assert json.loads(action) == {
                "index": {"_index": "transactions", "_id": written_ids[-1]}
            }
    assert sorted(written_ids) == sorted(ids)
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        assert rows(read_bulk_requests(spark, str(tmp_path)), "doc_id") == [
            (transaction_id,) for transaction_id in sorted(ids)
        ]


def test_archive_matches_live_table_after_rerun(spark, tmp_path, awkward_dir):
    settings = Settings(str(tmp_path))
    table = trial.create_seeded_target(spark, awkward_dir, settings, TRANSACTIONS)
    for _ in range(2):
        run_archive_export(spark, settings)
    assert rows(
        read_archive(spark, settings.output_path(JSON_ARCHIVE)),
        *TRANSACTION_SCHEMA.names,
    ) == rows(table.read())


def test_read_archive_fails_on_malformed_line(spark, tmp_path):
    folder = write_archive(
        make_df(spark, TRANSACTION_SCHEMA, [make_sale(0)]), str(tmp_path)
    )
    # The truncated line is synthetic test data.
    Path(folder, "archive_month=2024-01", "part-cut.txt").write_text(
        '{"transactionId": "t", "prod\n'
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_archive(spark, str(tmp_path)).collect()
