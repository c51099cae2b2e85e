"""Tests for the streaming jobs across multiple batches, restarts and failures. All messages are synthetic."""

import os
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    add_stream_file,
    expected_rows,
    delete_last_commits,
    split_into_batches,
    make_message,
    read_records,
    rows,
    make_sale,
    write_file,
)
from tillroll import schemas
from tillroll.operators.legacy_totals import LEGACY_TOTALS
from tillroll.operators.totals import union_totals
from tillroll.plans import trial
from tillroll.schemas import (
    FEED_SCHEMA,
    INDEX,
    MESSAGE_SCHEMA,
    SALES_PER_DAY,
    TOTALS,
    TRANSACTIONS,
)
from tillroll.settings import STANDARD_TARGETS, TEXT_LOG, Settings, SettingsError, Topic
from tillroll.sinks.folder_table import FolderTable
from tillroll.sinks.refusals import refusals_spec
from tillroll.sinks.targets import open_folder_table, open_target
from tillroll.sources import parquet
from tillroll.sources.parquet import read_table
from tillroll.streaming import landing
from tillroll.streaming.landing import ARCHIVE, read_landed, run_landing
from tillroll.streaming.runner import Streams
from tillroll.streaming.sales import (
    run_history_load,
    run_sales_stream,
    start_sales_stream,
)
from tillroll.streaming.updates import TOTAL_UPDATES, parse_updates, get_updates_topic

STATEMENTS = {
    TRANSACTIONS: "stream_upsert_transactions",
    INDEX: "indexed_documents",
    schemas.SALES_PER_CATEGORY: "stream_sales_per_category",
    schemas.SALES_PER_DAY: "stream_sales_per_day",
    schemas.SALES_PER_MONTH: "stream_sales_per_month",
}
DAY = date(2024, 1, 31)


@pytest.fixture
def settings(tmp_path):
    (tmp_path / "topic").mkdir()
    topic = Topic(folder=str(tmp_path / "topic"))
    return Settings(
        str(tmp_path / "output"),
        state=str(tmp_path / "state"),
        topic=topic,
        state_partitions=2,
    )


@pytest.fixture
def days_only(settings):
    return replace(settings, targets=[SALES_PER_DAY.name])


def read_day_totals(spark, settings) -> list[tuple]:
    return rows(open_folder_table(spark, settings, SALES_PER_DAY).read())


@pytest.mark.parametrize("storage", ["folder", "database"])
def test_results_are_unaffected_by_out_of_order_data_restarts_and_replays(
    spark, settings, awkward_dir, storage
):
    database = trial.database(spark) if storage == "database" else None
    settings = replace(
        settings,
        database=database,
        targets=[*STANDARD_TARGETS, *(spec.name for spec in LEGACY_TOTALS)],
    )
    targets = {
        spec: trial.create_seeded_target(spark, awkward_dir, settings, spec)
        for spec in STATEMENTS
    }

    for records in split_into_batches(read_records(awkward_dir, "txn_messages"), 3):
        delete_last_commits(settings.state)
        add_stream_file(settings.topic.folder, MESSAGE_SCHEMA, records)
        run_sales_stream(spark, settings)

    for spec, query_name in STATEMENTS.items():
        assert_same_rows(targets[spec].read(), expected_rows(query_name, awkward_dir))
    legacy_df = union_totals(
        open_target(spark, settings, spec).read() for spec in LEGACY_TOTALS
    )
    assert_same_rows(legacy_df, expected_rows("stream_as_coded_totals", awkward_dir))
    reject_columns = (*schemas.POSITION_COLUMNS, "reason")
    expected_rejects = rows(
        expected_rows("ingest_rejects", awkward_dir), *reject_columns
    )
    assert (
        rows(
            open_folder_table(spark, settings, schemas.QUARANTINE).read(),
            *reject_columns,
        )
        == expected_rejects
    )
    log_df = spark.read.text(settings.output_path(TEXT_LOG)).filter(
        "startswith(value, 'Transaction{')"
    )
    assert log_df.count() == expected_rows("ingest_messages", awkward_dir).num_rows


def test_failure_between_target_writes_loses_no_data(spark, settings, monkeypatch):
    original_write = FolderTable.write

    def fail_on_index_write(table, *args, **kwargs):
        if table.spec == INDEX:
            raise ConnectionError("the index is away")
        return original_write(table, *args, **kwargs)

    add_stream_file(
        settings.topic.folder,
        MESSAGE_SCHEMA,
        [
            make_message(1, make_sale(1, "a", 1.0)),
            make_message(2, make_sale(2, "a", 2.0)),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the index is away"
    ):
        patch.setattr(FolderTable, "write", fail_on_index_write)
        run_sales_stream(spark, settings)
    assert spark.streams.active == []

    run_sales_stream(spark, settings)
    assert rows(
        open_folder_table(spark, settings, TRANSACTIONS).read(), "total_amount"
    ) == [(2.0,)]
    assert rows(open_folder_table(spark, settings, INDEX).read(), "doc_id") == [("a",)]
    assert (
        rows(
            union_totals(
                open_folder_table(spark, settings, spec).read() for spec in TOTALS
            ),
            "total_sales",
        )
        == [(3.0,)] * 3
    )


def test_creates_tables_for_empty_topic(spark, settings):
    run_sales_stream(spark, settings)
    assert all(
        open_folder_table(spark, settings, spec).folder.exists() for spec in STATEMENTS
    )


def test_invalid_message_fails_in_strict_mode_and_is_quarantined_otherwise(
    spark, days_only
):
    add_stream_file(
        days_only.topic.folder,
        MESSAGE_SCHEMA,
        [
            make_message(1, make_sale(1)),
            make_message(2, "null"),
            make_message(3, "{}", partition=4),
        ],
    )
    with pytest.raises(
        StreamingQueryException, match="partition 4, offset 3: missing_field"
    ):
        run_sales_stream(spark, replace(days_only, strict=True))
    assert read_day_totals(spark, days_only) == []

    run_sales_stream(spark, days_only)
    assert read_day_totals(spark, days_only) == [(DAY, 10.0)]
    assert rows(
        open_folder_table(spark, days_only, schemas.QUARANTINE).read(),
        *schemas.POSITION_COLUMNS,
    ) == [(4, 3)]


def test_rejects_unknown_target(spark, settings):
    with pytest.raises(SettingsError, match="sales_per_week"):
        run_sales_stream(spark, replace(settings, targets=["sales_per_week"]))


def test_follow_mode_processes_messages_on_arrival_including_late_data(
    spark, days_only
):
    with Streams(spark, replace(days_only, follow=True)) as streams:
        start_sales_stream(streams)
        for offset, sale_date in enumerate(["2024-01-31", "2036-01-01", "2024-01-31"]):
            add_stream_file(
                days_only.topic.folder,
                MESSAGE_SCHEMA,
                [make_message(offset, make_sale(offset, time=sale_date))],
            )
            for query in streams.queries:
                query.processAllAvailable()
            assert sum(
                total for _, total in read_day_totals(spark, days_only)
            ) == 10.0 * (offset + 1)
        streams.stop()
    assert read_day_totals(spark, days_only) == [(DAY, 20.0), (date(2036, 1, 1), 10.0)]


def test_starting_from_latest_skips_backlog_only_on_first_run(spark, days_only):
    def send_message(offset: int, amount: float) -> None:
        now = datetime.now(UTC).replace(tzinfo=None)
        add_stream_file(
            days_only.topic.folder,
            MESSAGE_SCHEMA,
            [make_message(offset, make_sale(offset, amount=amount), time=now)],
        )

    from_latest = replace(days_only, topic=replace(days_only.topic, start="latest"))
    send_message(1, 100.0)
    run_sales_stream(spark, from_latest)
    assert read_day_totals(spark, days_only) == []
    send_message(2, 2.0)
    run_sales_stream(spark, from_latest)
    send_message(3, 3.0)
    run_sales_stream(spark, days_only)
    assert read_day_totals(spark, days_only) == [(DAY, 5.0)]


def test_reads_file_with_old_modification_time(spark, days_only):
    add_stream_file(
        days_only.topic.folder, MESSAGE_SCHEMA, [make_message(1, make_sale(1))]
    )
    run_sales_stream(spark, days_only)
    os.utime(
        write_file(
            Path(days_only.topic.folder, "old.parquet"),
            MESSAGE_SCHEMA,
            [make_message(2, make_sale(2))],
        ),
        (1e9, 1e9),
    )
    run_sales_stream(spark, days_only)
    assert read_day_totals(spark, days_only) == [(DAY, 20.0)]


def test_deduplicates_messages_without_streaming_state(spark, days_only):
    add_stream_file(
        days_only.topic.folder,
        MESSAGE_SCHEMA,
        [make_message(1, make_sale(1)), make_message(2, make_sale(2))] * 15_000,
    )
    with Streams(spark, days_only) as streams:
        start_sales_stream(streams)
    assert read_day_totals(spark, days_only) == [(DAY, 20.0)]
    assert streams.queries[0].lastProgress.stateOperators == []


def test_backfills_new_target_in_bounded_batches(spark, days_only, monkeypatch):
    for offset in range(3):
        add_stream_file(
            days_only.topic.folder, MESSAGE_SCHEMA, [make_message(offset, make_sale(1))]
        )
        run_sales_stream(spark, replace(days_only, targets=[]))
    monkeypatch.setattr(parquet, "BATCH_BYTES_PER_CORE", 1)
    run_sales_stream(spark, days_only)
    assert read_day_totals(spark, days_only) == [(DAY, 30.0)]
    assert (
        len(open_folder_table(spark, days_only, SALES_PER_DAY).folder.current().parts)
        == 3
    )


def test_drops_duplicates_regardless_of_message_age(spark, days_only):
    recent_message = make_message(9, make_sale(1))
    old_message = make_message(1, make_sale(2), time="2001-01-01")
    for records in ([recent_message], [recent_message, old_message], [old_message]):
        add_stream_file(days_only.topic.folder, MESSAGE_SCHEMA, records)
        run_sales_stream(spark, days_only)
    assert read_day_totals(spark, days_only) == [(DAY, 20.0)]


def test_repaired_quoted_amount_is_delivered_once_across_restart(spark, days_only):
    quoted_amount_message = make_message(1, make_sale(1, total_amount="2.50"))
    for records in (
        [quoted_amount_message, make_message(2, "{")],
        [quoted_amount_message, make_message(3, make_sale(3))],
    ):
        delete_last_commits(days_only.state)
        add_stream_file(days_only.topic.folder, MESSAGE_SCHEMA, records)
        run_sales_stream(spark, replace(days_only, repair=True))
    assert read_day_totals(spark, days_only) == [(DAY, 12.5)]
    assert rows(
        open_folder_table(spark, days_only, schemas.QUARANTINE).read(), "msg_offset"
    ) == [(2,)]


def test_stream_resumes_after_history_load_without_archive(spark, days_only, tmp_path):
    overlap = [make_message(2, make_sale(2)), make_message(3, "{")]
    archive_path = Path(
        write_file(
            tmp_path / "archive.parquet",
            MESSAGE_SCHEMA,
            [make_message(1, make_sale(1)), *overlap],
        )
    )
    for _ in range(2):
        run_history_load(spark, replace(days_only, input=str(archive_path)))
        assert read_day_totals(spark, days_only) == [(DAY, 20.0)]
    archive_path.unlink()
    add_stream_file(
        days_only.topic.folder,
        MESSAGE_SCHEMA,
        [*overlap, make_message(4, make_sale(4))],
    )
    run_sales_stream(spark, days_only)
    assert read_day_totals(spark, days_only) == [(DAY, 30.0)]
    assert open_folder_table(spark, days_only, schemas.QUARANTINE).read().count() == 1


def test_row_rejected_by_database_sink_does_not_fail_job(spark, settings):
    settings = replace(
        settings, database=trial.database(spark), targets=[TRANSACTIONS.name]
    )
    add_stream_file(
        settings.topic.folder,
        MESSAGE_SCHEMA,
        [
            make_message(1, make_sale(1, "a", currency="A\0A")),
            make_message(2, make_sale(2, "b")),
        ],
    )
    run_sales_stream(spark, settings)
    assert rows(
        open_target(spark, settings, TRANSACTIONS).read(), "transaction_id"
    ) == [("b",)]
    rejected_df = open_folder_table(spark, settings, refusals_spec(TRANSACTIONS)).read()
    assert rows(rejected_df, *schemas.POSITION_COLUMNS, "reason") == [
        (0, 1, "nul_character")
    ]


def test_publishes_changed_totals_for_each_batch(spark, settings):
    for offset, (sale_date, amount) in enumerate(
        [("2024-01-31", 10.0), ("2024-01-30", 10.0), ("2024-01-30", 0.0)]
    ):
        delete_last_commits(settings.state)
        add_stream_file(
            settings.topic.folder,
            MESSAGE_SCHEMA,
            [make_message(offset, make_sale(offset, "t", amount, sale_date))],
        )
        run_sales_stream(spark, replace(settings, targets=[TOTAL_UPDATES]))
    assert rows(
        parse_updates(
            read_table(spark, get_updates_topic(settings).folder, MESSAGE_SCHEMA)
        )
    ) == [
        (0, "sales_per_category", "2024-01-31|lamp", 10.0),
        (0, "sales_per_day", "2024-01-31", 10.0),
        (0, "sales_per_month", "2024-01", 10.0),
        (1, "sales_per_category", "2024-01-30|lamp", 10.0),
        (1, "sales_per_day", "2024-01-30", 10.0),
        (1, "sales_per_month", "2024-01", 20.0),
    ]


def test_landing_writes_each_raw_message_once_to_its_date_partition(
    spark, settings, awkward_dir, monkeypatch
):
    monkeypatch.setattr(landing, "_MESSAGES_PER_BLOCK", 5)
    records = read_records(awkward_dir, "txn_messages")
    for batch in split_into_batches(records, 3):
        delete_last_commits(settings.state)
        add_stream_file(settings.topic.folder, MESSAGE_SCHEMA, batch)
        run_landing(spark, settings)

    distinct_messages = {
        tuple(record[name] for name in MESSAGE_SCHEMA.names) for record in records
    }
    assert Counter(
        rows(read_landed(spark, settings), *MESSAGE_SCHEMA.names)
    ) == Counter(distinct_messages)
    partition_dirs = {
        path.name for path in Path(settings.output_path(ARCHIVE)).glob("landing_date=*")
    }
    assert partition_dirs == {
        f"landing_date={record['msg_time'].date()}" for record in records
    }


def test_landing_archive_can_be_replayed_as_topic(spark, days_only):
    times = [
        parse_timestamp("2024-02-01") + timedelta(days=offset) for offset in range(3)
    ]
    add_stream_file(
        days_only.topic.folder,
        MESSAGE_SCHEMA,
        [make_message(offset, make_sale(1), time=t) for offset, t in enumerate(times)]
        * 2,
    )
    run_landing(spark, days_only)
    archive_topic = Topic(folder=days_only.output_path(ARCHIVE))
    run_sales_stream(spark, replace(days_only, topic=archive_topic))
    assert read_day_totals(spark, days_only) == [(DAY, 30.0)]
