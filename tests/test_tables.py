"""Tests that folder-backed and database-backed keyed tables behave the same."""

import shutil
import uuid
from dataclasses import replace
from datetime import date
from itertools import permutations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.support import parse_timestamp, make_df, rows, make_sale
from tillroll.plans import trial
from tillroll.schemas import (
    ARRIVAL_TYPES,
    BIGINT,
    SALES_PER_CATEGORY,
    TRANSACTION_SCHEMA,
    TRANSACTION_TYPES,
    TRANSACTIONS,
    TableSpec,
    schema_of,
)
from tillroll.settings import Database, SettingsError
from tillroll.sinks.database import DatabaseTable
from tillroll.sinks.folder_table import FolderTable
from tillroll.sinks.versions import Batch

DECODED_SCHEMA = schema_of(**ARRIVAL_TYPES, **TRANSACTION_TYPES)
COUNTERS = TableSpec("counters", schema_of(id=BIGINT, value=BIGINT), ("id",))


@pytest.fixture(params=["folder", "database"])
def open_table(request, spark, tmp_path):
    """Return a factory that reopens the same table on each call, simulating a job restart."""
    if request.param == "folder":
        return lambda spec: FolderTable(
            spark, str(tmp_path / spec.name), spec, max_parts=3
        )
    database = replace(trial.database(spark), batch_size=2)
    return lambda spec: DatabaseTable(spark, database, spec)


def make_decoded_row(
    transaction_id: str, amount: float, msg_time: str, partition: int, offset: int
) -> dict:
    return make_sale(0, transaction_id, amount) | {
        "msg_time": parse_timestamp(msg_time),
        "msg_partition": partition,
        "msg_offset": offset,
    }


def make_counters_df(spark, ids: range, value: int):
    return spark.range(ids.start, ids.stop, numPartitions=1).withColumn(
        "value", F.lit(value)
    )


def test_create_preserves_existing_rows(spark, open_table):
    open_table(TRANSACTIONS).create()
    assert rows(open_table(TRANSACTIONS).read()) == []
    open_table(TRANSACTIONS).write(
        make_df(spark, TRANSACTION_SCHEMA, [make_sale(0, "a")])
    )
    open_table(TRANSACTIONS).create(
        make_df(spark, TRANSACTION_SCHEMA, [make_sale(0, "b")])
    )
    assert rows(open_table(TRANSACTIONS).read(), "transaction_id") == [("a",)]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, open_table):
    nulls = dict.fromkeys(TRANSACTION_SCHEMA.names[1:])
    unchanged = [
        make_sale(0, "a ", time="2024-03-10 02:30:00.000001"),
        make_sale(0, "A", time="2024-11-03 09:30"),
    ]
    incoming = [
        make_sale(0, "a") | nulls,
        make_sale(0, "", product_name="\N{ELECTRIC PLUG}" * 255, currency="it's "),
    ]
    table = open_table(TRANSACTIONS)
    table.create(make_df(spark, TRANSACTION_SCHEMA, [make_sale(0, "a"), *unchanged]))
    for _ in range(2):
        table.write(make_df(spark, TRANSACTION_SCHEMA, incoming))
        assert rows(table.read()) == rows(
            make_df(spark, TRANSACTION_SCHEMA, unchanged + incoming)
        )


def test_upsert_keeps_latest_message_regardless_of_write_order(spark, open_table):
    early, late = "2024-01-01", "2024-01-02"
    versions = [
        (1.0, early, 5, 9),
        (2.0, late, 0, 8),
        (3.0, late, 1, 2),
        (4.0, late, 1, 3),
    ]
    write_orders = list(permutations(versions))
    open_table(TRANSACTIONS).create(
        make_df(spark, TRANSACTION_SCHEMA, [make_sale(0, "0", 99.0)])
    )
    for step in range(len(versions)):
        batch = [
            make_decoded_row(str(i), *order[step])
            for i, order in enumerate(write_orders)
        ]
        open_table(TRANSACTIONS).write(make_df(spark, DECODED_SCHEMA, batch))
    assert rows(open_table(TRANSACTIONS).read(), "total_amount") == [(4.0,)] * len(
        write_orders
    )


def test_row_without_message_metadata_overwrites_row_with_metadata(spark, open_table):
    table = open_table(TRANSACTIONS)
    table.create()
    table.write(
        make_df(spark, DECODED_SCHEMA, [make_decoded_row("a", 1.0, "2024-01-01", 0, 0)])
    )
    table.write(make_df(spark, TRANSACTION_SCHEMA, [make_sale(0, "a", 2.0)]))
    assert rows(table.read(), "total_amount") == [(2.0,)]


def test_any_message_overwrites_existing_row_without_message_metadata(
    spark, open_table
):
    table = open_table(TRANSACTIONS)
    table.create()
    table.write(
        make_df(spark, DECODED_SCHEMA, [make_decoded_row("a", 1.0, "2024-06-01", 0, 9)])
    )
    table.write(make_df(spark, TRANSACTION_SCHEMA, [make_sale(0, "a", 2.0)]))
    for amount, offset, expected in (
        (3.0, 5, 3.0),
        (4.0, 4, 3.0),
        (5.0, 3, 3.0),
        (6.0, 6, 6.0),
    ):
        table.write(
            make_df(
                spark,
                DECODED_SCHEMA,
                [make_decoded_row("a", amount, "2024-01-01", 0, offset)],
            )
        )
        assert rows(table.read(), "total_amount") == [(expected,)]


def test_delete_where_removes_matching_keys(spark, open_table):
    table = open_table(COUNTERS)
    table.create(make_counters_df(spark, range(3), 0))
    table.write(make_counters_df(spark, range(1, 5), 1), delete_where="id IN (1, 4)")
    assert rows(table.read()) == [(0, 0), (2, 1), (3, 1)]


def test_keys_differing_in_trailing_spaces_are_distinct(spark, open_table):
    total = {"transaction_date": date(2024, 1, 1), "total_sales": 1.0}
    totals = [total | {"category": name} for name in ("", " ", "a", "a ")]
    table = open_table(SALES_PER_CATEGORY)
    table.create(make_df(spark, SALES_PER_CATEGORY.schema, totals))
    table.write(
        make_df(spark, SALES_PER_CATEGORY.schema, [totals[2] | {"total_sales": None}])
    )
    assert rows(table.read(), "category", "total_sales") == [
        ("", 1.0),
        (" ", 1.0),
        ("a", None),
        ("a ", 1.0),
    ]
    assert rows(table.read().filter("category = 'a '"), "category") == [("a ",)]


class TestFolderTable:
    def test_failed_write_leaves_table_unchanged(self, spark, tmp_path):
        table = FolderTable(spark, str(tmp_path), COUNTERS)
        table.create(make_counters_df(spark, range(2), 0))
        failing_df = spark.range(8, numPartitions=4).selectExpr(
            "id", "IF(id < 7, 1, raise_error('disk full')) AS value"
        )
        with pytest.raises(Exception, match="disk full"):
            table.write(failing_df)
        assert rows(table.read()) == [(0, 0), (1, 0)]
        table.write(make_counters_df(spark, range(1, 3), 2))
        assert rows(table.read()) == [(0, 0), (1, 2), (2, 2)]

    def test_compaction_preserves_rows_and_skips_large_part(self, spark, tmp_path):
        table = FolderTable(spark, str(tmp_path), COUNTERS, max_parts=3)
        table.create(make_counters_df(spark, range(50_000), 0))
        large_part = table.folder.current().parts[0]
        expected = dict.fromkeys(range(50_000), 0)
        for step in range(1, 7):
            table.write(
                make_counters_df(spark, range(step, step + 3), step),
                delete_where=f"id = {step}",
            )
            expected |= {step + 1: step, step + 2: step}
            del expected[step]
        assert dict(rows(table.read())) == expected
        assert dict(rows(table.look_up(spark.range(10)))) == {
            n: expected[n] for n in range(10) if n in expected
        }
        parts = table.folder.current().parts
        assert parts[0] == large_part and len(parts) <= 3

    def test_replayed_batch_overwrites_previous_attempt(self, spark, tmp_path):
        unkeyed_spec = replace(COUNTERS, key=())
        for batch_id, value in ((0, 10), (1, 11), (1, 12), (2, 13), (2, 14)):
            reopened_table = FolderTable(
                spark, str(tmp_path), unkeyed_spec, max_parts=2
            )
            reopened_table.write(
                make_counters_df(spark, range(1), value), Batch("q", batch_id)
            )
        table = FolderTable(spark, str(tmp_path), unkeyed_spec)
        assert rows(table.read(), "value") == [(10,), (12,), (14,)]
        assert rows(table.read(before=Batch("q", 2)), "value") == [(10,), (12,)]
        table.write(make_counters_df(spark, range(1), 15), Batch("another query", 0))
        assert rows(table.read(), "value") == [(10,), (12,), (14,), (15,)]

    def test_superseded_parts_can_be_removed(self, spark, tmp_path):
        table = FolderTable(spark, str(tmp_path), COUNTERS, max_parts=2)
        for step in range(5):
            table.write(
                make_counters_df(spark, range(step, step + 2), step), Batch("q", step)
            )
        current_rows = rows(table.read())
        previous_rows = rows(table.read(before=Batch("q", 4)))
        superseded = table.folder.superseded_paths()
        assert superseded
        for path in superseded:
            shutil.rmtree(path)
        assert (rows(table.read()), rows(table.read(before=Batch("q", 4)))) == (
            current_rows,
            previous_rows,
        )

    def test_detects_concurrent_write_conflict(self, spark, tmp_path):
        slow_writer, fast_writer = (
            FolderTable(spark, str(tmp_path), COUNTERS) for _ in range(2)
        )
        base_version = slow_writer.folder.current()
        fast_writer.write(make_counters_df(spark, range(1), 1))
        with pytest.raises(FileExistsError):
            slow_writer.folder.publish([], base_version)


class TestDatabaseTable:
    @pytest.fixture
    def table(self, spark):
        table = DatabaseTable(
            spark, replace(trial.database(spark), retry_seconds=0), COUNTERS
        )
        table.create(make_counters_df(spark, range(2), 0))
        return table

    def test_failed_write_retries_five_times_and_rolls_back(self, spark, table, caplog):
        duplicate_keys_df = make_counters_df(spark, range(2), 1).union(
            make_counters_df(spark, range(2), 2)
        )
        with pytest.raises(Py4JJavaError, match="duplicate key"):
            table.write(duplicate_keys_df)
        assert (
            len(
                [
                    record
                    for record in caplog.records
                    if record.name == "tillroll.sinks.retry"
                ]
            )
            == 5
        )
        assert rows(table.read()) == [(0, 0), (1, 0)]

    def test_write_recovers_from_transient_failure(self, spark, table, monkeypatch):
        original_load = table._load
        should_fail = iter([True, True, False])

        def flaky_load(staging, staged):
            original_load(staging, staged)
            if next(should_fail):
                table._execute("SELECT * FROM unreachable")

        monkeypatch.setattr(table, "_load", flaky_load)
        table.write(make_counters_df(spark, range(1, 3), 1))
        assert rows(table.read()) == [(0, 0), (1, 1), (2, 1)]

    def test_deduplicates_rows_staged_by_retried_task(self, spark, table):
        table.write(
            make_counters_df(spark, range(1, 3), 1).union(
                make_counters_df(spark, range(1, 3), 1)
            )
        )
        assert rows(table.read()) == [(0, 0), (1, 1), (2, 1)]

    def test_key_ranges_commit_and_retry_independently(self, spark, monkeypatch):
        table = DatabaseTable(
            spark,
            replace(trial.database(spark), retry_seconds=0, rows_per_transaction=4),
            COUNTERS,
        )
        table.create()
        original_execute = table._execute
        counts_before_merge = []

        def fail_third_merge(*statements):
            if any(statement.startswith("INSERT") for statement in statements):
                counts_before_merge.append(table.read().count())
                statements += ("SELECT * FROM unreachable",) * (
                    len(counts_before_merge) == 3
                )
            original_execute(*statements)

        monkeypatch.setattr(table, "_execute", fail_third_merge)
        table.write(make_counters_df(spark, range(14), 1))
        table.write(make_counters_df(spark, range(0), 1))
        assert counts_before_merge == [0, 4, 8, 8, 12] and table.read().count() == 14

    def test_read_partitions_keys_with_common_prefix_across_all_connections(
        self, spark
    ):
        table = DatabaseTable(
            spark,
            replace(trial.database(spark), connections=4, batch_size=5),
            TRANSACTIONS,
        )
        table.create(
            make_df(
                spark,
                TRANSACTION_SCHEMA,
                [make_sale(0, f"shop's-{n}") for n in range(40)],
            )
        )
        assert rows(table.read().groupBy(F.spark_partition_id()).count(), "count") == [
            (7,),
            (11,),
            (11,),
            (11,),
        ]

    def test_rejects_unsupported_database(self, spark):
        with pytest.raises(SettingsError):
            DatabaseTable(spark, Database(f"jdbc:other:{uuid.uuid4()}"), COUNTERS)
