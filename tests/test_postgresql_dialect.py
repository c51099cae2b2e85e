"""Tests for the PostgreSQL dialect. Statements run in DuckDB, which supports the same syntax for them."""

import duckdb

from tests.support import parse_timestamp
from tillroll.schemas import ARRIVAL_TYPES, STRING, TIMESTAMP, TableSpec, schema_of
from tillroll.sinks.dialects import KeyRange, get_dialect

NOTES = TableSpec("notes", schema_of(id=STRING, note=STRING, due=TIMESTAMP), ("id",))
ARRIVALS = TableSpec("notes_arrivals", schema_of(id=STRING, **ARRIVAL_TYPES), ("id",))
STAGING = TableSpec(
    "staging",
    schema_of(id=STRING, note=STRING, due=TIMESTAMP, **ARRIVAL_TYPES),
    ("id",),
)


def test_merge_upserts_rows_and_discards_stale_updates():
    dialect = get_dialect("jdbc:postgresql://database.invalid/shop")
    connection = duckdb.connect()

    def stage_and_merge(*staged_rows: tuple) -> None:
        connection.execute("TRUNCATE TABLE staging")
        connection.executemany(
            "INSERT INTO staging VALUES (?, ?, ?, ?, ?, ?)", staged_rows
        )
        assert connection.sql(
            dialect.key_at(STAGING, KeyRange("'a'"), 1)
        ).fetchall() == [("b",)]
        for key_range in (KeyRange(through="'a'"), KeyRange(after="'a'")):
            connection.execute(dialect.discard_outdated(STAGING, ARRIVALS, key_range))
            for statement in (
                *dialect.merge(NOTES, STAGING, key_range),
                *dialect.merge(ARRIVALS, STAGING, key_range),
            ):
                connection.execute(statement)

    connection.execute(dialect.create_table(NOTES))
    connection.execute(dialect.create_table(ARRIVALS))
    connection.execute(dialect.create_staging(STAGING))
    connection.execute(dialect.index_staging(STAGING))
    arrival_time = "2024-01-01 12:00:00.000000"
    due = "2024-03-10 02:30:00.000001"
    stage_and_merge(
        ("a", "first", due, arrival_time, 1, 5), ("b", "first", due, arrival_time, 1, 5)
    )
    stage_and_merge(
        ("a", None, None, arrival_time, 1, 6),
        ("b", "older", due, arrival_time, 0, 9),
        *[("c", "twice", due, arrival_time, 0, 1)] * 2
    )

    stored_rows = sorted(connection.sql(dialect.select(NOTES)).fetchall())
    assert stored_rows == [("a", None, None), ("b", "first", due), ("c", "twice", due)]
    assert connection.sql("SELECT max(due) FROM notes").fetchall() == [
        (parse_timestamp(due),)
    ]
