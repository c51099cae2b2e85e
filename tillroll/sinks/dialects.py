"""SQL dialects for creating a keyed table and merging a staging table into it.

Timestamps are read and written as strings, because JDBC would convert them using the JVM's time zone.
Staged rows are deduplicated with DISTINCT, because a retried task stages its rows again.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import StructField

from tillroll.schemas import (
    ARRIVAL_COLUMNS,
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    MAX_TEXT_LENGTH,
    STRING,
    TIMESTAMP,
    TableSpec,
)
from tillroll.settings import SettingsError

_SQL_TYPES = {
    INT: "INTEGER",
    BIGINT: "BIGINT",
    DOUBLE: "DOUBLE PRECISION",
    DATE: "DATE",
    TIMESTAMP: "TIMESTAMP",
}
_STAGED_AS_TEXT = (STRING, TIMESTAMP)

# Staging table column that is set to 1 when the key should be deleted.
DELETE_FLAG_COLUMN = "is_removal"


class KeyRange(NamedTuple):
    """The range ``(after, through]`` on the first key column. Each bound is a SQL literal, or None if unbounded."""

    after: str | None = None
    through: str | None = None

    def of(self, table: TableSpec) -> str:
        predicates = (
            f'"{table.name}"."{table.key[0]}" {op} {bound}'
            for op, bound in zip((">", "<="), self)
            if bound
        )
        return " AND ".join(predicates) or "1 = 1"


class Dialect(ABC):
    jdbc_class: str
    text_type: str

    @abstractmethod
    def create_table(self, table: TableSpec) -> str:
        """Return SQL that creates ``table`` with its primary key."""

    @abstractmethod
    def create_staging(self, staging: TableSpec) -> str:
        """Return SQL that creates a staging table for Spark to load, with timestamps stored as strings."""

    @abstractmethod
    def merge(
        self, table: TableSpec, staging: TableSpec, key_range: KeyRange
    ) -> list[str]:
        """Return the statements that upsert the staged rows in ``key_range`` into ``table``."""

    def index_staging(self, staging: TableSpec) -> str:
        return f'CREATE INDEX "{staging.name}_key" ON "{staging.name}" ({_quote_identifiers(staging.key)})'

    def key_at(self, table: TableSpec, key_range: KeyRange, row_number: int) -> str:
        """Return SQL that selects the first key column at the 1-based ``row_number`` within ``key_range``."""
        column = f'"{table.key[0]}"'
        query = f'SELECT {column} FROM "{table.name}" WHERE {key_range.of(table)} ORDER BY {column}'
        return f"{query} OFFSET {row_number - 1} ROWS FETCH FIRST 1 ROWS ONLY"

    def delete_staged(
        self,
        table: TableSpec,
        staging: TableSpec,
        key_range: KeyRange,
        removals_only: bool = False,
    ) -> str:
        """Return SQL that deletes staged keys from ``table``; with ``removals_only``, only those flagged as deletes."""
        condition = self._same_key(staging, table) + (
            f' AND "{DELETE_FLAG_COLUMN}" = 1' if removals_only else ""
        )
        subquery = f'SELECT 1 FROM "{staging.name}" WHERE {condition}'
        return f'DELETE FROM "{table.name}" WHERE {key_range.of(table)} AND EXISTS ({subquery})'

    def select(self, table: TableSpec) -> str:
        """Return SQL that reads ``table`` with timestamps cast to strings."""
        columns = (
            (
                f'{self._time_as_text(field.name)} AS "{field.name}"'
                if field.dataType == TIMESTAMP
                else f'"{field.name}"'
            )
            for field in table.schema
        )
        return f'SELECT {", ".join(columns)} FROM "{table.name}"'

    def discard_outdated(
        self, staging: TableSpec, arrivals: TableSpec, key_range: KeyRange
    ) -> str:
        """Return SQL that deletes stale staged rows, whose key is already stored from a later message."""
        newer_condition = ""
        for name in reversed(ARRIVAL_COLUMNS):
            stored = f'"{arrivals.name}"."{name}"'
            staged = self._staged_value(staging, arrivals.schema[name])
            newer_condition = f"{stored} > {staged}" + (
                newer_condition and f" OR {stored} = {staged} AND ({newer_condition})"
            )
        subquery = f'SELECT 1 FROM "{arrivals.name}" WHERE {self._same_key(arrivals, staging)} AND ({newer_condition})'
        return f'DELETE FROM "{staging.name}" WHERE {key_range.of(staging)} AND EXISTS ({subquery})'

    def _same_key(self, left: TableSpec, right: TableSpec) -> str:
        return " AND ".join(
            f'"{left.name}"."{name}" = "{right.name}"."{name}"' for name in left.key
        )

    def _staged_value(self, staging: TableSpec, field: StructField) -> str:
        column = f'"{staging.name}"."{field.name}"'
        return (
            f"CAST(CAST({column} AS {self.text_type}) AS TIMESTAMP)"
            if field.dataType == TIMESTAMP
            else column
        )

    def _time_as_text(self, column_name: str) -> str:
        return f'CAST("{column_name}" AS {self.text_type})'

    def _definitions(self, table: TableSpec) -> str:
        return ", ".join(
            f'"{field.name}" {self._type(field)}' for field in table.schema
        )

    def _type(self, field: StructField) -> str:
        return (
            self.text_type if field.dataType == STRING else _SQL_TYPES[field.dataType]
        )


class PostgreSQL(Dialect):
    jdbc_class = "org.postgresql.Driver"
    text_type = f"VARCHAR({MAX_TEXT_LENGTH})"

    def create_table(self, table: TableSpec) -> str:
        return f'CREATE TABLE "{table.name}" ({self._definitions(table)}, PRIMARY KEY ({_quote_identifiers(table.key)}))'

    def create_staging(self, staging: TableSpec) -> str:
        columns = (
            f'"{field.name}" {"TEXT" if field.dataType in _STAGED_AS_TEXT else self._type(field)}'
            for field in staging.schema
        )
        return f'CREATE TABLE "{staging.name}" ({", ".join(columns)})'

    def merge(
        self, table: TableSpec, staging: TableSpec, key_range: KeyRange
    ) -> list[str]:
        value_exprs = ", ".join(
            self._staged_value(staging, field) for field in table.schema
        )
        updates = ", ".join(
            f'"{name}" = EXCLUDED."{name}"'
            for name in table.columns
            if name not in table.key
        )
        return [
            f'INSERT INTO "{table.name}" ({_quote_identifiers(table.columns)}) SELECT DISTINCT {value_exprs} FROM "{staging.name}" '
            f"WHERE {key_range.of(staging)} ON CONFLICT ({_quote_identifiers(table.key)}) DO UPDATE SET {updates}"
        ]


class Derby(Dialect):
    """Dialect for Apache Derby, the database bundled with Spark. It works around four Derby quirks:

    * String comparisons ignore trailing spaces, so the length of a string key is part of the primary key.
    * String length is measured in UTF-16 code units, and a character may take two.
    * Spark can only write a null string as a CLOB, so non-key string columns are staged with that type.
    * Casts between string and timestamp shift times that fall in a DST gap of the JVM's time zone.
    """

    jdbc_class = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    text_type = f"VARCHAR({2 * MAX_TEXT_LENGTH})"

    def create_table(self, table: TableSpec) -> str:
        text_keys = _get_text_keys(table)
        length_columns = "".join(
            f', "{name}_length" INTEGER GENERATED ALWAYS AS (LENGTH("{name}"))'
            for name in text_keys
        )
        primary_key = _quote_identifiers(
            [*table.key, *(f"{name}_length" for name in text_keys)]
        )
        return f'CREATE TABLE "{table.name}" ({self._definitions(table)}{length_columns}, PRIMARY KEY ({primary_key}))'

    def create_staging(self, staging: TableSpec) -> str:
        clob_columns = {
            field.name for field in staging.schema if field.dataType in _STAGED_AS_TEXT
        } - set(staging.key)
        columns = (
            f'"{field.name}" {"CLOB" if field.name in clob_columns else self._type(field)}'
            for field in staging.schema
        )
        return f'CREATE TABLE "{staging.name}" ({", ".join(columns)})'

    def merge(
        self, table: TableSpec, staging: TableSpec, key_range: KeyRange
    ) -> list[str]:
        columns = _quote_identifiers(table.columns)
        value_exprs = [
            f'{self._staged_value(staging, field)} AS "{field.name}"'
            for field in table.schema
        ]
        length_exprs = [
            f'LENGTH("{name}") AS "{name}_length"' for name in _get_text_keys(table)
        ]
        subquery = f'SELECT DISTINCT {", ".join(value_exprs + length_exprs)} FROM "{staging.name}" WHERE {key_range.of(staging)}'
        return [
            self.delete_staged(table, staging, key_range),
            f'INSERT INTO "{table.name}" ({columns}) SELECT {columns} FROM ({subquery}) AS staged',
        ]

    def _same_key(self, left: TableSpec, right: TableSpec) -> str:
        length_conditions = (
            f'LENGTH("{left.name}"."{name}") = LENGTH("{right.name}"."{name}")'
            for name in _get_text_keys(left)
        )
        return " AND ".join([super()._same_key(left, right), *length_conditions])

    def _staged_value(self, staging: TableSpec, field: StructField) -> str:
        column = f'"{staging.name}"."{field.name}"'
        text_expr = f"CAST({column} AS {self.text_type})"
        return {STRING: text_expr, TIMESTAMP: f"TIMESTAMP({text_expr})"}.get(
            field.dataType, column
        )

    def _time_as_text(self, column_name: str) -> str:
        text_expr = super()._time_as_text(column_name)
        return f'SUBSTR({text_expr}, 1, 11) || RTRIM(CHAR(HOUR("{column_name}"))) || SUBSTR({text_expr}, 14)'


def get_dialect(url: str) -> Dialect:
    for prefix, dialect_class in (
        ("jdbc:postgresql:", PostgreSQL),
        ("jdbc:derby:", Derby),
    ):
        if url.startswith(prefix):
            return dialect_class()
    raise SettingsError("the database must be PostgreSQL or Derby")


def to_sql_literal(value: str, field: StructField) -> str:
    """Convert a value of ``field``, returned by the database as a string, to a SQL literal."""
    return (
        value
        if field.dataType in (INT, BIGINT)
        else "'{}'".format(value.replace("'", "''"))
    )


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _get_text_keys(table: TableSpec) -> list[str]:
    return [name for name in table.key if table.schema[name].dataType == STRING]
