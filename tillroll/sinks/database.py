"""Keyed tables in a SQL database.

Spark's JDBC writer cannot upsert, so the executors load a staging table in parallel batches. The staging
table is then merged into the target with one transaction per key range. Every step is idempotent and can
safely be retried.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import UnknownException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.times import format_time
from tillroll.schemas import (
    ARRIVAL_TYPES,
    INT,
    MAX_TEXT_LENGTH,
    STRING,
    TIMESTAMP,
    TableSpec,
    schema_of,
)
from tillroll.session import cached
from tillroll.settings import Database
from tillroll.sinks.dialects import (
    DELETE_FLAG_COLUMN,
    KeyRange,
    get_dialect,
    to_sql_literal,
)
from tillroll.sinks.folder_table import FolderTable
from tillroll.sinks.refusals import to_rejected_records
from tillroll.sinks.retry import with_retries

_ARRIVAL_FIELDS = schema_of(**ARRIVAL_TYPES).fields


class DatabaseTable:
    """A single-writer JDBC table defined by ``spec``. Rows that cannot be stored go to ``rejected_table``.

    If the table follows arrival order, a companion table ``<name>_arrivals`` tracks each row's source
    message, so that a stale message cannot overwrite a newer version. The target table needs no
    extra columns for this, so an existing table can be used unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        spec: TableSpec,
        rejected_table: FolderTable | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self._database = database
        self._refusals = rejected_table
        self._sql = get_dialect(database.url)
        self._table = replace(spec, name=database.table_prefix + spec.name)
        arrival_schema = StructType(
            [*(spec.schema[name] for name in spec.key), *_ARRIVAL_FIELDS]
        )
        self._arrivals = TableSpec(
            f"{self._table.name}_arrivals", arrival_schema, spec.key
        )
        staging_fields = [
            *spec.schema,
            *(_ARRIVAL_FIELDS if spec.follows_arrival else []),
            *schema_of(**{DELETE_FLAG_COLUMN: INT}),
        ]
        self._staging = TableSpec(
            f"{self._table.name}_staging", StructType(staging_fields), spec.key
        )
        self._options = {**database.credentials, "driver": self._sql.jdbc_class}
        self._retried = partial(
            with_retries,
            errors=(Py4JJavaError, UnknownException),
            retries=database.retries,
            first_pause=database.retry_seconds,
        )

    def create(self, initial_df: DataFrame | None = None) -> None:
        """If the table does not exist, create it with its primary key and seed it with ``initial_df``."""
        dialect = self._sql
        self._create_if_absent(
            self._staging,
            dialect.create_staging(self._staging),
            dialect.index_staging(self._staging),
        )
        if self.spec.follows_arrival:
            self._create_if_absent(self._arrivals, dialect.create_table(self._arrivals))
        if (
            self._create_if_absent(self._table, dialect.create_table(self._table))
            and initial_df is not None
        ):
            self.write(initial_df)

    def write(self, rows: DataFrame, delete_where: str | None = None) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete_where`` delete their key instead.

        A row without arrival columns overrides all earlier writes and is overridden by any message written later.
        """
        has_arrival_columns = "msg_time" in rows.columns
        flagged_df = rows.withColumns(
            {
                DELETE_FLAG_COLUMN: F.expr(delete_where or "false").cast("int"),
                "reason": self._objection(),
            }
        )
        with cached(flagged_df):
            self._retried(
                partial(self._load, self._staging, flagged_df.filter("reason IS NULL"))
            )
            if not (rejected_df := flagged_df.filter("reason IS NOT NULL")).isEmpty():
                self._refusals.write(to_rejected_records(rejected_df, self.spec))
        if self._row_count(self._staging):
            for key_range in self._key_ranges(
                self._staging, self._database.rows_per_transaction
            ):
                self._retried(
                    partial(
                        self._execute,
                        *self._merge(
                            key_range, has_arrival_columns, bool(delete_where)
                        ),
                    )
                )

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned into key ranges with similar row counts."""
        options = {**self._options, "fetchsize": str(self._database.batch_size)}
        subquery = f'({self._sql.select(self._table)}) "{self._table.name}"'
        rows_per_connection = math.ceil(
            (self._row_count(self._table) + 1) / self._database.connections
        )
        predicates = [
            key_range.of(self._table)
            for key_range in self._key_ranges(
                self._table, max(rows_per_connection, self._database.batch_size)
            )
        ]
        df = self.spark.read.jdbc(
            self._database.url, subquery, predicates=predicates, properties=options
        )
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.spec.schema)
        )

    def _objection(self) -> Column:
        """Return each row's rejection reason, or null. Without a rejected table, validation is left to the database."""
        string_columns = [
            F.col(field.name)
            for field in self.spec.schema
            if field.dataType == STRING and self._refusals
        ]
        length_checks = (
            F.when(F.length(column) > MAX_TEXT_LENGTH, "too_long")
            for column in string_columns
        )
        nul_checks = (
            F.when(column.contains("\0"), "nul_character") for column in string_columns
        )
        return F.coalesce(*length_checks, *nul_checks, F.lit(None).cast(STRING))

    def _merge(
        self, key_range: KeyRange, has_arrival_columns: bool, apply_deletes: bool
    ) -> list[str]:
        dialect, staging = self._sql, self._staging
        statements = dialect.merge(self._table, staging, key_range)
        if apply_deletes:
            statements.append(
                dialect.delete_staged(
                    self._table, staging, key_range, removals_only=True
                )
            )
        if not self.spec.follows_arrival:
            return statements
        if not has_arrival_columns:
            return [
                *statements,
                dialect.delete_staged(self._arrivals, staging, key_range),
            ]
        delete_stale_sql = dialect.discard_outdated(staging, self._arrivals, key_range)
        return [
            delete_stale_sql,
            *statements,
            *dialect.merge(self._arrivals, staging, key_range),
        ]

    def _load(self, staging: TableSpec, rows: DataFrame) -> None:
        """Truncate and load the staging table, repartitioning ``rows`` to the connection limit.

        Coalescing instead would limit all upstream work on ``rows`` to that number of tasks.
        """
        database = self._database
        fields = [field for field in staging.schema if field.name in rows.columns]
        columns = (
            format_time(f.name).alias(f.name) if f.dataType == TIMESTAMP else f.name
            for f in fields
        )
        staging_df = rows.select(*columns).repartition(
            database.connections, *staging.key
        )
        options = {**self._options, "batchsize": str(database.batch_size)}
        self._execute(f'TRUNCATE TABLE "{staging.name}"')
        staging_df.write.jdbc(database.url, f'"{staging.name}"', "append", options)

    def _key_ranges(self, table: TableSpec, rows_per_range: int) -> Iterator[KeyRange]:
        """Yield ranges of about ``rows_per_range`` rows each that together cover the entire key space."""
        lower_bound = None
        while (
            boundary_key := self._value(
                self._sql.key_at(table, KeyRange(lower_bound), rows_per_range)
            )
        ) is not None:
            upper_bound = to_sql_literal(boundary_key, table.schema[table.key[0]])
            yield KeyRange(lower_bound, upper_bound)
            lower_bound = upper_bound
        yield KeyRange(lower_bound)

    def _row_count(self, table: TableSpec) -> int:
        return int(self._value(f'SELECT COUNT(*) FROM "{table.name}"'))

    def _value(self, query: str) -> str | None:
        """Return the scalar result of ``query`` as a string, or None if it returns no rows."""

        def fetch_scalar() -> str | None:
            with self._connection() as connection:
                result_set = connection.createStatement().executeQuery(query)
                return result_set.getString(1) if result_set.next() else None

        return self._retried(fetch_scalar)

    def _create_if_absent(self, table: TableSpec, *statements: str) -> bool:
        def create() -> bool:
            with self._connection() as connection:
                table_exists = (
                    connection.getMetaData()
                    .getTables(None, connection.getSchema(), table.name, None)
                    .next()
                )
            if not table_exists:
                self._execute(*statements)
            return not table_exists

        return self._retried(create)

    def _execute(self, *statements: str) -> None:
        """Execute ``statements`` in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a connection on the Spark driver. Spark's class loader also finds JDBC jars from ``--packages``."""
        java = self.spark._jvm.java
        class_loader = java.lang.Thread.currentThread().getContextClassLoader()
        properties = java.util.Properties()
        for name, value in self._database.credentials.items():
            properties.setProperty(name, value)
        connection = (
            class_loader.loadClass(self._sql.jdbc_class)
            .newInstance()
            .connect(self._database.url, properties)
        )
        try:
            yield connection
        finally:
            connection.close()
