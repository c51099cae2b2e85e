"""Helpers for building small test inputs and comparing results against DuckDB."""

import json
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.plans import sql
from tillroll.schemas import FIELDS


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_sale(
    seq: int,
    transaction_id: str | None = "t",
    amount: float = 10.0,
    time="2024-01-31 10:00",
    **overrides,
) -> dict:
    """Build a transaction feed row."""
    return {
        "seq": seq,
        "transaction_id": transaction_id,
        "product_id": "p1",
        "product_name": "lamp",
        "product_price": amount,
        "product_quantity": 1,
        "product_brand": "brand",
        "total_amount": amount,
        "currency": "AAA",
        "customer_id": "c1",
        "transaction_date": parse_timestamp(time) if isinstance(time, str) else time,
        "pay_method": "card",
        **overrides,
    }


def to_message_json(row: dict) -> str:
    """Serialize the transaction in ``row`` to the producer's JSON format."""
    payload = {field.json_name: row[field.column] for field in FIELDS}
    return json.dumps(payload, default=lambda time: time.isoformat(" ", "microseconds"))


def make_message(
    offset: int,
    value: dict | str | bytes | None,
    partition: int = 0,
    time="2024-02-01 00:00",
) -> dict:
    """Build a message log row. A dict ``value`` is treated as a feed row and serialized to JSON."""
    payload = to_message_json(value) if isinstance(value, dict) else value
    return {
        "msg_time": parse_timestamp(time) if isinstance(time, str) else time,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_key": b"key",
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
    }


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def write_file(path: Path, schema: StructType, records: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)
    return str(path)


def add_stream_file(folder: str, schema: StructType, records: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a folder that a streaming query may be reading."""
    filename = f"{uuid.uuid4().hex}.parquet"
    Path(write_file(Path(folder, f".{filename}"), schema, records)).rename(
        Path(folder, filename)
    )


def read_records(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = zip(
        *(table[name].to_pylist() for name in columns or table.column_names),
        strict=True,
    )
    tuples = (
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in values
    )
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run ``statement`` in DuckDB, with a view for each Parquet table in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def expected_rows(query_name: str, folder: str) -> pa.Table:
    return run_sql(sql.build_statement(query_name), folder)


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names and rows match exactly, ignoring row order."""
    assert actual.columns == expected.column_names
    actual_counts = Counter(rows(actual))
    expected_counts = Counter(rows(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} extra: {extra[:2]}; {len(missing)} missing: {missing[:2]}"


def split_into_batches(
    records: Sequence[dict], num_batches: int
) -> list[Sequence[dict]]:
    return [
        records[len(records) * i // num_batches : len(records) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


def delete_last_commits(state_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after writing, so the job replays those batches."""
    for commits_dir in Path(state_dir).glob("*/commits"):
        last_batch_id = max(
            (int(path.name) for path in commits_dir.glob("[0-9]*")), default=None
        )
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)
