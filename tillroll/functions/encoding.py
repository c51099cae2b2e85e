"""Serialize transactions as search documents, messages, bulk requests and log lines."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.times import TIME_FORMAT, format_time_compact
from tillroll.schemas import FIELDS, STRING, TIMESTAMP, Field

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT}


def document_json() -> Column:
    """Serialize a transaction as a compact JSON search document, preserving nulls and microseconds."""
    return _fields_to_json(FIELDS)


def message_json() -> Column:
    """Serialize a transaction as a JSON message for publishing, with the total as the last field."""
    return _fields_to_json(
        sorted(FIELDS, key=lambda field: field.column == "total_amount")
    )


def bulk_action(index: str, doc_id: str, **parameters: Column) -> Column:
    """Build the bulk action line that indexes the next line as ``doc_id``, replacing any existing document."""
    metadata = {"_index": F.lit(index), "_id": F.col(doc_id), **parameters}
    return F.to_json(
        F.struct(
            F.struct(*(value.alias(name) for name, value in metadata.items())).alias(
                "index"
            )
        )
    )


def log_line() -> Column:
    """Format a transaction as a human-readable ``field=value`` record. Values are not escaped."""
    placeholders = (
        f"{field.json_name}='%s'" if field.type == STRING else f"{field.json_name}=%s"
        for field in FIELDS
    )
    values = (
        format_time_compact(field.column) if field.type == TIMESTAMP else field.column
        for field in FIELDS
    )
    return F.format_string("Transaction{" + ", ".join(placeholders) + "}", *values)


def _fields_to_json(fields: Iterable[Field]) -> Column:
    field_exprs = ", ".join(f"{field.column} AS {field.json_name}" for field in fields)
    return F.to_json(F.expr(f"struct({field_exprs})"), JSON_OPTIONS)
