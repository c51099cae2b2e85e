"""Decode raw messages into typed transactions, tagging invalid messages with a rejection reason.

Batch and streaming jobs share the same expressions. The first matching reason is reported:

empty          the payload is null or zero-length
malformed      the payload is not exactly one strict JSON object in UTF-8
unknown_field  the object has a key other than the eleven transaction fields (case-sensitive)
wrong_type     a field contains an object or array, a price or amount is not a finite number, or the
               quantity is not a 32-bit integer literal
missing_field  the id, product name or timestamp is missing or null
bad_time       the timestamp is invalid or not in the expected format
too_long       a string exceeds its column's maximum length

Messages consisting of the JSON literal ``null`` are silently skipped. Missing numbers default to 0,
and numbers and booleans in text fields are coerced to strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.checks import HAS_OVERLONG_TEXT
from tillroll.functions.times import parse_time
from tillroll.operators import strict_json
from tillroll.schemas import (
    ARRIVAL_COLUMNS,
    DOUBLE,
    FIELDS,
    INT,
    MESSAGE_COLUMNS,
    POSITION_COLUMNS,
    REQUIRED_COLUMNS,
    TIMESTAMP,
    TRANSACTION_COLUMNS,
    Field,
)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
SKIPPED = "skipped"

MESSAGE_TEXT = "try_validate_utf8(CAST(msg_value AS STRING))"


def decode(messages: DataFrame) -> DataFrame:
    """Decode messages, adding ``status``, ``reason`` and, for accepted messages, the transaction columns."""
    return validate_tokens(extract_field_tokens(messages))


def select_accepted(decoded: DataFrame) -> DataFrame:
    """Select the arrival and transaction columns of valid messages."""
    return decoded.filter(f"status = '{ACCEPTED}'").selectExpr(
        *ARRIVAL_COLUMNS, *TRANSACTION_COLUMNS
    )


def select_quarantined(decoded: DataFrame) -> DataFrame:
    """Select the raw columns and rejection reason of invalid messages."""
    return decoded.filter(f"status = '{QUARANTINED}'").selectExpr(
        *MESSAGE_COLUMNS, "reason"
    )


def raise_on_invalid(decoded: DataFrame) -> DataFrame:
    """Pass ``decoded`` through, raising an error with the partition and offset when an invalid row is evaluated."""
    error_sql = "format_string('invalid message at partition %d, offset %d: %s', msg_partition, msg_offset, reason)"
    return decoded.withColumn(
        "status", F.expr(f"IF(reason IS NULL, status, raise_error({error_sql}))")
    )


def prepare_for_storage(decoded: DataFrame) -> DataFrame:
    """Drop skipped messages, keeping typed columns for accepted ones and raw bytes for quarantined ones."""
    return decoded.filter(f"status != '{SKIPPED}'").selectExpr(
        *ARRIVAL_COLUMNS,
        *(
            f"IF(reason IS NULL, NULL, {column}) AS {column}"
            for column in ("msg_key", "msg_value")
        ),
        "reason",
        *(
            f"IF(reason IS NULL, {column}, NULL) AS {column}"
            for column in TRANSACTION_COLUMNS
        ),
        "status",
    )


def deduplicate_for_storage(decoded: DataFrame) -> DataFrame:
    """Apply ``prepare_for_storage`` and deduplicate by log position. Tasks deduplicate locally before the shuffle."""
    return prepare_for_storage(decoded).dropDuplicates(list(POSITION_COLUMNS))


def decode_and_deduplicate(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the arrival columns and ``columns`` of each valid message, with duplicates removed.

    Deduplication runs after decoding, so only these columns are shuffled, not the raw payloads.
    """
    return (
        select_accepted(decode(messages)).select(*ARRIVAL_COLUMNS, *columns).distinct()
    )


def token(column: str) -> str:
    """Return the name of the JSON token column that ``extract_field_tokens`` adds for a transaction column."""
    return f"{column}_token"


def extract_field_tokens(messages: DataFrame) -> DataFrame:
    """Parse each message and extract the JSON token of every field (first decoding step)."""
    return strict_json.with_fields(
        messages,
        MESSAGE_TEXT,
        {token(field.column): field.json_name for field in FIELDS},
    )


def validate_tokens(tokens: DataFrame) -> DataFrame:
    """Cast tokens to their column types and assign each message a status and reason (second decoding step)."""
    validated = tokens.withColumns(
        {field.column: _cast_field(field) for field in FIELDS}
    ).withColumn("reason", _rejection_reason())
    status = f"""CASE WHEN reason IS NOT NULL THEN '{QUARANTINED}'
                      WHEN json_kind = '{strict_json.NULL}' THEN '{SKIPPED}' ELSE '{ACCEPTED}' END"""
    # The generator blocks predicate pushdown. Without it, filtering on the outcome would duplicate the
    # JSON parsing expression in the filter once per field.
    outcome = f"inline(array(struct({status} AS status, reason, {', '.join(TRANSACTION_COLUMNS)})))"
    return validated.selectExpr(*MESSAGE_COLUMNS, outcome)


def _cast_field(field: Field) -> Column:
    """Cast a field's token to its type. For numbers and timestamps, null means the cast failed."""
    value = token(field.column)
    if field.type == TIMESTAMP:
        return parse_time(strict_json.decode_string_token(value))
    if field.type in (DOUBLE, INT):
        number = f"try_cast({value} AS {field.type.simpleString()})"
        return F.expr(
            f"CASE WHEN {value} IS NULL THEN 0 WHEN {strict_json.is_number(value)} THEN {number} END"
        )
    raw_literal = strict_json.extract_number_literal(
        "CAST(msg_value AS STRING)", field.json_name
    )
    return F.expr(
        f"""CASE WHEN {strict_json.is_string(value)} THEN {strict_json.decode_string_token(value)}
                 WHEN {strict_json.is_number(value)} OR {strict_json.is_infinite(value)} THEN {raw_literal}
                 ELSE {value} END"""
    )


def _has_wrong_type(field: Field) -> str:
    if field.type == DOUBLE:
        return f"{field.column} IS NULL OR abs({field.column}) = double('Infinity')"
    if field.type == INT:
        return f"{field.column} IS NULL"
    return strict_json.is_container(token(field.column))


def _rejection_reason() -> Column:
    wrong_type = " OR ".join(_has_wrong_type(field) for field in FIELDS)
    missing_field = " OR ".join(
        f"{token(column)} IS NULL" for column in REQUIRED_COLUMNS
    )
    return F.expr(f"""CASE WHEN msg_value IS NULL OR length(msg_value) = 0 THEN 'empty'
                 WHEN json_kind IS NULL THEN 'malformed'
                 WHEN json_kind = '{strict_json.NULL}' THEN NULL
                 WHEN has_other_members THEN 'unknown_field'
                 WHEN {wrong_type} THEN 'wrong_type'
                 WHEN {missing_field} THEN 'missing_field'
                 WHEN transaction_date IS NULL THEN 'bad_time'
                 WHEN {HAS_OVERLONG_TEXT} THEN 'too_long' END""")
