"""Repair quarantined messages whose intended values are unambiguous.

Handles quoted numbers, fractional quantities (truncated toward zero), timestamps given as epoch
milliseconds, and days or hours that overflow (2024-02-30 becomes 2024-03-01). Repaired messages then
go through the standard validation, so any other error keeps them in quarantine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import EPOCH, format_time, parse_time
from tillroll.operators import strict_json
from tillroll.operators.decode import validate_tokens, extract_field_tokens, token

_PLAIN_INTEGER = r"\A-?\d+\z"
_PLAIN_DECIMAL = r"\A-?\d+(\.\d+)?\z"
_LENIENT_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-(?!00)\d\d \d\d:"

# Inclusive range of epoch milliseconds covering the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def decode_with_repairs(messages: DataFrame) -> DataFrame:
    """Decode messages like ``decode``, repairing malformed fields where possible before validation."""
    price_col, amount_col, quantity_col, time_col = map(
        token, ("product_price", "total_amount", "product_quantity", "transaction_date")
    )
    repaired_df = (
        extract_field_tokens(messages)
        .withColumn(
            "meant_time",
            F.coalesce(
                _from_millis(time_col),
                _parse_lenient_timestamp(strict_json.decode_string_token(time_col)),
            ),
        )
        .withColumn("meant_text", format_time("meant_time"))
        .withColumns(
            {
                price_col: _unquote_if_matches(price_col, _PLAIN_DECIMAL),
                amount_col: _unquote_if_matches(amount_col, _PLAIN_DECIMAL),
                quantity_col: F.coalesce(
                    _truncate_to_integer(quantity_col),
                    _unquote_if_matches(quantity_col, _PLAIN_INTEGER),
                ),
                time_col: F.expr(
                    f"coalesce({strict_json.encode_string_token('meant_text')}, {time_col})"
                ),
            }
        )
    )
    return validate_tokens(repaired_df)


def _unquote_if_matches(token_col: str, pattern: str) -> Column:
    text = strict_json.decode_string_token(token_col)
    return F.expr(
        f"IF({strict_json.is_string(token_col)} AND {text} RLIKE r'{pattern}', {text}, {token_col})"
    )


def _truncate_to_integer(token_col: str) -> Column:
    """Truncate the quantity literal as text, since a double would round it. Only exponent notation needs a cast."""
    literal = strict_json.extract_number_literal(
        "CAST(msg_value AS STRING)", "productQuantity"
    )
    truncated = rf"""CASE WHEN {literal} RLIKE r'\.\d+\z' THEN substring_index({literal}, '.', 1)
                      WHEN contains({literal}, '.') THEN STRING(BIGINT(try_cast({literal} AS DECIMAL(38, 27)))) END"""
    return F.expr(
        f"CASE WHEN {strict_json.is_number(token_col)} AND contains({token_col}, '.') THEN {truncated} END"
    )


def _from_millis(token_col: str) -> Column:
    millis = f"try_cast({token_col} AS BIGINT)"
    min_millis, max_millis = _MILLIS_RANGE
    return F.expr(
        f"""CASE WHEN {strict_json.is_number(token_col)} AND {millis} BETWEEN {min_millis} AND {max_millis}
                 THEN timestampadd(MILLISECOND, {millis}, {EPOCH}) END"""
    )


def _parse_lenient_timestamp(text: str) -> Column:
    """Parse a timestamp, applying its day and hour as offsets from the start of the month so overflow rolls over."""
    base_time = parse_time(f"overlay({text} PLACING '01 00' FROM 9)")
    day = f"try_cast(substring({text}, 9, 2) AS INT)"
    hour = f"try_cast(substring({text}, 12, 2) AS INT)"
    normalized_time = base_time + F.expr(f"make_dt_interval({day} - 1, {hour})")
    return F.when(
        F.expr(f"{text} RLIKE r'{_LENIENT_TIMESTAMP_PATTERN}'"), normalized_time
    )
