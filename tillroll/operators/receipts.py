"""Format the publisher's log output: record contents and delivery receipts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Never matches inside a string value: a key's closing quote follows a letter, an escaped quote follows a backslash.
_NULL_VALUE = r'(?<=[a-z]":)null'
# The only line breaks that JSON does not escape.
_RARE_LINE_BREAKS = "\x85\u2028\u2029"


def format_record_literal() -> Column:
    """Format the record in ``msg_value`` as a single-line Python literal."""
    text = F.regexp_replace(F.col("msg_value").cast("string"), _NULL_VALUE, "None")
    for character in _RARE_LINE_BREAKS:
        text = F.replace(text, F.lit(character), F.lit(f"\\u{ord(character):04x}"))
    return text


def format_delivery_error(error: str) -> Column:
    return F.format_string(
        "Delivery failed for User record %s: %s",
        F.col("msg_key").cast("string"),
        F.lit(error),
    )


def build_delivery_log(delivered: DataFrame, topic_name: str) -> DataFrame:
    """Return the key, total, partition, offset, record literal (``echo``) and ``receipt`` of each delivered message."""
    key = F.col("msg_key").cast("string")
    receipt_template = "User record %s successfully produced to %s [%d] at offset %d"
    return delivered.select(
        key.alias("msg_key"),
        F.expr(
            "from_json(CAST(msg_value AS STRING), 'totalAmount DOUBLE').totalAmount AS total_amount"
        ),
        "msg_partition",
        "msg_offset",
        format_record_literal().alias("echo"),
        F.format_string(
            receipt_template, key, F.lit(topic_name), "msg_partition", "msg_offset"
        ).alias("receipt"),
    )
