"""Prepare checkouts for publishing as messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.encoding import message_json
from tillroll.functions.money import line_total
from tillroll.functions.times import format_time, parse_time

_IS_PRICED = "product_price IS NOT NULL AND product_quantity IS NOT NULL"


def to_messages(checkouts: DataFrame) -> DataFrame:
    """Serialise each priced checkout and its line total as a message keyed by transaction id.

    String fields, including the timestamp, are passed through; the consumer is responsible for validating them.
    """
    return (
        checkouts.filter(_IS_PRICED)
        .withColumn("total_amount", line_total())
        .select(
            F.col("transaction_id").cast("binary").alias("msg_key"),
            message_json().cast("binary").alias("msg_value"),
        )
    )


def filter_unpriced(checkouts: DataFrame) -> DataFrame:
    """Return checkouts whose total cannot be computed because the price or quantity is null."""
    return checkouts.filter(f"NOT ({_IS_PRICED})")


def event_times(checkouts: DataFrame) -> DataFrame:
    """Parse each checkout's timestamp, extract its date parts and reformat it. Invalid timestamps yield nulls."""
    parsed = checkouts.select(
        "transaction_id",
        F.col("transaction_date").alias("time_text"),
        parse_time("transaction_date").alias("event_time"),
    )
    return parsed.withColumns(
        {
            "event_date": F.col("event_time").cast("date"),
            "year": F.year("event_time"),
            "month": F.month("event_time"),
            "formatted": format_time("event_time"),
        }
    )
