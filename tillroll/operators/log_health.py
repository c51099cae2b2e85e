"""Message log health checks: offset gaps, late data, invalid messages and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import to_cents, from_cents, money_sum
from tillroll.functions.times import epoch_millis
from tillroll.operators import strict_json
from tillroll.operators.decode import (
    ACCEPTED,
    MESSAGE_TEXT,
    decode_and_deduplicate,
    decode,
)
from tillroll.schemas import ARRIVAL_COLUMNS, FIELDS, POSITION_COLUMNS

OFFSETS_PER_BLOCK = 1 << 16

# Exclusive upper bound of each lateness bucket, in milliseconds.
_LATENESS_BUCKETS = {
    "future": 0,
    "under_1_minute": 60_000,
    "under_1_hour": 3_600_000,
    "under_1_day": 86_400_000,
    "under_30_days": 30 * 86_400_000,
}


def find_offset_gaps(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return the offset gaps in each log partition, with the timestamps of the messages on either side.

    A log partition is too large for one task, so gaps are detected within blocks of offsets and then
    between adjacent blocks.
    """
    offsets = messages.selectExpr(
        "msg_partition",
        f"msg_offset DIV {offsets_per_block} AS block",
        "msg_offset AS first_offset",
        "msg_time AS first_time",
    )
    message_ranges = offsets.distinct().selectExpr(
        "*", "first_offset AS last_offset", "first_time AS last_time"
    )
    block_ranges = offsets.groupBy("msg_partition", "block").agg(
        F.min("first_offset").alias("first_offset"),
        F.min_by("first_time", "first_offset").alias("first_time"),
        F.max("first_offset").alias("last_offset"),
        F.max_by("first_time", "first_offset").alias("last_time"),
    )
    return _find_gaps_between_ranges(
        message_ranges, "msg_partition", "block"
    ).unionByName(_find_gaps_between_ranges(block_ranges, "msg_partition"))


def _find_gaps_between_ranges(ranges: DataFrame, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("first_offset")
    return (
        ranges.select(
            "msg_partition",
            F.lag("last_offset").over(window).alias("below"),
            "first_offset",
            F.lag("last_time").over(window).alias("time_before"),
            "first_time",
        )
        .filter("first_offset - below > 1")
        .selectExpr(
            "msg_partition",
            "below + 1 AS first_missing",
            "first_offset - 1 AS last_missing",
            "first_offset - below - 1 AS missing",
            "time_before",
            "first_time AS time_after",
        )
    )


def bucket_by_lateness(messages: DataFrame) -> DataFrame:
    """Aggregate valid message counts and sales by arrival date and lateness (arrival time minus event time)."""
    when_clauses = " ".join(
        f"WHEN delay < {upper_ms} THEN '{bucket}'"
        for bucket, upper_ms in _LATENESS_BUCKETS.items()
    )
    return (
        decode_and_deduplicate(messages, "transaction_date", "total_amount")
        .withColumn(
            "delay", epoch_millis("msg_time") - epoch_millis("transaction_date")
        )
        .groupBy(
            F.expr("CAST(msg_time AS DATE) AS arrival_date"),
            F.expr(f"CASE {when_clauses} ELSE 'later' END AS band"),
        )
        .agg(
            F.count("*").alias("messages"),
            money_sum("total_amount").alias("total_sales"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def daily_total_revisions(messages: DataFrame) -> DataFrame:
    """Return each transaction date's running total as of the end of each day on which its messages arrived."""
    window = Window.partitionBy("transaction_date").orderBy("arrival_date")
    return (
        decode_and_deduplicate(messages, "transaction_date", "total_amount")
        .groupBy(
            F.expr("CAST(transaction_date AS DATE) AS transaction_date"),
            F.expr("CAST(msg_time AS DATE) AS arrival_date"),
        )
        .agg(F.sum(to_cents("total_amount")).alias("cents"))
        .select(
            "transaction_date",
            "arrival_date",
            F.row_number().over(window).alias("revision"),
            from_cents("cents").alias("added_sales"),
            from_cents(F.sum("cents").over(window)).alias("total_sales"),
        )
    )


def daily_outcomes(messages: DataFrame) -> DataFrame:
    """Return the message count, duplicate count and daily share for each arrival date and outcome.

    The outcome is 'accepted', 'skipped' or a rejection reason.
    """
    return (
        decode(messages)
        .groupBy(*ARRIVAL_COLUMNS, F.coalesce("reason", "status").alias("outcome"))
        .agg(F.count("*").alias("landings"))
        .groupBy(F.expr("CAST(msg_time AS DATE) AS arrival_date"), "outcome")
        .agg(F.count("*").alias("messages"), F.expr("sum(landings - 1) AS copies"))
        .withColumn(
            "share",
            F.col("messages")
            / F.sum("messages").over(Window.partitionBy("arrival_date")),
        )
    )


def find_misrouted_transactions(messages: DataFrame) -> DataFrame:
    """Return transactions with valid messages that are not keyed by transaction id or span log partitions.

    Ordering is only guaranteed within a partition, so their latest version is determined by timestamp.
    """
    return (
        decode(messages)
        .filter(f"status = '{ACCEPTED}'")
        .selectExpr(
            "transaction_id",
            *POSITION_COLUMNS,
            "NOT msg_key <=> CAST(transaction_id AS BINARY) AS miskeyed",
        )
        .distinct()
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("miskeyed").alias("miskeyed_messages"),
            F.expr("min(msg_partition) < max(msg_partition) AS spans_partitions"),
        )
        .filter("miskeyed_messages > 0 OR spans_partitions")
    )


def profile_field_usage(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times for each top-level field and JSON type.

    All JSON object messages are included, even invalid transactions. Counting uses a bitmap of offsets,
    which deduplicates messages without shuffling the raw payloads.
    """
    is_declared = F.col("field_name").isin([field.json_name for field in FIELDS])
    return (
        strict_json.explode_members(messages, MESSAGE_TEXT)
        .groupBy(
            F.expr("member_name AS field_name"),
            F.expr(f"{strict_json.json_type('member_token')} AS json_type"),
            "msg_partition",
            F.shiftright("msg_offset", 6),
        )
        .agg(
            F.expr("bit_or(shiftleft(1L, INT(msg_offset & 63))) AS offsets"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .groupBy("field_name", "json_type", is_declared.alias("declared"))
        .agg(
            F.sum(F.bit_count("offsets")).alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
