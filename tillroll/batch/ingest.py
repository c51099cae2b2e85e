"""Batch jobs for archived messages: lenient ingest, strict ingest, quarantine and recovery.

Output tables are keyed by message partition and offset, so reruns do not create duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.operators.decode import (
    select_accepted,
    decode,
    select_quarantined,
    deduplicate_for_storage,
)
from tillroll.operators.repair import decode_with_repairs
from tillroll.schemas import (
    ARRIVAL_TYPES,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    QUARANTINE,
    TRANSACTION_TYPES,
    TableSpec,
    schema_of,
)
from tillroll.session import materialize
from tillroll.settings import Settings
from tillroll.sinks.targets import open_folder_table, write_concurrently
from tillroll.sources.parquet import read_table

DECODED = TableSpec(
    "decoded_transactions",
    schema_of(**ARRIVAL_TYPES, **TRANSACTION_TYPES),
    POSITION_COLUMNS,
)
RECOVERED = TableSpec("recovered_transactions", DECODED.schema, POSITION_COLUMNS)


class InvalidMessage(ValueError):
    """Raised when strict ingest encounters an invalid message."""


def run_ingest(spark: SparkSession, settings: Settings) -> None:
    """Decode archived messages into a table of typed transactions and quarantine the invalid ones."""
    messages = read_table(spark, settings.required("input"), MESSAGE_SCHEMA)
    decoded = materialize(deduplicate_for_storage(decode(messages)), "outcomes")
    decoded_table = open_folder_table(spark, settings, DECODED)
    quarantine_table = open_folder_table(spark, settings, QUARANTINE)
    write_concurrently(
        spark,
        {
            decoded_table: select_accepted(decoded),
            quarantine_table: select_quarantined(decoded),
        },
    )


def run_quarantine(spark: SparkSession, settings: Settings) -> None:
    """Quarantine an archive's invalid messages with their original payload and rejection reason."""
    messages = read_table(spark, settings.required("input"), MESSAGE_SCHEMA)
    open_folder_table(spark, settings, QUARANTINE).write(
        select_quarantined(decode(messages)).dropDuplicates(list(POSITION_COLUMNS))
    )


def run_recovery(spark: SparkSession, settings: Settings) -> None:
    """Move the quarantined messages that can be repaired into a table of recovered transactions."""
    quarantine_table = open_folder_table(spark, settings, QUARANTINE)
    quarantined = quarantine_table.read()
    recovered_table = open_folder_table(spark, settings, RECOVERED)
    recovered_table.write(select_accepted(decode_with_repairs(quarantined)))
    quarantine_table.write(
        quarantined.join(
            recovered_table.read_last_write(), list(POSITION_COLUMNS), "left_semi"
        ),
        delete_where="true",
    )


def run_strict_ingest(spark: SparkSession, settings: Settings) -> DataFrame:
    """Ingest each log partition up to its first invalid message, and report the stop offsets.

    If ``settings.strict`` is set and any partition has an invalid message, raises ``InvalidMessage`` after
    writing the accepted transactions.
    """
    messages = read_table(spark, settings.required("input"), MESSAGE_SCHEMA)
    decoded = materialize(deduplicate_for_storage(decode(messages)), "outcomes")
    first_errors = materialize(_first_error_per_partition(decoded), "stops")
    stop_offsets = first_errors.drop("reason")
    with_stop_offsets = select_accepted(decoded).join(
        stop_offsets, "msg_partition", "left"
    )
    decoded_table = open_folder_table(spark, settings, DECODED)
    decoded_table.write(
        with_stop_offsets.filter("stop_offset IS NULL OR msg_offset < stop_offset")
    )

    if settings.strict and (error := first_errors.orderBy("msg_partition").first()):
        raise InvalidMessage(
            f"partition {error.msg_partition}, offset {error.stop_offset}: {error.reason}"
        )
    return _build_partition_report(
        messages.join(stop_offsets, "msg_partition", "left"),
        decoded_table.read_last_write(),
    )


def _build_partition_report(messages: DataFrame, written: DataFrame) -> DataFrame:
    accepted_totals = written.groupBy("msg_partition").agg(
        F.count("*").alias("accepted"),
        money_sum("total_amount").alias("accepted_sales"),
    )
    blocked_counts = messages.groupBy("msg_partition", "stop_offset").agg(
        F.expr(
            "count(DISTINCT IF(msg_offset >= stop_offset, msg_offset, NULL)) AS held_back"
        )
    )
    return blocked_counts.join(accepted_totals, "msg_partition", "left").selectExpr(
        "msg_partition",
        "stop_offset",
        "zeroifnull(accepted) AS accepted",
        "zeroifnull(accepted_sales) AS accepted_sales",
        "held_back",
    )


def _first_error_per_partition(decoded: DataFrame) -> DataFrame:
    return (
        select_quarantined(decoded)
        .groupBy("msg_partition")
        .agg(
            F.min("msg_offset").alias("stop_offset"),
            F.min_by("reason", "msg_offset").alias("reason"),
        )
    )
