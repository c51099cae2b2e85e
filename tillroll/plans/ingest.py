"""Queries that decode the message log and parse checkout timestamps."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.batch import ingest
from tillroll.operators.checkouts import event_times
from tillroll.plans import trial
from tillroll.schemas import POSITION_COLUMNS, QUARANTINE
from tillroll.sinks.targets import open_folder_table
from tillroll.sources.dataset import MESSAGES, read_checkouts


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message as a typed transaction, keyed by log position."""
    settings = trial.build_table_settings(spark, data_dir, MESSAGES)
    ingest.run_ingest(spark, settings)
    return open_folder_table(spark, settings, ingest.DECODED).read().drop("msg_time")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log position, rejection reason and size of each quarantined message."""
    settings = trial.build_table_settings(spark, data_dir, MESSAGES)
    ingest.run_quarantine(spark, settings)
    quarantine_df = open_folder_table(spark, settings, QUARANTINE).read()
    return quarantine_df.selectExpr(
        *POSITION_COLUMNS, "reason", "length(msg_value) AS value_bytes"
    )


def ingest_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each log partition up to its first invalid message and report where it stops and what is blocked."""
    return ingest.run_strict_ingest(
        spark, trial.build_table_settings(spark, data_dir, MESSAGES)
    )


def recover_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions recovered from quarantine by repairing quoted numbers, quantities and timestamps."""
    settings = trial.build_table_settings(spark, data_dir, MESSAGES)
    ingest.run_quarantine(spark, settings)
    ingest.run_recovery(spark, settings)
    return open_folder_table(spark, settings, ingest.RECOVERED).read().drop("msg_time")


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each checkout's event time into a timestamp, calendar fields and a reformatted string."""
    return event_times(read_checkouts(spark, data_dir))
