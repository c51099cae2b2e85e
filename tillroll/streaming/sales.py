"""The sales stream: from raw messages to the transactions table, the totals, the search index and the log.

Each target has its own checkpoint and all writes are idempotent, so the job can safely stop at any
point, even between writes to different targets.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.times import time_literal
from tillroll.operators.decode import ACCEPTED, QUARANTINED
from tillroll.operators.documents import to_documents
from tillroll.operators.latest import latest_per_key
from tillroll.schemas import (
    ARRIVAL_COLUMNS,
    INDEX,
    MESSAGE_SCHEMA,
    QUARANTINE,
    TRANSACTIONS,
)
from tillroll.settings import TEXT_LOG, Settings, SettingsError
from tillroll.sinks.targets import Target, open_folder_table, open_target
from tillroll.sinks.versions import Batch
from tillroll.sources.parquet import read_table
from tillroll.streaming.change_feed import RUNNING_TOTALS, start_running_totals
from tillroll.streaming.ingest import admit, start_ingest, stream_outcomes
from tillroll.streaming.runner import Streams
from tillroll.streaming.text_log import start_text_log
from tillroll.streaming.totals import LIVE_TOTALS, start_totals
from tillroll.streaming.updates import TOTAL_UPDATES, start_total_updates

_ID_KEYED_SPECS = (TRANSACTIONS, INDEX)
_KEYED_SPECS = (*_ID_KEYED_SPECS, *LIVE_TOTALS)
TARGET_NAMES = (
    *(spec.name for spec in _KEYED_SPECS),
    RUNNING_TOTALS.name,
    TOTAL_UPDATES,
    TEXT_LOG,
)


def run_sales_stream(spark: SparkSession, settings: Settings) -> None:
    """Incrementally update the transactions table, totals, search index and text log from the topic."""
    with Streams(spark, settings) as streams:
        start_sales_stream(streams)


def run_history_load(spark: SparkSession, settings: Settings) -> None:
    """Backfill the targets from a message archive so that the sales stream can continue from there.

    If ``as_of`` is set, only earlier messages are loaded. The stream then adds to the backfilled totals and skips
    messages already loaded from the archive.
    """
    tables = _create_tables(spark, settings)
    archive = read_table(spark, settings.required("input"), MESSAGE_SCHEMA)
    admit(
        settings,
        (
            archive.filter(archive.msg_time < time_literal(settings.as_of))
            if settings.as_of
            else archive
        ),
    )
    with Streams(spark, replace(settings, follow=False)) as streams:
        _start_targets(streams, tables)


def start_sales_stream(streams: Streams) -> None:
    """Create the configured targets if they do not exist, and start the queries that maintain them."""
    tables = _create_tables(streams.spark, streams.settings)
    start_ingest(streams)
    _start_targets(streams, tables)


def _create_tables(spark: SparkSession, settings: Settings) -> list[Target]:
    if unknown_targets := sorted(set(settings.targets) - set(TARGET_NAMES)):
        raise SettingsError(
            f"unknown targets {unknown_targets}; choose from {list(TARGET_NAMES)}"
        )
    tables = [
        open_target(spark, settings, spec)
        for spec in _KEYED_SPECS
        if spec.name in settings.targets
    ]
    for table in tables:
        table.create()
    return tables


def _start_targets(streams: Streams, tables: list[Target]) -> None:
    spark, settings = streams.spark, streams.settings
    quarantine = open_folder_table(spark, settings, QUARANTINE)
    streams.for_each_batch(
        QUARANTINE.name, stream_outcomes(spark, settings, QUARANTINED), quarantine.write
    )
    transactions = stream_outcomes(spark, settings, ACCEPTED)
    for table in tables:
        start_query = (
            start_latest_versions if table.spec in _ID_KEYED_SPECS else start_totals
        )
        start_query(streams, transactions, table)
    if TOTAL_UPDATES in settings.targets:
        start_total_updates(streams, transactions)
    if TEXT_LOG in settings.targets:
        start_text_log(streams, transactions)
    if RUNNING_TOTALS.name in settings.targets:
        streams.await_backlog()
        start_running_totals(
            streams, stream_outcomes(spark, settings, ACCEPTED, whole_backlog=True)
        )


def start_latest_versions(
    streams: Streams, transactions: DataFrame, table: Target
) -> None:
    """Upsert the latest version of each transaction in every batch. The target itself ignores stale versions."""

    def upsert(batch_df: DataFrame, batch: Batch) -> None:
        latest = latest_per_key(batch_df, TRANSACTIONS.key, ARRIVAL_COLUMNS)
        table.write(
            to_documents(latest, *ARRIVAL_COLUMNS) if table.spec == INDEX else latest
        )

    streams.for_each_batch(table.spec.name, transactions, upsert)
