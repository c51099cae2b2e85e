"""Streaming jobs run over the full message log. Each returns the final contents of its targets."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators.legacy_totals import LEGACY_TOTALS
from tillroll.operators.totals import union_totals
from tillroll.plans import trial
from tillroll.settings import INDEX_NAME, Settings, Topic
from tillroll.sinks.targets import open_folder_table
from tillroll.sources.dataset import CHECKOUTS_TABLE, MESSAGES
from tillroll.sources.parquet import read_table
from tillroll.streaming.change_feed import RUNNING_TOTALS
from tillroll.streaming.landing import read_landed, run_landing
from tillroll.streaming.publish import run_publisher
from tillroll.streaming.sales import run_history_load, run_sales_stream
from tillroll.streaming.updates import TOTAL_UPDATES, parse_updates, get_updates_topic


def sales_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sales stream and return the amount of every stored row and document."""
    settings = trial.build_message_settings(spark, data_dir)
    run_sales_stream(spark, settings)
    return _read_stored_amounts(spark, settings)


def deliver_recovered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales stream with message repair enabled and return the stored amounts."""
    settings = trial.build_message_settings(spark, data_dir, repair=True)
    run_sales_stream(spark, settings)
    return _read_stored_amounts(spark, settings)


def backfill_to_live_handover(
    spark: SparkSession,
    data_dir: str,
    archive_before: datetime = datetime(2024, 10, 16),
    live_from: datetime = datetime(2024, 10, 9),
) -> DataFrame:
    """Backfill from an archive, stream from an overlapping log, and return the stored amounts after each step."""
    settings = trial.build_table_settings(
        spark, data_dir, MESSAGES, as_of=archive_before
    )
    settings = replace(
        settings,
        topic=Topic(folder=settings.input, start="latest", start_time=live_from),
    )
    run_history_load(spark, settings)
    backfill_df = _read_stored_amounts(spark, settings).withColumnRenamed(
        "amount", "backfill_amount"
    )
    run_sales_stream(spark, settings)
    return backfill_df.join(
        _read_stored_amounts(spark, settings), ["target", "row_key"], "right"
    )


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's change feed: the running category, day and month totals after each sale."""
    settings = trial.build_message_settings(
        spark, data_dir, targets=[RUNNING_TOTALS.name]
    )
    run_sales_stream(spark, settings)
    return open_folder_table(spark, settings, RUNNING_TOTALS).read()


def stream_upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transactions after upserting the latest valid message for each id."""
    return _stream_into_stored_copy(spark, data_dir, schemas.TRANSACTIONS)


def stream_sales_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored totals per day and category after upserting the stream's aggregates."""
    return _stream_into_stored_copy(spark, data_dir, schemas.SALES_PER_CATEGORY)


def stream_sales_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily totals after upserting the stream's aggregates."""
    return _stream_into_stored_copy(spark, data_dir, schemas.SALES_PER_DAY)


def stream_sales_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly totals after upserting the stream's aggregates."""
    return _stream_into_stored_copy(spark, data_dir, schemas.SALES_PER_MONTH)


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search index after indexing the latest valid message for each id."""
    return _stream_into_stored_copy(spark, data_dir, schemas.INDEX).selectExpr(
        f"'{INDEX_NAME}' AS index_name", "*"
    )


def stream_as_coded_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three totals using the legacy groupings, for a side-by-side run during a migration."""
    settings = trial.build_message_settings(
        spark, data_dir, targets=[spec.name for spec in LEGACY_TOTALS]
    )
    run_sales_stream(spark, settings)
    return union_totals(
        open_folder_table(spark, settings, spec).read() for spec in LEGACY_TOTALS
    )


def stream_from_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Return the daily totals of a job that starts consuming at ``first_start`` and skips the earlier backlog."""
    settings = trial.build_message_settings(
        spark, data_dir, targets=[schemas.MESSAGES_PER_DAY.name]
    )
    run_sales_stream(
        spark,
        replace(
            settings,
            topic=replace(settings.topic, start="latest", start_time=first_start),
        ),
    )
    return open_folder_table(spark, settings, schemas.MESSAGES_PER_DAY).read()


def stream_total_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated totals published to subscribers after each micro-batch."""
    settings = trial.build_message_settings(spark, data_dir, targets=[TOTAL_UPDATES])
    run_sales_stream(spark, settings)
    return parse_updates(
        read_table(spark, get_updates_topic(settings).folder, schemas.MESSAGE_SCHEMA)
    )


def stream_land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message landed in the date-partitioned archive, with checksums of its key and value."""
    settings = trial.build_message_settings(spark, data_dir)
    run_landing(spark, settings)
    return read_landed(spark, settings).selectExpr(
        *schemas.POSITION_COLUMNS,
        "msg_time",
        "landing_date",
        "md5(msg_key) AS key_md5",
        "md5(msg_value) AS value_md5",
    )


def checkout_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checkouts through the publisher, topic and consumer, and return sales per day and category."""
    settings = trial.build_table_settings(
        spark, data_dir, CHECKOUTS_TABLE, targets=[schemas.MESSAGES_PER_CATEGORY.name]
    )
    settings = replace(settings, topic=Topic(folder=settings.output_path("topic")))
    run_publisher(spark, settings)
    run_sales_stream(spark, settings)
    return open_folder_table(spark, settings, schemas.MESSAGES_PER_CATEGORY).read()


def _stream_into_stored_copy(
    spark: SparkSession, data_dir: str, spec: schemas.TableSpec
) -> DataFrame:
    settings = trial.build_message_settings(spark, data_dir, targets=[spec.name])
    table = trial.create_seeded_target(spark, data_dir, settings, spec)
    run_sales_stream(spark, settings)
    return table.read()


def _read_stored_amounts(spark: SparkSession, settings: Settings) -> DataFrame:
    transactions, index, *totals = (
        open_folder_table(spark, settings, spec).read()
        for spec in (schemas.TRANSACTIONS, schemas.INDEX, *schemas.TOTALS)
    )
    return (
        union_totals(totals)
        .withColumnRenamed("total_sales", "amount")
        .union(
            transactions.selectExpr("'transactions'", "transaction_id", "total_amount")
        )
        .union(
            index.selectExpr(
                "'index'", "doc_id", "from_json(doc, 'totalAmount DOUBLE').totalAmount"
            )
        )
    )
