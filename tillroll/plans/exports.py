"""Export transactions as messages, documents, bulk requests, archives and log lines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.batch.exports import BULK_REQUESTS, run_archive_export, run_bulk_export
from tillroll.operators.documents import to_documents
from tillroll.operators.receipts import build_delivery_log
from tillroll.plans import trial
from tillroll.schemas import MESSAGE_SCHEMA
from tillroll.settings import Topic
from tillroll.sinks.exports import read_bulk_requests
from tillroll.sources.dataset import (
    CHECKOUTS_TABLE,
    FEED_TABLE,
    STORED_TRANSACTIONS_TABLE,
    read_checkouts,
    read_feed,
)
from tillroll.sources.parquet import read_table
from tillroll.streaming.publish import publish
from tillroll.streaming.text_log import read_log_records, run_text_log


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the checkouts to a topic and return the keyed JSON messages with their line totals."""
    return read_table(
        spark, _publish_checkouts_to_topic(spark, data_dir).folder, MESSAGE_SCHEMA
    ).selectExpr(
        "CAST(msg_key AS STRING) AS msg_key",
        "CAST(msg_value AS STRING) AS msg_value",
        "from_json(CAST(msg_value AS STRING), 'totalAmount DOUBLE').totalAmount AS total_amount",
    )


def publisher_delivery_log(
    spark: SparkSession, data_dir: str, topic_name: str = Topic.name
) -> DataFrame:
    """Return the publisher's log entry for each checkout, with a delivery report of its partition and offset."""
    topic = _publish_checkouts_to_topic(spark, data_dir, topic_name)
    return build_delivery_log(
        read_table(spark, topic.folder, MESSAGE_SCHEMA), topic.name
    )


def export_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each feed row as a JSON document for the search index."""
    return to_documents(read_feed(spark, data_dir), "seq")


def index_bulk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and read back the bulk requests that rebuild the search index from the current transactions."""
    settings = trial.build_table_settings(spark, data_dir, FEED_TABLE)
    run_bulk_export(spark, settings)
    return read_bulk_requests(spark, settings.output_path(BULK_REQUESTS))


def archive_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored transactions as JSON Lines and return monthly control totals read from the archive."""
    return run_archive_export(
        spark, trial.build_table_settings(spark, data_dir, STORED_TRANSACTIONS_TABLE)
    )


def transaction_text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return a human-readable log record for each row."""
    settings = trial.build_table_settings(spark, data_dir, FEED_TABLE)
    run_text_log(spark, settings)
    return read_log_records(spark, settings)


def _publish_checkouts_to_topic(
    spark: SparkSession, data_dir: str, topic_name: str = Topic.name
) -> Topic:
    settings = trial.build_table_settings(spark, data_dir, CHECKOUTS_TABLE)
    topic = Topic(folder=settings.output_path("topic"), name=topic_name)
    publish(read_checkouts(spark, data_dir), replace(settings, topic=topic))
    return topic
