"""Publish checkouts as keyed JSON messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.checkouts import to_messages, filter_unpriced
from tillroll.operators.receipts import (
    build_delivery_log,
    format_record_literal,
    format_delivery_error,
)
from tillroll.schemas import CHECKOUT_SCHEMA, UNPRICED_CHECKOUTS
from tillroll.settings import Settings
from tillroll.sinks.console import print_lines
from tillroll.sinks.targets import open_folder_table
from tillroll.sinks.topic import send_messages
from tillroll.sinks.versions import Batch
from tillroll.sources.parquet import stream_table
from tillroll.streaming.runner import Streams


def run_publisher(spark: SparkSession, settings: Settings) -> None:
    """Publish checkouts from input files that earlier runs have not processed."""
    publish(
        stream_table(
            spark, settings.required("input"), CHECKOUT_SCHEMA, settings.input_options
        ),
        settings,
    )


def publish(checkouts: DataFrame, settings: Settings) -> None:
    """Publish batch or streaming checkouts to the topic, quarantining those missing a price or quantity.

    With ``settings.console``, print every record and any delivery receipts. A delivery failure is always
    printed for each key and fails the job.
    """
    if not checkouts.isStreaming:
        _publish_batch(settings, checkouts)
        return
    with Streams(checkouts.sparkSession, settings) as streams:
        streams.for_each_batch(
            "publisher", checkouts, partial(_publish_batch, settings)
        )


def _publish_batch(
    settings: Settings, checkouts: DataFrame, batch: Batch | None = None
) -> None:
    topic = settings.required("topic")
    open_folder_table(checkouts.sparkSession, settings, UNPRICED_CHECKOUTS).write(
        filter_unpriced(checkouts), batch
    )
    messages = to_messages(checkouts)
    if settings.console:
        print_lines(messages.select(format_record_literal()))
    try:
        delivered = send_messages(messages, topic, batch)
    except Exception as error:
        print_lines(
            messages.select(format_delivery_error(str(error).partition("\n")[0]))
        )
        raise
    if settings.console and delivered is not None:
        print_lines(build_delivery_log(delivered, topic.name).select("receipt"))
