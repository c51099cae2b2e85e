"""A human-readable log with one record per incoming transaction."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.encoding import log_line
from tillroll.schemas import BIGINT, STRING, schema_of
from tillroll.settings import TEXT_LOG, Settings
from tillroll.sinks.console import print_lines
from tillroll.streaming.runner import Streams

LOG_RECORDS = "text_log_records"


def start_text_log(streams: Streams, transactions: DataFrame) -> None:
    """Write every record to text files exactly once and, with ``settings.console``, print it on the executors."""
    lines = transactions.select(log_line().alias("line"))
    streams.start(
        TEXT_LOG,
        lines.writeStream.format("text").option(
            "path", streams.settings.output_path(TEXT_LOG)
        ),
    )
    if streams.settings.console:
        streams.for_each_batch(
            "console", lines, lambda batch_df, batch: print_lines(batch_df)
        )


def run_text_log(spark: SparkSession, settings: Settings) -> None:
    """Log every row of a feed as text.

    Records may contain line breaks, so the text files cannot be parsed back into records. Each record
    is therefore also written to a Parquet table with its ``seq``.
    """
    with Streams(spark, settings) as streams:
        feed = streams.read_feed()
        records_writer = feed.select("seq", log_line().alias("line")).writeStream
        start_text_log(streams, feed)
        streams.start(
            LOG_RECORDS,
            records_writer.format("parquet").option(
                "path", settings.output_path(LOG_RECORDS)
            ),
        )


def read_log_records(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the log records written by ``run_text_log``."""
    return spark.read.schema(schema_of(seq=BIGINT, line=STRING)).parquet(
        settings.output_path(LOG_RECORDS)
    )
