"""Streaming source for raw messages from Kafka or a directory-backed topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.files import Location
from tillroll.functions.times import as_utc, time_literal, to_utc_time
from tillroll.schemas import MESSAGE_SCHEMA
from tillroll.settings import Settings, Topic
from tillroll.sources.parquet import stream_table

_EARLIEST = "earliest"


def stream_raw_messages(spark: SparkSession, settings: Settings) -> DataFrame:
    """Stream the configured topic from its starting position, without deduplication."""
    topic = settings.required("topic")
    if topic.servers:
        return from_kafka(
            spark.readStream.format("kafka").options(**kafka_options(topic)).load()
        )
    messages = stream_table(spark, topic.folder, MESSAGE_SCHEMA, topic.options)
    start_time = _resolve_start_time(
        Location(spark, settings.state_path("starting_position")), topic
    )
    return (
        messages.filter(F.col("msg_time") >= time_literal(start_time))
        if start_time
        else messages
    )


def kafka_options(topic: Topic) -> dict[str, str]:
    """Build the Kafka reader options. Checkpointed offsets take precedence over the starting position."""
    if topic.start_time:
        start_options = {
            "startingTimestamp": f"{as_utc(topic.start_time).timestamp() * 1000:.0f}"
        }
        start_options["startingOffsetsByTimestampStrategy"] = "latest"
    else:
        start_options = {"startingOffsets": topic.start}
    return {
        "kafka.bootstrap.servers": topic.servers,
        "subscribe": topic.name,
        "groupIdPrefix": topic.group,
        **start_options,
        **topic.options,
    }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka record columns to ``MESSAGE_SCHEMA``."""
    return records.select(
        to_utc_time("timestamp"), "partition", "offset", "key", "value"
    ).toDF(*MESSAGE_SCHEMA.names)


def _resolve_start_time(position_file: Location, topic: Topic) -> datetime | None:
    """Return a directory-backed topic's start time, or None for earliest. It is persisted on the first run and reused."""
    if not position_file.exists():
        start_time = as_utc(topic.start_time or datetime.now(UTC))
        position_file.create_text(
            _EARLIEST if topic.start == _EARLIEST else start_time.isoformat()
        )
    position = position_file.read_text()
    return None if position == _EARLIEST else datetime.fromisoformat(position)
