"""Publish updated totals to subscribers.

Each update is a JSON message keyed by the total it describes and carrying its full value, not a delta. Applying
the messages in order, or only the latest per key, reproduces the three totals tables. Replays are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.totals import compute_all_totals
from tillroll.schemas import BIGINT, DOUBLE, STRING, TableSpec, schema_of
from tillroll.settings import Settings, Topic
from tillroll.sinks.targets import open_state_table
from tillroll.sinks.topic import create_topic, send_messages
from tillroll.sinks.versions import Batch
from tillroll.streaming.runner import Streams

TOTAL_UPDATES = "total_updates"
UPDATE_SCHEMA = schema_of(
    batch=BIGINT, target=STRING, row_key=STRING, total_sales=DOUBLE
)
_PUBLISHED_TOTALS = TableSpec("published_totals", UPDATE_SCHEMA, ("target", "row_key"))


def get_updates_topic(settings: Settings) -> Topic:
    """Return the configured updates topic, defaulting to a directory under the output path."""
    return settings.updates or Topic(folder=settings.output_path(TOTAL_UPDATES))


def start_total_updates(streams: Streams, sales: DataFrame) -> None:
    """Publish all new or changed totals after each batch of ``sales``."""
    topic = get_updates_topic(streams.settings)
    published_totals = open_state_table(
        streams.spark, streams.settings, _PUBLISHED_TOTALS
    )

    def publish_changes(totals: DataFrame, batch: Batch) -> None:
        changed_totals = totals.join(
            published_totals.read(before=batch), totals.columns, "left_anti"
        )
        published_totals.write(
            changed_totals.withColumn("batch", F.lit(batch.number)), batch
        )
        messages = published_totals.read_last_write().select(
            F.concat_ws("|", "target", "row_key").cast("binary").alias("msg_key"),
            F.to_json(F.struct(*UPDATE_SCHEMA.names)).cast("binary").alias("msg_value"),
        )
        send_messages(messages, topic, batch)

    create_topic(streams.spark, topic)
    streams.for_each_batch(
        TOTAL_UPDATES, compute_all_totals(sales), publish_changes, few_keys=True
    )


def parse_updates(messages: DataFrame) -> DataFrame:
    """Parse update messages from a batch or streaming DataFrame. Intended for subscribers."""
    return messages.select(
        F.from_json(F.col("msg_value").cast("string"), UPDATE_SCHEMA).alias("update")
    ).select("update.*")
