"""Publish keyed messages to Kafka or to a file-based topic."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.files import Location, find_last_sequence_number
from tillroll.functions.times import to_utc_time
from tillroll.operators.running import with_row_numbers
from tillroll.schemas import MESSAGE_SCHEMA
from tillroll.settings import Topic
from tillroll.sinks.versions import Batch
from tillroll.sources.parquet import read_table

_MANIFEST_FILE = "_ledger.json"


def create_topic(spark: SparkSession, topic: Topic) -> None:
    """Create a file-based topic's directory so it is readable while empty. Kafka topics are left to the cluster."""
    if topic.folder:
        Location(spark, topic.folder).make_folder()


def send_messages(
    messages_df: DataFrame, topic: Topic, batch: Batch | None = None
) -> DataFrame | None:
    """Publish (msg_key, msg_value) rows. Messages with the same key go to the same log partition.

    For a file-based topic, each ``batch`` is committed only once and the stored messages are returned. For Kafka,
    None is returned: Spark's writer does not report partitions or offsets, and may send duplicates after a failure.
    """
    if topic.folder:
        return read_table(
            messages_df.sparkSession,
            _commit_to_folder(messages_df, topic, batch).path,
            MESSAGE_SCHEMA,
        )
    records_df = messages_df.selectExpr("msg_key AS key", "msg_value AS value")
    records_df.write.format("kafka").options(**kafka_options(topic)).save()
    return None


def kafka_options(topic: Topic) -> dict[str, str]:
    """Return the Kafka writer options, passing through only the topic's ``kafka.*`` client options."""
    client_options = {
        name: value
        for name, value in topic.options.items()
        if name.startswith("kafka.")
    }
    return {
        "kafka.bootstrap.servers": topic.servers,
        "topic": topic.name,
        **client_options,
    }


def _commit_to_folder(
    messages_df: DataFrame, topic: Topic, batch: Batch | None
) -> Location:
    """Write to a hidden staging directory, then commit by renaming it to the next numbered subdirectory.

    Its manifest records each log partition's end offset and each stream's last committed batch, so the next
    commit only needs to read the latest manifest.
    """
    create_topic(messages_df.sparkSession, topic)
    topic_dir = Location(messages_df.sparkSession, topic.folder)

    def get_commit_dir(commit_id: int) -> Location:
        return topic_dir / f"delivery-{commit_id:012d}"

    last_commit_id = find_last_sequence_number(get_commit_dir)
    manifest = (
        json.loads((get_commit_dir(last_commit_id) / _MANIFEST_FILE).read_text())
        if last_commit_id >= 0
        else {"ends": _get_end_offsets(topic_dir), "streams": {}}
    )
    if batch:
        last_batch_id, commit_id = manifest["streams"].get(batch.query, (None, None))
        if last_batch_id == batch.number:
            return get_commit_dir(commit_id)
        manifest["streams"][batch.query] = (batch.number, last_commit_id + 1)

    staging_dir = topic_dir / f"_draft-{uuid.uuid4().hex}"
    _assign_offsets(messages_df, topic, manifest["ends"]).write.parquet(
        staging_dir.path
    )
    manifest["ends"] |= _get_end_offsets(staging_dir)
    (staging_dir / _MANIFEST_FILE).create_text(json.dumps(manifest))
    staging_dir.move_to(get_commit_dir(last_commit_id + 1))
    return get_commit_dir(last_commit_id + 1)


def _assign_offsets(
    messages_df: DataFrame, topic: Topic, end_offsets: dict[str, int]
) -> DataFrame:
    """Assign consecutive offsets within each log partition, in the order the messages are read."""
    log_partition = F.pmod(F.hash("msg_key"), F.lit(topic.partitions)).alias(
        "msg_partition"
    )
    numbered_df = with_row_numbers(
        messages_df.select(log_partition, "msg_key", "msg_value"),
        "place",
        "msg_partition",
    )
    base_offset = F.lit(
        [end_offsets.get(str(partition), 0) for partition in range(topic.partitions)]
    )[F.col("msg_partition")]
    now = to_utc_time("date_trunc('MILLISECOND', current_timestamp())")
    return numbered_df.withColumns(
        {"msg_time": now, "msg_offset": base_offset + F.col("place") - 1}
    ).select(MESSAGE_SCHEMA.names)


def _get_end_offsets(directory: Location) -> dict[str, int]:
    """Return the end offset (highest offset + 1) of each log partition with messages in ``directory``."""
    if not directory.names():
        return {}
    messages_df = read_table(directory.spark, directory.path, MESSAGE_SCHEMA)
    return dict(
        messages_df.groupBy(F.col("msg_partition").cast("string"))
        .agg(F.max("msg_offset") + 1)
        .collect()
    )
