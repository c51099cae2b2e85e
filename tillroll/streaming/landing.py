"""Land the raw message stream, byte for byte, in an archive partitioned by arrival date.

Duplicates share a timestamp and therefore a partition, so each batch is deduplicated only against the
partitions for its own dates. The job needs no separate state, and a replayed batch appends only the
messages that the previous attempt did not write.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.files import Location
from tillroll.operators.sieve import prefilter_by_key_hash
from tillroll.schemas import DATE, MESSAGE_SCHEMA, POSITION_COLUMNS, schema_of
from tillroll.session import session_options
from tillroll.settings import Settings
from tillroll.sinks.versions import Batch
from tillroll.sources.topic import stream_raw_messages
from tillroll.streaming.runner import Streams

ARCHIVE = "message_archive"

# Tasks commit their files directly to the destination. With version 1, pending files left by a killed job
# would be committed by the next job in addition to its own output.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
# Even a small batch writes one file per date it spans, so avoid coalescing it into a single task.
_SMALL_PARTITION_OPTIONS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
_COPARTITION_JOIN_OPTIONS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_MESSAGES_PER_BLOCK = 4096


def run_landing(spark: SparkSession, settings: Settings) -> None:
    """Archive each message in the topic once, without decoding or validating it."""
    archive = Location(spark, settings.output_path(ARCHIVE))
    archive.make_folder()
    messages = stream_raw_messages(spark, settings).selectExpr(
        "*", "CAST(msg_time AS DATE) AS landing_date"
    )
    with Streams(spark, settings) as streams:
        streams.for_each_batch(ARCHIVE, messages, partial(_archive_batch, archive))


def read_landed(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the archived messages with their ``landing_date``."""
    schema = StructType([*MESSAGE_SCHEMA, *schema_of(landing_date=DATE)])
    return spark.read.schema(schema).parquet(settings.output_path(ARCHIVE))


def _archive_batch(archive: Location, messages: DataFrame, batch: Batch) -> None:
    """Append new messages to the archive, shuffling payloads only once.

    Low-volume dates get a single file, and high-volume dates are salted across multiple tasks.
    """
    counts_by_date = dict(
        messages.groupBy(F.col("landing_date").cast("string")).count().collect()
    )
    if not counts_by_date:
        return
    block_count_entries = [
        f"'{day}', {math.ceil(n / _MESSAGES_PER_BLOCK)}"
        for day, n in counts_by_date.items()
        if n > _MESSAGES_PER_BLOCK
    ]
    num_blocks_expr = (
        f"coalesce(try_element_at(map({', '.join(block_count_entries)}), STRING(landing_date)), 1)"
        if block_count_entries
        else "1"
    )
    salt = F.expr(f"pmod(hash(msg_partition, msg_offset), {num_blocks_expr}) AS block")
    shuffle_keys = F.expr("DATE(msg_time) AS landing_date"), salt
    deduplicated_blocks = messages.groupBy(*shuffle_keys).agg(
        F.collect_set(F.struct(*MESSAGE_SCHEMA.names)).alias("messages")
    )
    new_messages = deduplicated_blocks.select(
        F.inline("messages"), "landing_date", "block"
    )

    if partition_paths := [
        f"{archive.path}/{name}"
        for name in archive.names()
        if name.partition("=")[2] in counts_by_date
    ]:
        archived_messages = prefilter_by_key_hash(
            archive.spark.read.schema(MESSAGE_SCHEMA).parquet(*partition_paths),
            messages.select(*POSITION_COLUMNS),
        )
        existing_keys = archived_messages.select(*shuffle_keys, *POSITION_COLUMNS)
        new_messages = new_messages.join(
            existing_keys, existing_keys.columns, "left_anti"
        )
    writer = new_messages.select(*MESSAGE_SCHEMA.names, "landing_date").write.options(
        **_TASK_COMMIT_OPTIONS
    )
    with session_options(
        messages.sparkSession, _SMALL_PARTITION_OPTIONS | _COPARTITION_JOIN_OPTIONS
    ):
        writer.parquet(archive.path, mode="append", partitionBy="landing_date")
