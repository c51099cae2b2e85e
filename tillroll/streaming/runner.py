"""Start, await and stop the streaming queries that make up a job."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.files import Location
from tillroll.schemas import FEED_SCHEMA
from tillroll.session import (
    OPTIONS_LOCK,
    SHUFFLE_PARTITIONS,
    expected_cores,
    partition_count,
    session_options,
)
from tillroll.settings import Settings
from tillroll.sinks.versions import Batch
from tillroll.sources.parquet import stream_table

BatchHandler = Callable[[DataFrame, Batch], None]

_QUERY_ID = "sql.streaming.queryId"
_MAX_PARTITIONS_FOR_FEW_KEYS = 32

_OPTIONS = {
    # Late sales are never dropped, so state never expires and must be kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.pollingDelay": "100ms",
}
# On a mounted file system, Spark's default checkpoint file manager spawns several shell commands per rename.
_MOUNT_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class Streams:
    """Context manager for a job's streaming queries. Awaits them on exit and stops them all if one fails.

    With ``settings.follow``, the queries run until stopped. Otherwise they process the available data
    and terminate, which suits scheduled jobs.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.queries: list[StreamingQuery] = []
        self._first_stage: list[StreamingQuery] = []

    def __enter__(self) -> "Streams":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            if error is None:
                self._wait()
        finally:
            self.stop()

    def read_feed(self, whole_backlog: bool = False) -> DataFrame:
        """Read the configured input as a stream of decoded transactions; see ``stream_table``."""
        path = self.settings.required("input")
        options = self.settings.input_options
        return stream_table(self.spark, path, FEED_SCHEMA, options, whole_backlog)

    def start(
        self, name: str, writer: DataStreamWriter, few_keys: bool = False
    ) -> None:
        """Start a query checkpointed under ``name``. The checkpoint path is its name in progress reports.

        Set ``few_keys`` if the query's state does not grow with the number of rows.
        """
        checkpoint = self.settings.state_path(name)
        writer = (
            writer.queryName(checkpoint)
            .option("checkpointLocation", checkpoint)
            .trigger(**self._trigger())
        )
        with OPTIONS_LOCK, session_options(
            self.spark, self._options(checkpoint, few_keys)
        ):
            self.queries.append(writer.start())

    def for_each_batch(
        self, name: str, df: DataFrame, handler: BatchHandler, few_keys: bool = False
    ) -> None:
        """Start a query that passes each micro-batch's new or updated rows to ``handler``.

        After a failure, the same batch is replayed to ``handler``.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                batch_df,
                Batch(self.spark.sparkContext.getLocalProperty(_QUERY_ID), batch_id),
            )

        self.start(
            name,
            df.writeStream.outputMode("update").foreachBatch(process_batch),
            few_keys,
        )

    def begin_second_stage(self) -> None:
        """Mark subsequent queries as downstream of those started so far, whose output they must consume in full."""
        self._first_stage = list(self.queries)

    def await_backlog(self) -> None:
        """Wait for the first stage to process the available data. No-op with ``settings.follow``."""
        for query in () if self.settings.follow else self._first_stage:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _wait(self) -> None:
        active_queries = self._first_stage or self.queries
        second_stage = self.queries[len(active_queries) :]
        while active_queries := [
            query for query in active_queries if not query.awaitTermination(1)
        ]:
            for query in second_stage:
                if error := query.exception():
                    raise error
        for query in second_stage:
            query.processAllAvailable()

    def _trigger(self) -> dict[str, str | bool]:
        """Return the trigger options. Without ``follow``, the second stage processes each batch as soon as it is written."""
        if self.settings.follow:
            return {"processingTime": self.settings.interval}
        return (
            {"processingTime": "0 seconds"}
            if self._first_stage
            else {"availableNow": True}
        )

    def _options(self, checkpoint: str, few_keys: bool) -> dict[str, str]:
        """Return defaults for options not set on the session, plus the shuffle partition count."""
        defaults = _OPTIONS | (
            _MOUNT_OPTIONS if Location(self.spark, checkpoint).is_mounted() else {}
        )
        options = {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }
        return options | {
            SHUFFLE_PARTITIONS: str(
                self.settings.state_partitions or self._partitions(few_keys)
            )
        }

    def _partitions(self, few_keys: bool) -> int:
        """Return the state partition count, capped at one per core because each writes files in every batch."""
        num_partitions = min(partition_count(self.spark), expected_cores(self.spark))
        return (
            min(math.ceil(num_partitions / 4), _MAX_PARTITIONS_FOR_FEW_KEYS)
            if few_keys
            else num_partitions
        )
