"""Process a backlog in ascending order, one range at a time.

An order-dependent job must read all pending files at once, since they may be in any order. A large backlog is
therefore range-partitioned once by the ordering column. Each range is processed and committed as a separate
batch, so a restart resumes from the first unfinished range.
"""

import math
import uuid

from pyspark.sql import DataFrame

from tillroll.files import Location
from tillroll.operators.skew import with_range_blocks
from tillroll.session import expected_cores
from tillroll.sinks.versions import Batch
from tillroll.sources.parquet import read_table
from tillroll.streaming.runner import BatchHandler, Streams

ROWS_PER_CORE = 4_000_000

_MAX_RANGES = 10_000


def for_each_range(
    streams: Streams, name: str, df: DataFrame, order_column: str, handler: BatchHandler
) -> None:
    """Like ``Streams.for_each_batch``, but split large batches into ascending ranges of the numeric ``order_column``."""

    def process_batch(backlog: DataFrame, batch: Batch) -> None:
        spark = backlog.sparkSession
        base_batch_id = batch.number * _MAX_RANGES
        batch_dir = Location(
            spark,
            streams.settings.state_path(f"{name}_ranges/{batch.query}-{batch.number}"),
        )
        ranges_dir = batch_dir / "rows"
        if not ranges_dir.exists():
            num_ranges = min(
                math.ceil(backlog.count() / (ROWS_PER_CORE * expected_cores(spark))),
                _MAX_RANGES,
            )
            if num_ranges <= 1:
                return handler(backlog, Batch(batch.query, base_batch_id))
            staging_dir = batch_dir / f"_draft-{uuid.uuid4().hex}"
            with_range_blocks(backlog, order_column, num_ranges).write.partitionBy(
                "block"
            ).parquet(staging_dir.path)
            staging_dir.move_to(ranges_dir)
        for block in sorted(
            int(name.removeprefix("block=")) for name in ranges_dir.names()
        ):
            if not (done_marker := batch_dir / f"done-{block}").exists():
                range_df = read_table(
                    spark, f"{ranges_dir.path}/block={block}", backlog.schema
                )
                handler(range_df, Batch(batch.query, base_batch_id + block))
                done_marker.create_text("")

    streams.for_each_batch(name, df, process_batch)
