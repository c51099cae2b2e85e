"""The first stage of the sales stream: decode each message once and persist the result.

All targets read the ingested records, so they see the same messages, read only the columns they need,
and can be added to an existing job without replaying the topic.

The records also serve as deduplication state. They are partitioned by their batch's arrival date range. Duplicates
share a timestamp, so a batch is checked only against the partition/offset pairs stored for overlapping dates.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.files import Location
from tillroll.operators.decode import (
    ACCEPTED,
    QUARANTINED,
    decode,
    raise_on_invalid,
    deduplicate_for_storage,
)
from tillroll.operators.repair import decode_with_repairs
from tillroll.operators.sieve import prefilter_by_key_hash
from tillroll.schemas import (
    ARRIVAL_TYPES,
    POSITION_COLUMNS,
    QUARANTINE,
    TRANSACTION_TYPES,
    schema_of,
)
from tillroll.settings import Settings
from tillroll.sinks.versions import Batch
from tillroll.sources.parquet import stream_table
from tillroll.sources.topic import stream_raw_messages
from tillroll.streaming.runner import Streams

INGESTED = "ingested"

_SCHEMAS_BY_STATUS = {
    ACCEPTED: schema_of(**ARRIVAL_TYPES, **TRANSACTION_TYPES),
    QUARANTINED: QUARANTINE.schema,
}


def start_ingest(streams: Streams) -> None:
    """Start ingesting the configured topic. Queries started afterwards form the downstream stage."""
    messages = stream_raw_messages(streams.spark, streams.settings)
    streams.for_each_batch(INGESTED, messages, partial(admit, streams.settings))
    streams.begin_second_stage()


def admit(settings: Settings, messages: DataFrame, batch: Batch | None = None) -> None:
    """Decode ``messages`` and atomically write those not yet ingested. Replays are idempotent."""
    root = Location(messages.sparkSession, settings.output_path(INGESTED))
    bounds_exprs = (
        "STRING(DATE(min(msg_time)))",
        "STRING(DATE(max(msg_time)))",
        "min(msg_offset)",
        "max(msg_offset)",
    )
    min_date, max_date, min_offset, max_offset = messages.selectExpr(
        *bounds_exprs
    ).first()
    if min_date is None:
        return
    decoded = decode_with_repairs(messages) if settings.repair else decode(messages)
    records = deduplicate_for_storage(
        raise_on_invalid(decoded) if settings.strict else decoded
    )

    date_ranges = {f"{root.path}/{name}": name.split("_") for name in root.names()}
    if overlapping_paths := [
        path
        for path, (start, end) in date_ranges.items()
        if start <= max_date and min_date <= end
    ]:
        reader = root.spark.read.schema(schema_of(**ARRIVAL_TYPES)).option(
            "recursiveFileLookup", True
        )
        existing_records = reader.parquet(*overlapping_paths)
        existing_keys = prefilter_by_key_hash(
            existing_records.filter(
                f"msg_offset BETWEEN {min_offset} AND {max_offset}"
            ),
            messages.select(*POSITION_COLUMNS),
        )
        records = records.join(
            existing_keys.selectExpr(*POSITION_COLUMNS, "true AS is_known"),
            list(POSITION_COLUMNS),
            "left",
        )
        records = records.filter("is_known IS NULL").drop("is_known")

    staging_dir = root / f"_draft-{uuid.uuid4().hex}"
    date_range_dir = root / f"{min_date}_{max_date}"
    records.write.partitionBy("status").parquet(staging_dir.path)
    date_range_dir.make_folder()
    staging_dir.move_to(date_range_dir / uuid.uuid4().hex)


def stream_outcomes(
    spark: SparkSession, settings: Settings, status: str, whole_backlog: bool = False
) -> DataFrame:
    """Stream accepted transactions or quarantined messages, starting from the earliest ingested; see ``stream_table``."""
    path = f"{settings.output_path(INGESTED)}/[0-9]*/*/status={status}"
    return stream_table(
        spark, path, _SCHEMAS_BY_STATUS[status], whole_backlog=whole_backlog
    )
