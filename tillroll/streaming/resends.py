"""Deduplicate resent rows in a feed while preserving corrections.

The state stores a SHA-256 digest of each row seen rather than the full row. Duplicates share a transaction date,
so a batch is checked only against the digests for its own dates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.encoding import JSON_OPTIONS
from tillroll.operators.feed import filter_complete
from tillroll.operators.latest import latest_per_key
from tillroll.operators.sieve import build_date_overlap_predicate
from tillroll.schemas import (
    BIGINT,
    BINARY,
    DATE,
    DOUBLE,
    FEED_SCHEMA,
    FIELDS,
    TableSpec,
    schema_of,
)
from tillroll.settings import Settings
from tillroll.sinks.folder_table import FolderTable
from tillroll.sinks.targets import open_folder_table, open_state_table
from tillroll.sinks.versions import Batch
from tillroll.streaming.ranges import for_each_range
from tillroll.streaming.runner import Streams

DEDUPLICATED_SALES = TableSpec("first_sendings", FEED_SCHEMA)
_SEEN_ROWS = TableSpec(
    "seen_rows",
    schema_of(digest=BINARY, day=DATE, seq=BIGINT),
    ("digest",),
    sorted_by="day",
)


def run_resend_filter(spark: SparkSession, settings: Settings) -> None:
    """Append the first occurrence of each row in a feed, deduplicating against the full history.

    The backlog at startup may be in any order. The job fails if a later file contains an earlier occurrence
    (lower ``seq``) of a row already written.
    """
    table = open_folder_table(spark, settings, DEDUPLICATED_SALES)
    seen = open_state_table(spark, settings, _SEEN_ROWS)
    with Streams(spark, settings) as streams:
        sales = filter_complete(streams.read_feed(whole_backlog=True))
        for_each_range(
            streams,
            table.spec.name,
            sales,
            "seq",
            partial(_deduplicate_batch, table, seen),
        )


def _deduplicate_batch(
    table: FolderTable, seen: FolderTable, sales: DataFrame, batch: Batch
) -> None:
    hashed_sales = _with_digest(sales)
    existing_digests = seen.look_up(
        hashed_sales.select("digest"),
        batch,
        build_date_overlap_predicate(sales, "transaction_date", "day", "day"),
    )
    first_occurrences = latest_per_key(hashed_sales, ["digest"], ["-1 - seq"])
    candidates = first_occurrences.join(
        existing_digests.selectExpr("digest", "seq AS seen"), "digest", "left"
    )
    error_expr = "raise_error(concat('the feed goes back in seq: ', seq, ' comes after its copy ', seen))"
    table.write(candidates.filter(f"IF(seq < seen, {error_expr}, seen IS NULL)"), batch)
    seen.write(_with_digest(table.read_last_write()), batch)


def _with_digest(sales: DataFrame) -> DataFrame:
    """Add ``digest`` and ``day`` columns. Adding zero to doubles normalizes -0.0 so it hashes the same as 0.0."""
    values = (
        F.expr(f"{field.column} + 0D" if field.type == DOUBLE else field.column)
        for field in FIELDS
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct(*values), JSON_OPTIONS), 256))
    return sales.withColumns(
        {"digest": digest, "day": F.col("transaction_date").cast("date")}
    )
