"""Streaming sessionization of purchases.

Spark's ``session_window`` emits a session only after the watermark closes it, and drops late purchases.
Here the sessions table is the state, so an arbitrarily late purchase can still merge two sessions. Each batch
reads only the sessions for its own customers, on its own and adjacent dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.feed import filter_complete
from tillroll.operators.sessions import (
    SESSION_DAYS,
    SESSIONS,
    compute_session_changes,
    build_partial_sessions,
)
from tillroll.operators.sieve import build_date_overlap_predicate
from tillroll.settings import Settings
from tillroll.sinks.targets import open_folder_table
from tillroll.sinks.versions import Batch
from tillroll.streaming.runner import Streams


def run_sessions(spark: SparkSession, settings: Settings) -> None:
    """Incrementally update the table of customer shopping sessions from a feed."""
    table = open_folder_table(spark, settings, SESSIONS)

    def upsert_sessions(sales: DataFrame, batch: Batch) -> None:
        date_predicate = build_date_overlap_predicate(
            sales, "transaction_date", *SESSION_DAYS, margin=1
        )
        existing_sessions = table.look_up(
            sales.select("customer_id"), batch, date_predicate
        ).drop(*SESSION_DAYS)
        date_columns = {
            date_column: F.col(time_column).cast("date")
            for date_column, time_column in SESSION_DAYS.items()
        }
        table.write(
            compute_session_changes(
                existing_sessions, build_partial_sessions(sales)
            ).withColumns(date_columns),
            batch,
            delete_where="absorbed",
        )

    with Streams(spark, settings) as streams:
        sales = filter_complete(streams.read_feed()).select(
            "customer_id", "transaction_date", "total_amount"
        )
        streams.for_each_batch(SESSIONS.name, sales, upsert_sessions)
