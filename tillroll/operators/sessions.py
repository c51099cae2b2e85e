"""Sessionize each customer's purchases, starting a new session after a gap of more than 30 minutes.

Purchases are pre-aggregated into 30-minute tumbling windows, since those in one window always share a
session. This leaves at most 48 rows per customer per day to sort, regardless of purchase volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.money import to_cents, from_cents, money_sum
from tillroll.functions.times import epoch_millis
from tillroll.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    TableSpec,
    schema_of,
)

SESSION_GAP_MINUTES = 30

# Data skipping works on dates but not on timestamps without a time zone, so session dates are stored as well.
SESSION_DAYS = {"first_day": "session_start", "last_day": "session_end"}
SESSIONS = TableSpec(
    "customer_sessions",
    schema_of(
        customer_id=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        row_count=BIGINT,
        total_sales=DOUBLE,
        **dict.fromkeys(SESSION_DAYS, DATE),
    ),
    ("customer_id", "session_start"),
    sorted_by="first_day",
)


def build_partial_sessions(sales: DataFrame) -> DataFrame:
    """Aggregate sales with a customer id into partial sessions, which may still need to be merged."""
    time_bucket = F.floor(
        epoch_millis("transaction_date") / (SESSION_GAP_MINUTES * 60_000)
    )
    return (
        sales.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", time_bucket.alias("slot"))
        .agg(
            F.min("transaction_date").alias("session_start"),
            F.max("transaction_date").alias("session_end"),
            F.count("*").alias("row_count"),
            money_sum("total_amount").alias("total_sales"),
        )
        .drop("slot")
    )


def compute_session_changes(
    stored_sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Compute the changes from merging ``partial_sessions`` into ``stored_sessions``.

    Returns new and updated sessions, plus the stored sessions that were merged into one with an
    earlier start, which are flagged ``absorbed``.
    """
    combined_df = stored_sessions.selectExpr("*", "false AS is_new").unionByName(
        partial_sessions.selectExpr("*", "true AS is_new")
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "is_new"
    )
    merged_start = F.max(F.when(F.col("opens"), F.col("session_start"))).over(
        customer_window
    )
    sessionized_df = combined_df.withColumn(
        "opens", _is_session_start(customer_window)
    ).withColumn("joined_start", merged_start)
    session_window = Window.partitionBy("customer_id", "joined_start")
    return (
        sessionized_df.select(
            "customer_id",
            "session_start",
            F.max("session_end").over(session_window).alias("session_end"),
            F.sum("row_count").over(session_window).alias("row_count"),
            from_cents(F.sum(to_cents("total_sales")).over(session_window)).alias(
                "total_sales"
            ),
            F.expr("NOT is_new AND session_start > joined_start AS absorbed"),
            (F.col("opens") & F.max("is_new").over(session_window)).alias("grown"),
        )
        .filter("absorbed OR grown")
        .drop("grown")
    )


def _is_session_start(customer_window: WindowSpec) -> Column:
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(
        F.col("session_start") - max_previous_end
        > F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"),
        F.lit(True),
    )
