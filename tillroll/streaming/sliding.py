"""Streaming sales totals per category over one-hour windows that slide every 15 minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.operators.feed import filter_complete
from tillroll.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, TableSpec, schema_of
from tillroll.settings import Settings
from tillroll.sinks.targets import open_folder_table
from tillroll.streaming.runner import Streams

SLIDING_SALES = TableSpec(
    "sliding_sales",
    schema_of(
        window_start=TIMESTAMP, category=STRING, row_count=BIGINT, total_sales=DOUBLE
    ),
    ("window_start", "category"),
)


def compute_sliding_totals(
    sales: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate sales per category over sliding event-time windows. There is no watermark, so windows never close."""
    return (
        sales.groupBy(
            F.window("transaction_date", window_duration, slide_duration),
            F.col("product_name").alias("category"),
        )
        .agg(
            F.count("*").alias("row_count"),
            money_sum("total_amount").alias("total_sales"),
        )
        .selectExpr(
            "window.start AS window_start", "category", "row_count", "total_sales"
        )
    )


def run_sliding_sales(spark: SparkSession, settings: Settings) -> None:
    """Upsert the one-hour windows updated by each batch of a feed."""
    table = open_folder_table(spark, settings, SLIDING_SALES)
    with Streams(spark, settings) as streams:
        streams.for_each_batch(
            table.spec.name,
            compute_sliding_totals(filter_complete(streams.read_feed())),
            table.write,
        )
