"""Export transactions to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.operators.feed import current
from tillroll.schemas import (
    FEED_SCHEMA,
    TRANSACTION_SCHEMA,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
)
from tillroll.settings import INDEX_NAME, Settings
from tillroll.sinks.exports import read_archive, write_archive, write_bulk_requests
from tillroll.sinks.targets import open_target
from tillroll.sources.parquet import read_table

BULK_REQUESTS = "bulk_requests"
JSON_ARCHIVE = "json_archive"


def run_bulk_export(spark: SparkSession, settings: Settings) -> None:
    """Write bulk request files that rebuild the search index from the current transactions of a feed."""
    feed = read_table(spark, settings.required("input"), FEED_SCHEMA)
    index = settings.search.index if settings.search else INDEX_NAME
    write_bulk_requests(current(feed), settings.output_path(BULK_REQUESTS), index)


def run_archive_export(spark: SparkSession, settings: Settings) -> DataFrame:
    """Archive transactions as JSON Lines by month, and return control totals computed from the written files.

    Reads from ``input`` if it is set, otherwise from the live transactions table.
    """
    if settings.input:
        transactions = read_table(spark, settings.input, TRANSACTION_SCHEMA)
    else:
        transactions = open_target(spark, settings, TRANSACTIONS).read()
    path = settings.output_path(JSON_ARCHIVE)
    write_archive(transactions, path)
    return _compute_control_totals(read_archive(spark, path))


def _compute_control_totals(archived: DataFrame) -> DataFrame:
    null_count_expr = " + ".join(
        f"INT({column} IS NULL)" for column in TRANSACTION_COLUMNS
    )
    return archived.groupBy("archive_month").agg(
        F.count("*").alias("documents"),
        money_sum("total_amount").alias("total_sales"),
        F.expr(f"sum({null_count_expr}) AS null_values"),
        F.min("transaction_date").alias("first_time"),
        F.max("transaction_date").alias("last_time"),
    )
