"""Readers for a data directory that stores each of the shop's tables as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.schemas import DOUBLE, INT, TableSpec, schema_of
from tillroll.sources.parquet import read_table

FEED_TABLE = "txn_feed"
MESSAGES = "txn_messages"
CHECKOUTS_TABLE = "checkouts"
STORED_TRANSACTIONS_TABLE = "stored_transactions"

# Maps each target to the table that holds its current contents.
_STORED_TABLE_NAMES = {
    schemas.TRANSACTIONS.name: STORED_TRANSACTIONS_TABLE,
    schemas.INDEX.name: "index_docs",
    schemas.SALES_PER_CATEGORY.name: "stored_category_totals",
    schemas.SALES_PER_DAY.name: "stored_day_totals",
    schemas.SALES_PER_MONTH.name: "stored_month_totals",
}
_STORED_MONTHS_SCHEMA = schema_of(sales_year=INT, sales_month=INT, total_sales=DOUBLE)


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded transaction feed, including corrections and redeliveries."""
    return read_table(spark, table_path(data_dir, FEED_TABLE), schemas.FEED_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw message log, which may contain duplicates."""
    return read_table(spark, table_path(data_dir, MESSAGES), schemas.MESSAGE_SCHEMA)


def read_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the checkouts, which are the publisher's input."""
    return read_table(
        spark, table_path(data_dir, CHECKOUTS_TABLE), schemas.CHECKOUT_SCHEMA
    )


def read_stored(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a target's snapshot from a previous run, using the target's column names."""
    path = table_path(data_dir, _STORED_TABLE_NAMES[spec.name])
    if spec == schemas.SALES_PER_MONTH:
        return read_table(spark, path, _STORED_MONTHS_SCHEMA).toDF(*spec.columns)
    return read_table(spark, path, spec.schema)
