"""Sales aggregations on the transaction feed."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import legacy_totals
from tillroll.operators.feed import filter_complete
from tillroll.operators.net_sales import net_and_overcount
from tillroll.operators.running import running_totals
from tillroll.operators.totals import compute_totals
from tillroll.schemas import SALES_PER_CATEGORY, SALES_PER_DAY, SALES_PER_MONTH
from tillroll.sources.dataset import read_feed


def sales_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per day and category, including corrections and resent duplicates."""
    return compute_totals(
        filter_complete(read_feed(spark, data_dir)), SALES_PER_CATEGORY
    )


def sales_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per calendar day, including corrections and resent duplicates."""
    return compute_totals(filter_complete(read_feed(spark, data_dir)), SALES_PER_DAY)


def sales_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per calendar month, including corrections and resent duplicates."""
    return compute_totals(filter_complete(read_feed(spark, data_dir)), SALES_PER_MONTH)


def category_lifetime_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy grouping: compute one total per category, dated by its first-arriving sale."""
    return legacy_totals.lifetime_category_totals(
        filter_complete(read_feed(spark, data_dir)), ["seq"]
    )


def day_last_instant_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy grouping: for each day, sum only the sales in the same millisecond as its last-arriving sale."""
    return legacy_totals.last_updated_millisecond_totals(
        filter_complete(read_feed(spark, data_dir)), ["seq"]
    )


def month_bucket_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy grouping: sum sales by ``year + month``, merging months that collide on that key."""
    return legacy_totals.month_bucket_totals(
        filter_complete(read_feed(spark, data_dir)), ["seq"]
    ).drop("bucket")


def legacy_totals_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in the totals tables that changes when migrating from the legacy groupings."""
    return legacy_totals.diff_legacy_totals(
        filter_complete(read_feed(spark, data_dir)), ["seq"]
    )


def running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running category, day and month totals for each sale, in arrival order."""
    return running_totals(filter_complete(read_feed(spark, data_dir)))


def net_sales_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated sales per day and category, and the overcount from repeated transactions."""
    return net_and_overcount(filter_complete(read_feed(spark, data_dir)))
