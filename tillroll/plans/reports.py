"""Reports on the transaction feed. Turnover reports include every row; the others deduplicate transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.feed import filter_complete, current
from tillroll.reports import baskets, breakdowns, customers, estimates, trends
from tillroll.sources.dataset import read_feed


def sales_rollup_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales per currency at five grains, from day and category to grand total."""
    return breakdowns.roll_up_by_currency(filter_complete(read_feed(spark, data_dir)))


def sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shares of monthly sales by category, brand and payment method, per currency."""
    return breakdowns.compute_monthly_mix(current(read_feed(spark, data_dir)))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold for each category and month."""
    return breakdowns.rank_top_products(current(read_feed(spark, data_dir)))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per category with trailing 7-day, 28-day and month-to-date totals."""
    return trends.compute_trailing_sales(filter_complete(read_feed(spark, data_dir)))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year sales growth per category."""
    return trends.compute_monthly_growth(filter_complete(read_feed(spark, data_dir)))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with sales above twice, or below half, the median of the previous four weeks."""
    return trends.find_outlier_days(filter_complete(read_feed(spark, data_dir)))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's first and last purchase, activity, spend and favourite category."""
    return customers.summarise_customers(current(read_feed(spark, data_dir)))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-purchase month."""
    return customers.compute_cohort_retention(current(read_feed(spark, data_dir)))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day and over a trailing 30-day window."""
    return estimates.estimate_active_customers(
        filter_complete(read_feed(spark, data_dir))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts per month and currency."""
    return estimates.estimate_amount_quantiles(current(read_feed(spark, data_dir)))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products, with one basket per customer and day."""
    return baskets.find_frequent_itemsets(current(read_feed(spark, data_dir)))
