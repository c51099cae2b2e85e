"""Models trained on the feed. Each is trained only on data from before its cut-off date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.forecast import forecast_sales
from tillroll.models.recommendations import recommend
from tillroll.models.repeat_purchase import score_repeat_purchases
from tillroll.models.segments import segment_customers
from tillroll.operators.feed import filter_complete, current
from tillroll.sources.dataset import read_feed


def customer_segments(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 4, 1)
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM) and assign one of five segments."""
    return segment_customers(current(read_feed(spark, data_dir)), cut_off)


def sales_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 3, 4)
) -> DataFrame:
    """Return a 28-day forecast per category, with actual sales and a naive baseline that repeats the last week."""
    return forecast_sales(filter_complete(read_feed(spark, data_dir)), cut_off)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 1, 1)
) -> DataFrame:
    """Return each customer's probability of a repeat purchase within 90 days, with the actual outcome."""
    return score_repeat_purchases(current(read_feed(spark, data_dir)), cut_off)


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 1, 1)
) -> DataFrame:
    """Recommend the top five products each customer has not yet purchased, ranked best first."""
    return recommend(
        current(read_feed(spark, data_dir)).filter(
            F.col("transaction_date").cast("date") < cut_off
        )
    )
