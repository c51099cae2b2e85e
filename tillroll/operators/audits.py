"""Data quality checks for a feed of decoded transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_total
from tillroll.functions.times import epoch_micros, month_label
from tillroll.schemas import MAX_TEXT_LENGTH, TEXT_COLUMNS


def find_line_total_mismatches(feed: DataFrame) -> DataFrame:
    """Return rows whose ``total_amount`` differs from price times quantity by at least one cent."""
    return (
        feed.select(
            "seq",
            "transaction_id",
            "total_amount",
            line_total().alias("expected_amount"),
        )
        .withColumn(
            "difference", F.expr("rint((total_amount - expected_amount) * 100) / 100")
        )
        .filter("difference != 0")
    )


def find_date_shifted_sales(sales: DataFrame) -> DataFrame:
    """Return sales that shift to the next day if their microseconds are misparsed as milliseconds."""
    return (
        sales.withColumn(
            "fraction", F.pmod(epoch_micros("transaction_date"), F.lit(1_000_000))
        )
        .selectExpr(
            "seq",
            "transaction_id",
            "transaction_date",
            "timestampadd(MICROSECOND, fraction * 1000 - fraction, transaction_date) AS shifted_time",
            "total_amount",
        )
        .filter("CAST(shifted_time AS DATE) != CAST(transaction_date AS DATE)")
        .withColumn(
            "changes_month", F.expr("month(shifted_time) != month(transaction_date)")
        )
    )


def profile_text_columns(feed: DataFrame) -> DataFrame:
    """Profile each text column by month: null, empty and overlong value counts, and exact cardinality."""
    value_counts = (
        feed.select(month_label("transaction_date").alias("period"), *TEXT_COLUMNS)
        .unpivot("period", list(TEXT_COLUMNS), "column_name", "value")
        .groupBy("period", "column_name", "value")
        .agg(F.count("*").alias("uses"))
        .withColumn("length", F.length("value"))
    )
    return value_counts.groupBy("period", "column_name").agg(
        F.sum("uses").alias("row_count"),
        F.expr("sum(IF(length IS NULL, uses, 0)) AS null_values"),
        F.expr("sum(IF(length = 0, uses, 0)) AS empty_values"),
        F.expr(f"sum(IF(length > {MAX_TEXT_LENGTH}, uses, 0)) AS overlong_values"),
        F.count("length").alias("distinct_values"),
        F.max("length").alias("max_length"),
    )
