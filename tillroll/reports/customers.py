"""Customer activity, spend and retention reports.

A shared guest account can hold a large share of all transactions. To limit skew, rows are pre-aggregated
by customer and day or month before being partitioned by customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents
from tillroll.operators.totals import select_sales_contributions, total_sales


def summarise_customers(transactions: DataFrame) -> DataFrame:
    """Return one row per customer with first and last purchase, activity, spend and most purchased category."""
    customer_transactions = transactions.filter("customer_id IS NOT NULL")
    daily_category_totals = (
        select_sales_contributions(
            customer_transactions,
            "customer_id",
            F.col("transaction_date").alias("time"),
        )
        .groupBy("customer_id", "category", "transaction_date")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("purchases"),
            F.sum("cents").alias("cents"),
        )
        .repartition("customer_id")
        .withColumn(
            "in_category",
            F.sum("purchases").over(Window.partitionBy("customer_id", "category")),
        )
    )
    return daily_category_totals.groupBy("customer_id").agg(
        F.min("first_time").alias("first_purchase"),
        F.max("last_time").alias("last_purchase"),
        F.sum("purchases").alias("transactions"),
        F.count_distinct("transaction_date").alias("active_days"),
        from_cents(F.sum("cents")).alias("total_spent"),
        F.expr("min(struct(-in_category, category)).category AS favourite_category"),
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for cohorts defined by first-purchase month."""
    monthly_activity = (
        select_sales_contributions(
            transactions.filter("customer_id IS NOT NULL"), "customer_id"
        )
        .groupBy(
            "customer_id", F.trunc("transaction_date", "month").alias("active_month")
        )
        .agg(F.sum("cents").alias("cents"))
        .withColumn(
            "cohort_month",
            F.min("active_month").over(Window.partitionBy("customer_id")),
        )
    )
    months_since_expr = "(year(active_month) - year(cohort_month)) * 12 + month(active_month) - month(cohort_month)"
    return (
        monthly_activity.groupBy(
            "cohort_month", F.expr(f"{months_since_expr} AS months_since")
        )
        .agg(F.count("*").alias("customers"), total_sales())
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "customers",
            "cohort_size",
            "customers / cohort_size AS retention",
            "total_sales",
        )
    )
