"""Approximate distinct counts and quantiles using mergeable sketches, so that only the sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.totals import select_sales_contributions

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def estimate_active_customers(sales: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct customers for each day with sales to known customers.

    Customer IDs are hashed first because the HLL sketch ignores empty strings.
    """
    daily_sketches = (
        select_sales_contributions(
            sales.filter("customer_id IS NOT NULL"), "customer_id"
        )
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("sold"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), _REGISTER_BITS).alias("buyers"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 29)) AS age")
        .groupBy(F.date_add("transaction_date", "age").alias("transaction_date"))
        .agg(
            F.expr("max(IF(age = 0, sold, NULL)) AS row_count"),
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(buyers), NULL)) AS day_customers"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS customers_30d"),
        )
        .filter("row_count IS NOT NULL")
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per month and currency. Results are observed values, not interpolated."""
    quantiles = F.percentile_approx(
        "total_amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        select_sales_contributions(transactions, "currency", "total_amount")
        .groupBy("year", "month", "currency")
        .agg(F.count("*").alias("transactions"), quantiles.alias("amounts"))
        .selectExpr(
            "* EXCEPT (amounts)",
            "amounts[0] AS p50",
            "amounts[1] AS p90",
            "amounts[2] AS p99",
        )
    )
