"""Sales broken down by currency, category, brand, payment method and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents
from tillroll.operators.totals import select_sales_contributions, total_sales


def roll_up_by_currency(sales: DataFrame) -> DataFrame:
    """Roll up sales per currency by day and category, day, month, year and grand total."""
    daily_category_totals = (
        select_sales_contributions(sales, "currency")
        .groupBy("currency", "transaction_date", "category")
        .agg(F.count("*").alias("row_count"), F.sum("cents").alias("cents"))
    )
    grains_expr = """stack(5, 'day_category', CAST(transaction_date AS STRING), category,
                         'day', CAST(transaction_date AS STRING), NULL,
                         'month', date_format(transaction_date, 'yyyy-MM'), NULL,
                         'year', date_format(transaction_date, 'yyyy'), NULL,
                         'all', 'all', NULL) AS (grain, period, category)"""
    return (
        daily_category_totals.selectExpr("currency", grains_expr, "row_count", "cents")
        .groupBy("currency", "grain", "period", "category")
        .agg(F.sum("row_count").alias("row_count"), total_sales())
    )


def compute_monthly_mix(transactions: DataFrame) -> DataFrame:
    """Compute shares of monthly sales by category, brand and payment method, per currency."""
    group_cols = ["year", "month", "currency"]
    dimensions = ["category", "brand", "pay_method"]
    dimension_totals = (
        select_sales_contributions(
            transactions,
            "currency",
            F.col("product_brand").alias("brand"),
            "pay_method",
        )
        .unpivot([*group_cols, "cents"], dimensions, "dimension", "label")
        .groupBy(*group_cols, "dimension", "label")
        .agg(F.count("*").alias("transactions"), F.sum("cents").alias("cents"))
    )
    share = F.try_divide(
        "cents", F.sum("cents").over(Window.partitionBy(*group_cols, "dimension"))
    )
    return dimension_totals.withColumns(
        {"total_sales": from_cents("cents"), "share": share}
    ).drop("cents")


def rank_top_products(transactions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by units sold per month and category, breaking ties by lowest product ID."""
    group_cols = ["year", "month", "category"]
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("units"), "product_id")
    return (
        select_sales_contributions(
            transactions.filter("product_id IS NOT NULL"),
            "product_id",
            "product_quantity",
        )
        .groupBy(*group_cols, "product_id")
        .agg(
            F.sum("product_quantity").alias("units"), F.count("*").alias("transactions")
        )
        .select(
            *group_cols,
            F.row_number().over(rank_window).alias("place"),
            "product_id",
            "units",
            "transactions"
        )
        .filter(F.col("place") <= top_n)
    )
