"""Sales totals by category, day and month, shared by batch and streaming jobs.

All rows are included, even late arrivals and duplicate ids. Amounts are summed without currency
conversion. A transaction's category is its product name.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import to_cents, from_cents, money_sum
from tillroll.schemas import (
    SALES_PER_CATEGORY,
    SALES_PER_DAY,
    SALES_PER_MONTH,
    TOTALS,
    TableSpec,
)

# SQL expressions that format each table's row key for reports spanning several totals tables.
ROW_KEYS = {
    SALES_PER_CATEGORY.name: "concat(CAST(transaction_date AS STRING), '|', category)",
    SALES_PER_DAY.name: "CAST(transaction_date AS STRING)",
    SALES_PER_MONTH.name: "format_string('%04d-%02d', year, month)",
}


def select_sales_contributions(
    sales: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Select each sale's aggregation inputs: its date as ``transaction_date``, year, month, category and cents."""
    sale_date = F.col("transaction_date").cast("date")
    return sales.select(
        sale_date.alias("transaction_date"),
        F.year(sale_date).alias("year"),
        F.month(sale_date).alias("month"),
        F.col("product_name").alias("category"),
        to_cents("total_amount").alias("cents"),
        *extra_cols,
    )


def total_sales() -> Column:
    """Return an aggregate expression that sums ``cents`` into ``total_sales``, treating nulls as 0."""
    return from_cents(F.expr("coalesce(sum(cents), 0)")).alias("total_sales")


def compute_totals(sales: DataFrame, spec: TableSpec) -> DataFrame:
    """Aggregate ``sales`` into rows of the totals table ``spec``."""
    return (
        select_sales_contributions(sales)
        .groupBy(*spec.key)
        .agg(F.count("*").alias("messages"), total_sales())
        .select(spec.columns)
    )


def roll_up_totals(category_totals: DataFrame, spec: TableSpec) -> DataFrame:
    """Roll up the daily category totals to the grain of the totals table ``spec``."""
    return (
        category_totals.selectExpr(
            "*", "year(transaction_date) AS year", "month(transaction_date) AS month"
        )
        .groupBy(*spec.key)
        .agg(money_sum("total_sales").alias("total_sales"))
    )


def compute_totals_by_target(sales: DataFrame) -> DataFrame:
    """Compute all three totals tables in one pass over ``sales``; ``target`` holds each row's table name."""
    target = F.expr(
        f"""CASE WHEN grouping(category) = 0 THEN '{SALES_PER_CATEGORY.name}'
                 WHEN grouping(transaction_date) = 0 THEN '{SALES_PER_DAY.name}'
                 ELSE '{SALES_PER_MONTH.name}' END AS target"""
    )
    return (
        select_sales_contributions(sales)
        .groupingSets(
            [spec.key for spec in TOTALS],
            "transaction_date",
            "category",
            "year",
            "month",
        )
        .agg(target, total_sales())
    )


def compute_all_totals(sales: DataFrame) -> DataFrame:
    """Return the result of ``compute_totals_by_target`` as (target, row_key, total_sales)."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {key_expr}" for name, key_expr in ROW_KEYS.items()
    )
    return compute_totals_by_target(sales).selectExpr(
        "target", f"CASE target {when_clauses} END AS row_key", "total_sales"
    )


def union_totals(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the category, day and month tables, given in that order, as (target, row_key, total_sales)."""
    return reduce(
        DataFrame.unionByName,
        (
            df.selectExpr(
                f"'{spec.name}' AS target",
                f"{ROW_KEYS[spec.name]} AS row_key",
                "total_sales",
            )
            for spec, df in zip(TOTALS, tables, strict=True)
        ),
    )
