"""Sales trends: trailing totals, growth and outlier detection."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents
from tillroll.operators.totals import select_sales_contributions


def compute_trailing_sales(sales: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day, 28-day and month-to-date totals for each category and day with sales."""
    daily_totals = _sum_cents_by(sales, "category", "transaction_date")
    epoch_day = F.unix_date("transaction_date")
    daily_window = Window.partitionBy("category").orderBy(epoch_day)
    month_to_date_window = Window.partitionBy(
        "category", F.trunc("transaction_date", "month")
    ).orderBy(epoch_day)
    return daily_totals.select(
        "category",
        "transaction_date",
        from_cents("cents").alias("total_sales"),
        _sum_sales_over(daily_window.rangeBetween(-6, 0)).alias("sales_7d"),
        _sum_sales_over(daily_window.rangeBetween(-27, 0)).alias("sales_28d"),
        _sum_sales_over(month_to_date_window).alias("month_to_date"),
    )


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year sales ratios per category.

    A ratio is null unless the comparison month had positive sales.
    """
    monthly_window = Window.partitionBy("category").orderBy(F.expr("year * 12 + month"))
    return (
        _sum_cents_by(sales, "category", "year", "month")
        .select(
            "category",
            "year",
            "month",
            from_cents("cents").alias("total_sales"),
            _sum_sales_over(monthly_window.rangeBetween(-1, -1)).alias(
                "prior_month_sales"
            ),
            _sum_sales_over(monthly_window.rangeBetween(-12, -12)).alias(
                "prior_year_sales"
            ),
        )
        .selectExpr(
            "*",
            "IF(prior_month_sales > 0, total_sales / prior_month_sales, NULL) AS month_ratio",
            "IF(prior_year_sales > 0, total_sales / prior_year_sales, NULL) AS year_ratio",
        )
    )


def find_outlier_days(
    sales: DataFrame, lookback_days: int = 28, factor: int = 2
) -> DataFrame:
    """Find days with sales above ``median * factor`` or below ``median / factor``.

    The median covers the previous ``lookback_days`` days. Days without sales count as 0 and can also be flagged.
    Each daily total is exploded onto the following dates, so each group collects at most ``lookback_days``
    values and no unpartitioned window is needed.
    """
    daily_totals = _sum_cents_by(sales, "transaction_date")
    # Reference both columns so that the subquery can reuse the scan and shuffle of the daily totals.
    max_date = daily_totals.selectExpr(
        "max(struct(transaction_date, cents)).transaction_date"
    ).scalar()
    with_median = (
        daily_totals.selectExpr("*", f"explode(sequence(0, {lookback_days})) AS age")
        .groupBy(F.date_add("transaction_date", "age").alias("transaction_date"))
        .agg(
            F.expr("sum(IF(age = 0, cents, 0)) AS cents"),
            F.expr("collect_list(IF(age > 0, cents, NULL)) AS before"),
        )
        .filter(F.col("transaction_date") <= max_date)
        .withColumn(
            "before",
            F.expr(
                f"sort_array(concat(before, array_repeat(0L, {lookback_days} - size(before))))"
            ),
        )
        .withColumn(
            "usual",
            F.expr(
                f"(before[{(lookback_days - 1) // 2}] + before[{lookback_days // 2}]) / 2"
            ),
        )
    )
    return with_median.filter(
        f"usual > 0 AND (cents > usual * {factor} OR cents * {factor} < usual)"
    ).select(
        "transaction_date",
        from_cents("cents").alias("total_sales"),
        from_cents("usual").alias("usual_sales"),
        F.expr("IF(cents > usual, 'high', 'low') AS direction"),
    )


def _sum_cents_by(sales: DataFrame, *group_cols: str) -> DataFrame:
    return (
        select_sales_contributions(sales)
        .groupBy(*group_cols)
        .agg(F.sum("cents").alias("cents"))
    )


def _sum_sales_over(window: WindowSpec) -> Column:
    return from_cents(F.sum("cents").over(window))
