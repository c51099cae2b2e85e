"""Daily sales forecasting per category.

Each day's forecast is the product of the store's weekday baseline, the category's share of that baseline, and a
trend factor comparing recent with longer-term sales. The baseline and trend are estimated across all categories,
because estimates for a small category are mostly noise. All three use exponentially weighted medians over the full
history, which favour recent days and are robust to bulk orders, promotions and closures.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents
from tillroll.operators.totals import select_sales_contributions
from tillroll.session import materialize

ACTIVE_DAYS = 28

# Half-lives of the exponential decay weights, in days.
RECENT_HALF_LIFE = 5
SHARE_HALF_LIFE = 21
SEASONALITY_HALF_LIFE = 63

_OUTLIER_CAP_FACTOR = 3


def forecast_sales(sales: DataFrame, start_date: date, horizon: int = 28) -> DataFrame:
    """Forecast ``horizon`` days from ``start_date`` for each category with sales in the preceding four weeks.

    Only sales before ``start_date`` are used for training. For evaluation, each row also has the day's
    ``actual_sales`` and a ``naive_sales`` baseline from the same weekday in the week before ``start_date``.
    """
    daily_df = materialize(
        select_sales_contributions(sales)
        .withColumn("day", F.datediff("transaction_date", F.lit(start_date)))
        .filter(F.col("day") < horizon)
        .groupBy("category", "day")
        .agg(F.sum("cents").alias("cents")),
        "daily-sales",
    )
    seasonality_df = materialize(_estimate_weekly_seasonality(daily_df), "rhythm")
    calendar_df = (
        daily_df.groupBy("category")
        .agg(
            F.min("day").alias("first_day"),
            F.bool_or(F.col("day").between(-ACTIVE_DAYS, -1)).alias("is_active"),
        )
        .filter("is_active")
        .selectExpr(
            "category", f"explode(sequence(least(first_day, -7), {horizon - 1})) AS day"
        )
        .join(daily_df, ["category", "day"], "left")
        .selectExpr(
            "category", "day", "pmod(day, 7) AS weekday", "zeroifnull(cents) AS cents"
        )
        .join(seasonality_df, "weekday", "left")
    )
    share = F.expr(_decay_weighted_median("cents / typical", SHARE_HALF_LIFE)).over(
        Window.partitionBy("category")
    )
    last_week = F.expr("max(IF(day BETWEEN -7 AND -1, cents, NULL))").over(
        Window.partitionBy("category", "weekday")
    )
    return (
        calendar_df.withColumns({"share": share, "last_week": last_week})
        .filter("day >= 0")
        .select(
            "category",
            F.date_add(F.lit(start_date), "day").alias("forecast_date"),
            from_cents("cents").alias("actual_sales"),
            from_cents("last_week").alias("naive_sales"),
            from_cents(F.expr("greatest(0D, rint(share * typical * trend))")).alias(
                "forecast_sales"
            ),
        )
    )


def _estimate_weekly_seasonality(daily_df: DataFrame) -> DataFrame:
    """Estimate the store-wide baseline in cents (``typical``) for each weekday with sales, and the recent ``trend``.

    Each category's daily sales are capped, because in a large store some category has a bulk order on most days.
    """
    outlier_cap = _OUTLIER_CAP_FACTOR * F.percentile("cents", 0.5).over(
        Window.partitionBy("category")
    )
    totals_df = (
        daily_df.filter("day < 0 AND cents > 0")
        .withColumn("cents", F.least("cents", outlier_cap))
        .groupBy("day", F.expr("pmod(day, 7) AS weekday"))
        .agg(F.sum("cents").alias("cents"))
    )
    seasonality_df = totals_df.groupBy("weekday").agg(
        F.expr(_decay_weighted_median("cents", SEASONALITY_HALF_LIFE)).alias("typical")
    )
    recent, long_term = (
        _decay_weighted_median("cents / typical", days)
        for days in (RECENT_HALF_LIFE, SHARE_HALF_LIFE)
    )
    trend_df = totals_df.join(seasonality_df, "weekday").selectExpr(
        f"coalesce(try_divide({recent}, {long_term}), 1)"
    )
    return seasonality_df.withColumn("trend", trend_df.scalar())


def _decay_weighted_median(value_expr: str, half_life: int) -> str:
    """Build a SQL aggregate for the decay-weighted median of ``value_expr``. Each past day has a weight of at least 1."""
    return f"percentile({value_expr}, 0.5, IF(day < 0, 1 + BIGINT(1e6 * pow(2, day / {half_life})), 0))"
