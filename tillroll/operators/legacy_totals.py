"""Reproduce the legacy aggregations so a migration can be reconciled against legacy output.

The legacy grouping keys do not match the labels on the output rows:

* each category has a single all-time total, labelled with the date of its first-arriving sale;
* each daily total includes only sales from the same millisecond as that day's last-arriving sale;
* months with the same ``year + month`` share a total, labelled with the month of the first-arriving sale.

``arrival_cols`` lists the columns that define arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import to_cents, from_cents
from tillroll.functions.times import epoch_millis
from tillroll.operators.latest import latest_per_key
from tillroll.operators.totals import (
    compute_all_totals,
    select_sales_contributions,
    union_totals,
    total_sales,
)
from tillroll.schemas import (
    ARRIVAL_COLUMNS,
    DOUBLE,
    INT,
    SALES_PER_CATEGORY,
    SALES_PER_DAY,
    TableSpec,
    schema_of,
)
from tillroll.session import materialize

LEGACY_CATEGORIES = TableSpec(
    "legacy_sales_per_category", SALES_PER_CATEGORY.schema, ("category",)
)
LEGACY_DAYS = TableSpec(
    "legacy_sales_per_day",
    SALES_PER_DAY.schema,
    SALES_PER_DAY.key,
    follows_arrival=True,
)
LEGACY_MONTHS = TableSpec(
    "legacy_sales_per_month",
    schema_of(bucket=INT, year=INT, month=INT, total_sales=DOUBLE),
    ("bucket",),
)
LEGACY_TOTALS = (LEGACY_CATEGORIES, LEGACY_DAYS, LEGACY_MONTHS)


def lifetime_category_totals(
    sales: DataFrame, arrival_cols: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Sum sales by category, labelling each total with the date of its first-arriving sale."""
    return (
        select_sales_contributions(sales, _ordering_key(arrival_cols))
        .groupBy("category")
        .agg(
            F.min_by("transaction_date", "arrival").alias("transaction_date"),
            total_sales(),
        )
        .select(LEGACY_CATEGORIES.columns)
    )


def month_bucket_totals(
    sales: DataFrame, arrival_cols: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Sum sales by ``year + month``, labelling each total with the month of its first-arriving sale."""
    return (
        select_sales_contributions(sales, _ordering_key(arrival_cols))
        .groupBy(F.expr("year + month AS bucket"))
        .agg(F.min_by("transaction_date", "arrival").alias("first_day"), total_sales())
        .selectExpr(
            "bucket",
            "year(first_day) AS year",
            "month(first_day) AS month",
            "total_sales",
        )
    )


def last_updated_millisecond_totals(
    sales: DataFrame, arrival_cols: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Return the total of the most recently updated millisecond for each day in a batch.

    Grouping by millisecond would shuffle nearly every row. Instead, one pass finds the target milliseconds
    and a second sums only their sales. The broadcast stays small, at one value per day.
    """
    contributions = select_sales_contributions(
        sales,
        _ordering_key(arrival_cols),
        epoch_millis("transaction_date").alias("instant"),
    )
    last_updated = contributions.groupBy("transaction_date").agg(
        F.max_by("instant", "arrival").alias("instant")
    )
    return (
        contributions.join(
            F.broadcast(last_updated.select("instant")), "instant", "left_semi"
        )
        .groupBy("transaction_date")
        .agg(total_sales())
    )


def diff_legacy_totals(
    sales: DataFrame, arrival_cols: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Return rows of the three totals tables whose legacy total is different or missing."""
    grouped = select_sales_contributions(sales, _ordering_key(arrival_cols)).groupBy(
        "transaction_date", "category"
    )
    # Pre-aggregating by day and category with the earliest arrival preserves all totals except the legacy daily ones.
    daily = materialize(
        grouped.agg(total_sales(), F.min("arrival").alias("first_arrival")),
        "daily-sales",
    )
    daily = daily.withColumnsRenamed(
        {"category": "product_name", "total_sales": "total_amount"}
    )
    order_cols = ["first_arrival"]
    legacy_daily = last_updated_millisecond_totals(sales, arrival_cols)
    legacy = union_totals(
        [
            lifetime_category_totals(daily, order_cols),
            legacy_daily,
            month_bucket_totals(daily, order_cols),
        ]
    )
    return (
        compute_all_totals(daily)
        .join(
            legacy.withColumnRenamed("total_sales", "legacy_sales"),
            ["target", "row_key"],
            "left",
        )
        .filter("NOT legacy_sales <=> total_sales")
        .withColumn(
            "difference",
            from_cents(to_cents("zeroifnull(legacy_sales)") - to_cents("total_sales")),
        )
    )


def millisecond_totals(sales: DataFrame) -> DataFrame:
    """Sum sales by millisecond, keeping the arrival columns of each group's latest message.

    A stream must keep every group in state, because a late message can make any of them the day's latest update.
    """
    return (
        select_sales_contributions(
            sales,
            _ordering_key(ARRIVAL_COLUMNS),
            epoch_millis("transaction_date").alias("instant"),
        )
        .groupBy("instant", "transaction_date")
        .agg(total_sales(), F.max("arrival").alias("arrival"))
        .select("transaction_date", "total_sales", "arrival.*")
    )


def last_updated_millisecond_per_day(totals: DataFrame) -> DataFrame:
    """Return the most recently updated row per day from the given ``millisecond_totals`` rows."""
    return latest_per_key(totals, ["transaction_date"], ARRIVAL_COLUMNS)


def _ordering_key(arrival_cols: Sequence[str]) -> Column:
    """Build the ordering key. A single column is left unwrapped so Spark can use hash rather than sort aggregation."""
    return (
        F.col(arrival_cols[0]) if len(arrival_cols) == 1 else F.struct(*arrival_cols)
    ).alias("arrival")
