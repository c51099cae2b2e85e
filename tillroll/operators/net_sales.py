"""Compute net sales using only the latest version of each transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import to_cents, from_cents
from tillroll.operators.latest import latest_per_key
from tillroll.operators.totals import select_sales_contributions


def net_and_overcount(sales: DataFrame) -> DataFrame:
    """Compute net sales and the overcount from superseded versions, by day and category.

    The overcount is the total of all versions minus that of the latest versions, which avoids shuffling
    all rows for an id to one task.
    """
    group_cols = ("transaction_date", "category")
    contributions = select_sales_contributions(sales, "transaction_id", "seq")
    all_versions = contributions.selectExpr(
        *group_cols,
        "0 AS net_rows",
        "0L AS net_cents",
        "1 AS all_rows",
        "cents AS all_cents"
    )
    latest = latest_per_key(contributions, ["transaction_id"], ["seq"]).selectExpr(
        *group_cols, "1", "cents", "0", "0L"
    )
    return (
        all_versions.union(latest)
        .groupBy(*group_cols)
        .agg(
            F.sum("net_rows").alias("transactions"),
            from_cents(F.sum("net_cents")).alias("net_sales"),
            F.expr("sum(all_rows - net_rows) AS superseded"),
            from_cents(F.expr("sum(all_cents - net_cents)")).alias("overcount"),
        )
    )


def filter_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``incoming`` rows that are new or supersede their ``existing`` version, which is attached as ``old``."""
    old = existing.selectExpr(
        "transaction_id", "struct(seq, transaction_date, cents) AS old"
    )
    return incoming.join(old, "transaction_id", "left").filter(
        "old IS NULL OR seq > old.seq"
    )


def update_daily_totals(daily_totals: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Return updated totals for the affected days, adding new versions and retracting superseded ones.

    ``new_versions`` is the output of ``filter_newer_versions``.
    """
    deltas = new_versions.selectExpr(
        """stack(2, transaction_date, 1L, cents, old.transaction_date, -1L, -old.cents)
           AS (transaction_date, transactions, cents)""",
        "true AS moved",
    ).filter("transaction_date IS NOT NULL")
    previous_totals = daily_totals.select(
        "transaction_date", "transactions", to_cents("net_sales").alias("cents")
    )
    return (
        deltas.unionByName(previous_totals, allowMissingColumns=True)
        .groupBy("transaction_date")
        .agg(
            F.sum("transactions").alias("transactions"),
            from_cents(F.sum("cents")).alias("net_sales"),
            F.bool_or("moved").alias("moved"),
        )
        .filter("moved")
        .drop("moved")
    )
