"""Compute the effect of an upsert on a keyed table's rows and on the daily totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import to_cents, from_cents


def classify_upserts(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each key in ``incoming`` with the ``outcome`` of upserting its row into ``existing``.

    New keys are 'inserted'; matched keys are 'changed' or 'unchanged'. Both inputs must have one row per key.
    """
    outcome = "CASE WHEN old IS NULL THEN 'inserted' WHEN old <=> new THEN 'unchanged' ELSE 'changed' END AS outcome"
    return _join_old_and_new(existing, incoming, key_cols, "right").selectExpr(
        *key_cols, outcome
    )


def find_affected_days(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the dates on which upserting ``incoming`` transactions adds, removes or reprices a sale.

    Each row includes the transaction count and sales total before and after the upsert.
    """
    columns = (
        "transaction_id",
        F.expr("CAST(transaction_date AS DATE) AS day"),
        "total_amount",
    )
    unpivoted = _join_old_and_new(
        existing.select(*columns), incoming.select(*columns), ["transaction_id"]
    ).selectExpr(
        "NOT old <=> coalesce(new, old) AS differs",
        "stack(2, 'old', old, 'new', coalesce(new, old)) AS (side, sale)",
    )
    agg_exprs = []
    for side in ("old", "new"):
        is_side = F.col("side") == side
        cents = F.zeroifnull(F.sum(F.when(is_side, to_cents("sale.total_amount"))))
        agg_exprs += [
            F.count_if(is_side).alias(f"{side}_transactions"),
            from_cents(cents).alias(f"{side}_sales"),
        ]
    return (
        unpivoted.filter("sale.day IS NOT NULL")
        .groupBy(F.col("sale.day").alias("transaction_date"))
        .agg(F.bool_or("differs").alias("affected"), *agg_exprs)
        .filter("affected")
        .drop("affected")
    )


def _join_old_and_new(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join on ``key_cols``, with existing values as ``old`` and incoming values as ``new`` (null if unmatched)."""
    value_struct = f"struct({', '.join(column for column in existing.columns if column not in key_cols)})"
    old = existing.selectExpr(*key_cols, f"{value_struct} AS old")
    new = incoming.selectExpr(*key_cols, f"{value_struct} AS new")
    return old.join(new, list(key_cols), how)
