"""Reconcile the totals and the search index with the transactions table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.documents import to_documents
from tillroll.operators.reconcile import (
    filter_aggregatable,
    find_index_mismatches,
    compare_totals,
)
from tillroll.operators.totals import ROW_KEYS, roll_up_totals, compute_totals
from tillroll.schemas import INDEX, SALES_PER_CATEGORY, TOTALS, TRANSACTIONS
from tillroll.session import run_concurrently, materialize
from tillroll.settings import Settings, SettingsError
from tillroll.sinks.targets import Target, open_target

_ACTION_EXPR = "CASE status WHEN 'missing' THEN 'inserted' WHEN 'differs' THEN 'replaced' ELSE 'deleted' END AS action"


def run_repair(spark: SparkSession, settings: Settings) -> DataFrame:
    """Insert, replace or delete only the totals and documents that are inconsistent with the transactions.

    Returns the ``action`` taken for each mismatched ``target`` and ``row_key``. Every run recomputes the
    comparison, so the job is safe to rerun after a partial failure.
    """
    if settings.search:
        raise SettingsError(
            "a search cluster cannot be read back for repair; rebuild it with the job bulk_export"
        )
    transactions = open_target(spark, settings, TRANSACTIONS).read()
    expected_totals = materialize(
        compute_totals(filter_aggregatable(transactions), SALES_PER_CATEGORY),
        "category-totals",
    )

    def repair_target(target: Target) -> DataFrame:
        target.create()
        spec = target.spec
        if spec == INDEX:
            mismatches = find_index_mismatches(transactions, target.read()).select(
                "transaction_id", "status"
            )
            corrections = to_documents(
                mismatches.join(transactions, "transaction_id", "left"), "status"
            )
        else:
            comparison = compare_totals(
                target.read(), roll_up_totals(expected_totals, spec), spec.key
            )
            corrections = comparison.filter("status IS NOT NULL").withColumn(
                "total_sales", F.col("computed_sales")
            )
        corrections = materialize(corrections, "fixes")
        if not corrections.isEmpty():
            target.write(corrections, delete_where="status = 'orphan'")
        return corrections.selectExpr(
            f"'{spec.name}' AS target",
            f"{ROW_KEYS.get(spec.name, 'doc_id')} AS row_key",
            _ACTION_EXPR,
        )

    targets = [open_target(spark, settings, spec) for spec in (*TOTALS, INDEX)]
    return reduce(DataFrame.union, run_concurrently(spark, repair_target, targets))
