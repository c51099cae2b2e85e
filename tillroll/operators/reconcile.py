"""Reconcile the totals tables and the search index, which are written separately, with the transactions table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.checks import failed_checks
from tillroll.functions.money import to_cents, from_cents
from tillroll.functions.times import format_time
from tillroll.operators import strict_json
from tillroll.operators.totals import compute_all_totals, union_totals
from tillroll.schemas import FIELDS, STRING, TIMESTAMP, Field


def filter_aggregatable(transactions: DataFrame) -> DataFrame:
    """Return the stored transactions that have the product name and date required for aggregation."""
    return transactions.filter(
        "product_name IS NOT NULL AND transaction_date IS NOT NULL"
    )


def compare_totals(
    stored_df: DataFrame, computed_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Join stored and computed totals on ``key_cols`` and add a ``status``, which is null where they match.

    The status is 'missing' if a key has transactions but no stored row, 'orphan' if it has a stored row but no
    transactions, and 'differs' if the stored total is null or off by a cent or more.
    """
    difference = from_cents(
        to_cents("zeroifnull(stored_sales)") - to_cents("zeroifnull(computed_sales)")
    )
    return (
        stored_df.selectExpr(
            *key_cols, "total_sales AS stored_sales", "true AS is_stored"
        )
        .join(
            computed_df.withColumnRenamed("total_sales", "computed_sales"),
            list(key_cols),
            "full",
        )
        .withColumn("difference", difference)
        .selectExpr(
            *key_cols,
            """CASE WHEN is_stored IS NULL THEN 'missing' WHEN computed_sales IS NULL THEN 'orphan'
                    WHEN stored_sales IS NULL OR difference != 0 THEN 'differs' END AS status""",
            "stored_sales",
            "computed_sales",
            "difference",
        )
    )


def find_totals_mismatches(
    transactions: DataFrame, stored_totals: Sequence[DataFrame]
) -> DataFrame:
    """Return the category, day and month keys whose stored totals do not match the transactions."""
    compared_df = compare_totals(
        union_totals(stored_totals),
        compute_all_totals(filter_aggregatable(transactions)),
        ["target", "row_key"],
    )
    return compared_df.filter("status IS NOT NULL")


def find_index_mismatches(transactions: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the ids with no document ('missing'), no transaction ('orphan') or mismatched values ('differs').

    JSON types must also match. Field order, whitespace, escapes and extra fields are ignored.
    """
    formatted_df = transactions.withColumn(
        "transaction_date", format_time("transaction_date")
    )
    joined_df = formatted_df.join(documents, F.expr("transaction_id = doc_id"), "full")
    tokens_df = strict_json.with_fields(
        joined_df, "doc", {f"doc_{field.column}": field.json_name for field in FIELDS}
    )
    differing_cols = failed_checks(
        {field.column: _field_matches(field) for field in FIELDS}
    )
    # The explode blocks predicate pushdown, which would inline the JSON parse into the filter below.
    compared_df = tokens_df.select(
        "transaction_id",
        "doc_id",
        F.explode(F.array(differing_cols)).alias("differing"),
    )
    return compared_df.selectExpr(
        "coalesce(transaction_id, doc_id) AS transaction_id",
        """CASE WHEN doc_id IS NULL THEN 'missing' WHEN transaction_id IS NULL THEN 'orphan'
                WHEN differing != '' THEN 'differs' END AS status""",
        "IF(transaction_id = doc_id, differing, NULL) AS differing_columns",
    ).filter("status IS NOT NULL")


def _field_matches(field: Field) -> str:
    value_col = field.column
    token_col = f"doc_{field.column}"
    if field.type in (STRING, TIMESTAMP):
        return f"{token_col} <=> {strict_json.encode_string_token(value_col)}"
    numbers_match = f"{strict_json.is_number(token_col)} AND try_cast({token_col} AS DOUBLE) = {value_col}"
    return f"IF({value_col} IS NULL, {token_col} IS NULL, {numbers_match})"
