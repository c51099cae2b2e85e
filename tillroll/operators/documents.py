"""Convert transactions to search documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.encoding import document_json


def to_documents(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, the transaction id as ``doc_id`` and the JSON-serialised transaction as ``doc``."""
    return transactions.select(
        *extra_cols,
        F.col("transaction_id").alias("doc_id"),
        document_json().alias("doc")
    )
