"""Deduplicate to the latest row per key.

Both functions reduce each key to one row per task before the shuffle, so a hot key costs no more
than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols`` with nulls ranked lowest."""
    order_by = ", ".join(f"{column} DESC" for column in order_cols)
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_by})"
    )
    return (
        df.selectExpr("*", f"{row_number_sql} AS _recency")
        .filter("_recency = 1")
        .drop("_recency")
    )


def latest_with_arrival_count(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Return the latest row for each key by ``order_col``, with the key's row count as ``arrivals``."""
    value_cols = [column for column in df.columns if column not in (key_col, order_col)]
    return (
        df.groupBy(key_col)
        .agg(
            F.max_by(F.struct(*value_cols, order_col), order_col).alias("latest"),
            F.count("*").alias("arrivals"),
        )
        .select(key_col, "latest.*", "arrivals")
    )
