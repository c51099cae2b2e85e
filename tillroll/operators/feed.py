"""Filter a transaction feed to its complete, storable or latest rows."""

from pyspark.sql import DataFrame

from tillroll.functions.checks import HAS_OVERLONG_TEXT, IS_COMPLETE
from tillroll.operators.latest import latest_per_key

_IS_STORABLE = f"{IS_COMPLETE} AND NOT ({HAS_OVERLONG_TEXT})"


def filter_complete(feed: DataFrame) -> DataFrame:
    """Return rows that have an id, product name and timestamp, including corrections and duplicates."""
    return feed.filter(IS_COMPLETE)


def current(feed: DataFrame) -> DataFrame:
    """Return the latest complete row for each transaction."""
    return latest_per_key(filter_complete(feed), ["transaction_id"], ["seq"])


def filter_storable(feed: DataFrame) -> DataFrame:
    """Return complete rows whose strings are within the transactions table's length limits."""
    return feed.filter(_IS_STORABLE)


def filter_unstorable(feed: DataFrame) -> DataFrame:
    """Return the rows rejected by ``filter_storable``, with a ``reason`` column."""
    reason = f"IF({IS_COMPLETE}, 'too_long', 'missing_field') AS reason"
    return feed.filter(f"NOT ({_IS_STORABLE})").selectExpr("*", reason)
