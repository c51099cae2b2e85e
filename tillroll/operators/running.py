"""Running totals that stay parallel under key skew.

A window partitioned by key would sort each key in a single task. Instead, rows are range-partitioned into blocks
by arrival order. Each block gets a starting offset for every key in it and is then summed independently.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents
from tillroll.operators.skew import with_range_blocks
from tillroll.operators.totals import select_sales_contributions
from tillroll.session import materialize, partition_count

ROWS_PER_BLOCK = 2_000_000

RUNNING_KEYS = {
    "category_running": "category",
    "day_running": "transaction_date",
    "month_running": "year_month",
}
YEAR_MONTH = "year(transaction_date) * 100 + month(transaction_date) AS year_month"


def running_totals(sales: DataFrame) -> DataFrame:
    """Return the running category, day and month totals after each sale, accumulated in ``seq`` order."""
    contributions_df = select_sales_contributions(sales, "seq").selectExpr(
        "seq", "category", "transaction_date", YEAR_MONTH, "cents"
    )
    return with_running_sums(contributions_df, "cents", "seq", RUNNING_KEYS).select(
        "seq",
        "category",
        "transaction_date",
        *(from_cents(name).alias(name) for name in RUNNING_KEYS),
    )


def with_running_sums(
    rows: DataFrame,
    value: str,
    order_col: str,
    keys: Mapping[str, str],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum of ``value`` for each ``name: column`` in ``keys``, partitioned by that column.

    ``order_col`` must be numeric and unique in combination with ``tiebreakers``. It and the key columns must be
    non-null. The rows are shuffled once regardless of the number of sums.
    """
    num_blocks = max(
        partition_count(rows.sparkSession), math.ceil(rows.count() / ROWS_PER_BLOCK)
    )
    blocked_df = with_range_blocks(rows, order_col, num_blocks)
    offsets_df = _compute_block_offsets(blocked_df, value, list(keys.values()))
    running_window = Window.orderBy(
        F.col(order_col).asc_nulls_first(), *tiebreakers
    ).rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocked_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(num_blocks, "block")
        .withColumns(
            {
                name: F.sum(value).over(running_window.partitionBy(key, "block"))
                for name, key in keys.items()
            }
        )
        .filter(F.col(order_col).isNotNull())
        .drop("block")
    )


def with_row_numbers(rows: DataFrame, name: str, *keys: str) -> DataFrame:
    """Add a 1-based row number per key, in input order. Keys must be non-null.

    Rows are numbered within each partition, then offset by the key's row count in earlier partitions. Only one
    aggregate per partition and key is shuffled, as long as the offsets are small enough to broadcast.
    """
    if keys:
        rows = rows.withColumn(
            name, F.monotonically_increasing_id()
        ).sortWithinPartitions(*keys, name)
    id_cols = {name: F.monotonically_increasing_id(), "_task": F.spark_partition_id()}
    numbered_df = materialize(rows.withColumns(id_cols), "numbered")
    partition_stats_df = numbered_df.groupBy("_task", *keys).agg(
        F.count("*").alias("_rows"), F.max(name).alias("_last")
    )
    offset = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_task")) - F.col(
        "_last"
    )
    offsets_df = materialize(
        partition_stats_df.select("_task", *keys, offset.alias("_shift")), "shifts"
    )
    renumbered_df = numbered_df.join(offsets_df, ["_task", *keys]).withColumn(
        name, F.col(name) + F.col("_shift")
    )
    return renumbered_df.select(numbered_df.drop("_task").columns)


def with_rank(rows: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add a 1-based ``rank`` without a single-partition sort. ``order_cols`` must define a total order."""
    return materialize(with_row_numbers(rows.orderBy(*order_cols), "rank"), "ranks")


def _compute_block_offsets(
    blocked_df: DataFrame, value: str, keys: list[str]
) -> DataFrame:
    """Return the sum over preceding blocks for each block and key value in it. The other key columns are null."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked_df.groupingSets([("block", key) for key in keys], "block", *keys)
        .agg(F.sum(value).alias(value))
        .withColumn(value, F.sum(value).over(preceding_window))
        .filter(F.col(value) != 0)
    )
