"""Change feeds that emit updated running totals for every sale.

Per-key state would route all sales in a category through one task. Instead, each batch computes a
parallel running sum, seeded with the previous batch's closing balances.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents
from tillroll.functions.times import epoch_micros
from tillroll.operators.feed import filter_complete
from tillroll.operators.running import RUNNING_KEYS, YEAR_MONTH, with_running_sums
from tillroll.operators.totals import select_sales_contributions
from tillroll.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    POSITION_COLUMNS,
    STRING,
    TableSpec,
    schema_of,
)
from tillroll.settings import Settings
from tillroll.sinks.folder_table import FolderTable
from tillroll.sinks.targets import open_folder_table, open_state_table
from tillroll.sinks.versions import Batch
from tillroll.streaming.ranges import for_each_range
from tillroll.streaming.runner import Streams

RUNNING_SALES = TableSpec(
    "running_sales", schema_of(category=STRING, seq=BIGINT, running_sales=DOUBLE)
)
RUNNING_TOTALS = TableSpec(
    "running_totals",
    schema_of(
        msg_partition=INT,
        msg_offset=BIGINT,
        category=STRING,
        transaction_date=DATE,
        **dict.fromkeys(RUNNING_KEYS, DOUBLE),
    ),
)
_BALANCES = TableSpec(
    "category_balances",
    schema_of(category=STRING, seq=BIGINT, cents=BIGINT),
    ("category",),
)
_DAY_BALANCES = TableSpec(
    "day_balances",
    schema_of(category=STRING, transaction_date=DATE, cents=BIGINT),
    ("category", "transaction_date"),
)
_MIN_SEQ_SENTINEL = -(2**62)


def run_change_feed(spark: SparkSession, settings: Settings) -> None:
    """Append the category's running total for each sale in a feed.

    The backlog at startup may be in any order. The job fails if a later file contains sales that precede
    totals already published.
    """
    process_batch = partial(
        _append_running_sales,
        open_folder_table(spark, settings, RUNNING_SALES),
        open_state_table(spark, settings, _BALANCES),
    )
    with Streams(spark, settings) as streams:
        sales = select_sales_contributions(
            filter_complete(streams.read_feed(whole_backlog=True)), "seq"
        ).select(_BALANCES.columns)
        for_each_range(streams, RUNNING_SALES.name, sales, "seq", process_batch)


def start_running_totals(streams: Streams, transactions: DataFrame) -> None:
    """Append running totals by category, day and month for each message, in arrival order.

    Topic partitions advance independently, so a message may be read after newer ones. It is then applied after them.
    """
    feed = open_folder_table(streams.spark, streams.settings, RUNNING_TOTALS)
    balances = open_state_table(streams.spark, streams.settings, _DAY_BALANCES)

    def append_running_totals(sales: DataFrame, batch: Batch) -> None:
        opening_balances = balances.read(before=batch).withColumn(
            "arrival", F.lit(_MIN_SEQ_SENTINEL)
        )
        entries = sales.unionByName(
            opening_balances, allowMissingColumns=True
        ).selectExpr("*", YEAR_MONTH)
        balances.write(
            entries.groupBy(*_DAY_BALANCES.key).agg(F.sum("cents").alias("cents")),
            batch,
        )
        running_totals = with_running_sums(
            entries, "cents", "arrival", RUNNING_KEYS, POSITION_COLUMNS
        ).filter("msg_offset IS NOT NULL")
        feed.write(
            running_totals.withColumns(
                {name: from_cents(name) for name in RUNNING_KEYS}
            ),
            batch,
        )

    sales = select_sales_contributions(
        transactions, *POSITION_COLUMNS, epoch_micros("msg_time").alias("arrival")
    ).drop("year", "month")
    for_each_range(
        streams, RUNNING_TOTALS.name, sales, "arrival", append_running_totals
    )


def _append_running_sales(
    feed: FolderTable, balances: FolderTable, sales: DataFrame, batch: Batch
) -> None:
    opening_balances = balances.read(before=batch).selectExpr("*", "false AS is_sale")
    entries = opening_balances.unionByName(sales.selectExpr("*", "true AS is_sale"))
    balances.write(_compute_closing_balances(entries), batch)
    running_totals = with_running_sums(
        entries, "cents", "seq", {"running_cents": "category"}
    ).filter("is_sale")
    feed.write(
        running_totals.withColumn("running_sales", from_cents("running_cents")), batch
    )


def _compute_closing_balances(entries: DataFrame) -> DataFrame:
    is_in_order = (
        "coalesce(max(IF(is_sale, NULL, seq)) < min(IF(is_sale, seq, NULL)), true)"
    )
    error_expr = (
        "raise_error(concat('the feed goes back in seq for category ', category))"
    )
    return entries.groupBy("category").agg(
        F.expr(f"IF({is_in_order}, max(seq), {error_expr}) AS seq"),
        F.sum("cents").alias("cents"),
    )
