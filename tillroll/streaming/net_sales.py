"""Streaming daily totals with corrections: a new version retracts the previous version's contribution.

The current version of each transaction is stored in a narrow state table. A streaming aggregate would emit the
new version but not the one it replaces, and per-key Python state would cost a call for every transaction.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.feed import filter_complete
from tillroll.operators.latest import latest_per_key
from tillroll.operators.net_sales import filter_newer_versions, update_daily_totals
from tillroll.operators.totals import select_sales_contributions
from tillroll.schemas import BIGINT, DATE, DOUBLE, STRING, TableSpec, schema_of
from tillroll.session import cached
from tillroll.settings import Settings
from tillroll.sinks.folder_table import FolderTable
from tillroll.sinks.targets import open_folder_table, open_state_table
from tillroll.sinks.versions import Batch
from tillroll.streaming.runner import Streams

NET_SALES = TableSpec(
    "net_sales_per_day",
    schema_of(transaction_date=DATE, transactions=BIGINT, net_sales=DOUBLE),
    ("transaction_date",),
)
_COUNTED_VERSIONS = TableSpec(
    "counted_versions",
    schema_of(transaction_id=STRING, seq=BIGINT, transaction_date=DATE, cents=BIGINT),
    ("transaction_id",),
)


def run_net_sales(spark: SparkSession, settings: Settings) -> None:
    """Maintain daily totals from a feed, counting only the latest version (highest ``seq``) of each transaction."""
    daily_totals = open_folder_table(spark, settings, NET_SALES)
    counted_versions = open_state_table(spark, settings, _COUNTED_VERSIONS)
    with Streams(spark, settings) as streams:
        sales = select_sales_contributions(
            filter_complete(streams.read_feed()), "transaction_id", "seq"
        ).select(_COUNTED_VERSIONS.columns)
        streams.for_each_batch(
            NET_SALES.name,
            sales,
            partial(_upsert_net_sales, daily_totals, counted_versions),
        )


def _upsert_net_sales(
    days: FolderTable, counted: FolderTable, sales: DataFrame, batch: Batch
) -> None:
    existing_versions = counted.look_up(sales.select("transaction_id"), before=batch)
    with cached(
        filter_newer_versions(
            latest_per_key(sales, _COUNTED_VERSIONS.key, ["seq"]), existing_versions
        )
    ) as new_versions:
        counted.write(new_versions, batch)
        days.write(
            update_daily_totals(days.read(before=batch), new_versions),
            batch,
            delete_where="transactions = 0",
        )
