"""Registries of jobs, their output tables and built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.batch.backfill import run_backfill, run_restore
from tillroll.batch.exports import run_archive_export, run_bulk_export
from tillroll.batch.ingest import (
    DECODED,
    RECOVERED,
    run_ingest,
    run_quarantine,
    run_recovery,
    run_strict_ingest,
)
from tillroll.batch.repair import run_repair
from tillroll.batch.upsert import run_day_refresh, run_upsert
from tillroll.operators.sessions import SESSIONS
from tillroll.plans import (
    audits,
    exports,
    feed_streams,
    ingest,
    message_streams,
    models,
    reports,
    totals,
    transactions,
)
from tillroll.schemas import (
    INDEX,
    QUARANTINE,
    REJECTED_ROWS,
    TRANSACTIONS,
    UNPRICED_CHECKOUTS,
    TableSpec,
)
from tillroll.settings import Settings
from tillroll.sinks.refusals import refusals_spec
from tillroll.streaming.change_feed import (
    RUNNING_SALES,
    RUNNING_TOTALS,
    run_change_feed,
)
from tillroll.streaming.heavy_hitters import HEAVY_HITTERS, run_heavy_hitters
from tillroll.streaming.landing import run_landing
from tillroll.streaming.net_sales import NET_SALES, run_net_sales
from tillroll.streaming.publish import run_publisher
from tillroll.streaming.resends import DEDUPLICATED_SALES, run_resend_filter
from tillroll.streaming.sales import run_history_load, run_sales_stream
from tillroll.streaming.screening import PURCHASE_SCORES, run_screening
from tillroll.streaming.sessions import run_sessions
from tillroll.streaming.sliding import SLIDING_SALES, run_sliding_sales
from tillroll.streaming.text_log import run_text_log
from tillroll.streaming.totals import LIVE_TOTALS, run_feed_totals

JOBS: dict[str, Callable[[SparkSession, Settings], DataFrame | None]] = {
    "sales_stream": run_sales_stream,
    "publisher": run_publisher,
    "landing": run_landing,
    "feed_totals": run_feed_totals,
    "change_feed": run_change_feed,
    "net_sales": run_net_sales,
    "resend_filter": run_resend_filter,
    "sliding_sales": run_sliding_sales,
    "sessions": run_sessions,
    "heavy_hitters": run_heavy_hitters,
    "screening": run_screening,
    "text_log": run_text_log,
    "backfill": run_backfill,
    "history_load": run_history_load,
    "repair": run_repair,
    "restore": run_restore,
    "ingest": run_ingest,
    "strict_ingest": run_strict_ingest,
    "quarantine": run_quarantine,
    "recovery": run_recovery,
    "upsert": run_upsert,
    "day_refresh": run_day_refresh,
    "bulk_export": run_bulk_export,
    "archive_export": run_archive_export,
}

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        *(TRANSACTIONS, INDEX, *LIVE_TOTALS, RUNNING_TOTALS),
        *map(refusals_spec, (TRANSACTIONS, INDEX, *LIVE_TOTALS)),
        *(DECODED, QUARANTINE, RECOVERED, REJECTED_ROWS, UNPRICED_CHECKOUTS),
        *(
            RUNNING_SALES,
            NET_SALES,
            DEDUPLICATED_SALES,
            SLIDING_SALES,
            SESSIONS,
            HEAVY_HITTERS,
            PURCHASE_SCORES,
        ),
    )
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        totals,
        transactions,
        ingest,
        exports,
        message_streams,
        feed_streams,
        audits,
        reports,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
