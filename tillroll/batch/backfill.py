"""Backfill all targets from a message archive, or restore transactions to a point in time."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.encoding import JSON_OPTIONS
from tillroll.functions.money import money_sum
from tillroll.functions.times import as_utc, time_literal
from tillroll.operators.decode import (
    select_accepted,
    decode,
    prepare_for_storage,
    select_quarantined,
)
from tillroll.operators.documents import to_documents
from tillroll.operators.latest import latest_per_key
from tillroll.operators.totals import roll_up_totals, compute_totals
from tillroll.schemas import (
    ARRIVAL_COLUMNS,
    INDEX,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    QUARANTINE,
    SALES_PER_CATEGORY,
    TIMESTAMP,
    TOTALS,
    TRANSACTION_TYPES,
    TRANSACTIONS,
    TableSpec,
    schema_of,
)
from tillroll.session import run_concurrently, materialize
from tillroll.settings import Settings
from tillroll.sinks.search import SearchIndex
from tillroll.sinks.targets import Target, open_folder_table, open_target
from tillroll.sources.parquet import read_table


def run_backfill(spark: SparkSession, settings: Settings) -> DataFrame:
    """Upsert a message archive into the transactions table, the totals and the index, and report what changed.

    Totals are recomputed from the archive and overwrite the stored values. Transactions already stored from a
    later message are preserved. The report reads each target back and counts its rows as 'inserted', 'replaced'
    or 'kept'. A search cluster is write-only, so it is excluded from the report.
    """
    messages = read_table(spark, settings.required("input"), MESSAGE_SCHEMA)
    decoded = materialize(prepare_for_storage(decode(messages)), "decoded")
    # Duplicate messages do not affect which version is latest, so deduplicate only the columns needed for totals.
    latest = materialize(
        latest_per_key(select_accepted(decoded), TRANSACTIONS.key, ARRIVAL_COLUMNS),
        "latest",
    )
    sales = (
        select_accepted(decoded)
        .select(*POSITION_COLUMNS, "transaction_date", "product_name", "total_amount")
        .distinct()
    )
    category_totals = materialize(
        compute_totals(sales, SALES_PER_CATEGORY), "category-totals"
    )
    updates_by_spec = {
        TRANSACTIONS: latest,
        INDEX: to_documents(latest, *ARRIVAL_COLUMNS),
        **{spec: roll_up_totals(category_totals, spec) for spec in TOTALS},
    }

    open_folder_table(spark, settings, QUARANTINE).write(
        select_quarantined(decoded).dropDuplicates(list(POSITION_COLUMNS))
    )
    targets = [open_target(spark, settings, spec) for spec in updates_by_spec]
    reports = run_concurrently(
        spark, lambda target: _load(target, updates_by_spec[target.spec]), targets
    )
    return reduce(
        DataFrame.unionByName, (report for report in reports if report is not None)
    )


def _load(target: Target, updates: DataFrame) -> DataFrame | None:
    """Upsert ``updates``. Existing keys are snapshotted first because a database does not retain prior versions."""
    target.create()
    if isinstance(target, SearchIndex):
        return target.write(updates)
    existing_keys = materialize(target.read().select(*target.spec.key), "keys")
    target.write(updates)
    return materialize(
        _outcome_counts(target.spec, existing_keys, updates, target.read()), "outcomes"
    )


def _outcome_counts(
    spec: TableSpec, existing_keys: DataFrame, updates: DataFrame, merged: DataFrame
) -> DataFrame:
    """Count rows by upsert outcome. An existing key is 'replaced' only if its row now matches the update."""
    key = list(spec.key)
    row_hash = F.xxhash64(F.to_json(F.struct(*spec.columns), JSON_OPTIONS)).alias(
        "values"
    )
    amount_columns = [
        column for column in spec.columns if column in ("total_amount", "total_sales")
    ]
    amount_sum = (
        money_sum(*amount_columns) if amount_columns else F.lit(None).cast("double")
    )
    outcome_expr = "CASE WHEN was_stored IS NULL THEN 'inserted' WHEN offered = `values` THEN 'replaced' ELSE 'kept' END"
    return (
        merged.select(*key, *amount_columns, row_hash)
        .join(existing_keys.selectExpr("*", "true AS was_stored"), key, "left")
        .join(updates.select(*key, row_hash.alias("offered")), key, "left")
        .groupBy(F.expr(f"{outcome_expr} AS outcome"))
        .agg(F.count("*").alias("row_count"), amount_sum.alias("amount"))
        .selectExpr(f"'{spec.name}' AS target", "*")
    )


def restored_spec(as_of: datetime) -> TableSpec:
    """Return the table spec for the transactions snapshot at ``as_of``."""
    name = f"transactions_as_of_{as_utc(as_of):%Y%m%dT%H%M%S}"
    return TableSpec(
        name, schema_of(**TRANSACTION_TYPES, known_since=TIMESTAMP), TRANSACTIONS.key
    )


def run_restore(spark: SparkSession, settings: Settings) -> None:
    """Rebuild transactions in a separate snapshot table from the messages that arrived before ``as_of``."""
    as_of = settings.required("as_of")
    messages = read_table(spark, settings.required("input"), MESSAGE_SCHEMA)
    accepted = select_accepted(
        decode(messages.filter(F.col("msg_time") < time_literal(as_of)))
    )
    latest = latest_per_key(accepted, TRANSACTIONS.key, ARRIVAL_COLUMNS)
    open_folder_table(spark, settings, restored_spec(as_of)).replace(
        latest.withColumnRenamed("msg_time", "known_since")
    )
