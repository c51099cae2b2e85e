"""Audits of the feed, the message log and the stored targets."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audits, log_health, reconcile
from tillroll.operators.feed import filter_complete
from tillroll.schemas import INDEX, TOTALS, TRANSACTIONS
from tillroll.sources.dataset import read_feed, read_messages, read_stored


def line_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose total does not equal price times quantity."""
    return audits.find_line_total_mismatches(read_feed(spark, data_dir))


def timestamp_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that shift to the wrong date if microseconds are parsed as milliseconds."""
    return audits.find_date_shifted_sales(filter_complete(read_feed(spark, data_dir)))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's text columns by month: nulls, empty values, overlong values and cardinality."""
    return audits.profile_text_columns(read_feed(spark, data_dir))


def reconcile_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose stored totals do not match the stored transactions."""
    totals = [read_stored(spark, data_dir, spec) for spec in TOTALS]
    return reconcile.find_totals_mismatches(
        read_stored(spark, data_dir, TRANSACTIONS), totals
    )


def reconcile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and columns that differ between the search index and the stored transactions."""
    transactions, documents = (
        read_stored(spark, data_dir, spec) for spec in (TRANSACTIONS, INDEX)
    )
    return reconcile.find_index_mismatches(transactions, documents)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the message log."""
    return log_health.find_offset_gaps(read_messages(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each day's messages by lateness to show how much revenue a watermark would drop."""
    return log_health.bucket_by_lateness(read_messages(spark, data_dir))


def day_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions to each daily total by arrival date."""
    return log_health.daily_total_revisions(read_messages(spark, data_dir))


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the field names and JSON types that producers send, and when each first appeared."""
    return log_health.profile_field_usage(read_messages(spark, data_dir))


def daily_ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each day's messages that is accepted, skipped or quarantined for each reason."""
    return log_health.daily_outcomes(read_messages(spark, data_dir))


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose message keys prevent the log from guaranteeing version order."""
    return log_health.find_misrouted_transactions(read_messages(spark, data_dir))
