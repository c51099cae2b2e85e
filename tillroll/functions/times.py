"""Parse, format and convert timestamps without a time zone (TIMESTAMP_NTZ).

``date_format``, ``date_trunc`` and ``timestampdiff`` convert these timestamps using the session time zone,
which shifts values that fall in a daylight-saving gap. The expressions here avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction timestamp format used by producers and search documents.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,6}\z"


def parse_time(text: str) -> Column:
    """Parse ``text`` in ``TIME_FORMAT`` with one to six fractional digits. Return null for any other input."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_TIME_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def format_time_compact(timestamp: str) -> Column:
    """Format ``timestamp`` without trailing zeros in the fraction, keeping at least one fractional digit."""
    text = f"CAST({timestamp} AS STRING)"
    return F.expr(f"concat({text}, IF(contains({text}, '.'), '', '.0'))")


def format_time(timestamp: str) -> Column:
    """Format ``timestamp`` in ``TIME_FORMAT``, always with six fractional digits."""
    text = f"CAST({timestamp} AS STRING)"
    return F.expr(
        f"concat(substring_index({text}, '.', 1), '.', rpad(split_part({text}, '.', 2), 6, '0'))"
    )


def month_label(timestamp: str) -> Column:
    """Format ``timestamp`` as yyyy-MM, or return 'unknown' if it is null."""
    return F.expr(
        f"coalesce(date_format(CAST({timestamp} AS DATE), 'yyyy-MM'), 'unknown')"
    )


def epoch_micros(timestamp: str) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return F.expr(_epoch_micros_sql(timestamp))


def epoch_millis(timestamp: str) -> Column:
    """Convert ``timestamp`` to milliseconds since the Unix epoch, rounding down."""
    return F.expr(
        f"({_epoch_micros_sql(timestamp)} - pmod({_epoch_micros_sql(timestamp)}, 1000)) DIV 1000"
    )


def to_utc_time(instant: str) -> Column:
    """Convert ``instant``, a TIMESTAMP_LTZ expression, to TIMESTAMP_NTZ in UTC."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({instant}), {EPOCH})")


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def time_literal(dt: datetime) -> Column:
    """Return ``dt`` as a TIMESTAMP_NTZ literal in UTC, for comparison with stored timestamps."""
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(dt).replace(tzinfo=None).isoformat()}'")


def _epoch_micros_sql(timestamp: str) -> str:
    return f"(({timestamp} - {EPOCH}) DIV INTERVAL '0.000001' SECOND)"
