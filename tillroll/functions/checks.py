"""Data quality checks on transaction columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import MAX_TEXT_LENGTH, REQUIRED_COLUMNS, TEXT_COLUMNS

IS_COMPLETE = " AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS)

# Byte length is O(1), so count characters only when the byte length exceeds the limit.
HAS_OVERLONG_TEXT = " OR ".join(
    f"IF(octet_length({column}) > {MAX_TEXT_LENGTH}, length({column}) > {MAX_TEXT_LENGTH}, false)"
    for column in TEXT_COLUMNS
)


def failed_checks(checks: Mapping[str, str]) -> Column:
    """Return the sorted, comma-separated names of the SQL conditions in ``checks`` that are false or null."""
    check_exprs = ", ".join(
        f"IF({checks[name]}, NULL, '{name}')" for name in sorted(checks)
    )
    return F.expr(f"concat_ws(',', {check_exprs})")
