"""Column expressions that normalise text and split it into words."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of non-alphanumeric ASCII characters. Java matches an explicit character list faster than ranges.
SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split ``text`` into runs of letters, digits and non-ASCII characters. Null yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), SEPARATOR_PATTERN), "")
