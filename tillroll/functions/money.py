"""Amounts are stored as doubles but summed as integer cents, so totals do not depend on row order.

A sum that overflows 64-bit cents (an amount of about 9 * 10^16) raises an error instead of wrapping around.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: str) -> Column:
    """Convert the ``amount`` column to integer cents."""
    return F.expr(f"CAST(rint({amount} * 100) AS BIGINT)")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to the nearest double-precision amount."""
    return (F.col(cents) if isinstance(cents, str) else cents) / 100.0


def money_sum(amount: str) -> Column:
    """Sum the ``amount`` column, exact to the cent. Nulls are treated as 0."""
    return from_cents(F.zeroifnull(F.sum(to_cents(amount))))


def line_total(
    price: str = "product_price", quantity: str = "product_quantity"
) -> Column:
    """Return price times quantity, rounded to the nearest cent. Adding zero normalizes -0.0 to 0.0."""
    return F.expr(f"rint({price} * {quantity} * 100) / 100 + 0D")
