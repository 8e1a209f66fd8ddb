"""Sales amount and unit price repair.

Both repairs read the original amount, quantity and price of the row, so they
must be computed in the same projection (a row may stay inconsistent: amount
50, quantity 2, price 0 becomes amount 0 and price 25).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def repaired_amount(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """quantity * |price| when the amount is NULL, <= 0 or differs from it;
    otherwise the amount (an unknown comparison keeps the amount)."""
    a, q, p = _c(amount), _c(quantity), _c(price)
    expected = q * F.abs(p)
    bad = a.isNull() | (a <= 0) | (a != expected)
    return F.when(bad, expected).otherwise(a).cast("int")


def derived_price(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """The price when positive, else amount / quantity truncated toward zero
    (NULL for a NULL amount or quantity, or a zero quantity)."""
    a, q, p = _c(amount), _c(quantity), _c(price)
    # a / q is exact enough for INT operands to truncate correctly.
    derived = F.when(q != 0, (a / q).cast("bigint"))
    return F.when(p > 0, p).otherwise(derived).cast("int")
