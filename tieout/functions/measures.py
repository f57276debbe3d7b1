"""Shared measures for reports on reconciled trades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.labels import MATCHED

# Defined as SQL strings so the warehouse views can reuse the same expressions.
BREAK_AMOUNT_SQL = "abs(coalesce(amount_a, 0) - coalesce(amount_b, 0))"
ATTRIBUTED_CLIENT_SQL = "coalesce(client_id_a, client_id_b)"

TOTAL_TYPE = "decimal(38,2)"


def break_amount() -> Column:
    """Return a pair's exposure: the absolute difference between its amounts, treating null as 0."""
    return F.expr(BREAK_AMOUNT_SQL)


def attributed_client() -> Column:
    """Return the client ID a pair is attributed to: side A's, falling back to side B's."""
    return F.expr(ATTRIBUTED_CLIENT_SQL)


def is_break(status_col: str = "status") -> Column:
    return F.col(status_col) != MATCHED


def total_usd(amount: Column | str) -> Column:
    """Return the exact sum of an amount over a group, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
