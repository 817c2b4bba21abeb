"""Status predicates.

Status is free text and every comparison is exact: case and blanks matter, so
``'Pending'`` and ``'PENDING '`` are statuses of their own, and a NULL status
satisfies no predicate. "Open", "pending" and "in flight" are three different
sets and are kept apart on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terminal status of an order.
COMPLETED = "COMPLETED"
# Status of a freshly placed order.
PENDING = "PENDING"
# Statuses counted as in flight by the star-schema views (REPROCESSING is not).
IN_FLIGHT = ["PENDING", "PROCESSING"]


def is_open(status: str | Column = "status") -> Column:
    """Anything but COMPLETED; NULL is not open."""
    col = F.col(status) if isinstance(status, str) else status
    return col != F.lit(COMPLETED)


def is_pending(status: str | Column = "status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col == F.lit(PENDING)


def has_status(value: str, status: str | Column = "status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col == F.lit(value)


def in_flight(status: str | Column = "status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col.isin(*IN_FLIGHT)
