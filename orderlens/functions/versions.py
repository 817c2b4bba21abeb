"""Version ordering: which row of a version log is the current one.

The newest version has the latest ``updated_at``; a NULL ``updated_at`` counts
as later than any value (the operational database sorts NULLs first under a
descending sort). Remaining ties go to the later ``extract_timestamp`` and then
to greater values of a few business columns, NULL lowest in each. The last
columns of each order below make the order total, so the choice never depends
on the order rows happen to be read in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tie-break columns for order versions, after updated_at, most significant first.
ORDER_VERSION_ORDER = [
    "extract_timestamp", "status", "delivery_date", "customer_id",
    "order_date", "updated_by", "created_at", "created_by",
]

# Tie-break columns for order-item versions, after updated_at.
ITEM_VERSION_ORDER = [
    "extract_timestamp", "product_id", "order_id", "quanity",
    "updated_by", "created_at", "created_by",
]


def newest_first(version: str, ties: list[str], available: list[str] | None = None) -> list[Column]:
    """Sort expressions that put the current version first.

    ``available`` restricts the tie-break columns to those present in the
    frame, which lets callers prune columns before ranking.
    """
    cols = [F.col(version).desc_nulls_first()]
    for name in ties:
        if available is None or name in available:
            cols.append(F.col(name).desc_nulls_last())
    return cols
