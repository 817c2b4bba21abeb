"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once however often it is used.

    This is the last step of a fold over no elements. A `transform` of one element would
    do as well, but taking the element out again works out the type of the whole
    expression for every row.
    """
    return F.aggregate(F.array(), value, lambda kept, _: kept, use)
