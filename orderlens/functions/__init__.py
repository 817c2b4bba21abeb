"""Column expressions shared by the operators (all built-in, JVM-side)."""

from orderlens.functions.status import in_flight, is_open, is_pending, has_status
from orderlens.functions.time import (
    add_days,
    hour_start,
    hours_between,
    month_start,
    ntz,
    seconds_between,
)
from orderlens.functions.versions import ITEM_VERSION_ORDER, ORDER_VERSION_ORDER, newest_first

__all__ = [
    "ITEM_VERSION_ORDER",
    "ORDER_VERSION_ORDER",
    "add_days",
    "has_status",
    "hour_start",
    "hours_between",
    "in_flight",
    "is_open",
    "is_pending",
    "month_start",
    "newest_first",
    "ntz",
    "seconds_between",
]
