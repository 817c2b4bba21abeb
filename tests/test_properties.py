"""Laws of version recovery: order independence, idempotence, cuts."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators.history import daily_open_orders_history
from orderlens.operators.versions import (
    compact_version_log,
    latest_order_items,
    latest_orders,
    merge_current,
)
from orderlens.plans.maintenance import build_current_state, historic_current_union, merge_delta_into_current
from orderlens.sources.tables import SnapshotTable, TableSource
from tests.helpers import rows, same_rows


@pytest.fixture(params=["small", "odd"])
def staged(request, spark, small_dir, odd_dir):
    return TableSource(spark, small_dir if request.param == "small" else odd_dir).staged_orders


def test_latest_is_idempotent_and_order_free(staged):
    once = latest_orders(staged)
    assert same_rows(rows(latest_orders(once)), rows(once))
    shuffled = staged.repartition(5).orderBy(F.rand(3))
    assert same_rows(rows(latest_orders(shuffled)), rows(once))


def test_items_latest_is_idempotent(spark, small_dir):
    items = TableSource(spark, small_dir).staged_order_items
    once = latest_order_items(items)
    assert same_rows(rows(latest_order_items(once)), rows(once))


@pytest.mark.parametrize("cut", ["2022-06-01 00:00:00", "2024-01-01 00:00:00", "2030-01-01 00:00:00"])
def test_history_union_and_incremental_merge_equal_latest(spark, staged, scratch, cut):
    expected = rows(latest_orders(staged))
    union = historic_current_union(staged, cut, SnapshotTable(spark, f"{scratch}/h"))
    assert same_rows(rows(union.select(*staged.columns)), expected)
    state = SnapshotTable(spark, f"{scratch}/s")
    build_current_state(staged, cut, state)
    merged = merge_delta_into_current(staged, cut, state)
    assert same_rows(rows(merged.select(*staged.columns)), expected)


def test_merge_in_any_grouping(staged):
    a, b = staged.randomSplit([0.5, 0.5], seed=5)
    merged = merge_current(latest_orders(a), b)
    assert same_rows(rows(merged), rows(latest_orders(staged)))


def test_compaction_keeps_current_state(staged):
    compacted = compact_version_log(staged)
    cols = [c for c in staged.columns if c != "extract_timestamp"]
    assert same_rows(rows(latest_orders(compacted).select(*cols)),
                     rows(latest_orders(staged).select(*cols)))
    assert compacted.count() == staged.drop("extract_timestamp").distinct().count()


def test_history_last_day_matches_state_at_that_moment(spark, staged):
    hist = {r["day"]: r for r in daily_open_orders_history(spark, staged, "2025-06-01",
                                                           "2025-06-10").collect()}
    assert len(hist) == 10
    import datetime as dt
    for d in [dt.date(2025, 6, 1), dt.date(2025, 6, 10)]:
        visible = staged.where(F.col("updated_at").isNotNull()
                               & (F.col("updated_at") < F.lit(str(d + dt.timedelta(days=1))).cast("timestamp_ntz")))
        current = latest_orders(visible, ["order_id", "status"])
        assert hist[d]["open_orders"] == current.where(F.col("status") != "COMPLETED").count()
        assert hist[d]["pending_orders"] == current.where(F.col("status") == "PENDING").count()
