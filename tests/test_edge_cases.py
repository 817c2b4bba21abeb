"""Small hand-built inputs for the behaviors that are easy to get wrong.

Orders are staged versions on 2025-04-10; delivery dates are in April 2025.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import history, quality, reports, star
from orderlens.operators.versions import latest_orders
from orderlens.sources.extract import (
    changed_since,
    high_watermark,
    high_watermarks,
    lookback_extract,
)
from tests.helpers import day, make, rows, same_rows, ts


def t(hhmm: str):
    return None if hhmm is None else ts(f"2025-04-10 {hhmm}")


def d(mmdd: str):
    return None if mmdd is None else day(f"2025-{mmdd}")


def order_version(order_id, delivery, customer, status, updated):
    u = t(updated)
    created = t("08:00")
    extract = (u or created) + dt.timedelta(seconds=30)
    dd = d(delivery)
    od = None if dd is None else dd - dt.timedelta(days=10)
    return (order_id, od, dd, customer, status, u, -1, created, -1, extract)


STAGED_ORDERS = [
    order_version(1, "04-20", 1, "PENDING", "09:00"),
    order_version(2, "04-20", 1, "PENDING", "09:00"),
    order_version(2, "04-20", 1, "PROCESSING", "09:05"),
    order_version(3, "04-20", 2, "PENDING", "09:00"),
    order_version(3, "04-20", 2, "COMPLETED", "09:06"),
    order_version(4, "04-20", 2, "REPROCESSING", "09:07"),
    order_version(5, "04-21", 99, "PENDING", "09:01"),
    order_version(6, "04-21", 1, "PENDING", "09:02"),
    order_version(7, "04-22", 2, None, "09:03"),
    order_version(8, "04-23", 2, "COMPLETED", "09:04"),
    order_version(8, "04-23", 2, "PENDING", None),
    order_version(9, None, 2, "PROCESSING", "09:04"),
]


def item_version(item_id, order_id, product_id, qty, updated):
    u = t(updated)
    return (item_id, order_id, product_id, qty, u, -1, t("08:00"), -1, u + dt.timedelta(seconds=30))


STAGED_ITEMS = [
    item_version(10, 1, 100, 5, "09:00"),
    item_version(10, 1, 101, 7, "09:03"),
    item_version(11, 1, 101, 0, "09:00"),
    item_version(12, 2, 100, 3, "09:00"),
    item_version(13, 6, 100, 4, "09:02"),
    item_version(14, 1, 102, 2, "09:00"),
    item_version(14, 3, 102, 2, "09:05"),
    item_version(15, 77, 100, 1, "09:00"),
]


@pytest.fixture()
def frames(spark):
    staged = make(spark, schemas.STAGED_ORDERS, STAGED_ORDERS)
    items = make(spark, schemas.STAGED_ORDER_ITEMS, STAGED_ITEMS)
    live = latest_orders(staged).drop("extract_timestamp").withColumn(
        "status", F.when(F.col("order_id") == 6, "PROCESSING").otherwise(F.col("status")))
    customers = make(spark, schemas.CUSTOMERS, [
        (1, "Alder", True, None, None, -1, None, -1),
        (2, "Birch", True, None, None, -1, None, -1),
        (3, "Cedar", True, None, None, -1, None, -1)])
    return staged, items, live, customers


def test_open_orders_report(frames):
    staged, _, _, _ = frames
    expected = [(d("04-20"), "PENDING", 1, 3.0), (d("04-20"), "PROCESSING", 1, 3.0),
                (d("04-20"), "REPROCESSING", 1, 3.0), (d("04-21"), "PENDING", 2, 2.0),
                (d("04-23"), "PENDING", 1, 1.0), (None, "PROCESSING", 1, 1.0)]
    assert same_rows(rows(reports.open_orders_agg(staged)), expected)


def test_top_dates_are_least_busy_with_null_last_among_ties(frames):
    staged, _, _, _ = frames
    got = rows(reports.top_dates(reports.open_orders_agg(staged)))
    assert got == [(d("04-23"), 1.0), (None, 1.0), (d("04-21"), 2.0)]


def test_pending_items_join_before_ranking(frames):
    _, items, live, _ = frames
    assert same_rows(rows(reports.order_items_pending_agg(items, live)), [(101, 2), (102, 1)])


def test_top_customers_keep_unknown_customer(frames):
    staged, _, _, customers = frames
    got = rows(reports.customer_pending_orders_agg(staged, customers))
    assert same_rows(got, [(1, "Alder", 2), (2, "Birch", 1), (99, None, 1)])


def test_orders_without_items(frames):
    _, items, live, _ = frames
    from orderlens.operators.versions import latest_order_items
    current_items = latest_order_items(items).drop("extract_timestamp")
    got = sorted(r[0] for r in rows(quality.orders_without_items(live, current_items)))
    assert got == [4, 5, 7, 8, 9]


def test_null_updated_at_is_newest(frames):
    staged, _, _, _ = frames
    current = {r["order_id"]: r["status"] for r in latest_orders(staged).collect()}
    assert current[8] == "PENDING" and current[3] == "COMPLETED" and current[7] is None


def test_status_filter_applies_after_ranking(frames):
    staged, _, _, _ = frames
    pending = {r["order_id"] for r in reports.filter_pending(staged).collect()}
    assert 3 not in pending and pending == {1, 5, 6, 8}


# --- extraction with the cursor at 09:07 -------------------------------------------------

def source_order(order_id, updated, created):
    return (order_id, d("04-20") - dt.timedelta(days=10), d("04-20"), 1, "PENDING",
            updated, -1, created, -1)


@pytest.fixture()
def extraction(spark):
    staged = make(spark, schemas.STAGED_ORDERS, [
        (100, None, None, 1, "PENDING", ts("2025-04-10 09:07:00"), -1, t("09:00"), -1,
         ts("2025-04-10 09:07:30"))])
    source = make(spark, schemas.ORDERS, [
        source_order(1, ts("2025-04-10 09:07:00"), t("09:00")),
        source_order(2, ts("2025-04-10 09:07:00.001"), t("09:00")),
        source_order(3, None, t("09:08")),
        source_order(4, None, None),
        source_order(5, t("09:04"), t("09:04")),
        source_order(6, t("09:02"), t("09:02")),
        source_order(100, ts("2025-04-10 09:07:00"), t("09:00")),
    ])
    return staged, source


def test_incremental_extract_is_strict(extraction):
    staged, source = extraction
    got = sorted(r[0] for r in changed_since(source, high_watermark(staged)).collect())
    assert got == [2, 3]


def test_lookback_extract_rereads_late_commits_but_not_staged_versions(extraction):
    staged, source = extraction
    got = sorted(r[0] for r in lookback_extract(source, staged).collect())
    assert got == [1, 2, 3, 5]


def test_watermark_of_empty_log_is_epoch(spark):
    empty = make(spark, schemas.STAGED_ORDERS, [])
    got = rows(high_watermarks({"orders": empty}))
    assert got == [("orders", dt.datetime(1970, 1, 1))]


# --- star schema -------------------------------------------------------------------------

def test_delivery_year_partitions(spark):
    df = spark.createDataFrame([(day("2021-12-31"),), (day("2022-01-01"),), (day("2025-12-31"),),
                                (day("2026-01-01"),), (None,)], "delivery_date date")
    got = [r[0] for r in df.select(star.delivery_partition()).collect()]
    assert got == ["default", "2022", "2025", "default", "default"]


def test_fact_keeps_item_less_orders_and_sums_units(frames):
    staged, items, _, _ = frames
    fact = {(r["order_id"], r["product_id"]): r["quantity"]
            for r in star.fact_orders(staged, items).collect()}
    assert fact[(1, 101)] == 7
    assert fact[(4, None)] == 0
    assert fact[(3, 102)] == 2
    assert (1, 100) not in fact


def test_foreign_key_ignores_nulls(spark):
    child = spark.createDataFrame([(1, 1), (2, 99), (3, None)], "order_item_id long, order_id long")
    parent = spark.createDataFrame([(1,)], "order_id long")
    got = rows(quality.dangling(child, parent, "order_id", "order_id", "order_item_id"))
    assert got == [(2, "order_id", 99)]


def test_on_time_delivery_report(spark):
    log = spark.createDataFrame([
        (1, "2025-03-10", "COMPLETED", "2025-03-10 23:59:00"),  # on its last day
        (2, "2025-03-10", "COMPLETED", "2025-03-14 00:00:00"),  # four days late, then reopened
        (2, "2025-03-10", "PENDING", "2025-03-20 00:00:00"),
        (3, "2025-03-31", "PENDING", "2025-03-01 00:00:00"),
        (4, None, "COMPLETED", "2025-03-01 00:00:00"),
        (5, "2025-04-01", "COMPLETED", None),  # completed at an unknown time
    ], "order_id long, day string, status string, at string").select(
        "order_id", F.col("day").cast("date").alias("delivery_date"), "status",
        F.col("at").cast("timestamp_ntz").alias("updated_at"),
        F.lit("2025-05-01").cast("timestamp_ntz").alias("extract_timestamp"),
        F.lit(7).cast("long").alias("customer_id"))
    found = history.on_time_delivery_report(log.union(log)).orderBy("month").collect()
    assert [(str(r[0]), *r[1:5], r[6]) for r in found] == [
        ("2025-03-01", 3, 1, 1, 1, 4.0), ("2025-04-01", 1, 0, 0, 1, None)]
    assert found[0]["on_time_share"] == 1 / 3
