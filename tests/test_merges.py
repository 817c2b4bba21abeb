"""Merges by name, order requests and change-feed folding."""

import datetime as dt
from decimal import Decimal

from orderlens import schemas
from orderlens.operators import merge
from orderlens.plans.maintenance import apply_change_feed, replay_daily_customer_updates
from orderlens.sources.tables import SnapshotTable
from tests.helpers import day, make, rows, ts

T0 = ts("2025-01-01 00:00:00")


def customers(spark):
    return make(spark, schemas.CUSTOMERS, [
        (1, "Alder", True, "1 Old Road", T0, -1, T0, -1),
        (2, "Birch", True, "2 Old Road", T0, -1, T0, -1),
        (3, "Birch", True, "3 Old Road", T0, -1, T0, -1),
    ])


def change(update_id, new_id, name, address, active, at):
    return (update_id, new_id, name, address, active, ts(at))


def by_id(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_new_name_is_inserted_active(spark):
    changes = make(spark, schemas.CUSTOMER_UPDATES, [
        change(1, 50, "Cedar", "9 New Road", False, "2025-02-01 10:00:00")])
    out = by_id(merge.upsert_customers(customers(spark), changes))
    assert out[50]["is_active"] is True
    assert out[50]["created_at"] == ts("2025-02-01 10:00:00")
    assert out[50]["created_by"] == -1 and out[50]["updated_by"] == -1
    assert len(out) == 4


def test_two_changes_to_new_name_keep_first_id_and_last_values(spark):
    changes = make(spark, schemas.CUSTOMER_UPDATES, [
        change(2, 61, "Cedar", "second address", False, "2025-02-02 10:00:00"),
        change(1, 60, "Cedar", "first address", True, "2025-02-01 10:00:00"),
    ])
    out = by_id(merge.upsert_customers(customers(spark), changes))
    assert 61 not in out
    row = out[60]
    assert (row["customer_address"], row["is_active"]) == ("second address", False)
    assert row["created_at"] == ts("2025-02-01 10:00:00")
    assert row["updated_at"] == ts("2025-02-02 10:00:00")


def test_known_name_updates_lowest_id_only_and_names_are_exact(spark):
    changes = make(spark, schemas.CUSTOMER_UPDATES, [
        change(1, 70, "Birch", None, False, "2025-02-01 10:00:00"),
        change(2, 71, "birch", "lower", True, "2025-02-01 11:00:00"),
    ])
    out = by_id(merge.upsert_customers(customers(spark), changes))
    assert out[2]["customer_address"] is None and out[2]["is_active"] is False
    assert out[2]["created_at"] == T0
    assert out[3]["customer_address"] == "3 Old Road"
    assert out[71]["customer_name"] == "birch"


def test_replaying_days_equals_one_merge(spark, scratch):
    changes = make(spark, schemas.CUSTOMER_UPDATES, [
        change(1, 80, "Cedar", "a", True, "2025-02-01 10:00:00"),
        change(2, 81, "Cedar", "b", False, "2025-02-02 10:00:00"),
        change(3, 82, "Alder", "c", False, "2025-02-02 11:00:00"),
        change(4, 83, "Dogwood", None, True, "2025-02-03 09:00:00"),
    ])
    table = SnapshotTable(spark, f"{scratch}/customers")
    daily = replay_daily_customer_updates(spark, customers(spark), changes, table)
    assert len(table.versions()) == 3
    once = merge.upsert_customers(customers(spark), changes)
    assert sorted(rows(daily)) == sorted(rows(once))


def test_product_barcode_is_fixed_at_insert(spark):
    products = make(spark, schemas.PRODUCTS, [
        (1, "Widget", "100000000001", Decimal("5.00"), True, T0, -1, T0, -1)])
    changes = make(spark, schemas.PRODUCT_UPDATES, [
        (1, 9, "Widget", "999999999999", Decimal("7.25"), None, ts("2025-03-01 00:00:00")),
        (2, 10, "Gadget", "200000000002", Decimal("1.10"), False, ts("2025-03-01 00:00:00")),
        (3, 11, "Gadget", "300000000003", Decimal("1.20"), False, ts("2025-03-02 00:00:00")),
    ])
    out = {r["product_id"]: r for r in merge.upsert_products(products, changes).collect()}
    assert out[1]["barcode"] == "100000000001" and out[1]["unity_price"] == Decimal("7.25")
    assert out[1]["is_active"] is None
    assert out[10]["barcode"] == "200000000002" and out[10]["unity_price"] == Decimal("1.20")
    assert out[10]["is_active"] is False and 11 not in out


def test_order_request_opens_new_order_when_day_has_only_completed(spark):
    orders = make(spark, schemas.ORDERS, [
        (1, day("2025-05-01"), day("2025-05-11"), 7, "COMPLETED", T0, -1, T0, -1),
        (2, day("2025-05-02"), day("2025-05-12"), 7, "PENDING", T0, -1, T0, -1),
        (3, day("2025-05-02"), day("2025-05-12"), 7, "PENDING", T0, -1, T0, -1),
    ])
    requests = make(spark, schemas.ORDER_REQUESTS, [
        (1, 7, day("2025-05-01"), "PROCESSING", 100, ts("2025-05-01 12:00:00")),
        (2, 7, day("2025-05-02"), "PROCESSING", 101, ts("2025-05-02 12:00:00")),
        (3, 7, day("2025-05-02"), "COMPLETED", 102, ts("2025-05-02 13:00:00")),
    ])
    out = {r["order_id"]: r for r in merge.apply_order_requests(orders, requests).collect()}
    assert out[100]["status"] == "PENDING"
    assert out[100]["delivery_date"] == day("2025-05-11")
    assert out[100]["created_at"] == ts("2025-05-01 12:00:00")
    assert out[2]["status"] == "COMPLETED" and out[2]["updated_at"] == ts("2025-05-02 13:00:00")
    assert out[3]["status"] == "PENDING" and 101 not in out and 102 not in out


def event(seq, op, order_id, status=None):
    image = None if op == "D" else (order_id, day("2025-05-01"), day("2025-05-11"), 7, status,
                                    T0 + dt.timedelta(minutes=seq), T0)
    return (seq, op, order_id, T0 + dt.timedelta(minutes=seq),
            T0 + dt.timedelta(minutes=seq, seconds=5), None, image)


def test_late_update_does_not_revive_deleted_order(spark, scratch):
    snapshot = make(spark, schemas.ORDERS, [
        (5, day("2025-04-01"), day("2025-04-11"), 7, "PENDING", T0, -1, T0, -1)])
    state = SnapshotTable(spark, f"{scratch}/state")
    first = make(spark, schemas.ORDER_CHANGE_FEED, [event(1, "I", 9, "PENDING"), event(3, "D", 9),
                                                   event(3, "D", 9)])
    assert sorted(r[0] for r in apply_change_feed(snapshot, first, state).collect()) == [5]
    late = make(spark, schemas.ORDER_CHANGE_FEED, [event(2, "U", 9, "PROCESSING")])
    assert sorted(r[0] for r in apply_change_feed(snapshot, late, state).collect()) == [5]
    stored = {r["order_id"]: r for r in state.read().collect()}
    assert stored[9]["deleted"] is True and stored[9]["seq"] == 3
