"""Delivery notes, sales at past prices, report changes and feed checks on small tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import deliveries, feed_checks, reports, sales
from orderlens.sources.tables import TableSource
from tests.helpers import day, make, rows, same_rows, ts


def product(product_id, name, price):
    return (product_id, name, "b", Decimal(price), True, None, None, None, None)


def change(update_id, new_id, name, price, at):
    return (update_id, new_id, name, "b", Decimal(price), True, ts(at))


def item(item_id, order_id, product_id, quantity, created=None):
    return (item_id, order_id, product_id, quantity, None, None, created and ts(created), None)


def test_items_keep_the_price_of_their_time(spark):
    products = make(spark, schemas.PRODUCTS, [product(1, "tea", "2.00"), product(2, "tea", "9.00")])
    changes = make(spark, schemas.PRODUCT_UPDATES, [
        change(1, 7, "tea", "3.00", "2025-01-10 00:00:00"),   # a shared name means the lowest id
        change(3, 7, "tea", "5.00", "2025-03-01 00:00:00"),
        change(2, 7, "tea", "4.00", "2025-03-01 00:00:00"),   # the same moment: the greater id counts
        change(4, 8, "salt", "1.50", "2025-02-01 00:00:00")])
    items = make(spark, schemas.ORDER_ITEMS, [
        item(1, 1, 1, 10, "2025-01-09 23:59:59"), item(2, 1, 1, 10, "2025-01-10 00:00:00"),
        item(3, 1, 1, 1, "2025-03-01 00:00:00"), item(4, 1, 2, 1, "2025-03-05 00:00:00"),
        item(5, 1, 8, 2, "2025-01-31 00:00:00"), item(6, 1, 8, 2, "2025-02-01 00:00:00"),
        item(7, 1, None, 3, "2025-02-01 00:00:00"), item(8, 1, 1, None, "2025-03-02 00:00:00"), item(9, 1, 1, 4)])
    assert same_rows(rows(sales.product_sales_by_month(items, products, changes)), [
        (day("2025-01-01"), 1, 2, 20, Decimal("50.00"), 0), (day("2025-03-01"), 1, 2, 1, Decimal("5.00"), 1),
        (day("2025-03-01"), 2, 1, 1, Decimal("9.00"), 0), (day("2025-01-01"), 8, 1, 2, Decimal("0.00"), 1),
        (day("2025-02-01"), 8, 1, 2, Decimal("3.00"), 0), (day("2025-02-01"), None, 1, 3, Decimal("0.00"), 1),
        (None, 1, 1, 4, Decimal("0.00"), 1)])
    assert sales.product_sales_by_month(items.limit(0), products, changes).count() == 0


def test_every_open_order_is_on_one_note(spark, odd_dir):
    t = TableSource(spark, odd_dir)
    notes = deliveries.delivery_notes(t.staged_orders, t.staged_order_items, t.src_customers, t.src_products)
    on_notes = notes.select(F.explode("order_ids").alias("order_id"))
    assert same_rows(rows(on_notes), rows(reports.filter_open(t.staged_orders).select("order_id")))


def test_report_changes_add_up_and_equal_the_report_of_both_moments(spark, odd_dir):
    log = TableSource(spark, odd_dir).staged_orders
    since, until = "2024-05-01 00:00:00", "2024-05-09 00:00:00"
    changes = reports.open_orders_changes(log, since, until)
    assert changes.where("open_before + opened + moved_in - closed - moved_out <> open_after").count() == 0
    for moment, column in ((since, "open_before"), (until, "open_after")):
        report = reports.open_orders_as_of(log, moment).select("delivery_date", "status", "order_count")
        assert same_rows(rows(changes.where(F.col(column) > 0).select("delivery_date", "status", column)),
                         rows(report))


def test_feed_check_finds_gaps_and_wrong_rows(spark):
    def image(item_id, quantity):
        return (item_id, 1, 1, quantity, None, None)

    def event(seq, op, item_id, before, after, at="2025-01-01 00:00:00"):
        return (seq, op, item_id, ts(at), ts(at), before and image(item_id, before), after and image(item_id, after))

    feed = make(spark, schemas.ORDER_ITEM_CHANGE_FEED, [
        event(1, "I", 1, None, 5), event(2, "U", 1, 5, 6), event(2, "U", 1, 5, 6),  # whole, sent twice
        event(3, "I", 2, None, 5), event(5, "U", 2, 4, 6),                         # an event is missing
        event(6, "I", 3, None, 5), event(7, "I", 4, None, 5), event(8, "D", 5, 5, None),
        event(9, "U", 6, 5, 6, "2025-02-01 00:00:00")])                            # after the tables were read
    live = make(spark, schemas.ORDER_ITEMS, [
        item(1, 1, 1, 6), item(2, 1, 1, 6), item(4, 1, 1, 7), item(5, 1, 1, 5), item(6, 1, 1, 5)])
    found = feed_checks.verify_change_feed(feed, live, "order_item_id", "2025-01-02 00:00:00")
    assert same_rows(rows(found), [(2, 1, 5, "same"), (3, 0, None, "missing"), (4, 0, None, "differs"),
                                   (5, 0, None, "unexpected")])
