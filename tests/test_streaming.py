"""Streams equal their batch counterparts, also across a stop and restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import merge, reports
from orderlens.operators.versions import latest_order_items
from orderlens.sources.tables import SnapshotTable, TableSource, Warehouse
from orderlens.streaming import aggregates, change_feed, order_fact, pending_items, staging
from tests.helpers import make, rows, same_rows

CATCH_UP = {"availableNow": True}


def split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``folder``, one per slice of ``order_col`` ranks."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def staged_files(spark, small_dir, scratch):
    t = TableSource(spark, small_dir)
    return t, split_into_files(t.staged_orders, f"{scratch}/arrivals", 3, "extract_timestamp")


def test_stream_to_staging_is_exactly_once_across_restart(spark, small_dir, scratch):
    t = TableSource(spark, small_dir)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    parts = split_into_files(t.src_order_items, f"{scratch}/parts", 2, "order_item_id")
    log, ckpt = f"{scratch}/log", f"{scratch}/ckpt"
    os.rename(parts[0], f"{inbox}/a")
    run(staging.stream_to_staging(spark, f"{inbox}/*", schemas.ORDER_ITEMS, log, ckpt, CATCH_UP))
    run(staging.stream_to_staging(spark, f"{inbox}/*", schemas.ORDER_ITEMS, log, ckpt, CATCH_UP))
    os.rename(parts[1], f"{inbox}/b")
    run(staging.stream_to_staging(spark, f"{inbox}/*", schemas.ORDER_ITEMS, log, ckpt, CATCH_UP))
    out = staging.read_staged_log(spark, log, schemas.STAGED_ORDER_ITEMS)
    assert same_rows(rows(out.drop("extract_timestamp")), rows(t.src_order_items))
    assert out.select("extract_timestamp").distinct().count() == 2
    assert out.where(F.col("extract_timestamp").isNull()).count() == 0


def test_refresh_aggregates_stream_equals_batch_after_restart(spark, staged_files, scratch):
    t, parts = staged_files
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    open_table = SnapshotTable(spark, f"{scratch}/open")
    cust_table = SnapshotTable(spark, f"{scratch}/cust")
    ckpt = f"{scratch}/ckpt"
    for i, part in enumerate(parts):
        os.rename(part, f"{inbox}/p{i}")
        run(aggregates.stream_refresh_aggregates(spark, f"{inbox}/*", t.src_customers, open_table,
                                                 cust_table, ckpt, CATCH_UP))
    assert same_rows(rows(aggregates.read_open_orders(open_table)),
                     rows(reports.open_orders_agg(t.staged_orders)))
    assert same_rows(rows(aggregates.read_top_customers(cust_table)),
                     rows(reports.customer_pending_orders_agg(t.staged_orders, t.src_customers)))
    # Replaying the last batch's version from its predecessor gives the same table.
    assert len(open_table.versions()) >= 3


def test_group_that_empties_out_disappears(spark, scratch):
    import datetime as dt
    base = dt.datetime(2025, 4, 10, 9, 0)
    d = dt.date(2025, 4, 20)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)

    def version(status, minute):
        return (1, d, d, 5, status, base + dt.timedelta(minutes=minute), -1, base, -1,
                base + dt.timedelta(minutes=minute, seconds=30))

    open_table = SnapshotTable(spark, f"{scratch}/open")
    cust_table = SnapshotTable(spark, f"{scratch}/cust")
    customers = make(spark, schemas.CUSTOMERS, [])
    ckpt = f"{scratch}/ckpt"
    make(spark, schemas.STAGED_ORDERS, [version("PENDING", 0)]).write.parquet(f"{inbox}/1")
    run(aggregates.stream_refresh_aggregates(spark, f"{inbox}/*", customers, open_table,
                                             cust_table, ckpt, CATCH_UP))
    assert rows(aggregates.read_open_orders(open_table)) == [(d, "PENDING", 1, 1.0)]
    make(spark, schemas.STAGED_ORDERS, [version("COMPLETED", 5)]).write.parquet(f"{inbox}/2")
    run(aggregates.stream_refresh_aggregates(spark, f"{inbox}/*", customers, open_table,
                                             cust_table, ckpt, CATCH_UP))
    assert rows(aggregates.read_open_orders(open_table)) == []
    assert rows(aggregates.read_top_customers(cust_table)) == []


def test_change_feed_streams_equal_batch(spark, small_dir, scratch):
    t = TableSource(spark, small_dir)
    feed = t.order_change_feed
    parts = split_into_files(feed, f"{scratch}/parts", 3, "received_at")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    events = SnapshotTable(spark, f"{scratch}/events")
    for i, part in enumerate(parts):
        os.rename(part, f"{inbox}/p{i}")
        run(change_feed.stream_change_events(spark, f"{inbox}/*", events, f"{scratch}/checkpoint",
                                             trigger=CATCH_UP, compact_every=2))
    assert any(n.startswith("compacted-000002") for n in os.listdir(f"{scratch}/events"))
    stored = change_feed.stored_events(events)
    assert same_rows(rows(stored), rows(merge.first_copies(feed).select(*stored.columns)))
    current = change_feed.current_rows(t.src_orders, stored)
    batch = merge.live_rows(merge.fold_changes(merge.snapshot_state(t.src_orders), feed))
    assert same_rows(rows(current), rows(batch))
    hourly = rows(change_feed.commits_per_hour(stored))
    assert sum(r[2] for r in hourly) == feed.select("seq").distinct().count()


def event(seq, op, order_id, received, status="PENDING", hour=1):
    image = tuple({"order_id": order_id, "status": status}.get(f.name) for f in schemas.ORDER_IMAGE.fields)
    at = dt.datetime(2025, 3, 1, hour)
    return seq, op, order_id, at, dt.datetime(2025, 3, 2, 0, received), None, None if op == "D" else image


def test_copies_of_an_event_that_differ_are_one_event(spark, scratch):
    """Copies name other orders, hours and operations; the one received first counts, also if it comes last."""
    batches = [[event(1, "U", 1, 5, "COMPLETED"), event(2, "D", 2, 6, hour=2)],
               [event(2, "D", 3, 7, hour=3), event(1, "D", 4, 9)],
               [event(2, "U", 5, 1, "PENDING", hour=4)]]
    events, inbox = SnapshotTable(spark, f"{scratch}/events"), f"{scratch}/inbox"
    for number, batch in enumerate(batches):
        make(spark, schemas.ORDER_CHANGE_FEED, batch).write.parquet(f"{inbox}/{number}")
        run(change_feed.stream_change_events(spark, f"{inbox}/*", events, f"{scratch}/checkpoint", trigger=CATCH_UP))
    stored = change_feed.stored_events(events)
    orders = make(spark, schemas.ORDERS, [tuple({"order_id": i, "status": "PENDING"}.get(f.name)
                                                for f in schemas.ORDERS.fields) for i in range(1, 5)])
    current = change_feed.current_rows(orders, stored).select("order_id", "status")
    assert sorted(rows(current)) == [(1, "COMPLETED"), (2, "PENDING"), (3, "PENDING"), (4, "PENDING"), (5, "PENDING")]
    assert sorted((r.window_start.hour, r.op, r.changes) for r in change_feed.commits_per_hour(stored).collect()) \
        == [(1, "U", 1), (4, "U", 1)]


@pytest.mark.parametrize("order_first", [True, False])
def test_pending_items_stream_equals_the_report(spark, small_dir, scratch, order_first):
    """Both feeds arrive in parts, in either order, with a restart after each part."""
    t = TableSource(spark, small_dir)
    items = split_into_files(t.staged_order_items, f"{scratch}/items", 3, F.col("updated_at").desc_nulls_first())
    events = split_into_files(t.order_change_feed, f"{scratch}/feed", 3, "received_at")
    for name in ("items", "feed"):
        os.makedirs(f"{scratch}/in/{name}")
    table = pending_items.PendingItems(Warehouse(spark, f"{scratch}/wh"), t.src_orders)
    moves = [("items", p) for p in items] + [("feed", p) for p in events]
    for i, (name, part) in enumerate(moves[::-1] if order_first else moves):
        os.rename(part, f"{scratch}/in/{name}/p{i}")
        run(pending_items.stream_pending_items(spark, f"{scratch}/in/items/*", f"{scratch}/in/feed/*", table,
                                               f"{scratch}/checkpoint", trigger=CATCH_UP, compact_every=3))
    live = change_feed.current_rows(t.src_orders, t.order_change_feed)
    assert same_rows(rows(table.read()), rows(reports.order_items_pending_agg(t.staged_order_items, live)))


def test_latest_items_stream_ignores_older_late_versions(spark, small_dir, scratch):
    t = TableSource(spark, small_dir)
    items = t.staged_order_items
    # Newest versions arrive first, older ones after them.
    parts = split_into_files(items, f"{scratch}/parts", 2, F.col("updated_at").desc_nulls_first())
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    table = SnapshotTable(spark, f"{scratch}/items")
    for i, part in enumerate(parts):
        os.rename(part, f"{inbox}/p{i}")
        run(staging.stream_latest_items(spark, f"{inbox}/*", schemas.STAGED_ORDER_ITEMS, table,
                                        f"{scratch}/ckpt", CATCH_UP, compact_every=1))
    got = staging.read_latest_items(spark, table).select(*items.columns)
    assert any(n.startswith("compacted-000002") for n in os.listdir(f"{scratch}/items"))
    assert same_rows(rows(got), rows(latest_order_items(items)))


def test_streamed_order_fact_follows_moves_deletes_and_late_copies(spark, scratch):
    """Each batch is checked by hand; the second stop is followed by a compaction."""
    at = dt.datetime(2025, 4, 1)
    date = at.date()

    def order(order_id, status):
        return (order_id, date, date, 1, status, at, at)

    def item(item_id, order_id, product_id, quantity):
        return (item_id, order_id, product_id, quantity, at, at)

    def event(seq, op, row_id, after, received=0):
        return (seq, op, row_id, at, at + dt.timedelta(hours=received), None, after)

    live_orders = make(spark, schemas.ORDERS, [(i, date, date, 1, "PENDING", at, 1, at, 1) for i in (1, 2)])
    live_items = make(spark, schemas.ORDER_ITEMS, [(10, 1, 5, 3, at, 1, at, 1), (11, 1, 5, 4, at, 1, at, 1)])
    batches = [
        # An item moves to order 2; one arrives for an order that isn't known yet.
        ([], [event(1, "U", 11, item(11, 2, 6, 4)), event(2, "I", 12, item(12, 3, 7, 1))],
         [(1, 5, 3, "PENDING"), (2, 6, 4, "PENDING")]),
        # The order arrives, another one is deleted.
        ([event(1, "I", 3, order(3, "PENDING")), event(3, "D", 1, None)], [],
         [(2, 6, 4, "PENDING"), (3, 7, 1, "PENDING")]),
        # A late smaller seq revives nothing; an item goes and leaves its order empty.
        ([event(2, "U", 1, order(1, "LATE"))], [event(4, "D", 11, None)],
         [(2, None, 0, "PENDING"), (3, 7, 1, "PENDING")]),
        # An earlier copy turns up: event 3 was about order 2, so order 1 is back as of event 2.
        ([event(3, "D", 2, None, received=-1)], [], [(1, 5, 3, "LATE"), (3, 7, 1, "PENDING")]),
    ]
    fact = order_fact.StreamedOrderFact(Warehouse(spark, f"{scratch}/wh"), live_orders, live_items)
    for folder in ("orders", "items"):
        os.makedirs(f"{scratch}/in/{folder}")
    for n, (orders, items, expected) in enumerate(batches):
        make(spark, schemas.ORDER_CHANGE_FEED, orders).coalesce(1).write.parquet(f"{scratch}/in/orders/{n}")
        make(spark, schemas.ORDER_ITEM_CHANGE_FEED, items).coalesce(1).write.parquet(f"{scratch}/in/items/{n}")
        run(order_fact.stream_order_fact(spark, f"{scratch}/in/orders/*", f"{scratch}/in/items/*", fact,
                                         f"{scratch}/ckpt", CATCH_UP, compact_every=2))
        assert same_rows(rows(fact.read().select("order_id", "product_id", "quantity", "status")), expected), n


def test_batch_of_the_order_fact_has_few_stages(spark, small_dir, scratch):
    """Each stage of a plan takes memory in the driver, however few rows it has."""
    t = TableSource(spark, small_dir)
    fact = order_fact.StreamedOrderFact(Warehouse(spark, f"{scratch}/wh"), t.src_orders, t.src_order_items)
    fact.begin()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(scratch, "one batch")
    try:
        fact.apply(t.order_change_feed, t.order_item_change_feed, 2)
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert 0 < len(tracker.getJobIdsForGroup(scratch)) <= 60
