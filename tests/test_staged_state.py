"""Deletes at the source, logs stored by key and the partitioned fact, in cases worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import baskets, deletes, star
from orderlens.operators.history import order_state_history, product_pending_backlog_history
from orderlens.operators.merge import duplicate_customers
from orderlens.operators.reports import open_orders_as_of
from orderlens.operators.versions import latest_order_items, latest_orders
from orderlens.plans import maintenance
from orderlens.plans.star import PartitionedFact, refresh_star_schema
from orderlens.sources.tables import KeyedLog, SnapshotTable, TableSource, Warehouse
from tests.helpers import rows, same_rows


def row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def at(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


def test_deleted_keys_are_marked_once_until_extracted_again(spark, scratch):
    def log(*ids, day=1):
        return spark.createDataFrame([row(schemas.STAGED_ORDERS, order_id=i, updated_at=at(day), extract_timestamp=at(day))
                                      for i in ids], schemas.STAGED_ORDERS)

    staged = log(1, 2, 2, 40_000, 40_001, 90_000)
    live = spark.createDataFrame([(1,), (40_000,), (40_001,), (90_000,), (95_000,)], "order_id long")
    # Only the range with a deleted key is compared row by row; a key that is new in the table is no delete.
    assert deletes.ranges_with_deletes(staged, live, "order_id").count() == 1
    markers = SnapshotTable(spark, f"{scratch}/markers")

    def mark(staged, now):
        found = maintenance.stage_source_deletes({"orders": (staged, live, "order_id")}, markers, now).collect()
        return [(r.table_name, r.id, r.last_updated_at) for r in found]

    assert mark(staged, at(2)) == mark(staged, at(3)) == [("orders", 2, at(1))]
    stored = maintenance.delete_markers(markers)
    assert stored.count() == 1
    left = deletes.without_deleted(staged, stored, "order_id")
    assert sorted(r.order_id for r in left.collect()) == [1, 40_000, 40_001, 90_000]
    again = staged.union(log(2, day=4))
    assert 2 in {r.order_id for r in deletes.without_deleted(again, stored, "order_id").collect()}
    assert len(mark(again, at(5))) == 1 and maintenance.delete_markers(markers).count() == 2
    empty = live.limit(0)
    assert deletes.deleted_keys(staged, empty, "order_id").count() == 0


def test_logs_stored_by_key_need_no_shuffle(spark, scratch, small_dir):
    t = TableSource(spark, small_dir)
    with KeyedLog(spark, f"{scratch}/o", schemas.STAGED_ORDERS, "order_id", 4) as orders, \
            KeyedLog(spark, f"{scratch}/i", schemas.STAGED_ORDER_ITEMS, "order_item_id", 4) as items:
        for log, staged in ((orders, t.staged_orders), (items, t.staged_order_items)):
            log.append(staged.where(F.col("extract_timestamp") < F.lit("2025-01-01").cast("timestamp_ntz")))
            log.append(staged.where(F.col("extract_timestamp") >= F.lit("2025-01-01").cast("timestamp_ntz")))
        for current in (latest_orders(orders.read()), latest_order_items(items.read())):
            assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
        fact = star.fact_orders(orders.read(), items.read())
        assert same_rows(rows(fact), rows(star.fact_orders(t.staged_orders, t.staged_order_items)))
    with KeyedLog(spark, f"{scratch}/o", schemas.STAGED_ORDERS, "order_id", 4) as reopened:
        assert reopened.read().count() == t.staged_orders.count()


@pytest.mark.parametrize("cut", ["2024-01-01", "2025-06-01", "2030-01-01"])
def test_a_refreshed_fact_equals_a_rebuilt_one(spark, scratch, small_dir, cut):
    t = TableSource(spark, small_dir)
    old = F.col("extract_timestamp") < F.lit(cut).cast("timestamp_ntz")
    before = star.fact_orders(t.staged_orders.where(old), t.staged_order_items.where(old))
    fact = PartitionedFact(spark, f"{scratch}/fact")
    fact.replace(before)
    folders = {name: paths for name, (paths, _) in fact._folders.read()[1].items()}
    wh = Warehouse(spark, f"{scratch}/wh")
    changed = {r.partition for r in refresh_star_schema(spark, t.staged_orders, t.staged_order_items,
                                                        t.src_customers, fact, wh, cut).collect()}
    rebuilt = star.fact_orders(t.staged_orders, t.staged_order_items)
    assert same_rows(rows(fact.read(rebuilt.schema)), rows(rebuilt))
    after = {name: paths for name, (paths, _) in fact._folders.read()[1].items()}
    assert {name for name in after if after[name] != folders.get(name)} == changed & set(after)
    assert (changed == set()) == (cut == "2030-01-01")
    view = wh.analytics("pending_items_by_product").read()
    assert same_rows(rows(view), rows(star.pending_items_by_product(rebuilt)))


@pytest.mark.parametrize("moment", ["2023-01-01", "2025-07-01", "2025-12-31 12:00:00"])
def test_state_history_gives_past_reports(spark, small_dir, moment):
    log = TableSource(spark, small_dir).staged_orders
    then = F.lit(moment).cast("timestamp_ntz")
    held = order_state_history(log).where((F.col("valid_from") <= then)
                                          & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    counted = held.where("status <> 'COMPLETED'").groupBy("delivery_date", "status").count()
    report = open_orders_as_of(log, moment).select("delivery_date", "status", "order_count")
    assert same_rows(rows(counted), rows(report))


def test_a_longer_backlog_keeps_the_rows_of_a_shorter_one(spark, small_dir):
    t = TableSource(spark, small_dir)
    short, long = (set(rows(product_pending_backlog_history(t.staged_orders, t.staged_order_items, first, last)))
                   for first, last in (("2025-03-05", "2025-03-20"), ("2025-02-01", "2025-06-30")))
    assert short == {r for r in long if dt.date(2025, 3, 5) <= r[0] <= dt.date(2025, 3, 20)} and short


def test_pairs_of_a_large_order_are_cut_into_chunks(spark):
    lines = [(1, p) for p in range(40)] + [(2, p) for p in range(30, 50)] + [(3, 35), (3, 35), (4, None)]
    items = spark.createDataFrame([row(schemas.STAGED_ORDER_ITEMS, order_item_id=i, order_id=o, product_id=p)
                                   for i, (o, p) in enumerate(lines)], schemas.STAGED_ORDER_ITEMS)
    whole, cut = (sorted(rows(baskets.products_ordered_together(items, chunk=chunk))) for chunk in (256, 7))
    assert whole == cut and len(whole) == 45
    assert whole[0] == (30, 31, 2, 2, 2, 1.5)


def test_customers_whose_names_differ_in_case_and_blanks(spark):
    names = ["Straße", " STRASSE ", "strasse", "Strässe", " ", "", "a b", "A  B", "A B"]
    customers = spark.createDataFrame(list(enumerate(names)), "customer_id long, customer_name string")
    kept = {r.customer_id: r.kept_id for r in duplicate_customers(customers).collect()}
    assert kept == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 6}
