"""Extract cycles, loads, stored aggregates, exports and the star-schema job."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import reports
from orderlens.plans import pipeline, star as star_jobs
from orderlens.sources.export import export_csv, export_name, read_csv_export
from orderlens.sources.loads import append_load, full_refresh_load
from orderlens.sources.tables import SchemaMismatch, TableSource, Warehouse, read_declared
from tests.helpers import make, rows, same_rows, ts

NOW = "2026-01-02 00:00:00"


def test_full_refresh_keeps_old_snapshot_for_empty_source(spark, scratch, small_dir):
    wh = Warehouse(spark, scratch)
    source = TableSource(spark, small_dir).src_customers
    assert full_refresh_load(source, wh.staging("customers"), NOW) == source.count()
    before = rows(wh.staging("customers").read())
    assert full_refresh_load(source.limit(0), wh.staging("customers"), "2026-02-01 00:00:00") == 0
    assert same_rows(rows(wh.staging("customers").read()), before)
    assert len(wh.staging("customers").versions()) == 1


def test_empty_delta_writes_nothing(spark, scratch):
    log = Warehouse(spark, scratch).log("orders")
    assert append_load(make(spark, schemas.ORDERS, []), log, NOW) == 0
    assert not os.path.exists(log.root)
    assert log.read().count() == 0


def test_two_extract_cycles_then_nothing_new(spark, scratch, small_dir):
    t = TableSource(spark, small_dir)
    wh = Warehouse(spark, scratch)
    logs = {"orders": wh.log("orders", [t.path("staged_orders")]),
            "order_items": wh.log("order_items", [t.path("staged_order_items")])}
    sources = {"products": t.src_products, "customers": t.src_customers,
               "orders": t.src_orders, "order_items": t.src_order_items}
    first = {r["table_name"]: r["rows_loaded"]
             for r in pipeline.stage_tables(spark, sources, wh, NOW, logs).collect()}
    assert first["products"] == t.src_products.count()
    log_after_first = logs["orders"].read().count()
    assert log_after_first == t.staged_orders.count() + first["orders"]
    second = {r["table_name"]: r["rows_loaded"]
              for r in pipeline.stage_tables(spark, sources, wh, "2026-01-02 00:00:30", logs).collect()}
    assert second["customers"] == first["customers"]
    # A row whose created_at exceeds every staged updated_at is read again each cycle;
    # anything else has been staged already.
    cursor = logs["orders"].read().agg(F.max("updated_at")).first()[0]
    assert len(logs["orders"].batch_paths()) == (1 if first["orders"] else 0) + (1 if second["orders"] else 0)
    again = t.src_orders.where((F.col("updated_at") > cursor) | (F.col("created_at") > cursor))
    assert second["orders"] == again.count()


def test_declared_read_rejects_other_types(spark, scratch):
    path = f"{scratch}/bad"
    spark.createDataFrame([(1, "x")], "order_id int, status string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, schemas.ORDERS)


def test_refresh_replaces_tables_even_when_empty_and_exports_header_only(spark, scratch, small_dir):
    t = TableSource(spark, small_dir)
    wh = Warehouse(spark, scratch)
    no_pending = t.src_orders.withColumn("status", F.lit("COMPLETED"))
    summary = dict(rows(pipeline.refresh_aggregates(spark, t.staged_orders, t.staged_order_items,
                                                    no_pending, t.src_customers, wh)))
    assert summary["order_items_pending_agg"] == 0
    assert pipeline.read_report(spark, wh, "pending_items").count() == 0
    out = export_all = pipeline.export_all_reports(spark, wh, f"{scratch}/exports", NOW)
    counts = dict(rows(out))
    assert counts["pending_items"] == 0 and counts["top_dates"] <= 3
    folder = f"{scratch}/exports/{export_name('pending_items', NOW)}"
    lines = [line for f in sorted(os.listdir(folder)) if f.endswith(".csv")
             for line in open(os.path.join(folder, f))]
    assert lines == ["product_id,count\n"]
    assert export_all is out


def test_exports_never_mix_two_refreshes(spark, scratch, small_dir):
    t = TableSource(spark, small_dir)
    wh = Warehouse(spark, scratch)
    summary = dict(rows(pipeline.refresh_aggregates(spark, t.staged_orders, t.staged_order_items,
                                                    t.src_orders, t.src_customers, wh)))
    # A second refresh has stored only its first table so far.
    wh.analytics("open_orders_agg").write(
        spark.createDataFrame([], pipeline.REPORT_SCHEMAS["open_orders"]))
    counts = dict(rows(pipeline.export_all_reports(spark, wh, f"{scratch}/exports", NOW)))
    assert counts["open_orders"] == summary["open_orders_agg"] > 0
    assert counts["top_customers"] == summary["customer_pending_orders_agg"]
    assert pipeline.read_report(spark, wh, "open_orders").count() == 0


def test_unknown_report_name_raises(spark, scratch):
    with pytest.raises(KeyError):
        pipeline.read_report(spark, Warehouse(spark, scratch), "nope")


def test_csv_round_trip_keeps_blanks_nulls_and_quotes(spark, scratch):
    df = spark.createDataFrame(
        [(None, "PENDING ", 1, 2.0), (None, "", 3, 1.2345678e7), (None, 'a,"b"', 2, 0.5)],
        pipeline.REPORT_SCHEMAS["open_orders"])
    path = export_csv(df, "open_orders", scratch, "2025-04-10 09:37:00")
    assert path.endswith("open_orders_result_20250410_093700")
    back = read_csv_export(spark, path, pipeline.REPORT_SCHEMAS["open_orders"])
    assert same_rows(rows(back), rows(df))


def test_partitioned_fact_prunes_by_year(spark, scratch, small_dir):
    t = TableSource(spark, small_dir)
    from orderlens.operators import star
    fact = star.fact_orders(t.staged_orders, t.staged_order_items)
    path = star_jobs.write_partitioned_fact(fact, Warehouse(spark, scratch).analytics("fact_orders"))
    schema = star_jobs.fact_schema(fact)
    back = star_jobs.read_fact(spark, path, schema).drop("delivery_year")
    assert same_rows(rows(back), rows(fact))
    one_year = star_jobs.read_fact(spark, path, schema, years=["2024"])
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(delivery_year" in plan and "2024" in plan
    assert one_year.where(F.year("delivery_date") != 2024).count() == 0


def test_build_star_schema_twice_leaves_same_tables(spark, scratch, small_dir):
    t = TableSource(spark, small_dir)
    wh = Warehouse(spark, scratch)
    first = rows(star_jobs.build_star_schema(spark, t.src_customers, t.src_products,
                                             t.staged_orders, t.staged_order_items, wh))
    views_first = {v: rows(wh.analytics(v).read()) for v in star_jobs.VIEWS}
    second = rows(star_jobs.build_star_schema(spark, t.src_customers, t.src_products,
                                              t.staged_orders, t.staged_order_items, wh))
    assert sorted(first) == sorted(second)
    for v in star_jobs.VIEWS:
        assert same_rows(rows(wh.analytics(v).read()), views_first[v])
        assert len(wh.analytics(v).versions()) == 2


def test_repeated_staged_batch_leaves_reports_unchanged(spark, small_dir):
    t = TableSource(spark, small_dir)
    staged = t.staged_orders
    replayed = staged.unionByName(staged.limit(200))
    assert same_rows(rows(reports.open_orders_agg(replayed)), rows(reports.open_orders_agg(staged)))
    assert same_rows(rows(reports.customer_pending_orders_agg(replayed, t.src_customers)),
                     rows(reports.customer_pending_orders_agg(staged, t.src_customers)))


def test_total_open_is_the_dates_sum(spark, small_dir):
    agg = reports.open_orders_agg(TableSource(spark, small_dir).staged_orders)
    check = agg.groupBy("delivery_date").agg(
        F.sum("order_count").alias("s"), F.min("total_open").alias("lo"), F.max("total_open").alias("hi"))
    assert check.where((F.col("lo") != F.col("hi")) | (F.col("s") != F.col("lo"))).count() == 0


def test_timestamp_literal_ignores_session_time_zone(spark):
    from orderlens.functions.time import ntz
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark.range(1).select(ntz("2026-01-02 00:00:00").alias("x")).first()["x"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ts("2026-01-02 00:00:00")
