"""Physical plans: filters reach the scan, ranking is limited before the
shuffle, and no Python evaluation sits in the batch report plans."""

from pyspark.sql import functions as F

from orderlens.operators import reports
from orderlens.operators.versions import merge_current
from orderlens.sources.extract import changed_since
from orderlens.sources.tables import TableSource


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_cursor_is_pushed_to_the_scan(spark, small_dir):
    t = TableSource(spark, small_dir)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    text = plan(changed_since(t.src_orders, "2025-06-01 00:00:00"))
    assert "PushedFilters: [Or(GreaterThan(updated_at" in text


def test_newest_version_is_reduced_before_the_shuffle_and_prunes_columns(spark, small_dir):
    t = TableSource(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan(reports.open_orders_agg(t.staged_orders))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    partial = text.index("partial_max(struct(")
    exchange = text.index("Exchange hashpartitioning(order_id")
    assert exchange < partial  # the partial aggregate sits below (after, in text) the exchange
    assert "ReadSchema: struct<order_id:bigint,delivery_date:date,customer_id:bigint,status:string," \
           "updated_at:timestamp_ntz,extract_timestamp:timestamp_ntz>" in text


def test_report_plans_stay_in_the_jvm(spark, small_dir):
    t = TableSource(spark, small_dir)
    for df in [reports.open_orders_agg(t.staged_orders),
               reports.order_items_pending_agg(t.staged_order_items, t.src_orders),
               reports.customer_pending_orders_agg(t.staged_orders, t.src_customers)]:
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_top_k_uses_take_ordered(spark, small_dir):
    t = TableSource(spark, small_dir)
    assert "TakeOrderedAndProject" in plan(reports.top_dates(reports.open_orders_agg(t.staged_orders)))


def _sort_merge_plan(spark, df) -> str:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_customer_counts_are_aggregated_before_the_name_join(spark, small_dir):
    t = TableSource(spark, small_dir)
    text = _sort_merge_plan(spark, reports.customer_pending_orders_agg(t.staged_orders,
                                                                       t.src_customers))
    join = text.index("SortMergeJoin")
    assert text.index("HashAggregate(keys=[customer_id", join) > join
    assert "Exchange hashpartitioning(customer_id" in text


def test_pairs_are_counted_per_key_before_joining(spark, small_dir):
    t = TableSource(spark, small_dir)
    text = _sort_merge_plan(spark, reports.status_versions_by_product(t.staged_order_items,
                                                                      t.staged_orders))
    join = text.index("SortMergeJoin")
    assert text.index("HashAggregate(keys=[order_id", join) > join
    assert text.count("Exchange hashpartitioning(order_id") == 2


def test_new_versions_are_reduced_once_for_a_merge(spark, small_dir):
    t = TableSource(spark, small_dir)
    state = t.src_orders.withColumn("extract_timestamp", F.lit(None).cast("timestamp_ntz"))
    text = _sort_merge_plan(spark, merge_current(state, t.staged_orders))
    assert "ReusedExchange" in text
    assert text.count("FileScan") == 3  # the state's rows, its keys, and the new versions once
