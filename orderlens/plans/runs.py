"""Runnable queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the operational and staging tables as
``<name>.parquet``. Queries that write (loads, stored aggregates, exports,
streams) do so in a fresh folder under the session's shared checkpoint
folder and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.time import ntz
from orderlens.operators import (
    approx,
    baskets,
    deliveries,
    feed_checks,
    history,
    merge,
    models,
    quality,
    reports,
    sales,
    star,
    versions,
)
from orderlens.plans import defaults as D
from orderlens.plans.archive import archive_finished_orders
from orderlens.plans.maintenance import (
    apply_change_feed,
    build_current_state,
    compact_log,
    current_items,
    historic_current_union,
    merge_delta_into_current,
    quarantine_versions,
    replay_daily_customer_updates,
    stage_item_changes,
    stage_source_deletes,
    store_logs_by_key,
    validate_and_store,
    write_and_read,
)
from orderlens.plans.pipeline import (
    REPORT_SCHEMAS,
    export_all_reports,
    read_report,
    refresh_aggregates,
    stage_tables,
)
from orderlens.plans.star import (
    PartitionedFact,
    build_star_schema,
    fact_schema,
    materialize_views,
    partition_counts,
    refresh_star_schema,
    write_partitioned_fact,
)
from orderlens.session import new_run_dir
from orderlens.sources.export import export_csv, read_csv_export
from orderlens.sources.extract import (
    changed_since,
    high_watermarks,
    incremental_extract,
    ingest_time_extract,
    lookback_extract,
    stamp_extract_time,
)
from orderlens.sources.loads import append_load, full_refresh_load
from orderlens.sources.tables import TableSource, Warehouse
from orderlens.streaming.aggregates import (
    read_extract_lag,
    read_open_orders,
    stream_extract_lag,
    stream_refresh_aggregates,
)
from orderlens.streaming.change_feed import (
    commits_per_hour,
    current_rows,
    stored_events,
    stream_change_events,
)
from orderlens.streaming.order_fact import StreamedOrderFact, stream_order_fact
from orderlens.streaming.pending_items import PendingItems, stream_pending_items
from orderlens.streaming.staging import (
    read_latest_items,
    stream_latest_items,
    stream_to_staging,
)



def _src(spark: SparkSession, tables_dir: str) -> TableSource:
    return TableSource(spark, tables_dir)


# --- current state ----------------------------------------------------------------

def run_latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every order in the staged order log."""
    return versions.latest_orders(_src(spark, tables_dir).staged_orders)


def run_latest_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every order item in the staged item log."""
    return versions.latest_order_items(_src(spark, tables_dir).staged_order_items)


def run_filter_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders whose status is anything but COMPLETED."""
    return reports.filter_open(_src(spark, tables_dir).staged_orders)


def run_filter_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders whose status is exactly PENDING."""
    return reports.filter_pending(_src(spark, tables_dir).staged_orders)


# --- reports ------------------------------------------------------------------------

def _open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.open_orders_agg(_src(spark, tables_dir).staged_orders)


def _pending_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _src(spark, tables_dir)
    return reports.customer_pending_orders_agg(t.staged_orders, t.src_customers)


def run_open_orders_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders per delivery date and status, with the date's total (report open_orders)."""
    wh = _warehouse(spark, "open_orders_agg")
    return write_and_read(wh.analytics("open_orders_agg"), _open_orders(spark, tables_dir))


def run_order_items_pending_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lines per product on orders pending in the live table (report pending_items)."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "order_items_pending_agg")
    return write_and_read(wh.analytics("order_items_pending_agg"),
                          reports.order_items_pending_agg(t.staged_order_items, t.src_orders))


def run_customer_pending_orders_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending orders of every customer that has any, with names (report top_customers)."""
    wh = _warehouse(spark, "customer_pending_orders_agg")
    return write_and_read(wh.analytics("customer_pending_orders_agg"),
                          _pending_customers(spark, tables_dir))


def run_top_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three least busy delivery dates of the open-orders report (report top_dates)."""
    return reports.top_dates(_open_orders(spark, tables_dir))


def run_group_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders per customer and status, each row with the customer's total."""
    return reports.group_total(_src(spark, tables_dir).staged_orders)


def run_open_orders_for_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The PENDING slice of the open-orders report."""
    return reports.open_orders_for_status(_open_orders(spark, tables_dir), D.STATUS)


def run_top_dates_for_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three delivery dates with the most open PENDING orders."""
    return reports.top_dates_for_status(_open_orders(spark, tables_dir), D.STATUS)


def run_top_customers_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three customers with the most pending orders."""
    return reports.top_customers_ranked(_pending_customers(spark, tables_dir))


def run_open_orders_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open-orders report as it stood at a past moment."""
    return reports.open_orders_as_of(_src(spark, tables_dir).staged_orders, D.REPORT_AS_OF)


def run_overdue_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders whose delivery date has passed, with days overdue."""
    return reports.overdue_open_orders(_src(spark, tables_dir).staged_orders, D.AS_OF_DATE)


def run_items_of_pending_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged item version that points at a live PENDING order."""
    t = _src(spark, tables_dir)
    return reports.items_of_pending_orders(t.staged_order_items, t.src_orders)


def run_latest_pending_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version per item among the versions on live PENDING orders."""
    t = _src(spark, tables_dir)
    return reports.latest_pending_items(t.staged_order_items, t.src_orders).select(
        "order_item_id", "order_id", "product_id", "quanity", "updated_at", "extract_timestamp")


def run_pending_units_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and lines per product on current items of current PENDING orders."""
    t = _src(spark, tables_dir)
    return reports.pending_units_by_product(t.staged_orders, t.staged_order_items)


def run_orders_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with the customer's name (NULL for unknown customers)."""
    t = _src(spark, tables_dir)
    return reports.orders_with_customer(t.staged_orders, t.src_customers)


def run_customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, current orders counted by status, with the name."""
    t = _src(spark, tables_dir)
    return reports.customer_order_summary(t.staged_orders, t.src_customers)


def run_status_versions_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged PENDING versions per delivery date, repeats included."""
    return reports.status_versions_by_date(_src(spark, tables_dir).staged_orders, D.STATUS)


def run_status_versions_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged PENDING versions per customer, repeats included."""
    return reports.status_versions_by_customer(_src(spark, tables_dir).staged_orders, D.STATUS)


def run_status_versions_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of staged item versions and PENDING order versions per product."""
    t = _src(spark, tables_dir)
    return reports.status_versions_by_product(t.staged_order_items, t.staged_orders, D.STATUS)


# --- extraction and loading --------------------------------------------------------

def _warehouse(spark: SparkSession, label: str):
    return Warehouse(spark, new_run_dir(spark, label))


def run_source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live order table read with its declared schema."""
    return _src(spark, tables_dir).read("src_orders")


def run_high_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract cursor (largest updated_at) of each staged log."""
    t = _src(spark, tables_dir)
    return high_watermarks({"orders": t.staged_orders, "order_items": t.staged_order_items})


def run_incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders changed or created after the staged orders' cursor."""
    t = _src(spark, tables_dir)
    return incremental_extract(t.src_orders, t.staged_orders)


def run_incremental_extract_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live items changed or created after the staged items' cursor."""
    t = _src(spark, tables_dir)
    return incremental_extract(t.src_order_items, t.staged_order_items)


def run_lookback_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order extract re-reading the last five minutes, minus versions already staged."""
    t = _src(spark, tables_dir)
    return lookback_extract(t.src_orders, t.staged_orders)


def run_ingest_time_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order extract whose cursor is the last load time minus five minutes."""
    t = _src(spark, tables_dir)
    return ingest_time_extract(t.src_orders, t.staged_orders, D.NOW)


def run_stamp_extract_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live items stamped with one load time."""
    return stamp_extract_time(_src(spark, tables_dir).src_order_items, D.NOW)


def run_full_refresh_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customer snapshot replaced by the live table, stamped with the load time."""
    wh = _warehouse(spark, "full_refresh_load")
    full_refresh_load(_src(spark, tables_dir).src_customers, wh.staging("customers"), D.NOW)
    if not wh.staging("customers").exists():
        return spark.createDataFrame([], schemas.STAGED_CUSTOMERS)
    return wh.staging("customers").read(schemas.STAGED_CUSTOMERS)


def run_append_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order log after appending the stamped delta (read in place, not copied)."""
    t = _src(spark, tables_dir)
    log = _warehouse(spark, "append_load").log("orders", segments=[t.path("staged_orders")])
    delta = changed_since(t.src_orders, log.watermark())
    append_load(delta, log, D.NOW)
    return log.read()


def run_stage_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One extract cycle over the four tables; rows loaded per table."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "stage_tables")
    logs = {"orders": wh.log("orders", segments=[t.path("staged_orders")]),
            "order_items": wh.log("order_items", segments=[t.path("staged_order_items")])}
    sources = {"products": t.src_products, "customers": t.src_customers,
               "orders": t.src_orders, "order_items": t.src_order_items}
    return stage_tables(spark, sources, wh, D.NOW, logs)


# --- publishing ----------------------------------------------------------------------

def _refreshed(spark: SparkSession, tables_dir: str, label: str):
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, label)
    summary = refresh_aggregates(spark, t.staged_orders, t.staged_order_items, t.src_orders,
                                 t.src_customers, wh)
    return wh, summary


def run_refresh_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the three stored report aggregates; rows written per table."""
    return _refreshed(spark, tables_dir, "refresh_aggregates")[1]


def run_read_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored top_customers report, read back as stored."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "read_report")
    wh.analytics("customer_pending_orders_agg").write(
        reports.customer_pending_orders_agg(t.staged_orders, t.src_customers))
    return read_report(spark, wh, "top_customers")


def run_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open-orders report exported as CSV and read back."""
    wh = _warehouse(spark, "export_csv")
    path = export_csv(_open_orders(spark, tables_dir), "open_orders", wh.exports(), D.NOW)
    return read_csv_export(spark, path, REPORT_SCHEMAS["open_orders"])


def run_export_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four reports exported as CSV from one set of stored aggregates."""
    wh, _ = _refreshed(spark, tables_dir, "export_all_reports")
    return export_all_reports(spark, wh, wh.exports(), D.NOW)


# --- star schema -------------------------------------------------------------------------

def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _src(spark, tables_dir)
    return star.fact_orders(t.staged_orders, t.staged_order_items)


def run_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension, written and read back."""
    wh = _warehouse(spark, "dim_customers")
    return write_and_read(wh.analytics("dim_customers"),
                          star.dim_customers(_src(spark, tables_dir).src_customers))


def run_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension, written and read back."""
    wh = _warehouse(spark, "dim_products")
    return write_and_read(wh.analytics("dim_products"),
                          star.dim_products(_src(spark, tables_dir).src_products))


def run_fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact: current orders with their summed quantity per product."""
    return _fact(spark, tables_dir)


def run_filter_in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of PENDING or PROCESSING orders."""
    return star.filter_in_flight(_fact(spark, tables_dir)).select(
        "order_id", "delivery_date", "customer_id", "product_id", "status", "quantity")


def run_fact_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of known customers with the customer's name."""
    dim = star.dim_customers(_src(spark, tables_dir).src_customers)
    return star.fact_with_customer(_fact(spark, tables_dir), dim)


def run_open_orders_by_date_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View: in-flight orders per delivery date and status."""
    return star.open_orders_by_date_status(_fact(spark, tables_dir))


def run_pending_items_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View: in-flight units per product."""
    return star.pending_items_by_product(_fact(spark, tables_dir))


def run_top3_delivery_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View: the three delivery dates with the most in-flight orders."""
    return star.top3_delivery_dates(_fact(spark, tables_dir))


def run_top3_customers_pending_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View: the three known customers with the most in-flight orders."""
    dim = star.dim_customers(_src(spark, tables_dir).src_customers)
    return star.top3_customers_pending_orders(_fact(spark, tables_dir), dim)


def run_partitioned_fact_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact written partitioned by delivery year; rows per partition."""
    fact = _fact(spark, tables_dir)
    wh = _warehouse(spark, "partitioned_fact_write")
    path = write_partitioned_fact(fact, wh.analytics("fact_orders"))
    return partition_counts(spark, path, fact_schema(fact))


def run_materialize_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four views computed and stored; rows per view."""
    dim = star.dim_customers(_src(spark, tables_dir).src_customers)
    return materialize_views(spark, _fact(spark, tables_dir), dim,
                             _warehouse(spark, "materialize_views"))


def run_build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimensions, partitioned fact and views written; rows per table."""
    t = _src(spark, tables_dir)
    return build_star_schema(spark, t.src_customers, t.src_products, t.staged_orders,
                             t.staged_order_items, _warehouse(spark, "build_star_schema"))


# --- quality -----------------------------------------------------------------------------

def run_check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL and length violations of the customer and product tables."""
    t = _src(spark, tables_dir)
    return quality.check_columns(t.src_customers, t.src_products)


def run_check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order_id, updated_at) keys held by more than one staged row."""
    return quality.check_primary_key(_src(spark, tables_dir).staged_orders)


def run_check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live items whose order or product has no parent row."""
    t = _src(spark, tables_dir)
    return quality.check_foreign_key(t.src_order_items, t.src_orders, t.src_products)


def run_order_item_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live order beside the order id seen on its items."""
    t = _src(spark, tables_dir)
    return quality.order_item_coverage(t.src_orders, t.src_order_items)


def run_orders_without_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders that no live item refers to."""
    t = _src(spark, tables_dir)
    return quality.orders_without_items(t.src_orders, t.src_order_items)


def run_data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole validation run: violations per rule, violating rows quarantined."""
    t = _src(spark, tables_dir)
    rules = quality.validation_rules(t.src_customers, t.src_products, t.src_orders,
                                     t.src_order_items)
    wh = _warehouse(spark, "data_quality_report")
    return validate_and_store(rules, wh.analytics("data_quality_report"),
                          wh.analytics("quarantine"))


def run_quarantine_invalid_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid staged item versions with their reason (clean ones routed apart)."""
    wh = _warehouse(spark, "quarantine_invalid_versions")
    _, bad = quarantine_versions(_src(spark, tables_dir).staged_order_items,
                                 wh.state("order_items_checked"))
    return spark.read.parquet(bad).select(
        "order_item_id", "order_id", "product_id", "quanity", "updated_at",
        "extract_timestamp", "reason")


def run_reconcile_staging_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose staged current state disagrees with the live table."""
    t = _src(spark, tables_dir)
    return quality.reconcile_staging_with_source(t.staged_orders, t.src_orders)


def run_derive_delivery_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order date plus ten days beside the stored delivery date."""
    return quality.derive_delivery_date(_src(spark, tables_dir).src_orders)


def run_conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer change rows shaped into the customer table's schema."""
    return quality.conform_customers(_src(spark, tables_dir).customer_updates, D.NOW)


# --- merges and change feeds -------------------------------------------------------------

def run_upsert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer table after merging the change batch by exact name."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "upsert_customers")
    return write_and_read(wh.staging("customers"),
                          merge.upsert_customers(t.src_customers, t.customer_updates))


def run_upsert_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product table after merging the change batch by exact name."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "upsert_products")
    return write_and_read(wh.staging("products"),
                          merge.upsert_products(t.src_products, t.product_updates))


def run_apply_order_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order table after applying the latest request per customer and day."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "apply_order_requests")
    return write_and_read(wh.staging("orders"),
                          merge.apply_order_requests(t.src_orders, t.order_requests))


def run_apply_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders after folding in the change feed."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "apply_change_feed")
    return apply_change_feed(t.src_orders, t.order_change_feed, wh.state_table("current_orders"))


def run_dedup_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events once per seq, the earliest-received copy."""
    return merge.first_copies(_src(spark, tables_dir).order_change_feed)


def run_stage_item_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items after staging the item change feed: deleted items are gone."""
    t = _src(spark, tables_dir)
    events = _warehouse(spark, "stage_item_changes").state_table("order_item_events")
    stage_item_changes(t.order_item_change_feed, events)
    stored = stored_events(events, schemas.ORDER_ITEM_CHANGE_FEED)
    return current_items(t.staged_order_items, stored).select(
        "order_item_id", "order_id", "product_id", "quanity", "updated_at")


def run_merge_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers entered twice counted as one, with their pending orders."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "merge_duplicate_customers")
    customers = write_and_read(wh.staging("customers"), merge.upsert_customers(t.src_customers, t.customer_updates))
    kept = write_and_read(wh.analytics("kept_customers"), merge.duplicate_customers(customers))
    current = versions.latest_orders(t.staged_orders, ["order_id", "customer_id", "status"])
    return merge.pending_orders_of_merged(customers, kept, current)


def run_replay_daily_customer_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer table after merging the changes one day at a time."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "replay_daily_customer_updates")
    out = replay_daily_customer_updates(spark, t.src_customers, t.customer_updates,
                                        wh.staging("customers"))
    return out.select("customer_id", "customer_name", "is_active", "customer_address",
                      "updated_at", "created_at")


def run_merge_delta_into_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders kept incrementally from a stored state and newer loads."""
    log = _src(spark, tables_dir).staged_orders
    wh = _warehouse(spark, "merge_delta_into_current")
    state = wh.state_table("current_orders")
    build_current_state(log, D.AS_OF, state)
    return merge_delta_into_current(log, D.AS_OF, state).select(
        "order_id", "delivery_date", "customer_id", "status", "updated_at", "extract_timestamp")


def run_historic_current_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders from a stored history plus newer versions."""
    wh = _warehouse(spark, "historic_current_union")
    out = historic_current_union(_src(spark, tables_dir).staged_orders, D.AS_OF,
                                 wh.state_table("orders_history"))
    return out.select("order_id", "delivery_date", "customer_id", "status", "updated_at")


def run_compact_version_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order log without repeats and re-reads, as its readers see it from then on."""
    wh = _warehouse(spark, "compact_version_log")
    return compact_log(wh.log("orders", segments=[_src(spark, tables_dir).path("staged_orders")]))


def run_archive_finished_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders finished before 2025 moved to the archive, with the rows that moved."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "archive_finished_orders")
    return archive_finished_orders(wh, wh.log("orders", [t.path("staged_orders")]),
                                   wh.log("order_items", [t.path("staged_order_items")]), D.AS_OF)


def run_stage_source_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and items that the source has deleted, marked in staging."""
    t = _src(spark, tables_dir)
    markers = _warehouse(spark, "stage_source_deletes").staging("delete_markers")
    return stage_source_deletes({"orders": (t.staged_orders, t.src_orders, "order_id"),
                                 "order_items": (t.staged_order_items, t.src_order_items, "order_item_id")},
                                markers, D.NOW)


def run_store_logs_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both staged logs stored in parts by key; rows and keys of each."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "store_logs_by_key")
    return store_logs_by_key({"orders": (t.staged_orders, "order_id"),
                              "order_items": (t.staged_order_items, "order_item_id")},
                             f"{wh.root}/staging/by_key", D.LOG_PARTS)


def run_refresh_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions of the fact that loads since 2025 changed, rewritten."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "refresh_star_schema")
    fact = PartitionedFact(spark, f"{wh.root}/analytics/fact_orders_by_year")
    old = F.col("extract_timestamp") < ntz(D.AS_OF)
    fact.replace(star.fact_orders(t.staged_orders.where(old), t.staged_order_items.where(old)))
    return refresh_star_schema(spark, t.staged_orders, t.staged_order_items, t.src_customers, fact, wh, D.AS_OF)


# --- history, approximations, samples ----------------------------------------------------

def run_daily_open_orders_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and pending orders at the end of each day of 2025."""
    return history.daily_open_orders_history(spark, _src(spark, tables_dir).staged_orders,
                                             D.FIRST_DAY, D.LAST_DAY)


def run_order_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every order with its start and end, stored."""
    wh = _warehouse(spark, "order_state_history")
    return write_and_read(wh.analytics("order_state_history"),
                          history.order_state_history(_src(spark, tables_dir).staged_orders))


def run_product_pending_backlog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending units and lines per product at the end of each day of 2025."""
    t = _src(spark, tables_dir)
    return history.product_pending_backlog_history(t.staged_orders, t.staged_order_items, D.FIRST_DAY, D.LAST_DAY)


def run_products_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products held together by two or more orders."""
    return baskets.products_ordered_together(_src(spark, tables_dir).staged_order_items)


def run_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes between consecutive versions."""
    return history.status_transitions(_src(spark, tables_dir).staged_orders)


def run_order_fulfilment_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from creation to first completion, per completed order."""
    return history.order_fulfilment_time(_src(spark, tables_dir).staged_orders)


def run_on_time_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders completed on time, late or not at all, per delivery month."""
    return history.on_time_delivery_report(_src(spark, tables_dir).staged_orders)


def run_fulfilment_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of fulfilment hours per month."""
    return history.fulfilment_time_quantiles(
        history.order_fulfilment_time(_src(spark, tables_dir).staged_orders))


def run_approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per order month."""
    return approx.distinct_customers_by_month(_src(spark, tables_dir).staged_orders)


def run_approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least one percent of current item lines."""
    items = versions.latest_order_items(_src(spark, tables_dir).staged_order_items,
                                        ["order_item_id", "product_id"])
    return approx.frequent_products(items)


def run_order_sample_for_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of current orders."""
    current = versions.latest_orders(_src(spark, tables_dir).staged_orders,
                                     ["order_id", "status", "delivery_date"])
    return approx.audit_sample(current, D.SAMPLE_FRACTION, D.SAMPLE_SEED)


# --- streams (run to completion on what is available, then read back) -------------------

CATCH_UP = {"availableNow": True}


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_stream_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live items streamed into a staged log, each batch stamped with its time."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "stream_to_staging")
    _await(stream_to_staging(spark, t.stream_path("src_order_items"), schemas.ORDER_ITEMS,
                             wh.log("order_items").stream_path, wh.state("to_staging_checkpoint"),
                             trigger=CATCH_UP))
    return wh.log("order_items").read()


def run_stream_latest_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items kept by a stream over the staged item log."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "stream_latest_items")
    table = wh.state_table("latest_items")
    _await(stream_latest_items(spark, t.stream_path("staged_order_items"),
                               schemas.STAGED_ORDER_ITEMS, table,
                               wh.state("latest_items_checkpoint"), trigger=CATCH_UP))
    return read_latest_items(spark, table).select(
        "order_item_id", "order_id", "product_id", "quanity", "updated_at", "extract_timestamp")


def run_stream_refresh_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open-orders report kept current by a stream over the staged order log."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "stream_refresh_aggregates")
    open_orders = wh.analytics("open_orders_agg")
    _await(stream_refresh_aggregates(spark, t.stream_path("staged_orders"), t.src_customers,
                                     open_orders, wh.analytics("customer_pending_orders_agg"),
                                     wh.state("aggregates_checkpoint"), trigger=CATCH_UP))
    return read_open_orders(open_orders)


def _streamed_order_events(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    wh = _warehouse(spark, label)
    events = wh.state_table("order_events")
    _await(stream_change_events(spark, _src(spark, tables_dir).stream_path("order_change_feed"), events,
                                wh.state("order_events_checkpoint"), trigger=CATCH_UP))
    return stored_events(events)


def run_stream_apply_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders from the live snapshot and the streamed change feed."""
    events = _streamed_order_events(spark, tables_dir, "stream_apply_change_feed")
    return current_rows(_src(spark, tables_dir).src_orders, events).select(*merge.IMAGE_COLUMNS)


def run_stream_dedup_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events streamed into a table, each once."""
    return _streamed_order_events(spark, tables_dir, "stream_dedup_change_feed")


def run_stream_commits_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events per commit hour and operation, from a stream."""
    return commits_per_hour(_streamed_order_events(spark, tables_dir, "stream_commits_per_hour"))


def run_stream_pending_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending item lines per product, from streams of item versions and order changes."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "stream_pending_items")
    table = PendingItems(wh, t.src_orders)
    _await(stream_pending_items(spark, t.stream_path("staged_order_items"), t.stream_path("order_change_feed"),
                                table, wh.state("pending_items_checkpoint"), trigger=CATCH_UP))
    return table.read()


def run_stream_order_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order fact kept current by a stream over the change feeds of orders and items."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "stream_order_fact")
    fact = StreamedOrderFact(wh, t.src_orders, t.src_order_items)
    _await(stream_order_fact(spark, t.stream_path("order_change_feed"), t.stream_path("order_item_change_feed"),
                             fact, wh.state("order_fact_checkpoint"), trigger=CATCH_UP))
    return fact.read()


def run_stream_extract_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions and load delays per load hour, from a stream over the staged order log."""
    t = _src(spark, tables_dir)
    wh = _warehouse(spark, "stream_extract_lag")
    table = wh.state_table("extract_lag")
    _await(stream_extract_lag(spark, t.stream_path("staged_orders"), table,
                              wh.state("extract_lag_checkpoint"), trigger=CATCH_UP))
    return read_extract_lag(table)


# --- models --------------------------------------------------------------------------------

def run_product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units per product forecast for the two weeks after 2025-12-31."""
    t = _src(spark, tables_dir)
    return models.product_demand_forecast(t.staged_orders, t.staged_order_items,
                                          D.FORECAST_AS_OF)


def run_order_completion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders scored for completing within the next ten days."""
    t = _src(spark, tables_dir)
    return models.order_completion_model(t.staged_orders, t.staged_order_items, D.MODEL_AS_OF)


# --- operational reports -------------------------------------------------------------------

def run_order_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders per age bucket and status as of 2026-01-01."""
    current = versions.latest_orders(_src(spark, tables_dir).staged_orders,
                                     ["order_id", "status", "created_at"])
    return history.order_aging(current, D.AS_OF_DATE)


def run_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours orders spend in each status."""
    return history.status_durations(_src(spark, tables_dir).staged_orders)


def run_late_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions per staged log and load day, with late loads and the largest lag."""
    t = _src(spark, tables_dir)
    return quality.late_versions_by_day({"orders": t.staged_orders,
                                         "order_items": t.staged_order_items})


def run_customer_reorder_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, order days, mean days between order days, last order day."""
    current = versions.latest_orders(_src(spark, tables_dir).staged_orders,
                                     ["order_id", "customer_id", "order_date"])
    return history.customer_reorder_interval(current)


def run_delivery_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery notes of all open orders, one per date and customer."""
    t = _src(spark, tables_dir)
    return deliveries.delivery_notes(t.staged_orders, t.staged_order_items, t.src_customers, t.src_products)


def run_open_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of the goods still to deliver, per delivery date."""
    t = _src(spark, tables_dir)
    return deliveries.open_order_value(t.staged_orders, t.staged_order_items, t.src_products)


def run_open_orders_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the open-orders report between the start and the middle of 2025."""
    return reports.open_orders_changes(_src(spark, tables_dir).staged_orders, D.AS_OF, D.REPORT_AS_OF)


def run_product_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and value ordered per month and product, at the prices of the time."""
    t = _src(spark, tables_dir)
    return sales.product_sales_by_month(t.src_order_items, t.src_products, t.product_updates)


def run_verify_change_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and items whose change events are broken or disagree with the live tables."""
    t = _src(spark, tables_dir)
    feeds = {"orders": (t.order_change_feed, t.src_orders, "order_id"),
             "order_items": (t.order_item_change_feed, t.src_order_items, "order_item_id")}
    found = [feed_checks.verify_change_feed(feed, live, key, D.NOW).select(F.lit(name).alias("table_name"), "*")
             for name, (feed, live, key) in feeds.items()]
    return found[0].union(found[1])
