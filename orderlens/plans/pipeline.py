"""The extract -> transform -> publish pipeline as Spark jobs.

* :func:`stage_tables`: one extract cycle into the staging layer.
* :func:`refresh_aggregates`: rebuild the three stored report aggregates.
* :func:`read_report` and :func:`export_all_reports`: serve and export them.

Failures raise: a failed table stops the run instead of being logged and
skipped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from orderlens.functions.status import is_open
from orderlens.operators import reports
from orderlens.operators.versions import latest_orders
from orderlens.plans.concurrency import run_together
from orderlens.sources.export import export_csv
from orderlens.sources.extract import changed_since
from orderlens.sources.loads import append_load, full_refresh_load
from orderlens.sources.tables import VersionLog, Warehouse

# Stored aggregate table for each report name.
REPORT_TABLES = {
    "open_orders": "open_orders_agg",
    "pending_items": "order_items_pending_agg",
    "top_customers": "customer_pending_orders_agg",
}

# Versions of the three tables that each refresh wrote.
REFRESHES = "refreshes"

REPORT_SCHEMAS = {
    "open_orders": StructType([
        StructField("delivery_date", DateType()), StructField("status", StringType()),
        StructField("order_count", LongType()), StructField("total_open", DoubleType())]),
    "top_dates": StructType([
        StructField("delivery_date", DateType()), StructField("avg", DoubleType())]),
    "pending_items": StructType([
        StructField("product_id", LongType()), StructField("count", LongType())]),
    "top_customers": StructType([
        StructField("customer_id", LongType()), StructField("customer_name", StringType()),
        StructField("count", LongType())]),
}


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def stage_tables(spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse,
                 now, logs: dict[str, VersionLog] | None = None) -> DataFrame:
    """One extract cycle: products, customers, orders, then order items.

    ``sources`` maps ``products``, ``customers``, ``orders`` and
    ``order_items`` to the live tables, read with their declared schemas;
    ``logs`` may name the order and item logs (default: the warehouse's).
    Snapshots are fully refreshed (an empty source keeps the old snapshot);
    logs get the rows changed or created after their cursor, stamped with
    ``now``. The cursor comes from the logs' per-batch cursor files, so a
    cycle reads only the live tables' changed rows, not the whole log. Returns ``(table_name, load_mode, rows_loaded)``.
    """
    logs = logs or {name: warehouse.log(name) for name in ("orders", "order_items")}
    rows = []
    for name in ("products", "customers"):
        loaded = full_refresh_load(sources[name], warehouse.staging(name), now)
        rows.append((name, "full", loaded))
    for name in ("orders", "order_items"):
        log = logs[name]
        delta = changed_since(sources[name], log.watermark())
        rows.append((name, "append", append_load(delta, log, now)))
    return _summary(spark, rows, "table_name string, load_mode string, rows_loaded bigint")


def refresh_aggregates(spark: SparkSession, staged_orders: DataFrame, staged_items: DataFrame,
                       live_orders: DataFrame, customers: DataFrame,
                       warehouse: Warehouse) -> DataFrame:
    """Rebuild and replace the three stored aggregates, also when empty.

    The current orders are computed once and kept (memory, spilling to disk)
    for both order-based aggregates; a lost block is recomputed from lineage.
    The three writes are submitted together; when all are done, their versions are
    recorded as one set for the exports. Returns ``(table_name, rows_written)``.
    """
    current = latest_orders(staged_orders, ["order_id", "delivery_date", "customer_id", "status"])
    # Both order-based aggregates need only open orders, a small part of all.
    current = current.where(is_open()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current.count()  # fill the cache once before the writes read it together
        names = customers.select("customer_id", "customer_name")
        pending_counts = (current.where(F.col("status") == "PENDING")
                          .groupBy("customer_id").agg(F.count(F.lit(1)).alias("count")))
        built = {
            "open_orders_agg": reports.open_order_counts(current),
            "order_items_pending_agg": reports.order_items_pending_agg(staged_items, live_orders),
            "customer_pending_orders_agg": pending_counts.join(names, "customer_id", "left")
            .select("customer_id", "customer_name", "count"),
        }
        def write(table: str, df: DataFrame):
            def task():
                path = warehouse.analytics(table).write(df)
                return table, path.rsplit("/", 1)[-1], spark.read.parquet(path).count()
            return task

        written = run_together([write(table, df) for table, df in built.items()])
    finally:
        current.unpersist()
    versions = [(table, version) for table, version, _ in written]
    warehouse.analytics(REFRESHES).write(
        spark.createDataFrame(versions, "table_name string, version string").coalesce(1))
    return _summary(spark, [(table, count) for table, _, count in written],
                    "table_name string, rows_written bigint")


def stored_aggregates(warehouse: Warehouse, names: list[str] | None = None) -> dict[str, str]:
    """Paths of stored aggregates by report name.

    Without ``names``, all three as the newest complete refresh wrote them, so that a
    refresh running meanwhile can't mix in; with ``names``, the newest version of each.
    """
    refreshes = warehouse.analytics(REFRESHES)
    if names is None and refreshes.exists():
        versions = {r["table_name"]: r["version"] for r in refreshes.read().collect()}
        return {report: f"{warehouse.analytics(table).root}/{versions[table]}"
                for report, table in REPORT_TABLES.items()}
    pinned = {}
    for report in names or list(REPORT_TABLES):
        table = REPORT_TABLES[report]
        path = warehouse.analytics(table).current_path()
        if path is None:
            raise FileNotFoundError(f"aggregate {table} has not been built")
        pinned[report] = path
    return pinned


def read_report(spark: SparkSession, warehouse: Warehouse, report: str,
                pinned: dict[str, str] | None = None) -> DataFrame:
    """A stored report by name; ``top_dates`` is ranked over stored open orders.

    Stored tables are returned as stored: every row, no sort, no limit.
    """
    source = "open_orders" if report == "top_dates" else report
    if source not in REPORT_TABLES:
        raise KeyError(f"unknown report {report!r}; expected one of "
                       f"{sorted(list(REPORT_TABLES) + ['top_dates'])}")
    pinned = pinned or stored_aggregates(warehouse, [source])
    stored = spark.read.schema(REPORT_SCHEMAS[source]).parquet(pinned[source])
    return reports.top_dates(stored) if report == "top_dates" else stored


def export_all_reports(spark: SparkSession, warehouse: Warehouse, folder: str, now) -> DataFrame:
    """Export the four reports as CSV from one pinned set of stored aggregates.

    Returns ``(report, rows)``: data rows written per report.
    """
    pinned = stored_aggregates(warehouse)

    def export(report: str):
        def task():
            # The exported rows are the stored report's rows; they are counted
            # from the pinned Parquet version rather than by re-reading the CSV.
            df = read_report(spark, warehouse, report, pinned)
            export_csv(df, report, folder, now, single_part=(report == "top_dates"))
            return report, df.count()
        return task

    rows = run_together([export(r) for r in ("open_orders", "top_dates", "pending_items",
                                             "top_customers")])
    return _summary(spark, rows, "report string, rows bigint")
