"""The four business reports and their variants.

* ``open_orders``: current open orders per delivery date and status, each row
  carrying the date's total (:func:`open_orders_agg`).
* ``top_dates``: the three *least* busy delivery dates by that total
  (:func:`top_dates`).
* ``pending_items``: item lines per product on orders pending in the live
  order table (:func:`order_items_pending_agg`).
* ``top_customers``: pending orders of every customer that has any
  (:func:`customer_pending_orders_agg`).

Status predicates are exact and applied *after* the current version is
chosen for orders, but item versions are joined to pending orders *before*
ranking; both orders of operation are part of the reports' meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import status as st
from orderlens.functions.time import ntz
from orderlens.functions.versions import ITEM_VERSION_ORDER
from orderlens.operators.versions import latest_order_items, latest_orders, newest_per_key

ORDER_COLS = ["order_id", "delivery_date", "customer_id", "status", "updated_at"]


# --- filters over current orders -------------------------------------------

def filter_open(staged_orders: DataFrame) -> DataFrame:
    """Current orders whose status is anything but COMPLETED (NULL dropped)."""
    return latest_orders(staged_orders, ORDER_COLS).where(st.is_open())


def filter_pending(staged_orders: DataFrame) -> DataFrame:
    """Current orders whose status is exactly PENDING."""
    return latest_orders(staged_orders, ORDER_COLS).where(st.is_pending())


# --- open orders ------------------------------------------------------------

def with_group_total(counts: DataFrame, partition: str, value: str, name: str) -> DataFrame:
    """Repeat the sum of ``value`` over each ``partition`` group on its rows.

    The input is already aggregated (a handful of rows per group), so the
    window's shuffle moves little data.
    """
    return counts.withColumn(name, F.sum(value).over(Window.partitionBy(partition)))


def open_order_counts(current_orders: DataFrame) -> DataFrame:
    """Open current orders per (delivery_date, status) with the date's total."""
    counts = (current_orders.where(st.is_open())
              .groupBy("delivery_date", "status")
              .agg(F.count(F.lit(1)).alias("order_count")))
    return (with_group_total(counts, "delivery_date", "order_count", "total_open")
            .withColumn("total_open", F.col("total_open").cast("double")))


def open_orders_agg(staged_orders: DataFrame) -> DataFrame:
    """Report ``open_orders`` (flagship)."""
    current = latest_orders(staged_orders, ["order_id", "delivery_date", "status"])
    return open_order_counts(current)


def open_orders_as_of(staged_orders: DataFrame, as_of) -> DataFrame:
    """The open-orders report as it stood at ``as_of`` (versions with
    ``updated_at <= as_of`` only; NULL ``updated_at`` is unknown then)."""
    visible = staged_orders.where(F.col("updated_at") <= ntz(as_of))
    return open_orders_agg(visible)


def open_orders_changes(staged_orders: DataFrame, since, until) -> DataFrame:
    """How the open-orders report changed between two moments, per delivery date and status.

    Orders were opened, closed, or moved to another date or status; changes undone in
    between don't count. Both states of an order come from one pass over the log.
    """
    state = F.struct("updated_at", "extract_timestamp", "status", "delivery_date", "customer_id")
    orders = (staged_orders.where(F.col("updated_at") <= ntz(until)).groupBy("order_id")
              .agg(F.max(F.when(F.col("updated_at") <= ntz(since), state)).alias("old"),
                   F.max(state).alias("new")))

    def group(name: str) -> Column:
        return F.when(st.is_open(F.col(f"{name}.status")),
                      F.struct(F.col(f"{name}.delivery_date"), F.col(f"{name}.status")))

    def side(own: str, other: str, before: bool) -> Column:
        return F.struct(group(own).alias("own"), group(other).alias("other"), F.lit(before).alias("before"))

    sides = (orders.select(F.inline(F.array(side("old", "new", True), side("new", "old", False))))
             .where("own is not null"))
    alone = F.col("other").isNull()
    moved = ~alone & ~F.col("own").eqNullSafe(F.col("other"))
    return sides.groupBy("own.delivery_date", "own.status").agg(
        F.count_if("before").alias("open_before"),
        F.count_if(~F.col("before") & alone).alias("opened"),
        F.count_if(~F.col("before") & moved).alias("moved_in"),
        F.count_if(F.col("before") & alone).alias("closed"),
        F.count_if(F.col("before") & moved).alias("moved_out"),
        F.count_if(~F.col("before")).alias("open_after"))


def top_dates(open_orders: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` delivery dates with the *lowest* average ``total_open``."""
    return (open_orders.groupBy("delivery_date")
            .agg(F.avg("total_open").alias("avg"))
            .orderBy(F.col("avg").asc(), F.col("delivery_date").asc_nulls_last())
            .limit(k))


def open_orders_for_status(open_orders: DataFrame, status: str = st.PENDING) -> DataFrame:
    """One status slice of the open-orders report."""
    return (open_orders.where(st.has_status(status))
            .select("delivery_date", "status", "order_count"))


def top_dates_for_status(open_orders: DataFrame, status: str = st.PENDING, k: int = 3) -> DataFrame:
    """The ``k`` delivery dates with the most open orders in one status."""
    return (open_orders.where(st.has_status(status))
            .groupBy("delivery_date")
            .agg(F.sum("order_count").alias("total_orders"))
            .orderBy(F.col("total_orders").desc(), F.col("delivery_date").asc_nulls_last())
            .limit(k))


def overdue_open_orders(staged_orders: DataFrame, as_of_date) -> DataFrame:
    """Current open orders whose delivery date is before ``as_of_date``."""
    day = F.lit(str(as_of_date)).cast("date")
    return (filter_open(staged_orders)
            .where(F.col("delivery_date") < day)
            .select("order_id", "customer_id", "status", "delivery_date",
                    F.datediff(day, F.col("delivery_date")).cast("int").alias("days_overdue")))


def group_total(staged_orders: DataFrame) -> DataFrame:
    """Open-order counts per (customer, status) with the customer's total.

    Counting first collapses a hot customer's orders into a few rows before
    the per-customer window, so skew on ``customer_id`` costs nothing there.
    """
    counts = (filter_open(staged_orders)
              .groupBy("customer_id", "status")
              .agg(F.count(F.lit(1)).alias("order_count")))
    return with_group_total(counts, "customer_id", "order_count", "customer_total")


# --- pending items ------------------------------------------------------------

def pending_order_ids(live_orders: DataFrame) -> DataFrame:
    """Ids of live orders whose status is exactly PENDING."""
    return live_orders.where(st.is_pending()).select("order_id")


def items_of_pending_orders(staged_items: DataFrame, live_orders: DataFrame) -> DataFrame:
    """All staged item versions whose order is pending in the live table.

    A left-semi join never repeats an item row even if the right side had
    repeated ids, and NULL order ids never match.
    """
    return staged_items.join(pending_order_ids(live_orders), "order_id", "left_semi") \
        .select(*staged_items.columns)


def latest_pending_items(staged_items: DataFrame, live_orders: DataFrame) -> DataFrame:
    """Newest version per item among the versions that point at a pending order."""
    joined = items_of_pending_orders(staged_items, live_orders)
    return newest_per_key(joined, "order_item_id", "updated_at", ITEM_VERSION_ORDER)


def order_items_pending_agg(staged_items: DataFrame, live_orders: DataFrame) -> DataFrame:
    """Report ``pending_items``: item lines (not units) per product.

    Item versions are joined to pending orders first and ranked after, so an
    item still counts through an old version that pointed at a pending order.
    The grouping aggregates partially per map task, so a product on a large
    share of all lines is reduced before the shuffle.
    """
    slim = staged_items.select("order_item_id", "order_id", "product_id",
                               "updated_at", "extract_timestamp")
    joined = slim.join(pending_order_ids(live_orders), "order_id", "left_semi")
    newest = newest_per_key(joined, "order_item_id", "updated_at", ["extract_timestamp", "product_id"])
    return newest.groupBy("product_id").agg(F.count(F.lit(1)).alias("count"))


def pending_units_by_product(staged_orders: DataFrame, staged_items: DataFrame) -> DataFrame:
    """Units and lines per product on *current* items of *current* pending orders."""
    pending = latest_orders(staged_orders, ["order_id", "status"]).where(st.is_pending())
    items = latest_order_items(staged_items, ["order_item_id", "order_id", "product_id", "quanity"])
    lines = items.join(pending.select("order_id"), "order_id", "left_semi")
    return (lines.groupBy("product_id")
            .agg(F.coalesce(F.sum("quanity"), F.lit(0)).cast("bigint").alias("pending_units"),
                 F.count(F.lit(1)).alias("pending_lines")))


# --- customers ------------------------------------------------------------------

def customer_pending_orders_agg(staged_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Report ``top_customers``: pending orders of every customer that has any.

    Orders are counted per customer *before* the name is attached, so the join
    sees one row per customer and a customer holding a large share of all
    orders cannot skew it. Unknown and NULL customers keep a NULL name.
    """
    counts = (latest_orders(staged_orders, ["order_id", "customer_id", "status"])
              .where(st.is_pending())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("count")))
    names = customers.select("customer_id", "customer_name")
    return (counts.join(names, "customer_id", "left")
            .select("customer_id", "customer_name", "count"))


def top_customers_ranked(customer_agg: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` customers with the most current pending orders."""
    return (customer_agg
            .orderBy(F.col("count").desc(), F.col("customer_id").asc_nulls_last())
            .limit(k)
            .select("customer_id", F.col("count").alias("pending_order_count")))


def orders_with_customer(staged_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders with the customer's name; unknown customers get NULL.

    A left join keyed on ``customer_id``: with adaptive execution on, a
    customer owning a large share of the orders is split across tasks by the
    skew-join handling rather than landing in one task.
    """
    current = latest_orders(staged_orders, ["order_id", "delivery_date", "customer_id", "status"])
    names = customers.select("customer_id", "customer_name")
    return current.join(names, "customer_id", "left").select(
        "order_id", "delivery_date", "customer_id", "status", "customer_name")


def customer_order_summary(staged_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer, current orders by status with the customer's name."""
    current = latest_orders(staged_orders, ["order_id", "customer_id", "status"])
    s = F.col("status")
    counts = current.groupBy("customer_id").agg(
        F.count_if(s == "PENDING").alias("pending"),
        F.count_if(s == "PROCESSING").alias("processing"),
        F.count_if(s == "REPROCESSING").alias("reprocessing"),
        F.count_if(s == "COMPLETED").alias("completed"),
        F.count_if(s.isNull() | ~s.isin("PENDING", "PROCESSING", "REPROCESSING", "COMPLETED"))
        .alias("other"),
        F.count(F.lit(1)).alias("total"),
    )
    names = customers.select("customer_id", "customer_name")
    return counts.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", "pending", "processing", "reprocessing",
        "completed", "other", "total")


# --- raw version counts (no deduplication) -----------------------------------------

def status_versions_by_date(staged_orders: DataFrame, status: str = st.PENDING) -> DataFrame:
    """Staged versions with ``status`` per delivery date, repeats included."""
    return (staged_orders.where(st.has_status(status))
            .groupBy("delivery_date")
            .agg(F.count(F.lit(1)).alias("order_count"))
            .select("delivery_date", F.lit(status).alias("status"), "order_count"))


def status_versions_by_customer(staged_orders: DataFrame, status: str = st.PENDING) -> DataFrame:
    """Staged versions with ``status`` per customer, repeats included."""
    return (staged_orders.where(st.has_status(status))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("pending_order_count")))


def status_versions_by_product(staged_items: DataFrame, staged_orders: DataFrame,
                               status: str = st.PENDING) -> DataFrame:
    """Pairs of item versions and order versions with ``status``, per product.

    The pairs are counted without being built: order versions are first
    counted per ``order_id`` (one row per order), each item version is joined
    to its order's count, and the counts are summed per product. The item
    side is shuffled once, as slim (order, product) rows.
    """
    order_side = (staged_orders.where(st.has_status(status) & F.col("order_id").isNotNull())
                  .groupBy("order_id").agg(F.count(F.lit(1)).alias("order_versions")))
    item_side = staged_items.where(F.col("order_id").isNotNull()).select("order_id", "product_id")
    return (item_side.join(order_side, "order_id")
            .groupBy("product_id")
            .agg(F.sum("order_versions").alias("pending_count")))
