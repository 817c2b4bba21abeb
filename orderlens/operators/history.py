"""Questions answered from the version history rather than the current state.

* :func:`daily_open_orders_history`: open and pending orders at the end of
  every day of a range, without a day-by-order cross product: each order
  contributes +1/-1 events on the days its state changes, and a running sum
  over the (small) calendar turns them into daily counts.
* :func:`status_transitions`: how orders move between statuses.
* :func:`order_fulfilment_time` and :func:`fulfilment_time_quantiles`:
  creation-to-completion times.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.status import PENDING
from orderlens.functions.time import hours_between, month_start
from orderlens.functions.versions import ITEM_VERSION_ORDER, ORDER_VERSION_ORDER
from orderlens.operators.versions import newest_per_key


def calendar(spark: SparkSession, first_day, last_day) -> DataFrame:
    """One row per day from ``first_day`` to ``last_day`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date"),
        F.expr("INTERVAL 1 DAY"))).alias("day"))


def daily_open_orders_history(spark: SparkSession, staged_orders: DataFrame,
                              first_day, last_day) -> DataFrame:
    """Open and pending orders at the end of each day in ``[first_day, last_day]``.

    Versions with NULL ``updated_at`` are ignored (their time is unknown). For
    each order and day the day's newest version is the state at day end; it
    holds until the order's next changed day. Each state contributes +1 on
    its first day and -1 on the next change day; states that began before the
    range are carried in on its first day.
    """
    first = F.lit(str(first_day)).cast("date")
    last = F.lit(str(last_day)).cast("date")
    after = _dt.date.fromisoformat(str(last_day)) + _dt.timedelta(days=1)
    versions = (staged_orders.where(F.col("updated_at") < F.lit(str(after)).cast("timestamp_ntz"))
                .select("order_id", "updated_at", "extract_timestamp", "status", "delivery_date",
                        "customer_id", F.to_date("updated_at").alias("day")))
    day_end = newest_per_key(versions, ["order_id", "day"], "updated_at", ORDER_VERSION_ORDER)
    states = day_end.select(
        "day",
        F.lead("day").over(Window.partitionBy("order_id").orderBy("day")).alias("until"),
        F.coalesce(F.col("status") != "COMPLETED", F.lit(False)).cast("int").alias("open"),
        F.coalesce(F.col("status") == "PENDING", F.lit(False)).cast("int").alias("pending"))
    events = states.select(F.inline(F.array(
        F.struct(F.col("day").alias("day"), F.col("open").alias("open"),
                 F.col("pending").alias("pending")),
        F.struct(F.col("until").alias("day"), (-F.col("open")).alias("open"),
                 (-F.col("pending")).alias("pending")))))
    deltas = (events.where(F.col("day").isNotNull() & (F.col("day") <= last))
              .withColumn("day", F.greatest(F.col("day"), first))
              .groupBy("day").agg(F.sum("open").alias("d_open"), F.sum("pending").alias("d_pending")))
    # The calendar has one row per day of the range, so this running sum is
    # bounded by the range, not by the data.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar(spark, first_day, last_day).join(deltas, "day", "left")
            .select("day",
                    F.sum(F.coalesce("d_open", F.lit(0))).over(running).cast("bigint").alias("open_orders"),
                    F.sum(F.coalesce("d_pending", F.lit(0))).over(running).cast("bigint")
                    .alias("pending_orders")))


def status_transitions(staged_orders: DataFrame) -> DataFrame:
    """Counts of consecutive status changes per (from_status, to_status).

    Per order, distinct (``updated_at``, status) pairs are ordered by time and
    then status (NULL first); consecutive pairs whose statuses differ
    (null-safe) are transitions.
    """
    pairs = (staged_orders.where(F.col("updated_at").isNotNull())
             .select("order_id", "updated_at", "status").distinct())
    w = Window.partitionBy("order_id").orderBy(F.col("updated_at").asc(),
                                               F.col("status").asc_nulls_first())
    steps = pairs.select("status", F.lag("status").over(w).alias("from_status"),
                         F.row_number().over(w).alias("n"))
    return (steps.where((F.col("n") > 1) & ~F.col("from_status").eqNullSafe(F.col("status")))
            .groupBy("from_status", F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def order_fulfilment_time(staged_orders: DataFrame) -> DataFrame:
    """Per completed order: creation time, first COMPLETED time and hours between."""
    per_order = staged_orders.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "COMPLETED", F.col("updated_at"))).alias("completed_at"),
        F.min("created_at").alias("created_at"))
    return (per_order.where(F.col("completed_at").isNotNull())
            .select("order_id", "created_at", "completed_at",
                    hours_between("completed_at", "created_at").alias("hours_to_complete")))


def on_time_delivery_report(staged_orders: DataFrame) -> DataFrame:
    """Per delivery month: orders completed by their delivery date, late, or not at all.

    An order counts as completed when it first was, even if it was reopened later; its
    delivery date is that of its newest version. Both come from one aggregate per order.
    Orders without a delivery date are left out.
    """
    newest = F.max(F.struct(F.col("updated_at").isNull(), "updated_at", "extract_timestamp",
                            "status", "delivery_date", "customer_id"))
    completed = F.min(F.when(F.col("status") == "COMPLETED", F.col("updated_at")))
    per_order = (staged_orders.groupBy("order_id")
                 .agg(newest.alias("newest"), completed.alias("completed_at"))
                 .select(F.col("newest.delivery_date").alias("delivery_date"),
                         F.datediff("completed_at", "newest.delivery_date").alias("days_late"))
                 .where(F.col("delivery_date").isNotNull()))
    late = F.col("days_late") > 0
    return (per_order.groupBy(month_start("delivery_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("due"),
                 F.count_if(F.col("days_late") <= 0).alias("on_time"),
                 F.count_if(late).alias("late"),
                 F.count_if(F.col("days_late").isNull()).alias("not_completed"),
                 F.avg(F.when(late, F.col("days_late"))).alias("mean_days_late"))
            .select("month", "due", "on_time", "late", "not_completed",
                    (F.col("on_time") / F.col("due")).alias("on_time_share"), "mean_days_late"))


def fulfilment_time_quantiles(fulfilment: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of hours to complete per month of completion.

    ``percentile_approx`` keeps a bounded quantile summary per month that
    merges across partitions; its rank error is at most ``1/accuracy`` of the
    month's count.
    """
    q = F.percentile_approx("hours_to_complete", [0.5, 0.9, 0.99], accuracy)
    return (fulfilment.where(F.col("created_at").isNotNull())
            .groupBy(month_start("completed_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# Age buckets of open orders, in days since creation: (label, lowest age).
AGE_BUCKETS = [("0-2", 0), ("3-6", 3), ("7-13", 7), ("14-29", 14), ("30+", 30)]


def order_aging(current_orders: DataFrame, as_of_date) -> DataFrame:
    """Open current orders per age bucket (days from creation to ``as_of_date``) and status.

    Orders created after ``as_of_date`` are left out; a NULL creation time
    falls in the ``unknown`` bucket.
    """
    day = F.lit(str(as_of_date)).cast("date")
    age = F.datediff(day, F.to_date("created_at"))
    bucket = F.lit("unknown")
    for label, low in AGE_BUCKETS:
        bucket = F.when(age >= low, F.lit(label)).otherwise(bucket)
    return (current_orders.where((F.col("status") != "COMPLETED")
                                 & (F.col("created_at").isNull() | (age >= 0)))
            .groupBy(F.when(F.col("created_at").isNull(), F.lit("unknown")).otherwise(bucket)
                     .alias("age_bucket"), "status")
            .agg(F.count(F.lit(1)).alias("order_count")))


def status_durations(staged_orders: DataFrame) -> DataFrame:
    """Hours orders spend in each status, from consecutive distinct versions.

    Per order the distinct (``updated_at``, status) pairs are ordered as in
    :func:`status_transitions`; each pair's status accrues the time until the
    next pair. The last state of an order is still running and does not
    count. One row per status: orders that spent time in it, total and
    average hours per such order.
    """
    pairs = (staged_orders.where(F.col("updated_at").isNotNull())
             .select("order_id", "updated_at", "status").distinct())
    w = Window.partitionBy("order_id").orderBy(F.col("updated_at").asc(),
                                               F.col("status").asc_nulls_first())
    spans = (pairs.select("order_id", "status", "updated_at",
                          F.lead("updated_at").over(w).alias("until"))
             .where(F.col("until") > F.col("updated_at"))
             .select("order_id", "status", hours_between("until", "updated_at").alias("hours")))
    per_order = spans.groupBy("status", "order_id").agg(F.sum("hours").alias("hours"))
    return (per_order.groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("hours").alias("total_hours"))
            .withColumn("avg_hours", F.col("total_hours") / F.col("orders")))


def customer_reorder_interval(current_orders: DataFrame) -> DataFrame:
    """Per customer: orders, distinct order days, mean days between consecutive
    order days, and the last order day.

    Orders are first reduced to distinct (customer, day) pairs, so the
    per-customer window holds at most one row per calendar day, however many
    orders a large customer places. Customers with one order day have a NULL
    mean; NULL customers and dates are left out.
    """
    known = current_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_day = known.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = per_day.select("customer_id", "order_date", "n",
                          F.datediff("order_date", F.lag("order_date").over(w)).alias("gap"))
    return gaps.groupBy("customer_id").agg(
        F.sum("n").alias("orders"),
        F.count(F.lit(1)).alias("order_days"),
        F.avg("gap").alias("mean_days_between"),
        F.max("order_date").alias("last_order_date"))


def order_state_history(staged_orders: DataFrame) -> DataFrame:
    """Every state that an order was in, with its start and end (NULL for the present one).

    A state is a run of versions with the same customer, delivery date and status. Undated
    versions are ignored; of several at one moment the usual version order picks one. At any
    moment ``t`` the rows with ``valid_from <= t`` and ``valid_to > t`` or NULL hold each
    order once, as it stood then.
    """
    state = F.struct("customer_id", "delivery_date", "status")
    order = Window.partitionBy("order_id").orderBy("updated_at", F.struct(
        "extract_timestamp", "status", "delivery_date", "customer_id"))
    last = F.lead("updated_at").over(order).eqNullSafe(F.col("updated_at"))
    by_time = Window.partitionBy("order_id").orderBy("updated_at")
    # All windows share one shuffle by order.
    return (staged_orders.where(F.col("updated_at").isNotNull())
            .select("order_id", "updated_at", "extract_timestamp", "status", "delivery_date", "customer_id")
            .withColumn("replaced", last).where("not replaced")
            .withColumn("state", state).withColumn("before", F.lag("state").over(by_time))
            .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("state")))
            .select("order_id", "state.*", F.col("updated_at").alias("valid_from"),
                    F.lead("updated_at").over(by_time).alias("valid_to")))


def _daily_intervals(log: DataFrame, key: str, ties: list[str], last_day: Column) -> DataFrame:
    """State of each ``key`` at the end of days: valid from day ``start`` up to before ``end``."""
    dated = log.where(F.col("updated_at").cast("date") <= last_day).withColumn(
        "start", F.col("updated_at").cast("date"))
    of_day = newest_per_key(dated, [key, "start"], "updated_at", ties)
    after = F.lead("start").over(Window.partitionBy(key).orderBy("start"))
    return of_day.withColumn("end", F.coalesce(after, F.date_add(last_day, 1)))


def product_pending_backlog_history(staged_orders: DataFrame, staged_items: DataFrame,
                                    first_day, last_day) -> DataFrame:
    """Pending lines and units per product at the end of each day of a range.

    An item is pending while its own interval on an order overlaps an interval in which that
    order is pending. Each overlap adds its line on its first day and takes it back after its
    last one; the sums so far are the backlog. So an order that stays pending for a year costs
    two rows, not one for each day, until the days are filled in per product.
    """
    first, last = (F.lit(str(day)).cast("date") for day in (first_day, last_day))
    orders = _daily_intervals(staged_orders.select("order_id", "updated_at", "extract_timestamp", "status",
                                                   "delivery_date", "customer_id"),
                              "order_id", ORDER_VERSION_ORDER, last).where(F.col("status") == PENDING)
    items = _daily_intervals(staged_items.select("order_item_id", "updated_at", "extract_timestamp",
                                                 "product_id", "order_id", "quanity"),
                             "order_item_id", ITEM_VERSION_ORDER, last)
    spans = items.alias("i").join(orders.alias("o"), "order_id").select(
        "product_id", F.coalesce("quanity", F.lit(0)).cast("long").alias("units"),
        F.greatest("i.start", "o.start", first).alias("start"), F.least("i.end", "o.end").alias("end"))
    turns = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("sign")),
                    F.struct(F.col("end").alias("day"), F.lit(-1).alias("sign")))
    changes = (spans.where("start < end").select("product_id", "units", F.inline(turns))
               .groupBy("product_id", "day")
               .agg(F.sum("sign").alias("lines"), F.sum(F.col("units") * F.col("sign")).alias("units")))
    by_day = Window.partitionBy("product_id").orderBy("day")
    levels = changes.select(
        "product_id", F.sum("units").over(by_day).alias("pending_units"),
        F.sum("lines").over(by_day).alias("pending_lines"), "day",
        F.date_sub(F.coalesce(F.lead("day").over(by_day), F.date_add(last, 1)), 1).alias("until"))
    return levels.where((F.col("pending_lines") > 0) & (F.col("day") <= last)).select(
        F.explode(F.sequence("day", "until")).alias("day"), "product_id", "pending_units", "pending_lines")
