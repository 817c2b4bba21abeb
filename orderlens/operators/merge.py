"""Merging change batches into tables without updating in place.

Batches are applied as set operations that give the same result as applying
the changes one at a time in request order:

* for a key touched several times, the *first* change supplies insert-only
  columns (id, creation time, barcode) and the *last* one supplies updatable
  columns; both come from ``min_by``/``max_by`` aggregates, which combine
  partially on the map side, so a key with very many changes is no hot spot;
* the live table is restricted to the keys named in the batch (a semi-join)
  before it is grouped or joined, so a small batch never reshuffles the
  whole table.

The caller writes the result as a new snapshot; the input is never
overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.status import is_open
from orderlens.operators.versions import overlay_newest

CUSTOMER_COLUMNS = [f.name for f in schemas.CUSTOMERS.fields]
PRODUCT_COLUMNS = [f.name for f in schemas.PRODUCTS.fields]
ORDER_COLUMNS = [f.name for f in schemas.ORDERS.fields]
IMAGE_COLUMNS = [f.name for f in schemas.ORDER_IMAGE.fields]


def _first_last_by_name(changes: DataFrame, name: str, fields: list[str]) -> DataFrame:
    order = F.struct("requested_at", "update_id")
    payload = F.struct(*fields)
    return changes.groupBy(name).agg(
        F.min_by(payload, order).alias("first"),
        F.max_by(payload, order).alias("last"),
        F.count(F.lit(1)).alias("changes"))


def _merge_by_name(table: DataFrame, changes: DataFrame, key: str, name: str,
                   fields: list[str], update: dict[str, Column], insert: dict[str, Column],
                   columns: list[str]) -> DataFrame:
    per_name = _first_last_by_name(changes, name, fields)
    touched = table.join(per_name.select(name), name, "left_semi")
    targets = touched.groupBy(name).agg(F.min(key).alias(key))
    matched = per_name.join(targets, name, "inner")
    new = per_name.join(targets, name, "left_anti")
    upd = matched.select(F.col(key), *[expr.alias(f"__new_{c}") for c, expr in update.items()],
                         F.lit(True).alias("__hit"))
    merged = table.join(upd, key, "left").select(*[
        F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
        if c in update else F.col(c) for c in columns])
    inserted = new.select(*[insert[c].alias(c) for c in columns])
    return merged.unionByName(inserted)


def upsert_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge customer changes by exact name.

    A known name (lowest ``customer_id`` if shared) gets the last change's
    address and active flag; an unknown name is inserted with the first
    change's id and time, active unless a later change says otherwise.
    """
    fields = ["new_customer_id", "customer_address", "is_active", "requested_at"]
    update = {
        "is_active": F.col("last.is_active"),
        "customer_address": F.col("last.customer_address"),
        "updated_at": F.col("last.requested_at"),
        "updated_by": F.lit(-1).cast("bigint"),
    }
    insert = {
        "customer_id": F.col("first.new_customer_id"),
        "customer_name": F.col("customer_name"),
        "is_active": F.when(F.col("changes") == 1, F.lit(True)).otherwise(F.col("last.is_active")),
        "customer_address": F.col("last.customer_address"),
        "updated_at": F.col("last.requested_at"),
        "updated_by": F.lit(-1).cast("bigint"),
        "created_at": F.col("first.requested_at"),
        "created_by": F.lit(-1).cast("bigint"),
    }
    return _merge_by_name(customers.select(*CUSTOMER_COLUMNS), changes, "customer_id",
                          "customer_name", fields, update, insert, CUSTOMER_COLUMNS)


def upsert_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge product changes by exact name: price and active flag change,
    the barcode is fixed when the product is inserted."""
    fields = ["new_product_id", "barcode", "unity_price", "is_active", "requested_at"]
    update = {
        "unity_price": F.col("last.unity_price"),
        "is_active": F.col("last.is_active"),
        "updated_at": F.col("last.requested_at"),
        "updated_by": F.lit(-1).cast("bigint"),
    }
    insert = {
        "product_id": F.col("first.new_product_id"),
        "product_name": F.col("product_name"),
        "barcode": F.col("first.barcode"),
        "unity_price": F.col("last.unity_price"),
        "is_active": F.when(F.col("changes") == 1, F.lit(True)).otherwise(F.col("last.is_active")),
        "updated_at": F.col("last.requested_at"),
        "updated_by": F.lit(-1).cast("bigint"),
        "created_at": F.col("first.requested_at"),
        "created_by": F.lit(-1).cast("bigint"),
    }
    return _merge_by_name(products.select(*PRODUCT_COLUMNS), changes, "product_id",
                          "product_name", fields, update, insert, PRODUCT_COLUMNS)


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Which customer stays for each one: ``customer_id`` and ``kept_id``, the lowest id.

    Two customers are the same if their names are equal in upper case without blanks at both
    ends. A name of blanks only is like no other.
    """
    name = F.upper(F.trim("customer_name"))
    # A blank name is replaced by the id, which no trimmed name in this form can be.
    match = F.when(name == "", F.concat(F.lit(" "), F.col("customer_id").cast("string"))).otherwise(name)
    named = customers.select("customer_id", match.alias("match"))
    kept = named.groupBy("match").agg(F.min("customer_id").alias("kept_id"))
    return named.join(kept, "match").select("customer_id", "kept_id")


def pending_orders_of_merged(customers: DataFrame, kept: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Per customer that stays: its name, the customers merged into it, their pending orders.

    Orders are counted per customer before they are added up, so a customer with very many
    orders is reduced first.
    """
    pending = (current_orders.where(F.col("status") == "PENDING").groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("orders")))
    groups = kept.join(pending, "customer_id", "left").groupBy(F.col("kept_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("orders"), F.lit(0)).alias("pending_orders"))
    return groups.join(customers.select("customer_id", "customer_name"), "customer_id").select(
        "customer_id", "customer_name", "customers", "pending_orders")


def apply_order_requests(orders: DataFrame, requests: DataFrame,
                         delivery_days: int = schemas.DELIVERY_DAYS) -> DataFrame:
    """Apply order status requests.

    Per customer and day the latest request applies. If the customer has open
    orders dated that day, the lowest-id one takes the requested status;
    otherwise a new PENDING order due ``delivery_days`` later is opened.
    """
    req = (requests.groupBy("customer_id", "request_date")
           .agg(F.max_by(F.struct("status", "new_order_id", "requested_at"),
                         F.struct("requested_at", "request_id")).alias("r"))
           .select("customer_id", "request_date", "r.*"))
    open_orders = (orders.where(is_open())
                   .join(req.select("customer_id", F.col("request_date").alias("order_date")),
                         ["customer_id", "order_date"], "left_semi")
                   .groupBy("customer_id", F.col("order_date").alias("request_date"))
                   .agg(F.min("order_id").alias("target_id")))
    matched = req.join(open_orders, ["customer_id", "request_date"], "left")
    updates = matched.where(F.col("target_id").isNotNull()).select(
        F.col("target_id").alias("order_id"), F.col("status").alias("__status"),
        F.col("requested_at").alias("__at"), F.lit(True).alias("__hit"))
    changed = orders.select(*ORDER_COLUMNS).join(updates, "order_id", "left").select(*[
        F.when(F.col("__hit"), F.col("__status")).otherwise(F.col("status")).alias("status")
        if c == "status" else
        F.when(F.col("__hit"), F.col("__at")).otherwise(F.col("updated_at")).alias("updated_at")
        if c == "updated_at" else
        F.when(F.col("__hit"), F.lit(-1).cast("bigint")).otherwise(F.col("updated_by")).alias("updated_by")
        if c == "updated_by" else F.col(c)
        for c in ORDER_COLUMNS])
    opened = matched.where(F.col("target_id").isNull()).select(
        F.col("new_order_id").alias("order_id"),
        F.col("request_date").alias("order_date"),
        F.date_add("request_date", delivery_days).alias("delivery_date"),
        "customer_id",
        F.lit("PENDING").alias("status"),
        F.col("requested_at").alias("updated_at"),
        F.lit(-1).cast("bigint").alias("updated_by"),
        F.col("requested_at").alias("created_at"),
        F.lit(-1).cast("bigint").alias("created_by"))
    return changed.unionByName(opened)


# --- change feeds ----------------------------------------------------------------
#
# A feed has one event per ``seq``, sent once or more. The functions below serve the feeds
# of orders and of order items; ``key`` names the column with the row's id.


def first_copies(feed: DataFrame) -> DataFrame:
    """One row per ``seq``: the copy that was received first, whole."""
    rest = [c for c in feed.columns if c != "seq"]
    return (feed.groupBy("seq")
            .agg(F.min_by(F.struct(*rest), F.struct("received_at", *[c for c in rest if c != "received_at"]))
                 .alias("first"))
            .select("seq", "first.*").select(*feed.columns))


def image_columns(feed: DataFrame, key: str) -> list[str]:
    return [name for name in feed.schema["after"].dataType.names if name != key]


def snapshot_state(snapshot: DataFrame, key: str = "order_id",
                   columns: list[str] | None = None) -> DataFrame:
    """Change-feed state of a plain snapshot: no sequence number, nothing deleted."""
    return snapshot.select(key, F.lit(None).cast("bigint").alias("seq"), F.lit(False).alias("deleted"),
                           *[c for c in columns or IMAGE_COLUMNS if c != key])


def feed_state(feed: DataFrame, key: str = "order_id") -> DataFrame:
    """Latest event per row id as state rows; deletes are kept as markers with their ``seq``."""
    last = (first_copies(feed).groupBy(key)
            .agg(F.max_by(F.struct("op", "after"), "seq").alias("e"), F.max("seq").alias("seq")))
    return last.select(key, "seq", (F.col("e.op") == "D").alias("deleted"),
                       *[F.when(F.col("e.op") != "D", F.col(f"e.after.{c}")).alias(c)
                         for c in image_columns(feed, key)])


def fold_changes(state: DataFrame, feed: DataFrame, key: str = "order_id") -> DataFrame:
    """Fold change events into a state; per row id the greatest ``seq`` decides.

    Snapshot rows carry a NULL ``seq`` and lose to any event. Copies of an event are merged
    first, also if they name different rows. Delete markers stay in the state with
    their ``seq``, so a smaller-``seq`` update arriving later cannot revive the
    row. Folding is associative, so the feed may be applied in batches.

    Only rows the feed touches are re-ranked: the rest of the state passes
    through an anti-join (map-side when the touched ids are small enough for
    Spark to broadcast), so a small feed never re-aggregates a large state.
    """
    return overlay_newest(state, feed_state(feed, key), key, "seq", ["deleted"], undated_newest=False)


def live_rows(state: DataFrame) -> DataFrame:
    """Rows of a change-feed state that are not deleted."""
    return state.where(~F.col("deleted")).drop("seq", "deleted")
