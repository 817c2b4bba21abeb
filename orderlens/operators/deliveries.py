"""What is still to be delivered: notes for the drivers and the value of the goods.

Both start from the current open orders and their current items. Items are summed per
product before anything is looked up, so a product on a large share of all lines
is a few rows by the time it meets the product table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.status import is_open
from orderlens.operators.versions import latest_order_items, latest_orders


def _open_orders_and_items(staged_orders: DataFrame, staged_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current open orders, and the current items on them with the order's date and customer."""
    orders = (latest_orders(staged_orders, ["order_id", "delivery_date", "customer_id", "status"])
              .where(is_open()).drop("status"))
    items = latest_order_items(staged_items, ["order_item_id", "order_id", "product_id", "quanity"])
    return orders, orders.join(items, "order_id")


def delivery_notes(staged_orders: DataFrame, staged_items: DataFrame, customers: DataFrame,
                   products: DataFrame) -> DataFrame:
    """One note per delivery date and customer: address, orders and units of each product.

    Every open order is on one note, also without items, a date or a customer. Names and
    addresses are NULL for unknown ids.
    """
    note = ["delivery_date", "customer_id"]
    orders, items = _open_orders_and_items(staged_orders, staged_items)
    lines = (items.groupBy(*note, "product_id").agg(F.coalesce(F.sum("quanity"), F.lit(0)).alias("units"))
             .join(products.select("product_id", "product_name"), "product_id", "left")
             .select(*note, F.struct("product_id", "product_name", "units").alias("line")))
    parts = orders.select(*note, "order_id").unionByName(lines, allowMissingColumns=True)
    notes = parts.groupBy(*note).agg(F.sort_array(F.collect_list("order_id")).alias("order_ids"),
                                     F.sort_array(F.collect_list("line")).alias("lines"))
    return (notes.join(customers.select("customer_id", "customer_name", "customer_address"), "customer_id", "left")
            .select(*note, "customer_name", "customer_address", "order_ids", "lines"))


def open_order_value(staged_orders: DataFrame, staged_items: DataFrame, products: DataFrame) -> DataFrame:
    """Open orders per delivery date and the value of their items at today's prices.

    Items without a quantity or a known product add no value and are counted as unpriced.
    """
    orders, items = _open_orders_and_items(staged_orders, staged_items)
    sold = items.groupBy("delivery_date", "product_id").agg(
        F.sum("quanity").cast("decimal(18,0)").alias("units"), F.count("quanity").alias("counted"),
        F.count(F.lit(1)).alias("all_lines"))
    priced = sold.join(products.select("product_id", "unity_price"), "product_id", "left").select(
        "delivery_date", (F.col("unity_price") * F.col("units")).alias("value"),
        (F.col("all_lines") - F.when(F.col("unity_price").isNotNull(), F.col("counted")).otherwise(0))
        .alias("unpriced"))
    parts = (orders.groupBy("delivery_date").agg(F.count(F.lit(1)).alias("orders"))
             .unionByName(priced, allowMissingColumns=True))
    return parts.groupBy("delivery_date").agg(
        F.sum("orders").alias("open_orders"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("open_value"),
        F.coalesce(F.sum("unpriced"), F.lit(0)).alias("unpriced_lines"))
