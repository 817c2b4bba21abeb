"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.versions import latest_order_items

#: Products of one order that are paired in one piece of work.
CHUNK = 256


def products_ordered_together(staged_items: DataFrame, min_orders: int = 2, chunk: int = CHUNK) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold, and their lift.

    The lift says how much more often a pair occurs than if its products were ordered
    independently. Products in fewer orders than ``min_orders`` can't be in such a pair and
    are dropped before pairing. An order with very many products is cut into chunks, and
    every two chunks are paired by themselves, so that no task gets all of its pairs.
    """
    items = latest_order_items(staged_items, ["order_item_id", "order_id", "product_id"])
    held = items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    orders = held.agg(F.count_distinct("order_id").alias("orders"))
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("holding"))
    frequent = per_product.where(F.col("holding") >= min_orders)
    kept = held.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = (kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
             .select("order_id", F.ceil(F.col("products") / chunk).cast("int").alias("chunks")))
    dealt = kept.join(sizes, "order_id").withColumn("own", F.pmod(F.hash("product_id"), F.col("chunks")))
    every = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    left = dealt.select("order_id", F.col("product_id").alias("product_a"), F.col("own").alias("a"), every.alias("b"))
    right = dealt.select("order_id", F.col("product_id").alias("product_b"), F.col("own").alias("b"), every.alias("a"))
    pairs = (left.join(right, ["order_id", "a", "b"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    a = frequent.select(F.col("product_id").alias("product_a"), F.col("holding").alias("orders_a"))
    b = frequent.select(F.col("product_id").alias("product_b"), F.col("holding").alias("orders_b"))
    lift = (F.col("orders_together").cast("double") * F.col("orders")
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return (pairs.join(a, "product_a").join(b, "product_b").join(F.broadcast(orders))
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))
