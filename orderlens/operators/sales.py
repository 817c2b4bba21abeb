"""Sales at the prices that applied when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.time import month_start


def price_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """``product_id``, ``unity_price`` and the time it applied: from ``since`` until before ``until``.

    The product table's price has no start, and the last one no end (NULL). Changes name
    products as in :func:`orderlens.operators.merge.upsert_products`: a known name means the
    lowest id that has it, an unknown one the id given with its first change.
    """
    known = products.join(changes, "product_name", "left_semi").groupBy("product_name").agg(
        F.min("product_id").alias("known_id"))
    added = changes.groupBy("product_name").agg(
        F.min_by("new_product_id", F.struct("requested_at", "update_id")).alias("added_id"))
    ids = added.join(known, "product_name", "left").select(
        "product_name", F.coalesce("known_id", "added_id").alias("product_id"))
    changed = (changes.join(ids, "product_name").groupBy("product_id", F.col("requested_at").alias("since"))
               .agg(F.max_by("unity_price", "update_id").alias("unity_price")))
    first = products.select("product_id", F.lit(None).cast("timestamp_ntz").alias("since"), "unity_price")
    by_time = Window.partitionBy("product_id").orderBy(F.col("since").asc_nulls_first())
    return (first.unionByName(changed).withColumn("until", F.lead("since").over(by_time))
            .select("product_id", "unity_price", "since", "until"))


def product_sales_by_month(items: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """Lines, units and value ordered per month and product, at the price of the moment.

    Prices are laid out by month, so an item meets only those of its own month, and the
    lines of a product that sells all the time are spread over its months.
    """
    sold = items.select("product_id", "quanity", "created_at", month_start("created_at").alias("month"))
    span = sold.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    begin = F.greatest("first_month", month_start("since"))  # NULLs are skipped
    end = F.least("last_month", month_start("until"))
    prices = (price_history(products, changes).join(F.broadcast(span)).where(begin <= end)
              .select("product_id", "unity_price", "since", "until",
                      F.explode(F.sequence(begin, end, F.expr("interval 1 month"))).alias("month")))
    i, p = sold.alias("i"), prices.alias("p")
    at = F.col("i.created_at")
    priced = i.join(p, (F.col("i.product_id") == F.col("p.product_id")) & (F.col("i.month") == F.col("p.month"))
                    & (F.col("p.since").isNull() | (at >= F.col("p.since")))
                    & (F.col("p.until").isNull() | (at < F.col("p.until"))), "left")
    value = F.col("p.unity_price") * F.col("i.quanity").cast("decimal(10,0)")
    return priced.groupBy("i.month", "i.product_id").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.coalesce(F.sum("i.quanity"), F.lit(0)).alias("units"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("value"),
        F.count_if(value.isNull()).alias("unpriced_lines"))
