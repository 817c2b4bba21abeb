"""Approximate answers and samples for very large logs.

* :func:`distinct_customers_by_month` keeps one HyperLogLog sketch per month
  (mergeable across partitions, months and later runs) instead of the set of
  customers.
* :func:`frequent_products` finds products on at least a share of all current
  item lines from per-product counts that combine on the map side.
* :func:`audit_sample` draws a Bernoulli sample from a hash of the key and a
  seed, so the same seed gives the same sample however the data is
  partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.time import month_start


def distinct_customers_by_month(staged_orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per order month.

    The sketch stores exact hash coupons while a month is small, so small
    months come out exact. With ``lg_k=14`` (about 8 KB per month) the
    relative standard error is about 0.8%, so a 5% error bound lies beyond
    six standard errors.
    """
    return (staged_orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy(month_start("order_date").alias("month"))
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))
            .select("month", F.round(F.hll_sketch_estimate("sketch")).cast("bigint")
                    .alias("distinct_customers")))


def frequent_products(current_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the current item lines, with their line counts.

    Counts per product are combined map-side and checkpointed to the shared
    checkpoint folder (one row per product), so the total and the filter
    read them without recomputing the ranking; the total is one scalar,
    then used as a literal filter.
    """
    counts = (current_items.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
              .checkpoint(eager=True))
    total = counts.agg(F.sum("lines").alias("n")).first()["n"] or 0
    return counts.where(F.col("lines") >= F.lit(share * total))


def audit_sample(current_orders: DataFrame, fraction: float, seed: int, key: str = "order_id"
                 ) -> DataFrame:
    """Each row kept independently with probability ``fraction``, reproducibly for a seed."""
    bits = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    uniform = bits.cast("double") / F.lit(float(2 ** 63))
    return current_orders.where(uniform < F.lit(fraction))
