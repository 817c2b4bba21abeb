"""Star schema: two dimensions, the order fact, its in-flight filter and four views.

The fact has one row per current order and product, holding the summed
quantity of the order's current items for that product; an order without
current items keeps one row with a NULL product and quantity 0, so the fact
drops no order. Because an order may span several fact rows, the views count
*distinct* orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.status import in_flight
from orderlens.operators.versions import latest_order_items, latest_orders

FACT_COLUMNS = ["order_id", "order_date", "delivery_date", "customer_id", "product_id",
                "status", "quantity", "updated_at"]


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension: one row per customer, values as stored."""
    return customers.select("customer_id", "customer_name", "is_active",
                            "customer_address", "updated_at")


def dim_products(products: DataFrame) -> DataFrame:
    """Product dimension; the price keeps its two decimal places."""
    return products.select("product_id", "product_name", "barcode",
                           F.col("unity_price").cast("decimal(18,2)").alias("unity_price"),
                           "is_active", "updated_at")


def fact_of_current(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order fact of orders and items that are current already."""
    per_product = (items.where(F.col("order_id").isNotNull())
                   .groupBy("order_id", "product_id")
                   .agg(F.sum("quanity").alias("quantity")))
    return (orders.join(per_product, "order_id", "left")
            .select("order_id", "order_date", "delivery_date", "customer_id", "product_id",
                    "status", F.coalesce(F.col("quantity"), F.lit(0)).cast("int").alias("quantity"),
                    "updated_at"))


def fact_orders(staged_orders: DataFrame, staged_items: DataFrame) -> DataFrame:
    """Order fact from the current orders and current items.

    Items are summed per (order, product) before the join, so the join sees
    at most one row per order and product; a product found on a large share of
    all lines is reduced by the partial aggregation first.
    """
    orders = latest_orders(staged_orders, ["order_id", "order_date", "delivery_date",
                                           "customer_id", "status", "updated_at"])
    items = latest_order_items(staged_items, ["order_item_id", "order_id", "product_id", "quanity"])
    return fact_of_current(orders, items)


def filter_in_flight(fact: DataFrame) -> DataFrame:
    """Fact rows of orders that are PENDING or PROCESSING (not REPROCESSING)."""
    return fact.where(in_flight())


def fact_with_customer(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Fact rows with the customer's name; unknown and NULL customers are dropped."""
    return (fact.join(customers_dim.select("customer_id", "customer_name"), "customer_id", "inner")
            .select("order_id", "product_id", "customer_id", "customer_name", "status",
                    "delivery_date", "quantity"))


def open_orders_by_date_status(fact: DataFrame) -> DataFrame:
    """View: in-flight orders per delivery date and status (distinct orders)."""
    return (filter_in_flight(fact).groupBy("delivery_date", "status")
            .agg(F.count_distinct("order_id").alias("order_count")))


def pending_items_by_product(fact: DataFrame) -> DataFrame:
    """View: in-flight units per product (NULL product holds item-less orders)."""
    return (filter_in_flight(fact).groupBy("product_id")
            .agg(F.sum("quantity").cast("bigint").alias("pending_quantity")))


def top3_delivery_dates(fact: DataFrame, k: int = 3) -> DataFrame:
    """View: the ``k`` delivery dates with the most in-flight orders."""
    return (filter_in_flight(fact).groupBy("delivery_date")
            .agg(F.count_distinct("order_id").alias("order_count"))
            .orderBy(F.col("order_count").desc(), F.col("delivery_date").asc_nulls_last())
            .limit(k))


def top3_customers_pending_orders(fact: DataFrame, customers_dim: DataFrame, k: int = 3) -> DataFrame:
    """View: the ``k`` known customers with the most in-flight orders.

    Orders are counted per customer before the dimension join, so the join
    sees one row per customer.
    """
    counts = (filter_in_flight(fact).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count_distinct("order_id").alias("pending_order_count")))
    return (counts.join(customers_dim.select("customer_id", "customer_name"), "customer_id")
            .orderBy(F.col("pending_order_count").desc(), F.col("customer_id").asc())
            .limit(k)
            .select("customer_id", "customer_name", "pending_order_count"))


def delivery_partition(date_col: str = "delivery_date", first_year: int = 2022,
                       last_year: int = 2025) -> F.Column:
    """Partition name for a delivery date: its year in ``[first_year, last_year]``, else 'default'."""
    year = F.year(F.col(date_col))
    return (F.when(year.between(first_year, last_year), year.cast("string"))
            .otherwise(F.lit("default")))
