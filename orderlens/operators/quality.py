"""Data-quality checks that replace database constraints.

Parquet tables enforce no NOT NULL, length, key or reference constraints, so
the rules are checked as Spark jobs. Counting rules run as one aggregate pass
per table (``count_if`` per rule) and are unpivoted into one row per rule,
zero counts included. Reference rules use anti-joins or a flag from a left
join against the parent's distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.time import ntz, seconds_between
from orderlens.operators.versions import latest_orders



def _rule_predicate(column: str, rule: str, limit: int | None) -> Column:
    if rule == "not_null":
        return F.col(column).isNull()
    if rule == "max_length":
        return F.coalesce(F.length(F.col(column)) > F.lit(limit), F.lit(False))
    raise ValueError(f"unknown rule {rule}")


def _count_rules(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One aggregate pass; one output row per rule ``(table_name, column_name, rule, violations)``."""
    aggs = [F.count_if(pred).alias(f"r{i}") for i, (_, _, pred) in enumerate(rules)]
    counts = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit(rule).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations"))
        for i, (col, rule, _) in enumerate(rules)])
    return counts.select(F.inline(entries))


def column_rules(table: str) -> list[tuple[str, str, Column]]:
    """The declared NOT NULL and length rules of ``table`` as predicates."""
    return [(col, rule, _rule_predicate(col, rule, limit))
            for col, rule, limit in schemas.COLUMN_RULES[table]]


def check_columns(customers: DataFrame, products: DataFrame) -> DataFrame:
    """NOT NULL and length violations of the customer and product tables."""
    return (_count_rules(customers, "src_customers", column_rules("src_customers"))
            .unionByName(_count_rules(products, "src_products", column_rules("src_products"))))


def check_primary_key(log: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Key values held by two or more rows, with their row count.

    Grouping treats NULLs as equal, so NULL ``updated_at`` values collide.
    """
    key = key or ["order_id", "updated_at"]
    return (log.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def dangling(child: DataFrame, parent: DataFrame, column: str, parent_key: str,
             child_key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent: ``(child_key, column_name, missing_id)``."""
    parents = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(parents, column, "left_anti")
            .select(child_key, F.lit(column).alias("column_name"), F.col(column).alias("missing_id")))


def check_foreign_key(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Live item rows whose order or product reference has no parent row."""
    return (dangling(items, orders, "order_id", "order_id", "order_item_id")
            .unionByName(dangling(items, products, "product_id", "product_id", "order_item_id")))


def order_item_coverage(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order beside the order id seen on its items (NULL when it has none)."""
    seen = items.where(F.col("order_id").isNotNull()).select("order_id").distinct() \
        .withColumn("item_order_id", F.col("order_id"))
    return orders.select("order_id").join(seen, "order_id", "left") \
        .select("order_id", "item_order_id")


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that no item refers to."""
    return (orders.join(items.where(F.col("order_id").isNotNull()).select("order_id"),
                        "order_id", "left_anti")
            .select("order_id", "customer_id", "delivery_date", "status"))


def _with_parent_flag(child: DataFrame, parent: DataFrame, column: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(column)).where(F.col(column).isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))
    return child.join(keys, column, "left")


def validation_rules(customers: DataFrame, products: DataFrame, orders: DataFrame,
                     items: DataFrame) -> list[tuple[str, DataFrame, list[tuple[str, str, Column]]]]:
    """Every validation rule as ``(table, frame, [(column, rule, violated?)])``."""
    status = F.col("status")
    orders_f = _with_parent_flag(orders, customers, "customer_id", "__has_customer")
    items_f = _with_parent_flag(
        _with_parent_flag(items, orders, "order_id", "__has_order"),
        products, "product_id", "__has_product")
    return [
        ("src_customers", customers, column_rules("src_customers")),
        ("src_products", products, column_rules("src_products")),
        ("src_orders", orders_f, [
            ("status", "domain", status.isNotNull() & ~status.isin(*schemas.ORDER_STATUSES)),
            ("status", "not_null", status.isNull()),
            ("delivery_date", "delivery_rule",
             F.coalesce(F.col("delivery_date") != F.date_add("order_date", schemas.DELIVERY_DAYS),
                        F.lit(False))),
            ("customer_id", "foreign_key",
             F.col("customer_id").isNotNull() & F.col("__has_customer").isNull()),
        ]),
        ("src_order_items", items_f, [
            ("order_id", "foreign_key", F.col("order_id").isNotNull() & F.col("__has_order").isNull()),
            ("product_id", "foreign_key",
             F.col("product_id").isNotNull() & F.col("__has_product").isNull()),
            ("quanity", "range",
             F.col("quanity").isNotNull() & ~F.col("quanity").between(0, 999)),
            ("quanity", "not_null", F.col("quanity").isNull()),
        ]),
    ]


def data_quality_report(violations: DataFrame, rules) -> DataFrame:
    """Violations per rule, zero counts included, from the :func:`violating_rows`."""
    every = [(table, column, rule, 0) for table, _, preds in rules for column, rule, _ in preds]
    keys = ["table_name", "column_name", "rule"]
    none = violations.sparkSession.createDataFrame(
        every, "table_name string, column_name string, rule string, violations bigint")
    found = violations.groupBy(*keys).agg(F.count(F.lit(1)).alias("violations"))
    return none.unionByName(found).groupBy(*keys).agg(F.sum("violations").alias("violations"))


def violating_rows(rules) -> DataFrame:
    """Every violating row with its table, column and rule; the row itself as JSON."""
    out = None
    for table, frame, preds in rules:
        data_cols = [c for c in frame.columns if not c.startswith("__")]
        tagged = F.filter(
            F.array(*[F.when(pred, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
                      for col, rule, pred in preds]),
            lambda x: x.isNotNull())
        part = (frame.select(F.to_json(F.struct(*data_cols)).alias("row"), tagged.alias("hits"))
                .select(F.lit(table).alias("table_name"), F.inline("hits"), "row"))
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_reasons() -> list[tuple[str, Column]]:
    """Reasons a staged item version is invalid, in the order they are checked."""
    return [
        ("null_order", F.col("order_id").isNull()),
        ("null_product", F.col("product_id").isNull()),
        ("null_quantity", F.col("quanity").isNull()),
        ("quantity_range", ~F.col("quanity").between(0, 999)),
        ("no_timestamp", F.col("updated_at").isNull() & F.col("created_at").isNull()),
    ]


def version_reason() -> Column:
    """The first reason a staged item version is invalid, or NULL when it is clean."""
    expr = None
    for reason, pred in quarantine_reasons():
        expr = F.when(pred, F.lit(reason)) if expr is None else expr.when(pred, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def reconcile_staging_with_source(staged_orders: DataFrame, live_orders: DataFrame) -> DataFrame:
    """Orders whose current staged state disagrees with the live table.

    A full outer join on ``order_id`` of two frames that each hold one row per
    order; NULLs compare equal to NULLs.
    """
    cols = ["order_date", "delivery_date", "customer_id", "status", "updated_at"]
    staged = latest_orders(staged_orders, ["order_id"] + cols)
    s = staged.select("order_id", *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("s_in"))
    l = live_orders.select("order_id", *[F.col(c).alias(f"l_{c}") for c in cols],
                           F.lit(True).alias("l_in"))
    same = None
    for c in cols:
        eq = F.col(f"s_{c}").eqNullSafe(F.col(f"l_{c}"))
        same = eq if same is None else same & eq
    finding = (F.when(F.col("s_in").isNull(), F.lit("missing_in_staging"))
               .when(F.col("l_in").isNull(), F.lit("missing_in_source"))
               .when(~same, F.lit("differs")))
    return (s.join(l, "order_id", "full_outer")
            .select("order_id", finding.alias("finding"),
                    F.col("s_status").alias("staged_status"), F.col("l_status").alias("source_status"))
            .where(F.col("finding").isNotNull()))


def derive_delivery_date(orders: DataFrame, days: int = schemas.DELIVERY_DAYS) -> DataFrame:
    """Delivery date as order date plus ``days``, beside the stored one."""
    return orders.select("order_id", "order_date",
                         F.date_add("order_date", days).alias("derived_delivery_date"),
                         F.col("delivery_date").alias("stored_delivery_date"))


def conform_customers(changes: DataFrame, now) -> DataFrame:
    """Shape a customer change batch into the customer table's schema.

    Columns the batch omits take their table defaults (timestamps = ``now``,
    ``*_by`` NULL); explicit NULLs stay NULL; text is neither trimmed nor recased.
    """
    return changes.select(
        F.col("new_customer_id").cast("bigint").alias("customer_id"),
        F.col("customer_name").cast("string"),
        F.col("is_active").cast("boolean"),
        F.col("customer_address").cast("string"),
        ntz(now).alias("updated_at"),
        F.lit(None).cast("bigint").alias("updated_by"),
        ntz(now).alias("created_at"),
        F.lit(None).cast("bigint").alias("created_by"),
    )


def late_versions_by_day(logs: dict[str, DataFrame], late_after_seconds: float = 300.0) -> DataFrame:
    """Per staged log and load day: versions loaded, how many arrived more than
    ``late_after_seconds`` after their ``updated_at``, and the largest lag.

    Used to size the look-back window of the extract. Versions with a NULL
    ``updated_at`` are counted but have no lag.
    """
    out = None
    for name, log in logs.items():
        lag = seconds_between("extract_timestamp", "updated_at")
        part = (log.select(F.to_date("extract_timestamp").alias("load_day"), lag.alias("lag"))
                .groupBy("load_day")
                .agg(F.count(F.lit(1)).alias("versions"),
                     F.count_if(F.col("lag") > late_after_seconds).alias("late_versions"),
                     F.max("lag").alias("max_lag_seconds"))
                .select(F.lit(name).alias("table_name"), "load_day", "versions", "late_versions",
                        "max_lag_seconds"))
        out = part if out is None else out.unionByName(part)
    return out
