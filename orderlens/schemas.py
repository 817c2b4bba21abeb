"""Declared schemas of the operational, staging and change tables.

Every reader in the library uses these explicit ``StructType`` values instead
of schema inference, so a file with different column types is rejected rather
than silently cast (see :func:`orderlens.sources.tables.read_declared`).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TS = TimestampNTZType()
PRICE = DecimalType(18, 2)


def _fields(*pairs) -> list[StructField]:
    return [StructField(name, dtype, True) for name, dtype in pairs]


AUDIT = _fields(
    ("updated_at", TS),
    ("updated_by", LongType()),
    ("created_at", TS),
    ("created_by", LongType()),
)

CUSTOMERS = StructType(
    _fields(
        ("customer_id", LongType()),
        ("customer_name", StringType()),
        ("is_active", BooleanType()),
        ("customer_address", StringType()),
    )
    + AUDIT
)

PRODUCTS = StructType(
    _fields(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("barcode", StringType()),
        ("unity_price", PRICE),
        ("is_active", BooleanType()),
    )
    + AUDIT
)

ORDERS = StructType(
    _fields(
        ("order_id", LongType()),
        ("order_date", DateType()),
        ("delivery_date", DateType()),
        ("customer_id", LongType()),
        ("status", StringType()),
    )
    + AUDIT
)

ORDER_ITEMS = StructType(
    _fields(
        ("order_item_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quanity", IntegerType()),
    )
    + AUDIT
)


def staged(schema: StructType) -> StructType:
    """The staging form of a source table: its columns plus ``extract_timestamp``."""
    return StructType(list(schema.fields) + [StructField("extract_timestamp", TS, True)])


STAGED_CUSTOMERS = staged(CUSTOMERS)
STAGED_PRODUCTS = staged(PRODUCTS)
STAGED_ORDERS = staged(ORDERS)
STAGED_ORDER_ITEMS = staged(ORDER_ITEMS)

ORDER_IMAGE = StructType(
    _fields(
        ("order_id", LongType()),
        ("order_date", DateType()),
        ("delivery_date", DateType()),
        ("customer_id", LongType()),
        ("status", StringType()),
        ("updated_at", TS),
        ("created_at", TS),
    )
)

ORDER_CHANGE_FEED = StructType(
    _fields(
        ("seq", LongType()),
        ("op", StringType()),
        ("order_id", LongType()),
        ("commit_ts", TS),
        ("received_at", TS),
        ("before", ORDER_IMAGE),
        ("after", ORDER_IMAGE),
    )
)

ORDER_ITEM_IMAGE = StructType(
    _fields(
        ("order_item_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quanity", IntegerType()),
        ("updated_at", TS),
        ("created_at", TS),
    )
)

ORDER_ITEM_CHANGE_FEED = StructType(
    _fields(
        ("seq", LongType()),
        ("op", StringType()),
        ("order_item_id", LongType()),
        ("commit_ts", TS),
        ("received_at", TS),
        ("before", ORDER_ITEM_IMAGE),
        ("after", ORDER_ITEM_IMAGE),
    )
)

CUSTOMER_UPDATES = StructType(
    _fields(
        ("update_id", LongType()),
        ("new_customer_id", LongType()),
        ("customer_name", StringType()),
        ("customer_address", StringType()),
        ("is_active", BooleanType()),
        ("requested_at", TS),
    )
)

PRODUCT_UPDATES = StructType(
    _fields(
        ("update_id", LongType()),
        ("new_product_id", LongType()),
        ("product_name", StringType()),
        ("barcode", StringType()),
        ("unity_price", PRICE),
        ("is_active", BooleanType()),
        ("requested_at", TS),
    )
)

ORDER_REQUESTS = StructType(
    _fields(
        ("request_id", LongType()),
        ("customer_id", LongType()),
        ("request_date", DateType()),
        ("status", StringType()),
        ("new_order_id", LongType()),
        ("requested_at", TS),
    )
)

# Table name -> declared schema, for every table the library reads by name.
DECLARED = {
    "src_customers": CUSTOMERS,
    "src_products": PRODUCTS,
    "src_orders": ORDERS,
    "src_order_items": ORDER_ITEMS,
    "staged_customers": STAGED_CUSTOMERS,
    "staged_products": STAGED_PRODUCTS,
    "staged_orders": STAGED_ORDERS,
    "staged_order_items": STAGED_ORDER_ITEMS,
    "order_change_feed": ORDER_CHANGE_FEED,
    "order_item_change_feed": ORDER_ITEM_CHANGE_FEED,
    "customer_updates": CUSTOMER_UPDATES,
    "product_updates": PRODUCT_UPDATES,
    "order_requests": ORDER_REQUESTS,
}

# Column limits declared by the operational DDL: NOT NULL columns and
# VARCHAR(n) lengths, checked by the quality rules.
COLUMN_RULES = {
    "src_customers": [
        ("customer_name", "not_null", None),
        ("customer_name", "max_length", 500),
        ("is_active", "not_null", None),
        ("customer_address", "max_length", 500),
    ],
    "src_products": [
        ("product_name", "not_null", None),
        ("product_name", "max_length", 500),
        ("barcode", "not_null", None),
        ("barcode", "max_length", 26),
        ("unity_price", "not_null", None),
    ],
}

# Order statuses the operational system writes.
ORDER_STATUSES = ["PENDING", "PROCESSING", "REPROCESSING", "COMPLETED"]

# Days between order date and delivery date in the operational system.
DELIVERY_DAYS = 10
