"""Declared schemas of the shop tables and of the request tables.

Every reader in the package reads with these schemas instead of inferring
them, so a file whose columns or types drift is refused up front.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("stock", T.IntegerType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("role", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", MONEY),
])

REQUEST_ITEM = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("items", T.ArrayType(REQUEST_ITEM)),
    T.StructField("received_at", T.TimestampNTZType()),
])

SIGNUPS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CATEGORY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

ERASURE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CANCELLATION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_requests": ORDER_REQUESTS,
    "signups": SIGNUPS,
    "category_requests": CATEGORY_REQUESTS,
    "erasure_requests": ERASURE_REQUESTS,
    "cancellation_requests": CANCELLATION_REQUESTS,
    "request_log": REQUEST_LOG,
}

# The five stored shop tables, parents before children.
SHOP_TABLES = ("categories", "products", "customers", "shop_orders", "order_items")

# Id column of each stored table.
KEYS = {
    "categories": "category_id",
    "products": "product_id",
    "customers": "customer_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
}
