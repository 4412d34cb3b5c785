"""Small shop tables built in the tests (all names, addresses and amounts are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopledger.sources.schemas import SCHEMAS
from shopledger.sources.tables import ShopTables


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def shop(spark, categories=(), products=(), customers=(), orders=(), items=()) -> ShopTables:
    return ShopTables(
        categories=frame(spark, "categories", list(categories)),
        products=frame(spark, "products", list(products)),
        customers=frame(spark, "customers", list(customers)),
        orders=frame(spark, "shop_orders", list(orders)),
        items=frame(spark, "order_items", list(items)),
    )


def money(text: str) -> Decimal:
    return Decimal(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
