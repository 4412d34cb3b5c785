"""Price backfill, integrity audits and data-quality views.

Parquet tables do not enforce keys, NOT NULL or checks, so the shop's
constraints are audited instead.  Every audit returns ``table_name, rule,
row_key`` with one row per violation.  Each table is scanned once per audit;
membership tests against a parent table broadcast the parent's key set when
it is proven small and otherwise shuffle-join (anti joins on the child's
reference, which adaptive execution splits when one value is hot).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.joins import broadcast_if_small
from shopledger.functions.money import line_value, money_sum
from shopledger.sources.tables import unique_customers, unique_lines, unique_orders

AUDIT_COLUMNS = ("table_name", "rule", "row_key")

# Required (NOT NULL) columns of each table, id column first.
REQUIRED_COLUMNS = {
    "categories": ("category_id", "name"),
    "products": ("product_id", "name", "price", "stock"),
    "customers": ("customer_id", "first_name", "last_name", "email"),
    "shop_orders": ("order_id",),
    "order_items": ("order_item_id", "quantity", "price"),
}

# Columns that must hold distinct values.
UNIQUE_COLUMNS = (
    ("categories", "category_id"),
    ("products", "product_id"),
    ("customers", "customer_id"),
    ("customers", "email"),
    ("shop_orders", "order_id"),
    ("order_items", "order_item_id"),
)


def _tables(categories, products, customers, orders, items) -> dict[str, DataFrame]:
    return {"categories": categories, "products": products, "customers": customers,
            "shop_orders": orders, "order_items": items}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def backfilled_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with ``previous_price`` (as stored) and ``price`` (after the backfill)."""
    catalog = broadcast_if_small(products.select("product_id", F.col("price").alias("_catalog_price")))
    return (unique_lines(items).join(catalog, "product_id", "left")
            .select("order_item_id", "order_id", "product_id", "quantity",
                    F.col("price").alias("previous_price"),
                    F.coalesce("price", "_catalog_price").cast("decimal(10,2)").alias("price")))


def backfill_item_prices(items: DataFrame, products: DataFrame) -> DataFrame:
    """Fills NULL line prices from the current catalog; recorded prices stay.

    A line whose product is unknown or NULL keeps a NULL price.  Running it
    on its own output changes nothing.
    """
    return backfilled_lines(items, products).drop("previous_price")


def count_null_prices(items: DataFrame) -> DataFrame:
    """One row: distinct order lines whose price is NULL."""
    return items.where(F.col("price").isNull()).agg(
        F.countDistinct("order_item_id").alias("null_prices"))


def check_price_non_negative(items: DataFrame) -> DataFrame:
    return (items.where(F.col("price") < 0).select("order_item_id").distinct()
            .select(F.lit("order_items").alias("table_name"), F.lit("price_non_negative").alias("rule"),
                    F.col("order_item_id").cast("string").alias("row_key")))


def check_not_null(categories, products, customers, orders, items) -> DataFrame:
    """One row per row and required column holding NULL, in one scan per table."""
    frames = []
    for name, df in _tables(categories, products, customers, orders, items).items():
        columns = REQUIRED_COLUMNS[name]
        key = columns[0]
        broken = F.array_compact(F.array(*[
            F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in columns]))
        frames.append(
            df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))
            .select(F.lit(name).alias("table_name"), F.explode(broken).alias("rule"),
                    F.col(key).cast("string").alias("row_key")))
    return _union(frames).distinct()


def check_unique(categories, products, customers, orders, items) -> DataFrame:
    """One row per non-NULL value occurring in two or more rows of its table."""
    tables = _tables(categories, products, customers, orders, items)
    frames = [
        tables[name].where(F.col(column).isNotNull()).groupBy(column).count()
        .where(F.col("count") > 1)
        .select(F.lit(name).alias("table_name"), F.lit(f"unique:{column}").alias("rule"),
                F.col(column).cast("string").alias("row_key"))
        for name, column in UNIQUE_COLUMNS]
    return _union(frames)


def _orphans(child: DataFrame, child_key: str, ref: str, parent: DataFrame, parent_key: str,
             table: str) -> DataFrame:
    # Repeated parents do no harm here; looking for them would hold a whole file's keys in one task.
    parents = broadcast_if_small(parent.select(F.col(parent_key).alias(ref)), bound_by=parent)
    return (child.where(F.col(ref).isNotNull()).select(child_key, ref)
            .join(parents, ref, "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(f"fk:{ref}").alias("rule"),
                    F.col(child_key).cast("string").alias("row_key")))


def check_foreign_keys(categories, products, customers, orders, items) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row.

    Repeated rows are removed among the few orphans, not among all children.
    """
    return _union([
        _orphans(products, "product_id", "category_id", categories, "category_id", "products"),
        _orphans(orders, "order_id", "customer_id", customers, "customer_id", "shop_orders"),
        _orphans(items, "order_item_id", "order_id", orders, "order_id", "order_items"),
        _orphans(items, "order_item_id", "product_id", products, "product_id", "order_items"),
    ]).distinct()


def _broken_rows(name: str, df: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """All rules that single rows of table ``name`` break, found in one scan.

    ``parents``: for each reference its parent table and key.
    """
    key = REQUIRED_COLUMNS[name][0]
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED_COLUMNS[name]]
    columns = {key, *REQUIRED_COLUMNS[name], *parents}
    if name == "order_items":
        rules.append(F.when(F.col("price") < 0, F.lit("price_non_negative")))
        columns.add("price")
    rows = df.select(*sorted(columns))
    for ref, (parent, parent_key) in parents.items():
        known = parent.select(F.col(parent_key).alias(ref)).distinct().withColumn(f"_known_{ref}", F.lit(True))
        rows = rows.join(broadcast_if_small(known, bound_by=parent), ref, "left")
        rules.append(F.when(F.col(ref).isNotNull() & F.col(f"_known_{ref}").isNull(), F.lit(f"fk:{ref}")))
    broken = reduce(lambda a, b: a | b, [rule.isNotNull() for rule in rules])
    return rows.where(broken).select(F.lit(name).alias("table_name"), F.explode(F.array_compact(F.array(*rules))).alias("rule"),
                       F.col(key).cast("string").alias("row_key"))


def integrity_audit(categories, products, customers, orders, items) -> DataFrame:
    """Every rule violation across the shop tables, each once."""
    parents = {"products": {"category_id": (categories, "category_id")},
               "shop_orders": {"customer_id": (customers, "customer_id")},
               "order_items": {"order_id": (orders, "order_id"), "product_id": (products, "product_id")}}
    tables = _tables(categories, products, customers, orders, items)
    return _union([
        *[_broken_rows(name, df, parents.get(name, {})) for name, df in tables.items()],
        check_unique(categories, products, customers, orders, items),
    ]).distinct()


def lines_with_status(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines, repeated rows once, with ``status``: unknown_order, unknown_product, null_price,
    negative_price or clean."""
    order_ids = broadcast_if_small(orders.select("order_id").distinct()
                                   .withColumn("_order_known", F.lit(True)), bound_by=orders)
    product_ids = broadcast_if_small(products.select("product_id")
                                     .withColumn("_product_known", F.lit(True)))
    status = (F.when(F.col("order_id").isNotNull() & F.col("_order_known").isNull(), "unknown_order")
              .when(F.col("product_id").isNotNull() & F.col("_product_known").isNull(), "unknown_product")
              .when(F.col("price").isNull(), "null_price")
              .when(F.col("price") < 0, "negative_price")
              .otherwise("clean"))
    return (unique_lines(items).join(order_ids, "order_id", "left").join(product_ids, "product_id", "left")
            .select(*items.columns, status.alias("status")))


def clean_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The status of each line."""
    return lines_with_status(items, orders, products).select("order_item_id", "status")


def _drifted_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with a price other than their product's ``current_price``, repeated rows once.

    Rows are compared first: only lines that differ are shuffled to remove repeats.
    """
    catalog = broadcast_if_small(products.select("product_id", F.col("price").alias("current_price")))
    return unique_lines(items.where(F.col("price").isNotNull()).join(catalog, "product_id")
                        .where(F.col("price") != F.col("current_price")))


def price_drift(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose price paid differs from the product's current catalog price."""
    return _drifted_lines(items, products).select(
        "order_item_id", "product_id", F.col("price").alias("sale_price"), "current_price",
        (F.col("current_price") - F.col("price")).cast("decimal(11,2)").alias("difference"))


def refund_exposure(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, the lines sold below its current catalog price: their number, units and turnover."""
    cheaper = _drifted_lines(items, products).where(F.col("price") < F.col("current_price"))
    return cheaper.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units_sold"),
        money_sum(line_value()).alias("turnover"))


def empty_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that no order line names."""
    return (unique_orders(orders)
            .join(items.where(F.col("order_id").isNotNull()).select("order_id").distinct(),
                  "order_id", "left_anti")
            .select("order_id", "customer_id", "order_date"))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = broadcast_if_small(orders.where(F.col("customer_id").isNotNull())
                                .select("customer_id").distinct(), bound_by=orders)
    return unique_customers(customers).join(buyers, "customer_id", "left_anti").select("customer_id", "email")


def unsold_products(products: DataFrame, items: DataFrame) -> DataFrame:
    sold = items.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return products.join(sold, "product_id", "left_anti").select("product_id", "name", "price", "stock")


def price_migration_report(backfilled: DataFrame) -> DataFrame:
    """Counts of a backfill from ``backfilled_lines``: lines, NULLs before and after, fills, negatives."""
    return backfilled.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("previous_price").isNull()).alias("null_before"),
        F.count_if(F.col("previous_price").isNull() & F.col("price").isNotNull()).alias("filled"),
        F.count_if(F.col("price").isNull()).alias("null_after"),
        F.count_if(F.col("price") < 0).alias("negative_prices"))
