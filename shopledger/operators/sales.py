"""Sales reports from the prices stored on order lines.

All reports share one base: the order lines whose order exists, joined with
that order's customer and date (``counted_lines``).  Lines and orders are both
hash-partitioned by ``order_id`` once; removing repeated rows, the join and
any grouping that starts with ``order_id`` then run without another exchange.
Each report first aggregates per order (or per order and product) inside
those partitions, and only the much smaller per-order rows are shuffled to
the report's own key, with map-side partial aggregation, so a customer or a
product holding a large share of the lines never lands whole in one task.
Dimension tables are joined after aggregating.

Revenue always uses the price stored on the line at the time of sale; the
current catalog price is never read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopledger.functions.joins import broadcast_if_small
from shopledger.functions.money import line_value, money_sum, ratio_to_cents
from shopledger.sources.tables import lines_by_order, unique_customers, unique_lines, unique_orders


def counted_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct lines whose order exists, with the order's customer_id and order_date."""
    lines = lines_by_order(items).select("order_item_id", "order_id", "product_id", "quantity", "price")
    heads = unique_orders(orders).select("order_id", "customer_id", "order_date")
    return lines.join(heads, "order_id")


def lines_of_selected(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``counted_lines`` for ``orders`` that are a small part of all orders, such as the recent ones.

    When their number is proven small they are sent to the lines, so that only
    the lines of these orders are shuffled.
    """
    heads = broadcast_if_small(unique_orders(orders).select("order_id", "customer_id", "order_date"),
                               bound_by=orders)
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "price").join(heads, "order_id")
    return lines_by_order(lines)


def _per_order_product(lines: DataFrame) -> DataFrame:
    """Lines summed per (order, product); grouping starts at order_id, so no shuffle."""
    return (lines.where(F.col("product_id").isNotNull())
            .groupBy("order_id", "product_id", "order_date", "customer_id")
            .agg(F.sum("quantity").alias("units"),
                 F.sum(line_value()).alias("turnover")))


def _by_turnover(order_col: str = "product_id") -> list[Column]:
    return [F.desc_nulls_first("turnover"), F.asc(order_col)]


def customer_stats(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Purchasing profile per customer with at least one counted line."""
    per_order = (counted_lines(orders, items)
                 .where(F.col("customer_id").isNotNull())
                 .groupBy("order_id", "customer_id", "order_date")
                 .agg(F.sum("quantity").alias("items"), F.sum(line_value()).alias("spent")))
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("items").alias("total_items"),
        money_sum(F.col("spent")).alias("total_spent"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    people = unique_customers(customers).select("customer_id", "first_name", "last_name", "email")
    return (per_customer.join(people, "customer_id")
            .select("customer_id", "first_name", "last_name", "email", "order_count",
                    "total_items", "total_spent",
                    ratio_to_cents(F.col("total_spent"), F.col("order_count")).alias("avg_order_value"),
                    "first_order_date", "last_order_date"))


def product_totals(lines: DataFrame, with_dates: bool = True) -> DataFrame:
    """Orders, units and turnover per product over ``counted_lines``, by default with the first and last date."""
    pairs = _per_order_product(lines)
    aggs = [F.count(F.lit(1)).alias("order_count"),
            F.sum("units").alias("units_sold"),
            money_sum(F.col("turnover")).alias("turnover")]
    if with_dates:
        aggs += [F.min("order_date").alias("first_sold_date"), F.max("order_date").alias("last_sold_date")]
    return pairs.groupBy("product_id").agg(*aggs)


def product_stats(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sales profile per product sold, by current product name."""
    totals = product_totals(counted_lines(orders, items))
    names = products.select("product_id", F.col("name").alias("product_name"))
    return (totals.join(names, "product_id")
            .select("product_id", "product_name", "order_count", "units_sold", "turnover",
                    ratio_to_cents(F.col("turnover"), F.col("units_sold")).alias("avg_unit_price"),
                    "first_sold_date", "last_sold_date"))


def ranked_all(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` with a 1-based ``rank`` (bigint) in ``order``, without bringing all rows into one task.

    The rows are range-sorted and checkpointed with their partition number;
    each partition is numbered on its own and shifted by the row counts of the
    partitions before it (a table with one row per partition).
    """
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order)
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn("rank", F.col("_offset") + F.row_number().over(inside))
            .drop("_part", "_offset"))


# Above this many rows a top-k is ranked by a distributed sort instead of
# per-task top-k lists merged in one task.
TOP_K_IN_MEMORY = 10_000


def ranked_top(df: DataFrame, order: list[Column], k: int, in_memory: int = TOP_K_IN_MEMORY) -> DataFrame:
    """First ``k`` rows of ``df`` in ``order``, with a 1-based ``rank``.

    For small ``k`` the sort and limit run as a per-partition top-k merged at
    the end, so only ``k`` rows per task ever meet in one place.  For large
    ``k`` all rows are ranked.
    """
    if k <= in_memory:
        top = df.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked_all(df, order).where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def top_products(products: DataFrame, orders: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest turnover; ``n`` outside 1..10 is reset to 10."""
    n = n if 1 <= n <= 10 else 10
    stats = product_stats(products, orders, items)
    return ranked_top(stats, _by_turnover(), n).select(
        "rank", "product_id", "product_name", "order_count", "units_sold", "turnover", "avg_unit_price")


def recent_days(n: int) -> int:
    """``n``, or 30 if it is outside 1..90."""
    return n if 1 <= n <= 90 else 30


def recent_sales(products: DataFrame, orders: DataFrame, items: DataFrame, n: int = 30,
                 as_of: dt.date | None = None) -> DataFrame:
    """Per product sales over orders dated on or after ``as_of`` minus ``n`` days.

    ``n`` outside 1..90 is reset to 30.  There is no upper bound, so orders
    dated after ``as_of`` count too.  The date filter reaches the Parquet scan.
    """
    reference = F.lit(as_of) if as_of is not None else F.current_date()
    recent = orders.where(F.col("order_date") >= F.date_sub(reference, recent_days(n)))
    totals = product_totals(lines_of_selected(recent, items), with_dates=False)
    names = products.select("product_id", F.col("name").alias("product_name"))
    return totals.join(names, "product_id").select(
        "product_id", "product_name", "order_count", "units_sold", "turnover")


def _known_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """product_id → category_id for products whose category exists."""
    known = broadcast_if_small(categories.select("category_id").distinct(), bound_by=categories)
    return products.select("product_id", "category_id").join(known, "category_id", "left_semi")


def category_sales(categories: DataFrame, products: DataFrame, orders: DataFrame,
                   items: DataFrame) -> DataFrame:
    """Orders, products sold, units and turnover per existing category.

    An order counts once per category: at its first product there.  That is
    settled among the lines of one order, so the lines are read and shuffled once.
    """
    product_category = broadcast_if_small(_known_category(products, categories), bound_by=products)
    first = F.row_number().over(Window.partitionBy("order_id", "category_id").orderBy("product_id")) == 1
    per_product = (_per_order_product(counted_lines(orders, items))
                   .join(product_category, "product_id")
                   .withColumn("new_order", F.when(first, 1).otherwise(0))
                   .groupBy("category_id", "product_id")
                   .agg(F.sum("new_order").alias("orders"), F.sum("units").alias("units"),
                        F.sum("turnover").alias("turnover")))
    per_category = per_product.groupBy("category_id").agg(
        F.sum("orders").alias("order_count"),
        F.count(F.lit(1)).alias("product_count"),
        F.sum("units").alias("units_sold"),
        money_sum(F.col("turnover")).alias("turnover"))
    names = categories.select("category_id", F.col("name").alias("category_name"))
    return (per_category.join(names, "category_id")
            .select("category_id", "category_name", "order_count", "product_count",
                    "units_sold", "turnover"))


def _order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per existing order: customer, date, line count, units and turnover (orders without lines kept)."""
    per_order = (lines_by_order(items)
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum("quantity").alias("units"),
                      F.sum(line_value()).alias("turnover")))
    heads = unique_orders(orders).select("order_id", "customer_id", "order_date")
    return heads.join(per_order, "order_id", "left")


def monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, buyers, units and turnover per calendar month of the order date."""
    per_order = (_order_totals(orders.where(F.col("order_date").isNotNull()), items)
                 .where(F.col("lines").isNotNull())
                 .withColumn("month", F.trunc("order_date", "month")))
    return per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.countDistinct("customer_id").alias("customer_count"),
        F.sum("units").alias("units_sold"),
        money_sum(F.col("turnover")).alias("turnover"))


def daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders placed, orders with lines, units and turnover per order date."""
    per_order = _order_totals(orders.where(F.col("order_date").isNotNull()), items)
    return per_order.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders_placed"),
        F.count("lines").alias("orders_with_lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_sold"),
        money_sum(F.col("turnover")).alias("turnover"))


def top_customers(customers: DataFrame, orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total spend."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    stats = customer_stats(customers, orders, items)
    order = [F.desc_nulls_first("total_spent"), F.asc("customer_id")]
    return ranked_top(stats, order, k).select(
        "rank", "customer_id", "email", "order_count", "total_items", "total_spent", "avg_order_value")


def top_products_per_category(categories: DataFrame, products: DataFrame, orders: DataFrame,
                              items: DataFrame, k: int = 3) -> DataFrame:
    """Within each existing category, the ``k`` products with the highest turnover.

    The rank filter is a window group limit: each task keeps only its top
    ``k`` per category before the shuffle, so a category with many products
    does not overload one task.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    totals = product_totals(counted_lines(orders, items), with_dates=False)
    product_rows = (products.select("product_id", F.col("name").alias("product_name"), "category_id")
                    .join(broadcast_if_small(categories.select("category_id").distinct(), bound_by=categories),
                          "category_id", "left_semi"))
    ranked = totals.join(product_rows, "product_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("category_id").orderBy(*_by_turnover())).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "category_id", "rank", "product_id", "product_name", "units_sold", "turnover")


def customer_cohorts(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order with lines."""
    stats = customer_stats(customers, orders, items).where(F.col("first_order_date").isNotNull())
    return (stats.withColumn("cohort_month", F.trunc("first_order_date", "month"))
            .groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("order_count").alias("orders"),
                 F.sum("total_spent").cast("decimal(38,2)").alias("total_spent")))


def customer_product_purchases(customers: DataFrame, orders: DataFrame, items: DataFrame,
                               products: DataFrame) -> DataFrame:
    """Orders, units and spend per known customer and existing product."""
    pairs = _per_order_product(counted_lines(orders, items)).where(F.col("customer_id").isNotNull())
    per_pair = pairs.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("units").alias("units"),
        money_sum(F.col("turnover")).alias("spent"))
    known_customers = broadcast_if_small(customers.select("customer_id"), bound_by=customers)
    known_products = broadcast_if_small(products.select("product_id"))
    return (per_pair.join(known_customers, "customer_id", "left_semi")
            .join(known_products, "product_id", "left_semi")
            .select("customer_id", "product_id", "order_count", "units", "spent"))


def _order_days(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer and date, the number of orders with at least one line: customer_id, order_date, orders.

    A customer has at most one row per date, however many orders they place.
    """
    dated = unique_orders(orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()))
    return (dated.join(items.select("order_id"), "order_id", "left_semi")
            .groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("orders")))


def repeat_purchase_rate(customers: DataFrame, orders: DataFrame, items: DataFrame, as_of: dt.date,
                         days: int = 90) -> DataFrame:
    """Per month of first order, the share of customers who ordered again within ``days`` days.

    Orders count as in the customer profile (an existing order of an existing
    customer with at least one line) and need a date.  A customer repeats when
    a second such order is dated no later than ``days`` days after the first.
    Customers whose ``days`` days are not over by ``as_of`` are left out, as
    they may still order again.
    """
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    early = (_order_days(orders, items).withColumn("first_date", first)
             .where((F.date_add("first_date", days) <= F.lit(as_of))
                    & (F.col("order_date") <= F.date_add("first_date", days)))
             .groupBy("customer_id", "first_date").agg(F.sum("orders").alias("early_orders"))
             .join(broadcast_if_small(customers.select("customer_id"), bound_by=customers), "customer_id", "left_semi"))
    return (early.groupBy(F.trunc("first_date", "month").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("early_orders") >= 2).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


def stock_cover_days(products: DataFrame, orders: DataFrame, items: DataFrame, as_of: dt.date,
                     window_days: int = 30) -> DataFrame:
    """How many days each product's stock lasts at its recent daily sales rate.

    Units count from lines of existing orders dated in the ``window_days`` days
    up to and including ``as_of``.  ``cover_days`` is NULL for a product that
    sold nothing in the window.
    """
    start = F.date_sub(F.lit(as_of), window_days)
    recent = orders.where((F.col("order_date") > start) & (F.col("order_date") <= F.lit(as_of)))
    units = (lines_of_selected(recent, items).where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    sold = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return (products.select("product_id", F.col("name").alias("product_name"), "stock")
            .join(units, "product_id", "left")
            .select("product_id", "product_name", "stock", sold.alias("units_in_window"),
                    (sold / F.lit(window_days)).alias("daily_rate"),
                    F.when(sold > 0, F.col("stock").cast("bigint") * F.lit(window_days) / sold).alias("cover_days")))


# Products of one order that are paired in one group; larger orders are cut into blocks of about this size.
BASKET_BLOCK = 1_000


def basket_pairs(products: DataFrame, orders: DataFrame, items: DataFrame, k: int = 100,
                 block: int = BASKET_BLOCK) -> DataFrame:
    """The ``k`` pairs of products found together in most orders, ties by the lower ids.

    Every pair of an order counts once, whatever the order's size.  The
    products of a very large order are dealt into blocks, and each pair of blocks
    is a join key of its own, so that several tasks share the order's pairs.
    Repeated lines and orders need no removal of their own, as an order's products
    are made distinct.  That comes last, after the join by order: the lines of a
    best seller then never have to meet in one task.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    known = broadcast_if_small(products.select("product_id"))
    bought = (items.select("order_id", "product_id").join(known, "product_id", "left_semi")
              .join(orders.select("order_id"), "order_id", "left_semi").distinct())
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / F.lit(block))
    dealt = (bought.withColumn("_blocks", blocks)
             .withColumn("_block", F.pmod(F.xxhash64("product_id"), F.col("_blocks")))
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))))
    keys = ["order_id", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")]
    left = dealt.select(*keys, F.col("product_id").alias("product_a_id"), F.col("_block").alias("_block_a"))
    right = dealt.select(*keys, F.col("product_id").alias("product_b_id"), F.col("_block").alias("_block_b"))
    # Products of one block also meet under that block's keys with other blocks; they count only under its own.
    counts = (left.join(right, ["order_id", "_low", "_high"])
              .where((F.col("product_a_id") < F.col("product_b_id"))
                     & (F.least("_block_a", "_block_b") == F.col("_low"))
                     & (F.greatest("_block_a", "_block_b") == F.col("_high")))
              .groupBy("product_a_id", "product_b_id").agg(F.count(F.lit(1)).alias("order_count")))
    top = ranked_top(counts, [F.desc("order_count"), F.asc("product_a_id"), F.asc("product_b_id")], k)
    for side in ("a", "b"):
        top = top.join(products.select(F.col("product_id").alias(f"product_{side}_id"),
                                       F.col("name").alias(f"product_{side}_name")), f"product_{side}_id")
    return top.select("rank", "product_a_id", "product_a_name", "product_b_id", "product_b_name", "order_count")


def prices_on_order_date(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with the unit price valid on its order date, beside today's catalog price.

    A line's own recorded price counts, negative ones apart.  Without one, it is the price
    last seen among the product's lines up to that date, ties going to the highest
    order_item_id.  ``seen_on``: the date of the line that gave the price.  The lines of a
    product are first reduced to one row per date, so looking back takes a few thousand rows
    per product, however often it sells.
    """
    own = F.when(F.col("price") >= 0, F.col("price"))
    heads = unique_orders(orders).select("order_id", "order_date")
    lines = (lines_by_order(items).unionByName(unique_lines(items.where("order_id IS NULL")))
             .select("order_item_id", "order_id", "product_id", own.alias("own_price")).join(heads, "order_id", "left"))
    last = F.max(F.when(F.col("own_price").isNotNull(), F.struct("order_date", "order_item_id", "own_price")))
    so_far = Window.partitionBy("product_id").orderBy("order_date")
    seen = (lines.where("product_id IS NOT NULL AND order_date IS NOT NULL")
            .groupBy("product_id", "order_date").agg(last.alias("seen"))
            .withColumn("seen", F.last("seen", ignorenulls=True).over(so_far)))
    catalog = products.select("product_id", F.col("price").alias("current_price"))
    recorded = F.col("own_price").isNotNull()
    return (lines.join(seen, ["product_id", "order_date"], "left")
            .join(broadcast_if_small(catalog, bound_by=products), "product_id", "left")
            .select("order_item_id", "product_id", "order_date",
                    F.coalesce("own_price", "seen.own_price").alias("price_then"),
                    F.when(recorded, F.col("order_date")).otherwise(F.col("seen.order_date")).alias("seen_on"),
                    "current_price"))
