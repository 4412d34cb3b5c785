"""Approximate answers from mergeable sketches, and a demand forecast.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summary (``percentile_approx``).  Both build a
small sketch per task and merge sketches in the shuffle, so the cost of a key
does not grow with its number of rows and a hot product or day is harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import line_value
from shopledger.operators.sales import counted_lines, lines_of_selected
from shopledger.sources.tables import lines_by_order, unique_lines, unique_orders

# Relative standard deviation of the distinct-count sketches.  3% keeps 95% of
# estimates within about 6% of the exact count, while each group's sketch
# stays at 2^11 registers (about 1.5 KB); 1% would cost 2^14 registers per group.
DISTINCT_RSD = 0.03
# Rank accuracy of the quantile sketch: rank error at most N / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_per_product(orders: DataFrame, items: DataFrame, products: DataFrame,
                                       rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers (customer_id of the order, known or not) per product sold."""
    lines = counted_lines(orders, items).where(F.col("product_id").isNotNull())
    buyers = lines.groupBy("product_id").agg(F.approx_count_distinct("customer_id", rsd).alias("buyers"))
    return buyers.join(products.select("product_id"), "product_id", "left_semi")


def approx_daily_distinct_customers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ordering customers per order date.

    Repeated rows need no removal: a sketch counts each value once anyway.
    """
    return (orders.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


def order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Value of each existing order with at least one priced line."""
    per_order = (lines_by_order(items).groupBy("order_id")
                 .agg(F.sum(line_value()).cast("decimal(31,2)").alias("value")))
    return (per_order.join(unique_orders(orders).select("order_id"), "order_id", "left_semi")
            .where(F.col("value").isNotNull()))


def approx_order_value_quantiles(orders: DataFrame, items: DataFrame,
                                 probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of order value; each returned value is an actual order value."""
    values = order_values(orders, items)
    sketch = values.agg(F.percentile_approx("value", list(probabilities), accuracy).alias("q"))
    return sketch.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("value").cast("decimal(31,2)").alias("value"))


def approx_top_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding more than ``share`` of all units sold, with their units.

    Per-product totals aggregate map-side before the shuffle, so they are
    exact at the cost of one small shuffle; the result holds at most
    ``1 / share`` products.
    """
    lines = unique_lines(items).where(F.col("product_id").isNotNull())
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = per_product.agg(F.sum("units")).first()[0] or 0
    return (per_product.where(F.col("units") > F.lit(total) * F.lit(share))
            .select("product_id", F.col("units").cast("bigint").alias("units")))


# Candidate blends of the daily sales rates over the last 30, 90 and 365 days.
FORECAST_BLENDS = ((1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0),
                   (0.5, 0.3, 0.2), (0.2, 0.3, 0.5), (1 / 3, 1 / 3, 1 / 3))
RATE_WINDOWS = (30, 90, 365)


def product_demand_forecast(products: DataFrame, orders: DataFrame, items: DataFrame,
                            as_of: dt.date, horizon_days: int = 30, backtests: int = 3) -> DataFrame:
    """Units each product is expected to sell over the next ``horizon_days`` days.

    The forecast is a blend of the product's daily sales rates over the last
    30, 90 and 365 days before ``as_of``.  Which blend is used is learnt from
    the data: every candidate blend is backtested on the ``backtests``
    periods of ``horizon_days`` days before ``as_of`` (forecast from each
    period's start, compared with what then sold), and the blend with the
    lowest total absolute error wins.  ``restock_units`` is what the current
    stock lacks to cover the forecast.

    One aggregation per product computes every window sum at once, and one
    global aggregate row holds the candidates' errors, so the whole forecast
    is two passes over the recent lines.
    """
    earliest = F.date_sub(F.lit(as_of), backtests * horizon_days + max(RATE_WINDOWS))
    window_orders = orders.where((F.col("order_date") > earliest) & (F.col("order_date") <= F.lit(as_of)))
    lines = lines_of_selected(window_orders, items).where(F.col("product_id").isNotNull())
    age = F.datediff(F.lit(as_of), F.col("order_date"))

    def units_between(newest: int, oldest: int) -> Column:
        """Units sold from ``oldest`` days (exclusive) to ``newest`` days (inclusive) before as_of."""
        return F.sum(F.when((age >= newest) & (age < oldest), F.col("quantity")).otherwise(0))

    sums = []
    for k in range(backtests + 1):
        start = k * horizon_days
        sums += [units_between(start, start + w).alias(f"w{w}_{k}") for w in RATE_WINDOWS]
        if k > 0:
            sums.append(units_between(start - horizon_days, start).alias(f"actual_{k}"))
    per_product = (products.select("product_id", F.col("name").alias("product_name"), "stock")
                   .join(lines.groupBy("product_id").agg(*sums), "product_id", "left").na.fill(0))

    def predicted(blend: tuple[float, float, float], k: int) -> Column:
        rate = sum(F.lit(b) * F.col(f"w{w}_{k}") / w for b, w in zip(blend, RATE_WINDOWS))
        return rate * horizon_days

    errors = per_product.agg(*[
        sum(F.sum(F.abs(predicted(blend, k) - F.col(f"actual_{k}"))) for k in range(1, backtests + 1))
        .alias(f"e{i}") for i, blend in enumerate(FORECAST_BLENDS)]).first()
    best = min(range(len(FORECAST_BLENDS)), key=lambda i: (errors[f"e{i}"], i))
    blend = FORECAST_BLENDS[best]
    method = "blend " + "/".join(f"{b:.2f}" for b in blend)
    return (per_product
            .withColumn("forecast_units", F.round(predicted(blend, 0), 1).cast("double"))
            .withColumn("restock_units",
                        F.greatest(F.ceil(F.col("forecast_units") - F.col("stock")), F.lit(0)).cast("bigint"))
            .select("product_id", "product_name", "stock", F.col("w30_0").alias("units_30d"),
                    F.col("w90_0").alias("units_90d"), F.col("w365_0").alias("units_365d"),
                    "forecast_units", "restock_units", F.lit(method).alias("method")))
