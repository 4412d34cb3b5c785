"""What customers will do next: the chance that they order again, and products to offer them.

Both look only at orders dated before a reference date, so that later orders
can show how good the answers were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopledger.functions.joins import broadcast_if_small
from shopledger.operators.sales import ranked_all
from shopledger.sources.tables import unique_orders

FEATURES = ("orders", "orders_year", "orders_horizon", "days_since_last", "days_since_first")


def _history(as_of: dt.date, horizon_days: int, prefix: str) -> list[Column]:
    """Per customer, from orders before ``as_of``: how many, how many lately, and how long ago."""
    age = F.datediff(F.lit(as_of), F.col("order_date"))
    before = age > 0
    return [F.count_if(before).alias(f"{prefix}orders"),
            F.count_if(before & (age <= 365)).alias(f"{prefix}orders_year"),
            F.count_if(before & (age <= horizon_days)).alias(f"{prefix}orders_horizon"),
            F.min(F.when(before, age)).alias(f"{prefix}days_since_last"),
            F.max(F.when(before, age)).alias(f"{prefix}days_since_first")]


def _inputs(prefix: str) -> list[Column]:
    return [F.log1p(F.col(f"{prefix}{name}").cast("double")).alias(name) for name in FEATURES]


def reorder_probability(customers: DataFrame, orders: DataFrame, as_of: dt.date,
                        horizon_days: int = 90) -> DataFrame:
    """For each customer with an order before ``as_of``, the chance of one in the ``horizon_days`` days from then.

    A logistic regression learns it from the ``horizon_days`` days before
    ``as_of``: who ordered in them, given each customer's orders until then.  It
    is then applied to the orders until ``as_of``.  Without any customer to learn
    from, everyone gets 0.5.  Undated orders are ignored.
    """
    past = as_of - dt.timedelta(days=horizon_days)
    known = broadcast_if_small(customers.select("customer_id").distinct(), bound_by=customers)
    placed = (unique_orders(orders.where(F.col("order_date") < F.lit(as_of)))
              .join(known, "customer_id", "left_semi"))
    histories = (placed.groupBy("customer_id")
                 .agg(*_history(as_of, horizon_days, "now_"), *_history(past, horizon_days, "then_"))
                 .checkpoint(eager=True))
    # An order in the horizon before as_of is what the model has to foresee from the day ``past``.
    seen = histories.where("then_orders > 0").select(
        (F.col("now_orders_horizon") > 0).cast("double").alias("label"), *_inputs("then_"))
    outcomes = seen.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if min(outcomes) == 0:
        chance = F.lit((outcomes[0] + 1) / (sum(outcomes) + 2))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(seen)
        model = LogisticRegression(regParam=1e-4).fit(vectors)
        score = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)),
                    F.lit(float(model.intercept)))
        chance = 1 / (1 + F.exp(-score))
    return histories.select("customer_id", *_inputs("now_")).select("customer_id", chance.alias("probability"))


def product_recommendations(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame,
                            as_of: dt.date, k: int = 10) -> DataFrame:
    """For each customer with a purchase before ``as_of``, the ``k`` products with most buyers that are new to them.

    Products are ranked by their number of buyers, ties by the lower id.  A
    customer's bought products leave gaps in that ranking: the m-th product new to
    them stands m places down, plus one for each bought product that has fewer
    than m new ones above it.  So a customer's purchases are enough to find the
    offers, and nobody is compared with the whole catalog.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    catalog = products.select("product_id")
    buyers = broadcast_if_small(customers.select("customer_id"), bound_by=customers)
    earlier = (orders.where(F.col("order_date") < F.lit(as_of)).select("order_id", "customer_id")
               .join(buyers, "customer_id", "left_semi"))
    # Repeated lines and orders only repeat a purchase, and purchases are made distinct.
    bought = (items.select("order_id", "product_id").join(broadcast_if_small(catalog), "product_id", "left_semi")
              .join(earlier, "order_id").select("customer_id", "product_id").distinct().checkpoint(eager=True))
    popular = ranked_all(
        catalog.join(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")), "product_id", "left"),
        [F.desc_nulls_last("buyers"), F.asc("product_id")]).select("product_id", F.col("rank").alias("place"))
    popular = broadcast_if_small(popular, bound_by=products)
    nth = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    gaps = bought.join(popular, "product_id").select("customer_id", (F.col("place") - nth).alias("new_above"))
    offers = gaps.groupBy("customer_id").agg(
        F.array(*[F.count_if(F.col("new_above") < m) + m for m in range(1, k + 1)]).alias("places"))
    return (offers.select("customer_id", F.posexplode("places").alias("position", "place"))
            .join(popular, "place")
            .select("customer_id", (F.col("position") + 1).alias("rank"), "product_id"))
