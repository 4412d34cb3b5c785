"""Order requests that were sent again, so that accidental double orders can be stopped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _basket(items: Column) -> Column:
    """The same text for the same lines in any order; a missing line equals one without product and quantity."""
    def line(item: Column) -> Column:
        return F.concat_ws("x", *[F.coalesce(item[part].cast("string"), F.lit("?")) for part in ("quantity", "product_id")])
    return F.array_join(F.array_sort(F.transform(items, line)), ",")


def resent_order_requests(requests: DataFrame, within: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Requests with the basket of an earlier one of the same customer, received at most ``within`` apart.

    Earlier means a lower request_id; clocks may differ, so the times may lie in either order.
    Requests without a customer (NULL or 0) or without lines take no part.
    ``request_id, customer_id, resent_of``: the highest such earlier request.

    Mostly that is simply the customer's last request with the basket.  Only where that one lies too
    far off are others looked at, among those of nearby times.
    """
    apart = within // dt.timedelta(microseconds=1)
    baskets = requests.where("customer_id != 0 AND size(items) > 0").select(
        "request_id", "customer_id", _basket(F.col("items")).alias("basket"),
        F.unix_micros(F.col("received_at").cast("timestamp")).alias("at"))
    before = Window.partitionBy("customer_id", "basket").orderBy("request_id")
    following = baskets.select("*", F.lag(F.struct("request_id", "at")).over(before).alias("last")).where("last IS NOT NULL")
    near = F.abs(F.col("last.at") - F.col("at")) <= apart
    # Times at most ``apart`` from each other lie in the same slot or in neighbouring ones.
    slot = F.floor(F.col("at") / max(apart, 1))
    open_ones = following.where(~near).select(
        F.col("request_id").alias("later_id"), F.col("at").alias("later_at"), "customer_id", "basket",
        F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"))
    others = (baskets.withColumn("slot", slot).join(open_ones, ["customer_id", "basket", "slot"])
              .where((F.col("request_id") < F.col("later_id")) & (F.abs(F.col("at") - F.col("later_at")) <= apart))
              .groupBy("later_id", "customer_id").agg(F.max("request_id").alias("resent_of")))
    return (following.where(near).select("request_id", "customer_id", F.col("last.request_id").alias("resent_of"))
            .union(others))
