"""Keeping sales reports right when customers are erased, without computing them anew.

Only the erased orders' lines are summed up and taken off the reports' rows.  Three things
cannot be told from a row and the lines it loses: the first or last date once the order that
set it is gone, and whether any priced line is left when nothing remains of the turnover.
Only products in that position are computed from the order lines again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.joins import broadcast_if_small
from shopledger.functions.money import SUM_MONEY, ratio_to_cents
from shopledger.operators import sales
from shopledger.sources.tables import ShopTables

FIGURES = ("order_count", "units", "turnover", "average", "first_date", "last_date")


@dataclass(frozen=True)
class Upkeep:
    """Both reports as the erasure leaves them, and one row per report row that it ``changes``."""

    customer_stats: DataFrame
    product_stats: DataFrame
    changes: DataFrame


def _changes(rows: DataFrame, report: str, key: str) -> DataFrame:
    """``rows``: a report's changed rows in its own columns; those without orders are gone."""
    left = F.col("order_count") > 0
    figures = [F.when(left, F.col(c)).alias(name) for c, name in zip(rows.columns[-len(FIGURES):], FIGURES)]
    return rows.select(F.lit(report).alias("report"), F.col(key).alias("id"),
                       F.when(left, "updated").otherwise("removed").alias("change"), *figures)


def reports_after_erasures(erased: DataFrame, customer_stats: DataFrame, product_stats: DataFrame,
                           tables: ShopTables) -> Upkeep:
    """Takes the orders of the ``erased`` customers (customer_id) off both reports.

    ``tables`` are the shop's tables from which the reports were made, erased rows included.
    Orders count as a customer's by their customer_id, even where no such customer exists.
    """
    ids = broadcast_if_small(erased.where("customer_id IS NOT NULL").select("customer_id").distinct(), bound_by=erased)
    gone_customers = customer_stats.join(ids, "customer_id", "left_semi")

    gone_orders = tables.orders.join(ids, "customer_id", "left_semi")
    gone = sales.product_totals(sales.lines_of_selected(gone_orders, tables.items)).select(
        "product_id", *[F.col(c).alias(f"_{c}") for c in
                        ("order_count", "units_sold", "turnover", "first_sold_date", "last_sold_date")])
    rest = (product_stats.join(gone, "product_id")
            .withColumn("order_count", F.col("order_count") - F.col("_order_count"))
            .withColumn("units_sold", F.col("units_sold") - F.col("_units_sold"))
            .withColumn("turnover", (F.col("turnover") - F.coalesce("_turnover", F.lit(0))).cast(SUM_MONEY))
            .withColumn("avg_unit_price", ratio_to_cents(F.col("turnover"), F.col("units_sold")))
            .withColumn("_unsure", (F.col("order_count") > 0) & (
                (F.col("_turnover").isNotNull() & (F.col("turnover") == 0))
                | F.coalesce(F.col("_first_sold_date") <= F.col("first_sold_date"), F.lit(False))
                | F.coalesce(F.col("_last_sold_date") >= F.col("last_sold_date"), F.lit(False))))
            .select(*product_stats.columns, "_unsure").checkpoint(eager=True))
    unsure = broadcast_if_small(rest.where("_unsure").select("product_id"))
    again = sales.product_stats(tables.products.join(unsure, "product_id", "left_semi"),
                                tables.orders.join(ids, "customer_id", "left_anti"),
                                tables.items.join(unsure, "product_id", "left_semi"))
    touched = rest.where("NOT _unsure").drop("_unsure").unionByName(again).checkpoint(eager=True)
    changes = (_changes(gone_customers.withColumn("order_count", F.lit(0)), "customer_stats", "customer_id")
               .unionByName(_changes(touched, "product_stats", "product_id")))
    return Upkeep(
        customer_stats=customer_stats.join(ids, "customer_id", "left_anti"),
        product_stats=(product_stats.join(touched.select("product_id"), "product_id", "left_anti")
                       .unionByName(touched.where("order_count > 0"))),
        changes=changes)
