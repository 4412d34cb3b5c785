"""The calls of the request log that change data, decided one after another.

Sign-ups, erasures and orders depend on each other: an erased customer can order no
more, and their address is free for a new sign-up, whose number may then be erased in turn.
Nothing of this needs a loop over the calls.  Every account has one interval of request ids
in which it exists, so a call looks up the account it names and compares request ids.

Which sign-ups succeed is found in rounds.  The first sign-up after an address became free
always does.  Once these are numbered, the erasures that hit one of the new numbers are
known, and the next sign-up after each of them succeeds too, which moves later numbers.  A
sign-up depends on earlier calls only, so each round settles at least the first call that
was still wrong; the rounds end when nothing moves.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.joins import broadcast_if_small
from shopledger.functions.keys import assign_keys, max_key
from shopledger.operators import catalog, placement
from shopledger.operators.accounts import validate_registrations
from shopledger.session import checkpoint_root
from shopledger.sources import request_bodies
from shopledger.sources.tables import ShopTables, unique_customers

SIGN_UP, ERASE = "POST /users", "DELETE /users/{id}"
NEW_CATEGORY, ORDER = "POST /categories", "POST /orders"


def changing_calls(request_log: DataFrame) -> DataFrame:
    """The calls that change data, with their ``route`` and the path without a query string."""
    route = request_bodies.normalise_route(F.col("method"), F.col("path"))
    return (request_log.withColumn("route", route).where(F.col("route").isin(SIGN_UP, ERASE, NEW_CATEGORY, ORDER))
            .withColumn("path", F.substring_index("path", "?", 1)))


def erasures(calls: DataFrame) -> DataFrame:
    """``DELETE /users/{id}`` calls: request_id, customer_id and whether the id is no number."""
    segment = F.substring_index("path", "/", -1)
    digits = segment.rlike(r"^[0-9]+\z")
    return calls.where(F.col("route") == ERASE).select(
        "request_id", F.when(digits, segment.try_cast("bigint")).alias("customer_id"), (~digits).alias("malformed"))


def _first_after(accounts: DataFrame, erased: DataFrame) -> DataFrame:
    """``accounts`` (customer_id, since, more) with ``until``: the first erasure after ``since``, else NULL."""
    hits = (accounts.select("customer_id", "since").join(erased.select("customer_id", "request_id"), "customer_id")
            .where(F.col("since").isNull() | (F.col("request_id") > F.col("since")))
            .groupBy("customer_id").agg(F.min("request_id").alias("until")))
    return accounts.join(broadcast_if_small(hits, bound_by=erased), "customer_id", "left")


def registrations(signups: DataFrame, erased: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decides sign-ups among erasures.

    Returns the sign-ups (request_id, first_name, last_name, email, status, customer_id) and
    all accounts that ever exist (customer_id, since, until; NULL since: from the start,
    NULL until: to the end).
    """
    checked = validate_registrations(signups).checkpoint()
    valid = checked.where("reason IS NULL").select("request_id", "email")
    given = _first_after(unique_customers(customers).select("customer_id", "email", F.lit(None).cast("bigint").alias("since")),
                         erased).checkpoint()
    # An address is free once all of its holders are erased.
    held = given.groupBy("email").agg(F.max("until").alias("free_after"), F.count_if(F.col("until").isNull()).alias("_stay"))
    first = (valid.join(held, "email", "left")
             .where(F.coalesce("_stay", F.lit(0)) == 0)
             .where(F.col("free_after").isNull() | (F.col("request_id") > F.col("free_after")))
             .groupBy("email").agg(F.min("request_id").alias("request_id")).checkpoint())
    start = max_key(customers, "customer_id")
    chosen = first
    while True:
        numbered = assign_keys(chosen, "request_id", start, "customer_id").withColumnRenamed("request_id", "since")
        accounts = _first_after(numbered, erased).checkpoint()
        # One row per erasure that hits a new account.
        freed = accounts.where("until IS NOT NULL").select("email", "until")
        again = (valid.join(broadcast_if_small(freed), "email").where("request_id > until")
                 .groupBy("email", "until").agg(F.min("request_id").alias("request_id")).select("email", "request_id"))
        following = first.unionByName(again).distinct().checkpoint()
        moved = following.join(chosen, ["email", "request_id"], "left_anti").isEmpty() and \
            chosen.join(following, ["email", "request_id"], "left_anti").isEmpty()
        if moved:
            break
        chosen = following
    new = accounts.select(F.col("since").alias("request_id"), "customer_id")
    status = F.coalesce("reason", F.when(F.col("customer_id").isNull(), "email_taken").otherwise("registered"))
    decided = checked.join(new, "request_id", "left").select(
        "request_id", "first_name", "last_name", "email", status.alias("status"), "customer_id")
    columns = ["customer_id", "since", "until"]
    return decided, given.select(*columns).unionByName(accounts.select(*columns))


@dataclass(frozen=True)
class ProcessedLog:
    """``outcomes``: one row per changing call; ``malformed``: request_id, path and the body, withheld where it
    can hold a password; ``tables``: as the log leaves them."""

    outcomes: DataFrame
    malformed: DataFrame
    tables: ShopTables


def process_calls(request_log: DataFrame, tables: ShopTables, as_of: dt.date) -> ProcessedLog:
    """Applies the changing calls of ``request_log`` to ``tables`` by ascending request_id.

    Each call meets the tables as the earlier ones left them; new ids count up from the
    highest in ``tables`` and are never given twice.  Erasing a customer removes their
    orders with the lines, also where only orders name the id, and returns no stock.
    """
    checkpoint_root(request_log.sparkSession)
    calls = changing_calls(request_log).checkpoint()
    orders = request_bodies.parse_order_bodies(calls).checkpoint()
    categories = request_bodies.parse_category_bodies(calls).checkpoint()
    # The bodies of sign-ups can hold passwords, so only their other fields are kept.
    signups = request_bodies.parse_signup_bodies(calls).drop("body").checkpoint()
    erased = erasures(calls)
    readable = lambda parsed: parsed.where("NOT malformed")

    registered, accounts = registrations(readable(signups), readable(erased), tables.customers)
    accounts = accounts.checkpoint()
    created = catalog.create_categories(readable(categories), tables.categories).checkpoint()
    placed = placement.place_orders(readable(orders), accounts, tables.products, tables.orders, tables.items, as_of)

    bad = lambda parsed: parsed.where("malformed").select("request_id", F.lit("malformed").alias("status"),
                                                          F.lit(None).cast("bigint").alias("new_id"))
    decided = [registered.select("request_id", "status", F.col("customer_id").alias("new_id")),
               created.select("request_id", "status", F.col("category_id").alias("new_id")),
               placed.outcomes.select("request_id", "status", F.col("order_id").alias("new_id")),
               readable(erased).select("request_id", F.lit("deleted"), F.lit(None).cast("bigint")),
               *map(bad, (signups, categories, orders, erased))]
    outcomes = calls.select("request_id", "route").join(reduce(DataFrame.union, decided), "request_id")
    body = lambda parsed, kept: parsed.where("malformed").select("request_id", kept.cast("string").alias("body"))
    bodies = (body(orders, F.col("body")).union(body(categories, F.col("body"))).union(body(signups, F.lit(None)))
              .union(body(erased, F.lit(None))))
    malformed = calls.select("request_id", "path").join(bodies, "request_id")

    # Ids of the given tables go with any erasure, those of new accounts with one that came later.
    gone = broadcast_if_small(erased.where("customer_id IS NOT NULL").select("customer_id").distinct(), bound_by=calls)
    new = accounts.where("since IS NOT NULL")
    ended = broadcast_if_small(accounts.where("until IS NOT NULL").select("customer_id"), bound_by=calls)
    customers = (tables.customers.join(gone, "customer_id", "left_anti").unionByName(
        registered.join(new.where("until IS NULL").select("customer_id"), "customer_id")
        .select("customer_id", "first_name", "last_name", "email", F.lit("customer").alias("role"))))
    lost_orders = tables.orders.join(gone, "customer_id", "left_semi").select("order_id")
    kept_orders = placed.new_orders.join(ended, "customer_id", "left_anti")
    return ProcessedLog(outcomes, malformed, ShopTables(
        categories=tables.categories.unionByName(created.where("status = 'created'").select("category_id", "name")),
        products=tables.products.drop("stock").join(placed.stock, "product_id").select(*tables.products.columns),
        customers=customers,
        orders=tables.orders.join(gone, "customer_id", "left_anti").unionByName(kept_orders.select(*tables.orders.columns)),
        items=tables.items.join(lost_orders, "order_id", "left_anti").unionByName(
            placed.new_items.join(kept_orders, "order_id", "left_semi").select(*tables.items.columns))))
