"""Catalog queries and category maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.joins import broadcast_if_small
from shopledger.functions.keys import assign_keys, max_key

CATEGORY_PATH = r"^/categories/([^/]+)\z"


def product_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with an existing category, its category name, price and stock.

    Sold-out products stay; names are returned exactly as stored.
    """
    names = broadcast_if_small(categories.select("category_id", F.col("name").alias("category_name")))
    return (products.join(names, "category_id")
            .select("product_id", F.col("name").alias("product_name"), "category_name", "price", "stock"))


def category_list(categories: DataFrame) -> DataFrame:
    return categories.select("category_id", "name")


def category_lookup(request_log: DataFrame, categories: DataFrame) -> DataFrame:
    """Answers each logged ``GET /categories/{id}`` with the category or a not-found flag.

    The id segment is read as a decimal integer only when it is all ASCII
    digits (leading zeros allowed); anything else is an invalid id.
    """
    segment = F.regexp_extract("path", CATEGORY_PATH, 1)
    asked = (request_log.where((F.col("method") == "GET") & F.col("path").rlike(CATEGORY_PATH))
             .select("request_id",
                     F.when(segment.rlike(r"^[0-9]+\z"), segment.try_cast("bigint"))
                     .alias("category_id")))
    names = broadcast_if_small(categories.select("category_id", F.col("name").alias("_name"),
                                                 F.lit(True).alias("_found")))
    return (asked.join(names, "category_id", "left")
            .select("request_id", "category_id",
                    F.col("category_id").isNotNull().alias("valid_id"),
                    F.coalesce("_found", F.lit(False)).alias("found"),
                    F.col("_name").alias("name")))


def create_categories(category_requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Decides each category request and numbers the created ones.

    A NULL or empty name is ``missing_fields``; any other name, blank-only,
    repeated or already existing, is created with id ``max + 1, + 2, ...``
    by ascending request_id.
    """
    created = F.col("name").isNotNull() & (F.length("name") > 0)
    start = max_key(categories, "category_id")
    numbered = assign_keys(category_requests.select("request_id", "name"), "request_id", start,
                           "category_id", where=created)
    return numbered.select("request_id",
                           F.when(created, F.lit("created")).otherwise(F.lit("missing_fields")).alias("status"),
                           "category_id", "name")
