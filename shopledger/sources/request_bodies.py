"""Typed rows from the JSON bodies of logged POST calls.

A body is accepted only when it is exactly one JSON object, optionally
surrounded by white space.  Spark's JSON readers stop after the first complete
value and ignore what follows, so the body is parsed inside two wrappers,
``[body]`` and ``{"k": body}``: trailing characters after the object break at
least one of them, and the array form must then hold exactly one element, an
object.  Parsing goes to Spark's VARIANT type, which keeps each value's JSON
type, so a field counts as a string only when it is a JSON string and as an
integer only when it is a JSON integer literal (not ``1.5``, ``2.0``, ``1e2``
or ``"3"``).  Escapes and raw Unicode are decoded by the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.email import is_valid_email, normalise_email
from shopledger.sources.schemas import REQUEST_ITEM

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_object(body: Column) -> Column:
    """The body as a VARIANT object, or NULL unless it is exactly one JSON object."""
    as_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), body, F.lit("}")))
    elements = F.try_variant_get(as_array, "$", "array<variant>")
    first = F.get(elements, 0)
    whole = (as_member.isNotNull() & (F.size(elements) == 1)
             & F.schema_of_variant(first).startswith("OBJECT"))
    return F.when(whole, first)


def _member(obj: Column, key: str) -> Column:
    return F.variant_get(obj, f"$.{key}", "variant")


def string_member(obj: Column, key: str) -> Column:
    """Value of ``key`` when it is a JSON string, else NULL."""
    value = _member(obj, key)
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def integer_member(obj: Column, key: str, type_name: str) -> Column:
    """Value of ``key`` when it is a JSON integer that fits ``type_name``, else NULL."""
    value = _member(obj, key)
    return F.when(F.schema_of_variant(value).isin(*INTEGER_TYPES),
                  F.try_variant_get(value, "$", type_name))


def _accept_repeated_keys(request_log: DataFrame) -> None:
    """Lets the session's JSON parser keep the last value of a repeated key, as web servers do."""
    request_log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _route_rows(request_log: DataFrame, path: str) -> DataFrame:
    _accept_repeated_keys(request_log)
    return request_log.where((F.col("method") == "POST") & (F.col("path") == path))


def _order_items(obj: Column) -> tuple[Column, Column]:
    """The typed ``items`` of an order body, and whether the body is malformed."""
    items_value = _member(obj, "items")
    items_type = F.schema_of_variant(items_value)
    present = items_value.isNotNull() & (items_type != "VOID")
    is_array = items_type.startswith("ARRAY")
    elements = F.try_variant_get(items_value, "$", "array<variant>")
    typed = F.transform(elements, lambda e: F.when(
        F.schema_of_variant(e).startswith("OBJECT"),
        F.struct(integer_member(e, "product_id", "bigint").alias("product_id"),
                 integer_member(e, "quantity", "int").alias("quantity"))))
    return (F.when(obj.isNotNull() & present & is_array, typed).cast(f"array<{REQUEST_ITEM.simpleString()}>"),
            obj.isNull() | (present & ~is_array))


def parse_order_bodies(request_log: DataFrame) -> DataFrame:
    """``POST /orders`` calls as typed order requests.

    ``customer_id`` is the caller from the token.  ``items`` is the body's
    ``items`` array, each object element giving ``product_id`` and
    ``quantity`` (missing, null, string or non-integral values become NULL;
    a non-object element becomes a NULL struct).  A body that is not one JSON
    object, or whose ``items`` is present but not an array, is malformed.
    """
    items, malformed = _order_items(F.col("_obj"))
    return (_route_rows(request_log, "/orders").withColumn("_obj", json_object(F.col("body")))
            .select("request_id", F.col("user_id").alias("customer_id"), items.alias("items"),
                    malformed.alias("malformed"), "body"))


def parse_signup_bodies(request_log: DataFrame) -> DataFrame:
    """``POST /users`` calls as typed sign-ups; the password is never read out."""
    obj = json_object(F.col("body"))
    return (_route_rows(request_log, "/users").withColumn("_obj", obj)
            .select("request_id",
                    string_member(F.col("_obj"), "first_name").alias("first_name"),
                    string_member(F.col("_obj"), "last_name").alias("last_name"),
                    string_member(F.col("_obj"), "email").alias("email"),
                    F.col("_obj").isNull().alias("malformed"),
                    "body"))


def parse_category_bodies(request_log: DataFrame) -> DataFrame:
    """``POST /categories`` calls as typed category requests."""
    obj = json_object(F.col("body"))
    return (_route_rows(request_log, "/categories").withColumn("_obj", obj)
            .select("request_id", string_member(F.col("_obj"), "name").alias("name"),
                    F.col("_obj").isNull().alias("malformed"), "body"))


def parse_login_bodies(request_log: DataFrame) -> DataFrame:
    """``POST /users/login`` calls with the normalised address, NULL when absent or invalid."""
    return (_route_rows(request_log, "/users/login").withColumn("_obj", json_object(F.col("body")))
            .withColumn("_raw", string_member(F.col("_obj"), "email"))
            .select("request_id",
                    F.when(is_valid_email(F.col("_raw")), normalise_email(F.col("_raw"))).alias("email"),
                    F.col("_obj").isNull().alias("malformed"), "body"))


def parse_login_emails(request_log: DataFrame) -> DataFrame:
    """The addresses of ``POST /users/login`` calls."""
    return parse_login_bodies(request_log).select("request_id", "email")


def normalise_route(method: Column, path: Column) -> Column:
    """``METHOD /path`` without the query string and with ids replaced by ``{id}``."""
    bare = F.substring_index(path, "?", 1)
    templated = F.when(bare == "/users/login", bare).otherwise(
        F.regexp_replace(bare, r"^(/categories|/users)/[^/]+$", "$1/{id}"))
    return F.concat(method, F.lit(" "), templated)


def parse_request_log(request_log: DataFrame) -> DataFrame:
    """Route and body status of every logged call.

    ``malformed``: a POST whose body is not exactly one JSON object;
    ``no_body``: any other call without a body; else ``ok``.
    """
    _accept_repeated_keys(request_log)
    obj = json_object(F.col("body"))
    status = (F.when((F.col("method") == "POST") & obj.isNull(), "malformed")
              .when(F.col("body").isNull(), "no_body")
              .otherwise("ok"))
    return request_log.select("request_id", normalise_route(F.col("method"), F.col("path")).alias("route"),
                              status.alias("status"))


def parse_calls(request_log: DataFrame) -> DataFrame:
    """Every logged call with its ``route``, ``status`` and all typed fields, from one parse of its body.

    ``items``, ``first_name``, ``last_name``, ``email`` and ``name`` are read where the body has them,
    whatever the path; ``malformed`` follows the rule of the path.  ``body`` is kept only
    where it is malformed and cannot hold a password.
    """
    _accept_repeated_keys(request_log)
    post = F.col("method") == "POST"
    obj = F.col("_obj")
    items, bad_items = _order_items(obj)
    malformed = post & F.when(F.col("path") == "/orders", bad_items).otherwise(obj.isNull())
    status = F.when(post & obj.isNull(), "malformed").when(F.col("body").isNull(), "no_body").otherwise("ok")
    return (request_log.withColumn("_obj", F.when(post, json_object(F.col("body"))))
            .select("request_id", "method", "path", "user_id", normalise_route(F.col("method"), F.col("path")).alias("route"),
                    status.alias("status"), items.alias("items"),
                    *[string_member(obj, key).alias(key) for key in ("first_name", "last_name", "email", "name")],
                    malformed.alias("malformed"),
                    F.when(malformed & ~F.col("path").startswith("/users"), F.col("body")).alias("body")))
