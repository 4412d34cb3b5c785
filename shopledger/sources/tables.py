"""Reading the shop tables with their declared schemas.

``read_table`` reads one table from a folder of Parquet files; ``load_shop``
bundles the five stored tables.  The ``unique_*`` helpers collapse rows that
were exported twice: the data promises that rows sharing an id are identical
copies, so keeping one row per id is the same as keeping distinct rows, and it
lets a later step reuse the shuffle.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.session import cut_shuffles_for
from shopledger.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return [f.name for f in a.fields] == [f.name for f in b.fields] and all(
            _same_type(x.dataType, y.dataType) for x, y in zip(a.fields, b.fields))
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return a == b


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has the declared names and types."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _same_type(have[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    extra = sorted(set(have) - {f.name for f in declared.fields})
    if extra:
        problems.append("unexpected columns " + ", ".join(extra))
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, name: str, *, strict: bool = True) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    With ``strict`` the file's own schema (read from the Parquet footers only)
    must equal the declared one; otherwise the declared schema is imposed and
    missing columns read as NULL.
    """
    declared = SCHEMAS[name]
    path = table_path(folder, name)
    if strict:
        found = spark.read.parquet(path)
        check_schema(found.schema, declared, name)
        return found.select(*declared.fieldNames())
    return spark.read.schema(declared).parquet(path)


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Read a table registered in Spark's catalog (``spark.table``) as shop table ``name``.

    The catalog table must carry the declared columns and types; extra
    columns are left out.
    """
    declared = SCHEMAS[name]
    found = spark.table(table)
    check_schema(found.select(*[c for c in found.columns if c in declared.fieldNames()]).schema, declared, name)
    return found.select(*declared.fieldNames())


def add_missing_columns(df: DataFrame, declared: T.StructType) -> tuple[DataFrame, list[str]]:
    """``df`` with every declared column it lacks added as NULL, and the names added.

    Existing columns keep their values and types; nothing is dropped.
    """
    missing = [f for f in declared.fields if f.name not in df.columns]
    widened = df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    return widened, [f.name for f in missing]


@dataclass(frozen=True)
class ShopTables:
    """The five stored shop tables as DataFrames."""

    categories: DataFrame
    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    items: DataFrame


def load_shop(spark: SparkSession, folder: str) -> ShopTables:
    """The tables in ``folder``; shuffles in the session are cut to suit their order lines."""
    items = read_table(spark, folder, "order_items")
    cut_shuffles_for(spark, items.count())
    return ShopTables(
        categories=read_table(spark, folder, "categories"),
        products=read_table(spark, folder, "products"),
        customers=read_table(spark, folder, "customers"),
        orders=read_table(spark, folder, "shop_orders"),
        items=items,
    )


def unique_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id."""
    return customers.dropDuplicates(["customer_id"])


def unique_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id, hash-partitioned by order_id.

    Orders are shuffled before copies are removed: there are few copies, and looking for
    them in each file first would hold all orders of the file in memory.
    """
    return orders.where(F.col("order_id").isNotNull()).repartition("order_id").dropDuplicates(["order_id"])


def unique_lines(items: DataFrame) -> DataFrame:
    """One row per order_item_id."""
    return items.dropDuplicates(["order_item_id"])


def lines_by_order(items: DataFrame) -> DataFrame:
    """Lines that name an order, one per order_item_id, hash-partitioned by order_id.

    Copies of a line share its order_id, so after one shuffle by order_id the
    copies sit in the same partition.  Removing them there, and joining or
    grouping by order_id afterwards, needs no further exchange of the lines.
    """
    return (items.where(F.col("order_id").isNotNull())
            .repartition("order_id")
            .dropDuplicates(["order_id", "order_item_id"]))
