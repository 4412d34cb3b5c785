"""Jobs that read the shop tables, run operators and write the results.

Every job writes through a ``TableStore``: outputs land in new version
folders and become visible only once complete, parents are written before
children, and a rerun after a stop writes a fresh, identical version.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.email import is_valid_email, normalise_email
from shopledger.functions.keys import assign_keys, max_key
from shopledger.operators import accounts, audits, call_log, cancellations, catalog, history, placement, sales, upkeep
from shopledger.operators.loading import skip_conflicts
from shopledger.plans.store import TableStore, tag_folder
from shopledger.session import checkpoint_root
from shopledger.sources import request_bodies
from shopledger.sources.schemas import SCHEMAS, SHOP_TABLES
from shopledger.sources.sql_dump import dumped_table, read_sql_dump
from shopledger.sources.tables import ShopTables, add_missing_columns, check_schema, read_table

REPORTS = ("customer_stats", "product_stats", "top_products", "recent_sales")

# Column each stored table is sorted by inside its files, so that Parquet's
# per-row-group min/max statistics let date filters and key lookups skip data.
CLUSTER_BY = {
    "categories": "category_id",
    "products": "product_id",
    "customers": "customer_id",
    "shop_orders": "order_date",
    "order_items": "order_id",
}


def _count_rows(spark: SparkSession, counts: list[tuple[str, int]], names: tuple[str, str]) -> DataFrame:
    return spark.createDataFrame(counts, f"{names[0]} string, {names[1]} bigint")


def store_tables(store: TableStore) -> ShopTables:
    """The five shop tables as currently committed in ``store``, with declared schemas."""
    return ShopTables(*(store.read(name, SCHEMAS[name]) for name in SHOP_TABLES))


def refresh_sales_reports(tables: ShopTables, store: TableStore, as_of: dt.date) -> DataFrame:
    """Recomputes the four sales reports and commits each as a table; one status row per report."""
    reports = {
        "customer_stats": sales.customer_stats(tables.customers, tables.orders, tables.items),
        "product_stats": sales.product_stats(tables.products, tables.orders, tables.items),
        "top_products": sales.top_products(tables.products, tables.orders, tables.items, 10),
        "recent_sales": sales.recent_sales(tables.products, tables.orders, tables.items, 30, as_of),
    }
    counts = []
    for name, df in reports.items():
        version = store.write(df, name)
        counts.append((name, store.spark.read.parquet(version).count()))
    return _count_rows(store.spark, counts, ("report", "row_count"))


def drop_shop_tables(store: TableStore) -> None:
    """Drops the five shop tables, children before parents."""
    for name in reversed(SHOP_TABLES):
        store.drop(name)


def ingest_shop_tables(spark: SparkSession, source: str, store: TableStore, reset: bool = False) -> DataFrame:
    """Loads the five shop tables from ``source`` into ``store``, keeping identical repeats once.

    Inputs are read with their declared schemas and refused if their columns
    or types differ; parents are written before children.  ``reset`` first
    drops the tables, children before parents.
    """
    frames = {name: read_table(spark, source, name) for name in SHOP_TABLES}
    if reset:
        drop_shop_tables(store)
    counts = []
    for name in SHOP_TABLES:
        distinct = frames[name].distinct().sortWithinPartitions(CLUSTER_BY[name])
        version = store.write(distinct, name)
        read = frames[name].count()
        written = spark.read.parquet(version).count()
        counts.append((name, read, written, read - written))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_written bigint, repeated_rows bigint")


def load_sql_dumps(store: TableStore, dumps: dict[str, str]) -> DataFrame:
    """Loads shop tables from SQL dumps, ``dumps`` giving the path of each table's dump.

    Rows whose id is already loaded are skipped.  One row per loaded row: ``table_name``,
    ``row_id`` and ``row_values``, all its columns as text.
    """
    loaded = []
    for name, path in dumps.items():
        declared = SCHEMAS[name]
        version = store.write(dumped_table(read_sql_dump(store.spark, path), name, declared), name)
        loaded.append(store.spark.read.schema(declared).parquet(version).select(
            F.lit(name).alias("table_name"), F.col(declared.fields[0].name).alias("row_id"),
            F.array(*[F.col(c).cast("string") for c in declared.fieldNames()]).alias("row_values")))
    return reduce(DataFrame.unionByName, loaded)


def apply_shop_schema(store: TableStore, reset: bool = False) -> DataFrame:
    """Creates absent shop tables empty and adds declared columns a table lacks, as NULL.

    Existing columns, types and rows are never changed.  ``reset`` first drops
    the tables, children before parents.  One row per table:
    ``table_name, created, columns_added``.
    """
    spark = store.spark
    if reset:
        drop_shop_tables(store)
    rows = []
    for name in SHOP_TABLES:
        declared = SCHEMAS[name]
        if not store.exists(name):
            store.write(spark.createDataFrame([], declared), name)
            rows.append((name, True, []))
            continue
        widened, added = add_missing_columns(store.read(name), declared)
        if added:
            store.write(widened, name)
        rows.append((name, False, added))
    return spark.createDataFrame(rows, "table_name string, created boolean, columns_added array<string>")


def migrate_item_prices(store: TableStore) -> DataFrame:
    """Ensures order lines carry a price column, backfills it from the catalog and reports the change."""
    lines, added = add_missing_columns(store.read("order_items"), SCHEMAS["order_items"])
    had_price = "price" not in added
    products = store.read("products", SCHEMAS["products"])
    backfilled = audits.backfilled_lines(lines, products).checkpoint(eager=True)
    report = audits.price_migration_report(backfilled).collect()
    if report[0]["filled"] > 0 or not had_price:
        store.write(backfilled.drop("previous_price"), "order_items")
    return store.spark.createDataFrame(
        report, "lines bigint, null_before bigint, filled bigint, null_after bigint, negative_prices bigint")


ORDER_DETAILS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("line_total", T.DecimalType(21, 2)),
    ]))),
    T.StructField("total_price", T.DecimalType(31, 2)),
])


def export_order_history_json(tables: ShopTables, store: TableStore, name: str = "order_history",
                              compression: str = "none") -> DataFrame:
    """Writes the nested order history as JSON lines, one object per order, with explicit nulls.

    Keys and product names repeat on every line, so a large history takes far less room with
    ``compression`` (such as ``gzip``).  Returns the rows read back from the committed files.
    """
    details = history.order_details(tables.customers, tables.orders, tables.items, tables.products)
    version = store.write(details, name, fmt="json",
                          options={"ignoreNullFields": "false", "encoding": "UTF-8", "compression": compression})
    return store.spark.read.schema(ORDER_DETAILS_SCHEMA).json(version)


def batch_tag(job: str, batch: str) -> str:
    """The tag of a job's writes for ``batch``; other jobs with a batch of that name are not concerned."""
    return f"{job}/{batch}"


def _tables_before(store: TableStore, tag: str) -> ShopTables:
    return ShopTables(*(store.read(name, SCHEMAS[name], without_tag=tag) for name in SHOP_TABLES))


def highest_key(store: TableStore, name: str, key: str, without_tag: str) -> int:
    """Highest ``key`` in ``name`` (0 if empty), reading its parts newest first.

    Appended parts only ever hold keys above everything before them, so the
    newest part holding any row has the maximum; the whole table is read only
    when no later part has a row.
    """
    for path in reversed(store.live_paths(name, without_tag)):
        value = store.spark.read.parquet(path).agg(F.max(key)).first()[0]
        if value is not None:
            return int(value)
    return 0


CANCELLED_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
])


def _stock_given_back(store: TableStore, batch: str, cancelled: DataFrame) -> DataFrame:
    """The current products with the units that the earlier batches in the folder of ``batch`` still hold.

    The units of ``cancelled`` orders are back in stock already.
    """
    products = store.read("products", SCHEMAS["products"], without_tag=batch)
    others = store.live_paths("order_items", tag_folder(batch))
    own = [path for path in store.live_paths("order_items", batch) if path not in others]
    if not own:
        return products
    lines = store.spark.read.schema(SCHEMAS["order_items"]).parquet(*own).join(cancelled, "order_id", "left_anti")
    return _restocked(products, lines)


def _restocked(products: DataFrame, lines: DataFrame) -> DataFrame:
    back = lines.groupBy("product_id").agg(F.sum("quantity").alias("_back"))
    return (products.join(back, "product_id", "left")
            .withColumn("stock", (F.col("stock") + F.coalesce("_back", F.lit(0))).cast("int"))
            .select(*SCHEMAS["products"].fieldNames()))


def _cancelled_again(store: TableStore, batch: str, cancelled: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``cancelled`` with the order ids that the same purchases have in the new ``outcomes``."""
    purchases = (store.read("placement_outcomes", without_tag=batch)
                 .select("order_id", F.col("request_id").alias("_purchase")).where("order_id IS NOT NULL"))
    renumbered = outcomes.select(F.col("request_id").alias("_purchase"), F.col("order_id").alias("_new_id"))
    return (cancelled.join(purchases, "order_id", "left").join(renumbered, "_purchase", "left")
            .select(F.coalesce("_new_id", "order_id").alias("order_id"), "request_id").checkpoint(eager=True))


def place_orders(store: TableStore, requests: DataFrame, as_of: dt.date, batch: str,
                 redo: bool = False) -> DataFrame:
    """Places a request batch against the tables in ``store`` and commits the results.

    New orders, lines, receipts, rejects and outcomes are appended and the
    products table gets a new version with the stock after the batch, all
    tagged with the job and ``batch``.  The batch is decided against the tables
    as they were before any such write, and only outputs not yet committed
    are written, so rerunning a batch after a stop applies it exactly once.
    Returns the committed outcomes; a finished batch is not decided again.

    With ``redo``, ``requests`` holds those of all earlier batches in the same
    folder too: the stock that they took is given back, all are decided again, and
    the results take the place of the earlier ones.  Purchases cancelled in the meantime
    stay cancelled under their new order ids; their units return once all are decided.
    """
    batch = batch_tag("place_orders", batch)
    if store.has_tag("placement_outcomes", batch):  # written last
        return store.read_tagged("placement_outcomes", batch)
    before = tag_folder(batch) if redo else batch
    tables = _tables_before(store, before)
    cancelled = store.read("cancelled_orders", CANCELLED_ORDERS_SCHEMA, without_tag=batch)
    stocked = _stock_given_back(store, batch, cancelled) if redo else tables.products
    result = placement.place_orders(
        requests, tables.customers, stocked, tables.orders, tables.items, as_of,
        first_order_id=highest_key(store, "shop_orders", "order_id", before) + 1,
        first_order_item_id=highest_key(store, "order_items", "order_item_id", before) + 1)
    products = (stocked.drop("stock").join(result.stock, "product_id")
                .select(*SCHEMAS["products"].fieldNames()))
    if redo and store.exists("placement_outcomes") and not cancelled.isEmpty():
        cancelled = _cancelled_again(store, batch, cancelled, result.outcomes)
        products = _restocked(products, result.new_items.join(cancelled, "order_id", "left_semi"))
        if not store.has_tag("cancelled_orders", batch):
            store.write(cancelled, "cancelled_orders", tag=batch)
    if not store.has_tag("products", batch):
        store.write(products, "products", tag=batch)
    outputs = [("shop_orders", result.new_orders), ("order_items", result.new_items), ("receipts", result.receipts),
               ("rejects", result.rejects), ("placement_outcomes", result.outcomes)]
    for name, df in outputs:
        if not store.has_tag(name, batch):
            store.append(df, name, tag=batch, redo=redo)
    return store.read_tagged("placement_outcomes", batch)


def cancel_orders(store: TableStore, requests: DataFrame, batch: str) -> DataFrame:
    """Cancels orders of the tables in ``store``: writes the returned stock, the cancelled orders and the report.

    Orders cancelled by an earlier batch stay cancelled.  Outputs committed
    before a stop are not written again, so stock returns once.  Returns the
    committed report; a finished batch is not decided again.
    """
    batch = batch_tag("cancel_orders", batch)
    if store.has_tag("cancellations", batch):  # written last
        return store.read_tagged("cancellations", batch)
    tables = _tables_before(store, batch)
    result = cancellations.cancel_orders(
        requests, tables.orders, tables.items, tables.products,
        store.read("cancelled_orders", CANCELLED_ORDERS_SCHEMA, without_tag=batch))
    outputs = [("products", result.products, store.write), ("cancelled_orders", result.cancelled, store.append),
               ("cancellations", result.report, store.append)]
    for name, df, commit in outputs:
        if not store.has_tag(name, batch):
            commit(df, name, tag=batch)
    return store.read_tagged("cancellations", batch)


def register_customers(store: TableStore, signups: DataFrame, batch: str, redo: bool = False) -> DataFrame:
    """Registers a sign-up batch against the customers in ``store``; appends customers and decisions.

    Registered customers get role ``customer``; no password or secret is stored.
    Returns the committed decisions; a finished batch is not decided again.
    With ``redo``, ``signups`` holds those of all earlier batches in the same
    folder too, and their results take the place of the earlier ones.
    """
    batch = batch_tag("register_customers", batch)
    if store.has_tag("registrations", batch):  # written last
        return store.read_tagged("registrations", batch)
    customers = store.read("customers", SCHEMAS["customers"], without_tag=tag_folder(batch) if redo else batch)
    decided = accounts.register_customers(signups, customers).checkpoint(eager=True)
    added = decided.where(F.col("status") == "registered").select(
        "customer_id", "first_name", "last_name", "email", F.lit("customer").alias("role"))
    if not store.has_tag("customers", batch):
        store.append(added, "customers", tag=batch, redo=redo)
    store.append(decided.drop("first_name", "last_name"), "registrations", tag=batch, redo=redo)
    return store.read_tagged("registrations", batch)


def erase_customers(tables: ShopTables, requests: DataFrame, store: TableStore) -> DataFrame:
    """Cascading erasure: writes lines, then orders, then customers without the erased rows."""
    erasure = accounts.delete_customers_cascade(requests, tables.customers, tables.orders, tables.items)
    report = erasure.report.checkpoint(eager=True)
    store.write(erasure.items, "order_items")
    store.write(erasure.orders, "shop_orders")
    store.write(erasure.customers, "customers")
    store.write(report, "erasures")
    return report


def erase_and_update_reports(store: TableStore, requests: DataFrame, batch: str) -> DataFrame:
    """Erases customers from the tables in ``store`` and brings its customer and product reports up to date.

    Reports that ``store`` lacks are computed first.  The tables and both reports are
    tagged with ``batch`` and derived from what was there before, so a rerun after a stop
    takes nothing off twice.  Returns the report rows that changed or went.
    """
    batch = batch_tag("erase_and_update_reports", batch)
    if store.has_tag("report_changes", batch):  # written last
        return store.read_tagged("report_changes", batch)
    tables = _tables_before(store, batch)
    makers = {"customer_stats": lambda: sales.customer_stats(tables.customers, tables.orders, tables.items),
              "product_stats": lambda: sales.product_stats(tables.products, tables.orders, tables.items)}
    for name, report in makers.items():
        if not store.exists(name):
            store.write(report(), name)
    result = upkeep.reports_after_erasures(requests, *(store.read(name, without_tag=batch) for name in makers), tables)
    erasure = accounts.delete_customers_cascade(requests, tables.customers, tables.orders, tables.items)
    outputs = [("order_items", erasure.items), ("shop_orders", erasure.orders), ("customers", erasure.customers),
               ("customer_stats", result.customer_stats), ("product_stats", result.product_stats),
               ("report_changes", result.changes)]
    for name, df in outputs:
        if not store.has_tag(name, batch):
            store.write(df, name, tag=batch)
    return store.read_tagged("report_changes", batch)


def delete_unused_customers(tables: ShopTables, requests: DataFrame, store: TableStore) -> DataFrame:
    """Deletes requested customers without orders: writes the remaining customers and the decisions."""
    restriction = accounts.delete_customers_restrict(requests, tables.customers, tables.orders)
    report = restriction.report.checkpoint(eager=True)
    store.write(restriction.customers, "customers")
    store.write(report, "restricted_erasures")
    return report


def load_customers(batch: DataFrame, store: TableStore) -> DataFrame:
    """Appends the customers of a bulk load that clash with none before them; writes the others apart."""
    existing = store.read("customers", SCHEMAS["customers"]) if store.exists("customers") else None
    kept, skipped = skip_conflicts(batch, ["customer_id", "email"], "customer_id", existing)
    columns = SCHEMAS["customers"].fieldNames()
    store.append(skipped.select(*columns), "skipped_customers")
    return store.spark.read.parquet(store.append(kept.select(*columns), "customers"))


def backfill_item_prices(tables: ShopTables, store: TableStore) -> DataFrame:
    """Writes the order lines with missing prices filled from the catalog as a new version."""
    return store.spark.read.parquet(
        store.write(audits.backfill_item_prices(tables.items, tables.products), "order_items"))


def clean_order_items(tables: ShopTables, store: TableStore) -> DataFrame:
    """Writes clean lines as one table and quarantined lines, with the rule they break, as another."""
    lines = audits.lines_with_status(tables.items, tables.orders, tables.products).checkpoint(eager=True)
    store.write(lines.where("status = 'clean'").drop("status"), "clean_order_items")
    store.write(lines.where("status != 'clean'"), "quarantined_order_items")
    return lines.select("order_item_id", "status")


def create_categories(store: TableStore, requests: DataFrame, batch: str) -> DataFrame:
    """Decides a batch of category requests, numbering from the categories in ``store``; appends the created ones.

    Returns the committed decisions; a finished batch is not applied again.
    """
    batch = batch_tag("create_categories", batch)
    if not store.has_tag("category_outcomes", batch):
        categories = store.read("categories", SCHEMAS["categories"], without_tag=batch)
        decided = catalog.create_categories(requests, categories).checkpoint(eager=True)
        if not store.has_tag("categories", batch):
            added = decided.where(F.col("status") == "created").select("category_id", "name")
            store.append(added, "categories", tag=batch)
        store.append(decided, "category_outcomes", tag=batch)
    return store.read_tagged("category_outcomes", batch)


def _quarantined(parsed: DataFrame, path: str) -> DataFrame:
    """The malformed bodies among ``parsed``; texts that can hold a password are withheld."""
    body = F.lit(None).cast("string") if path.startswith("/users") else F.col("body")
    return parsed.where("malformed").select("request_id", F.lit(path).alias("path"), body.alias("body"))


def keep_bodies(parsed: DataFrame, path: str, store: TableStore) -> DataFrame:
    """Writes the malformed bodies of one route to the quarantine and returns the typed requests."""
    store.append(_quarantined(parsed, path), "quarantine")
    return parsed.drop("body")


def parse_request_log(request_log: DataFrame, store: TableStore, tag: str | None = None,
                      append: bool = False) -> DataFrame:
    """Routes every logged call and writes typed request tables plus a quarantine of bad bodies.

    Passwords are never written: only the named sign-up fields are kept, and
    quarantined bodies of sign-up and login calls are withheld.  With ``append`` the
    outputs are added to the tables (one micro-batch of a stream); outputs
    already committed under ``tag`` are not written again.  Each body is parsed
    once; all outputs are written from the fields read then.
    """
    checkpoint_root(store.spark)
    calls = request_bodies.parse_calls(request_log).checkpoint(eager=True)
    posts = lambda path: calls.where((F.col("method") == "POST") & (F.col("path") == path))
    typed = lambda path, *columns: posts(path).where("NOT malformed").select("request_id", *columns)
    email = F.when(is_valid_email(F.col("email")), normalise_email(F.col("email"))).alias("email")
    routes = calls.select("request_id", "route", "status")
    outputs = [
        ("order_requests", typed("/orders", F.col("user_id").alias("customer_id"), "items")),
        ("signups", typed("/users", "first_name", "last_name", "email")),
        ("category_requests", typed("/categories", "name")),
        ("login_emails", posts("/users/login").select("request_id", email)),
        ("quarantine", calls.where("malformed").where(F.col("path").isin("/orders", "/users", "/categories", "/users/login"))
         .select("request_id", "path", "body")),
        ("routes", routes),
    ]
    commit = store.append if append else store.write
    for name, df in outputs:
        if tag is None or not store.has_tag(name, tag):
            commit(df, name, tag=tag)
    return routes


def process_request_log(store: TableStore, request_log: DataFrame, as_of: dt.date, batch: str) -> DataFrame:
    """Applies the changing calls of a log to the tables in ``store``; writes the tables, the malformed
    calls and each call's outcome.

    All are tagged with ``batch`` and decided against the tables as they were before, so a
    rerun after a stop applies no call twice.  Returns the committed outcomes.
    """
    batch = batch_tag("process_request_log", batch)
    if store.has_tag("call_outcomes", batch):  # written last
        return store.read_tagged("call_outcomes", batch)
    result = call_log.process_calls(request_log, _tables_before(store, batch), as_of)
    tables = dict(zip(SHOP_TABLES, (result.tables.categories, result.tables.products, result.tables.customers,
                                    result.tables.orders, result.tables.items)))
    for name, df in tables.items():
        if not store.has_tag(name, batch):
            store.write(df, name, tag=batch)
    for name, df in (("quarantine", result.malformed), ("call_outcomes", result.outcomes)):
        if not store.has_tag(name, batch):
            store.append(df, name, tag=batch)
    return store.read_tagged("call_outcomes", batch)


def append_returning(store: TableStore, name: str, rows: DataFrame, key: str, order_by: str,
                     defaults: dict | None = None, tag: str | None = None) -> DataFrame:
    """Fills surrogate keys and defaults into new rows, appends them and returns the stored rows.

    Keys continue above the table's highest key in ``order_by`` order;
    ``defaults`` maps a column to a value (or Column) used where the row's
    value is NULL or the column is absent, for example ``order_date`` to
    today's date.
    """
    declared = SCHEMAS[name]
    current = store.read(name, declared, without_tag=tag) if store.exists(name) else None
    start = 0 if current is None else max_key(current, key)
    numbered = assign_keys(rows, order_by, start, key)
    columns = []
    for field in declared.fields:
        value = F.col(field.name) if field.name in numbered.columns else F.lit(None)
        if defaults and field.name in defaults:
            fallback = defaults[field.name]
            value = F.coalesce(value, fallback if isinstance(fallback, Column) else F.lit(fallback))
        columns.append(value.cast(field.dataType).alias(field.name))
    stored = numbered.select(*columns).checkpoint(eager=True)
    if tag is None or not store.has_tag(name, tag):
        store.append(stored, name, tag=tag)
    return stored


def check_input_schemas(spark: SparkSession, source: str) -> None:
    """Raises if any shop table in ``source`` differs from its declared schema."""
    for name in SHOP_TABLES:
        check_schema(spark.read.parquet(f"{source}/{name}.parquet").schema, SCHEMAS[name], name)
