"""Silver layer: typed, renamed and deduplicated orders, customers and transactions.

Two families, kept apart because they give different results on the same input:

* *latest* jobs keep one row per id (the newest by date) and full-sync a keyed table;
* *view* jobs keep one row per (id, date), drop rows failing named not-null rules, add a surrogate
  key and are stored as a named, commented table recomputed on every refresh.

All of it is column expressions, one window per job and a write; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import (
    parse_dmy_date,
    parse_int,
    parse_iso_date,
    parse_plain_double,
    parse_plain_float,
)
from tillroll.functions.stamps import run_timestamp, surrogate_key
from tillroll.operators.dedup import latest_per_key, tie_break
from tillroll.operators.merge import merge_full_sync, merge_upsert
from tillroll.operators.quality import expect_or_drop, expectation_counts, observed_counts
from tillroll.operators.tables import TableSpec, Workspace, spec
from tillroll.sources.customer_json import customer_records
from tillroll.sources.tables import CUSTOMER_FILES, ORDER_FILES, TRANSACTION_FILES, read_table

# Notebook-path silver tables (keyed, maintained by full-sync merge).
SILVER_ORDERS = spec(
    "silver", "dim_orders",
    "order_id int NOT NULL, order_date date, product string, category string, price float, "
    "quantity int, revenue float, run_date_time timestamp",
)
SILVER_CUSTOMERS = spec(
    "silver", "dim_customers",
    "customer_id int NOT NULL, customer_name string, age int, gender string, education string, "
    "purchased string, created_date date, run_date_time timestamp",
)
SILVER_TRANSACTIONS = spec(
    "silver", "dim_transactions",
    "transaction_id string NOT NULL, country string, payment_method string, "
    "transaction_date date, run_date_time timestamp",
)

# Declarative-path silver views (materialised, recomputed on refresh).
ORDERS_VIEW = spec(
    "silver_mv", "dim_orders",
    "order_id int, order_date date, product string, category string, price double, quantity int, "
    "revenue double, run_date_time timestamp, surrogate_key bigint",
    "Typed orders, one per order id and date, rows without id or date dropped",
)
CUSTOMERS_VIEW = spec(
    "silver_mv", "dim_customers",
    "customer_id int, customer_name string, age int, gender string, education string, "
    "purchased string, created_date date, run_date_time timestamp, surrogate_key bigint",
    "Typed customer records, none dropped or deduplicated",
)
TRANSACTIONS_VIEW = spec(
    "silver_mv", "dim_transactions",
    "transaction_id int, country string, payment_method string, transaction_date date, "
    "run_date_time timestamp, surrogate_key bigint",
    "Typed transactions, one per id and date, rows without id or date dropped",
)

ORDER_ATTRIBUTES = ["product", "category", "price", "quantity", "revenue"]
CUSTOMER_ATTRIBUTES = ["customer_name", "age", "gender", "education", "purchased"]
TRANSACTION_ATTRIBUTES = ["country", "payment_method"]

ORDER_RULES = {"valid_order_id": "order_id IS NOT NULL", "valid_order_date": "order_date IS NOT NULL"}
TRANSACTION_RULES = {
    "valid_transaction_id": "transaction_id IS NOT NULL",
    "valid_transaction_date": "transaction_date IS NOT NULL",
}


# ---------------------------------------------------------------------------- typed columns

def typed_orders(order_files: DataFrame, money: str = "float") -> DataFrame:
    """Landed order lines renamed to snake case and parsed strictly; raw columns are dropped."""
    parse_money = parse_plain_float if money == "float" else parse_plain_double
    return order_files.select(
        parse_int("OrderId").alias("order_id"),
        parse_iso_date("Date").alias("order_date"),
        F.col("Product").alias("product"),
        F.col("Category").alias("category"),
        parse_money("Price").alias("price"),
        parse_int("Quantity").alias("quantity"),
        parse_money("Revenue").alias("revenue"),
    )


def typed_transactions(transaction_files: DataFrame, numeric_id: bool = False) -> DataFrame:
    """Landed transaction lines renamed; the id is kept as text unless `numeric_id`."""
    tid = parse_int("TransactionID") if numeric_id else F.col("TransactionID")
    return transaction_files.select(
        tid.alias("transaction_id"),
        F.col("Country").alias("country"),
        F.col("PaymentMethod").alias("payment_method"),
        F.col("TransactionDate").alias("transaction_date_text"),
        parse_dmy_date("TransactionDate").alias("transaction_date"),
    )


# ---------------------------------------------------------------------------- latest per id

def latest_orders(order_files: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row per order id: latest order_date (nulls last), ties by the other columns."""
    rows = typed_orders(order_files).where(F.col("order_id").isNotNull())
    order = [F.col("order_date").desc_nulls_last(), *tie_break(ORDER_ATTRIBUTES)]
    return latest_per_key(rows, ["order_id"], order).withColumn("run_date_time", run_timestamp(at))


def latest_customers(
    customer_files: DataFrame, chronological: bool = False, at: dt.datetime | None = None
) -> DataFrame:
    """One customer per id.

    By default the record with the greatest CreatedDate *text* wins, as the notebooks rank before
    parsing (`31-01-2024` beats `01-02-2024`); `chronological=True` ranks by the parsed date.
    """
    return latest_customer_records(customer_records(customer_files), chronological, at)


def latest_customer_records(records: DataFrame, chronological: bool = False,
                            at: dt.datetime | None = None) -> DataFrame:
    """`latest_customers` over already typed customer records."""
    rows = records.where(F.col("customer_id").isNotNull())
    rank_by = "created_date" if chronological else "created_date_text"
    order = [F.col(rank_by).desc_nulls_last(), *tie_break(CUSTOMER_ATTRIBUTES)]
    best = latest_per_key(rows, ["customer_id"], order)
    return best.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, "created_date", run_timestamp(at).alias("run_date_time")
    )


def latest_transactions(transaction_files: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One transaction per id text, ranked by the TransactionDate text, then parsed."""
    rows = typed_transactions(transaction_files).where(F.col("transaction_id").isNotNull())
    order = [F.col("transaction_date_text").desc_nulls_last(), *tie_break(TRANSACTION_ATTRIBUTES)]
    best = latest_per_key(rows, ["transaction_id"], order)
    return best.select(
        "transaction_id", *TRANSACTION_ATTRIBUTES, "transaction_date",
        run_timestamp(at).alias("run_date_time"),
    )


# ---------------------------------------------------------------------------- views

def view_orders(order_files: DataFrame) -> DataFrame:
    return typed_orders(order_files, money="double")


def view_transactions(transaction_files: DataFrame) -> DataFrame:
    return typed_transactions(transaction_files, numeric_id=True).drop("transaction_date_text")


def orders_view_candidates(rows: DataFrame) -> DataFrame:
    """Typed orders, one per (order_id, order_date) with nulls grouped, before the rules drop."""
    return latest_per_key(rows, ["order_id", "order_date"], tie_break(ORDER_ATTRIBUTES))


def transactions_view_candidates(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["transaction_id", "transaction_date"], tie_break(TRANSACTION_ATTRIBUTES))


def orders_view(rows: DataFrame, at: dt.datetime | None = None,
                observation: Observation | None = None) -> DataFrame:
    kept = expect_or_drop(orders_view_candidates(rows), ORDER_RULES, observation)
    return kept.withColumn("run_date_time", run_timestamp(at)).withColumn("surrogate_key", surrogate_key())


def transactions_view(rows: DataFrame, at: dt.datetime | None = None,
                      observation: Observation | None = None) -> DataFrame:
    kept = expect_or_drop(transactions_view_candidates(rows), TRANSACTION_RULES, observation)
    return kept.withColumn("run_date_time", run_timestamp(at)).withColumn("surrogate_key", surrogate_key())


def customers_view(rows: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return rows.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, "created_date",
        run_timestamp(at).alias("run_date_time"), surrogate_key().alias("surrogate_key"),
    )


def view_rule_counts(order_files: DataFrame, transaction_files: DataFrame) -> DataFrame:
    """Rows each named rule passes and drops in the two filtered views (after dedup)."""
    orders = expectation_counts(orders_view_candidates(view_orders(order_files)), ORDER_RULES)
    txns = expectation_counts(transactions_view_candidates(view_transactions(transaction_files)), TRANSACTION_RULES)
    return orders.select(F.lit("silver_orders_view").alias("dataset"), "*").unionByName(
        txns.select(F.lit("silver_transactions_view").alias("dataset"), "*")
    )


def order_rejects(order_files: DataFrame) -> DataFrame:
    """Order lines the orders view drops, with the rules each fails (`valid_order_id`,
    `valid_order_date`, comma-separated in that order)."""
    oid = parse_int("OrderId")
    odate = parse_iso_date("Date")
    failed = F.concat_ws(
        ",",
        F.when(oid.isNull(), F.lit("valid_order_id")),
        F.when(odate.isNull(), F.lit("valid_order_date")),
    )
    return order_files.where(oid.isNull() | odate.isNull()).select(
        "source_file", "line_no", "OrderId", "Date", failed.alias("failed_rules")
    )


# ---------------------------------------------------------------------------- jobs

def full_sync(ws: Workspace, table: TableSpec, source: DataFrame, keys: list[str]) -> DataFrame:
    """Create `table` if missing and full-sync it from `source`, atomically."""
    ws.create_table(table)
    return ws.replace(table, merge_full_sync(ws.read(table), source, keys))


def record_rule_counts(ws: Workspace, dataset: str, counts: list[tuple[str, int, int]],
                       at: dt.datetime | None = None) -> None:
    """Append one refresh's per-rule counts to the quality log table."""
    log = spec("quality", "rule_log",
               "dataset string, rule string, passed bigint, failed bigint, logged_at timestamp",
               "Rows passed and dropped by each named rule, per refresh")
    ws.create_table(log)
    rows = ws.spark.createDataFrame(
        [(dataset, r, p, f) for r, p, f in counts], "dataset string, rule string, passed bigint, failed bigint"
    ).withColumn("logged_at", run_timestamp(at))
    rows.select(*log.column_names).write.insertInto(ws.name(log))


def silver_orders_latest(spark: SparkSession, tables: str, ws: Workspace | None = None) -> DataFrame:
    """Latest landed row per order id, full-synced into silver orders."""
    ws = ws or Workspace.from_session(spark, run="silver_orders")
    source = latest_orders(read_table(spark, tables, ORDER_FILES))
    return full_sync(ws, SILVER_ORDERS, source, ["order_id"])


NEW_FILES_FROM = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def upsert_orders(ws: Workspace, new_files: DataFrame) -> DataFrame:
    """Take the latest orders of newly landed files into silver orders.

    An id in the new files gets its new row as a whole, nulls included; other ids keep theirs.  The
    table moves to its next version only after that is written.
    """
    ws.create_table(SILVER_ORDERS)
    return ws.replace(SILVER_ORDERS, merge_upsert(ws.read(SILVER_ORDERS), latest_orders(new_files), ["order_id"]))


def incremental_orders_upsert(spark: SparkSession, tables: str, ws: Workspace | None = None,
                              new_from: dt.datetime = NEW_FILES_FROM) -> DataFrame:
    """Silver orders from the files landed before `new_from`, then upserted from those landed since."""
    ws = ws or Workspace.from_session(spark, run="orders_upsert")
    files = read_table(spark, tables, ORDER_FILES)
    full_sync(ws, SILVER_ORDERS, latest_orders(files.where(F.col("landed_at") < F.lit(new_from))), ["order_id"])
    return upsert_orders(ws, files.where(F.col("landed_at") >= F.lit(new_from)))


def silver_customers_latest(spark: SparkSession, tables: str, ws: Workspace | None = None,
                            chronological: bool = False) -> DataFrame:
    """One customer per id (text-ranked date by default), full-synced into silver customers."""
    ws = ws or Workspace.from_session(spark, run="silver_customers")
    source = latest_customers(read_table(spark, tables, CUSTOMER_FILES), chronological=chronological)
    return full_sync(ws, SILVER_CUSTOMERS, source, ["customer_id"])


def silver_customers_chronological(spark: SparkSession, tables: str, ws: Workspace | None = None) -> DataFrame:
    """Calendar-latest customer per id, full-synced into silver customers."""
    return silver_customers_latest(spark, tables, ws, chronological=True)


def silver_transactions_latest(spark: SparkSession, tables: str, ws: Workspace | None = None) -> DataFrame:
    """One transaction per id text, full-synced into silver transactions."""
    ws = ws or Workspace.from_session(spark, run="silver_transactions")
    source = latest_transactions(read_table(spark, tables, TRANSACTION_FILES))
    return full_sync(ws, SILVER_TRANSACTIONS, source, ["transaction_id"])


def refresh_orders_view(ws: Workspace, rows: DataFrame) -> DataFrame:
    obs = Observation("silver_orders_view")
    out = ws.replace(ORDERS_VIEW, orders_view(rows, observation=obs))
    record_rule_counts(ws, "silver_orders_view", observed_counts(obs, ORDER_RULES))
    return out


def refresh_transactions_view(ws: Workspace, rows: DataFrame) -> DataFrame:
    obs = Observation("silver_transactions_view")
    out = ws.replace(TRANSACTIONS_VIEW, transactions_view(rows, observation=obs))
    record_rule_counts(ws, "silver_transactions_view", observed_counts(obs, TRANSACTION_RULES))
    return out


def refresh_customers_view(ws: Workspace, rows: DataFrame) -> DataFrame:
    return ws.replace(CUSTOMERS_VIEW, customers_view(rows))


def silver_orders_view(spark: SparkSession, tables: str, ws: Workspace | None = None) -> DataFrame:
    """Materialise the typed orders view, recording per-rule drop counts."""
    ws = ws or Workspace.from_session(spark, run="silver_orders_view")
    return refresh_orders_view(ws, view_orders(read_table(spark, tables, ORDER_FILES)))


def silver_transactions_view(spark: SparkSession, tables: str, ws: Workspace | None = None) -> DataFrame:
    """Materialise the typed transactions view, recording per-rule drop counts."""
    ws = ws or Workspace.from_session(spark, run="silver_transactions_view")
    return refresh_transactions_view(ws, view_transactions(read_table(spark, tables, TRANSACTION_FILES)))


def silver_customers_view(spark: SparkSession, tables: str, ws: Workspace | None = None) -> DataFrame:
    """Materialise every typed customer record."""
    ws = ws or Workspace.from_session(spark, run="silver_customers_view")
    return refresh_customers_view(ws, customer_records(read_table(spark, tables, CUSTOMER_FILES)))


def expect_or_drop_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per dataset and rule, rows passed and dropped by the views' not-null rules."""
    return view_rule_counts(read_table(spark, tables, ORDER_FILES), read_table(spark, tables, TRANSACTION_FILES))


def silver_orders_rejects(spark: SparkSession, tables: str, ws: Workspace | None = None) -> DataFrame:
    """Quarantine the order lines the orders view drops, with the rules they fail."""
    ws = ws or Workspace.from_session(spark, run="silver_orders_rejects")
    table = spec("quarantine", "order_rejects",
                 "source_file string, line_no int, OrderId string, Date string, failed_rules string",
                 "Landed order lines dropped by the orders view's rules")
    return ws.replace(table, order_rejects(read_table(spark, tables, ORDER_FILES)))
