"""Batch reads of the raw landing tables kept as Parquet in one folder (one file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_FILES = "order_files"
CUSTOMER_FILES = "customer_files"
TRANSACTION_FILES = "transaction_files"
SALE_LEDGER = "sale_ledger"
ORDER_CHANGES = "order_changes"
CUSTOMER_CONTACTS = "customer_contacts"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder`; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(folder, name))
