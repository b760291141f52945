"""Batch load of the orders, customers and transactions extracts into bronze tables, by id.

A load adds new ids and replaces the rows of ids it finds, nulls included.  Rows without an id match
nothing: each is added.  If several lines of an extract match one stored id, the load is refused.  A table
moves to its next version only once that is written, so a refused or failed load leaves it as it was.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.stamps import run_timestamp
from tillroll.operators.merge import merge_upsert
from tillroll.operators.tables import TableSpec, Workspace, spec
from tillroll.sources.extracts import CUSTOMERS_EXTRACT, ORDERS_EXTRACT, TRANSACTIONS_EXTRACT, Field, read_extract

EXTRACTS: dict[str, tuple[Field, ...]] = {"orders": ORDERS_EXTRACT, "customers": CUSTOMERS_EXTRACT, "transactions": TRANSACTIONS_EXTRACT}


def extract_table(dataset: str) -> TableSpec:
    columns = ", ".join(f"{f.name} {f.type}" for f in EXTRACTS[dataset])
    return spec("bronze_extracts", dataset, f"{columns}, run_date_time timestamp", f"The {dataset} extracts, upserted by id")


def load_extract(ws: Workspace, dataset: str, path: str) -> DataFrame:
    """Upsert the extract at `path` into its table, created if missing; returns the table."""
    table = extract_table(dataset)
    ws.create_table(table)
    rows = read_extract(ws.spark, path, EXTRACTS[dataset]).withColumn("run_date_time", run_timestamp())
    return ws.replace(table, merge_upsert(ws.read(table), rows, ["id"]))


def load_extracts(ws: Workspace, paths: Mapping[str, str]) -> DataFrame:
    """Load one extract of each dataset; returns the rows of all three tables, told apart by `dataset`."""
    tables = [load_extract(ws, dataset, path).select(F.lit(dataset).alias("dataset"), "*") for dataset, path in paths.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.select(*[c for c in rows.columns if c != "run_date_time"], "run_date_time")
