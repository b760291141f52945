"""CSV extracts read with a declared schema.

Each column of an extract is declared with its name in the file, its name in the table and its type.  The
file's header must have exactly the declared names, in order; another header stops the read.  Fields are read
as text and parsed strictly, so a value that doesn't fit its type is null and costs no other field.  Quoted
text may hold line breaks, so one task reads a file: write a large extract as a folder of several files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_int, parse_iso_date, parse_plain_float

PARSERS = {"int": parse_int, "date": parse_iso_date, "float": parse_plain_float}


@dataclass(frozen=True)
class Field:
    header: str
    name: str
    type: str = "string"

    def value(self) -> Column:
        """The field's value from its text; an empty field is null."""
        text = F.when(F.col(f"`{self.header}`") != "", F.col(f"`{self.header}`"))
        return PARSERS[self.type](text) if self.type in PARSERS else text


ORDERS_EXTRACT = (
    Field("OrderId", "id", "int"), Field("Date", "order_date", "date"), Field("Product", "product"), Field("Category", "category"),
    Field("Price", "price", "float"), Field("Quantity", "quantity", "int"), Field("Revenue", "revenue", "float"),
)
CUSTOMERS_EXTRACT = (
    Field("CustomerID", "id", "int"), Field("CustomerName", "customer_name"), Field("Age", "age", "int"), Field("Gender", "gender"),
    Field("Education", "education"), Field("Purchased", "purchased"),
)
TRANSACTIONS_EXTRACT = (
    Field("TransactionID", "id", "int"), Field("Country", "country"), Field("PaymentMethod", "payment_method"), Field("TransactionDate", "transaction_date"),
)


def read_extract(spark: SparkSession, path: str, fields: tuple[Field, ...]) -> DataFrame:
    """Typed rows of the extract at `path` (a file or a folder of files)."""
    declared = ", ".join(f"`{f.header}` string" for f in fields)
    texts = spark.read.csv(path, schema=declared, header=True, enforceSchema=False, multiLine=True, escape='"')
    return texts.select(*[f.value().alias(f.name) for f in fields])
