"""Customer records from landed JSON files.

A customers file is an indented JSON array of objects.  Each object becomes a VARIANT, which keeps the
JSON type of every value: that is how `"Age": 57` is told from `"Age": "57"`.  Spark's size limit for a
VARIANT thus holds for an object, not for a file.  Parsing runs per file on the executors; a file that is cut off or is not an array
of objects is flagged, never raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_dmy_date

# Keys of a customer object, in the order the loaders write them.
CUSTOMER_KEYS = [
    "CustomerID",
    "CustomerName",
    "Age",
    "Gender",
    "Education",
    "Purchased",
    "CreatedDate",
]


def array_elements(body: Column | str) -> Column:
    """The elements of a JSON array, each a VARIANT of its own; null if the text is something else."""
    return F.from_json(body, "array<variant>")


def readable_array(body: Column | str = "body") -> Column:
    """True when the text is a JSON array whose every element is an object."""
    body = F.col(body) if isinstance(body, str) else body
    elements = array_elements(body)
    return F.coalesce(
        F.forall(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT")),
        F.lit(False),
    )


def customer_elements(files: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of every readable body: the file's other columns, `element_pos`
    (0-based position in the array) and `element` (VARIANT)."""
    keep = [c for c in files.columns if c != body]
    return (
        files.where(readable_array(body))
        .select(*keep, F.posexplode(array_elements(body)).alias("element_pos", "element"))
    )


def json_type(element: Column, key: str) -> Column:
    """JSON type of `element.key`: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT..."""
    return F.schema_of_variant(F.try_variant_get(element, f"$.{key}", "variant"))


def json_text(element: Column, key: str) -> Column:
    """Text of a value: a string without quotes, a number as text; null for JSON null or missing."""
    return F.try_variant_get(element, f"$.{key}", "string")


def json_integer(element: Column, key: str, type_name: str = "int") -> Column:
    """The value if it is a JSON integer (within range of `type_name`), else null."""
    return F.when(
        json_type(element, key) == "BIGINT",
        F.try_variant_get(element, f"$.{key}", type_name),
    )


def typed_customer_records(elements: DataFrame, element: str = "element") -> DataFrame:
    """Typed customer columns of each element.

    customer_id is a JSON integer or a string of digits; age a JSON integer; the other attributes
    are the JSON strings as given; created_date_text is CreatedDate as written and created_date
    that text parsed strictly as dd-MM-yyyy.
    """
    e = F.col(element)
    id_text = json_text(e, "CustomerID")
    id_type = json_type(e, "CustomerID")
    customer_id = (
        F.when(id_type == "BIGINT", F.try_variant_get(e, "$.CustomerID", "int"))
        .when((id_type == "STRING") & id_text.rlike(r"^[0-9]+\z"), id_text.try_cast("int"))
    )
    created = json_text(e, "CreatedDate")
    keep = [c for c in elements.columns if c != element]
    return elements.select(
        *keep,
        customer_id.alias("customer_id"),
        json_text(e, "CustomerName").alias("customer_name"),
        json_integer(e, "Age").alias("age"),
        json_text(e, "Gender").alias("gender"),
        json_text(e, "Education").alias("education"),
        json_text(e, "Purchased").alias("purchased"),
        created.alias("created_date_text"),
        parse_dmy_date(created).alias("created_date"),
    )


def customer_records(files: DataFrame) -> DataFrame:
    """Typed customer records of every readable file in a customer_files-shaped DataFrame."""
    return typed_customer_records(customer_elements(files))
