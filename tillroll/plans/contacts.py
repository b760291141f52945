"""Customer contact emails: format check over the whole table, latest contact per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.email import is_valid_email
from tillroll.operators.dedup import latest_per_key
from tillroll.sources.tables import CUSTOMER_CONTACTS, read_table


def flag_emails(contacts: DataFrame) -> DataFrame:
    """Every contact row with `is_valid`, the address format check (null is false)."""
    return contacts.select("customer_id", "email", "updated_at", is_valid_email("email").alias("is_valid"))


def latest_contacts(contacts: DataFrame) -> DataFrame:
    """Each customer's most recent contact (ties: email ascending, nulls last), flagged."""
    order = [F.col("updated_at").desc(), F.col("email").asc_nulls_last()]
    return flag_emails(latest_per_key(contacts, ["customer_id"], order))


def email_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Flag whether each contact email has a valid address format."""
    return flag_emails(read_table(spark, tables, CUSTOMER_CONTACTS))


def latest_contact_per_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's most recent contact email with its format flag."""
    return latest_contacts(read_table(spark, tables, CUSTOMER_CONTACTS))
