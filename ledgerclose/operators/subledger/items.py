"""Predicates and helpers for classifying sub-ledger items."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import CREDIT, DEBIT, or_zero

# The values of ``party_type``.
CUSTOMER = "D"
SUPPLIER = "K"

# Composite key that identifies a party's account with one company.
PARTY_KEY = ["company", "party_type", "party"]


def is_customer_item() -> Column:
    return F.col("party_type") == CUSTOMER


def is_claim() -> Column:
    """Return whether an item requires payment: a customer debit or a supplier credit."""
    return _matches_party_side(customer=DEBIT, supplier=CREDIT)


def is_payment() -> Column:
    """Return whether an item settles claims: a customer credit or a supplier debit."""
    return _matches_party_side(customer=CREDIT, supplier=DEBIT)


def open_on(day: Column | date) -> Column:
    """Return whether an item was posted but not yet cleared as of the end of ``day``."""
    return (F.col("posting_date") <= day) & (
        F.isnull("cleared_on") | (F.col("cleared_on") > day)
    )


def filter_uncleared(items: DataFrame) -> DataFrame:
    return items.filter("cleared_on is null")


def with_tolerance(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the company's ``payment_tolerance``, or zero if it is null or the company is unknown."""
    joined = items.join(
        companies.select("company", "payment_tolerance"), "company", "left"
    )
    return joined.withColumn("payment_tolerance", or_zero("payment_tolerance"))


def _matches_party_side(customer: str, supplier: str) -> Column:
    return F.expr(
        f"party_type = '{CUSTOMER}' and side = '{customer}' "
        f"or party_type = '{SUPPLIER}' and side = '{supplier}'"
    )
