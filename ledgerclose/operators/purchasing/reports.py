"""Purchasing reports that read their input tables from a data directory."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import YEAR_END
from ledgerclose.functions.money import CENT
from ledgerclose.operators.purchasing import duplicates, receipts
from ledgerclose.sources.books import Books


def receipt_invoice_differences(
    spark: SparkSession,
    data_dir: str,
    company: str | None = None,
    tolerance: Decimal = CENT,
) -> DataFrame:
    """List receipts with a missing or mismatched invoice, largest absolute difference first."""
    books = Books(spark, data_dir, company)
    mismatches = receipts.find_receipt_invoice_mismatches(
        books["goods_movements"], books["supplier_invoices"], tolerance
    )
    return mismatches.orderBy(
        F.abs("difference").desc(), "company", "movement_doc", "invoice"
    )


def receipt_invoice_clearing(
    spark: SparkSession,
    data_dir: str,
    as_of: date = YEAR_END,
    tolerance: Decimal = CENT,
) -> DataFrame:
    """Net receipts and invoices per purchase order line and compute the amount to clear."""
    books = Books(spark, data_dir)
    return receipts.net_by_order_line(
        books["goods_movements"], books["supplier_invoices"], as_of, tolerance
    )


def uninvoiced_receipts_aging(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Report the value and age of goods received but not yet invoiced."""
    books = Books(spark, data_dir)
    return receipts.find_uninvoiced_deliveries(
        books["goods_movements"], books["supplier_invoices"], as_of
    )


def duplicate_supplier_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate supplier invoices, ignoring formatting differences in their references."""
    return duplicates.find_duplicate_invoices(
        Books(spark, data_dir)["supplier_invoices"]
    )
