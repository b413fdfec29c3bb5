"""Streaming tables of unsettled items. Rows are deleted once both sides reconcile."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.functions.money import (
    CENT,
    TOTAL,
    subtract_amounts,
    signed,
    total,
    totals,
)
from ledgerclose.operators.purchasing.receipts import union_receipts_and_invoices
from ledgerclose.operators.subledger.items import is_payment
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import resolve_output_folder
from ledgerclose.sources.keyed_table import KeyedTable
from ledgerclose.streaming.runner import CATCH_UP, IngestOptions, upsert_stream

OPEN_CASES_SCHEMA = f"""
    company string, party string, case_item bigint, item_count bigint, remaining {TOTAL},
    last_posting_date date
"""
ORDER_DIFFERENCES_SCHEMA = f"""
    company string, po string, receipt_amount {TOTAL}, invoice_amount {TOTAL}, difference {TOTAL},
    last_posting_date date
"""


def stream_open_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    intake: IngestOptions = CATCH_UP,
) -> DataFrame:
    """Apply incoming payments to invoices and maintain the outstanding balances in ``open_cases``.

    A case groups an item with the payments that reference it, regardless of arrival order.
    """
    folder = resolve_output_folder(spark, output, "stream_open_items")
    keys = ["company", "party", "case_item"]
    cases = (
        Books(spark, data_dir)
        .stream("subledger_items", intake.files_per_batch)
        .withColumn(
            "case_item",
            F.coalesce(F.when(is_payment(), F.col("cites_item")), "item_id"),
        )
        .groupBy(keys)
        .agg(
            F.count("*").alias("item_count"),
            total(signed()).alias("remaining"),
            F.max("posting_date").alias("last_posting_date"),
        )
    )
    table = KeyedTable(folder / "open_cases", OPEN_CASES_SCHEMA, keys)
    return upsert_stream(
        cases, table, folder, intake, delete_where=F.col("remaining") == 0
    )


def stream_receipt_invoice_balance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    intake: IngestOptions = CATCH_UP,
    tolerance: Decimal = CENT,
) -> DataFrame:
    """Maintain the ``differences`` table of purchase orders with a receipt/invoice mismatch."""
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "stream_receipt_invoice_balance")
    keys = ["company", "po"]
    movements = books.stream("goods_movements", intake.files_per_batch)
    invoices = books.stream("supplier_invoices", intake.files_per_batch)
    orders = (
        union_receipts_and_invoices(movements, invoices)
        .filter("po is not null")
        .groupBy(keys)
        .agg(
            *totals("receipt_amount", "invoice_amount"),
            F.max("posting_date").alias("last_posting_date"),
        )
        .withColumn("difference", subtract_amounts("receipt_amount", "invoice_amount"))
    )
    table = KeyedTable(folder / "differences", ORDER_DIFFERENCES_SCHEMA, keys)
    within_tolerance = F.abs("difference") <= F.lit(tolerance)
    return upsert_stream(orders, table, folder, intake, delete_where=within_tolerance)
