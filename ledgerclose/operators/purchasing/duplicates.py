"""Duplicate supplier invoice detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import array_total
from ledgerclose.functions.text import clean_identifier
from ledgerclose.operators.generic.joins import join_aggregated

INVOICE_DEDUP_KEY = ["company", "party", "clean_ref", "amount"]


def find_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Find invoices matching an earlier one on company, supplier, amount and normalized reference.

    Each duplicate references the earliest invoice in its group, so a group of n yields n - 1 rows.
    Invoices with no supplier, no reference or a zero amount cannot be matched reliably and are
    skipped.
    """
    candidates = invoices.select(
        "invoice",
        "fiscal_year",
        "posting_date",
        "company",
        "party",
        clean_identifier("external_ref").alias("clean_ref"),
        array_total("invoice_lines.amount").alias("amount"),
    ).filter("party is not null and clean_ref != '' and amount != 0")
    sort_key = F.struct("posting_date", "fiscal_year", "invoice")
    originals = (
        candidates.groupBy(INVOICE_DEDUP_KEY)
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("entries"))
        .filter("entries > 1")
    )
    return (
        join_aggregated(candidates, originals, INVOICE_DEDUP_KEY)
        .filter(sort_key != F.col("original"))
        .selectExpr(
            "invoice",
            "fiscal_year",
            *INVOICE_DEDUP_KEY,
            "original.invoice as original_invoice",
            "original.fiscal_year as original_year",
            "datediff(posting_date, original.posting_date) as days_apart",
        )
    )
