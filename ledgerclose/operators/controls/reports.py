"""Control and reconciliation reports that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerclose.defaults import CLOSING_YEAR
from ledgerclose.operators.controls import quality, reconciliation, sampling
from ledgerclose.sources.books import Books


def ledger_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all completeness and accuracy rule violations in journal lines and documents."""
    books = Books(spark, data_dir)
    return quality.find_violations(
        books["journal_headers"], books["journal_lines"], books.master()
    )


def document_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each company's yearly document number sequence."""
    return quality.find_number_gaps(Books(spark, data_dir)["journal_headers"])


def ledger_journal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts and periods where the stored ledger does not match the journal."""
    books = Books(spark, data_dir)
    return reconciliation.reconcile_ledger_to_journal(
        books["period_balances"], books["journal_lines"], books["journal_headers"]
    )


def subledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents whose customer or supplier items do not match the journal."""
    books = Books(spark, data_dir)
    return reconciliation.reconcile_subledger_to_journal(
        books["subledger_items"], books["journal_lines"], books.master()
    )


def opening_balance_check(
    spark: SparkSession, data_dir: str, through_year: int = CLOSING_YEAR
) -> DataFrame:
    """List the stored opening balances that were carried forward incorrectly."""
    books = Books(spark, data_dir)
    return reconciliation.reconcile_opening_balances(
        books["period_balances"], books.master(), through_year
    )


def audit_sample(
    spark: SparkSession, data_dir: str, year: int = CLOSING_YEAR, points: int = 100
) -> DataFrame:
    """Draw a deterministic, value-weighted sample of each company's debit postings."""
    return sampling.monetary_unit_sample(
        Books(spark, data_dir)["journal_lines"], year, points
    )
