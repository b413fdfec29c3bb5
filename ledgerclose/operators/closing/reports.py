"""Closing entry reports that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerclose.defaults import DEFERRAL_ACCOUNT
from ledgerclose.operators.closing import accruals, entries
from ledgerclose.operators.ledger.balances import filter_by_year
from ledgerclose.sources.books import Books


def closing_entry_lines(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Flatten the prepared closing entries to one row per posting, optionally filtered by year."""
    prepared_entries = filter_by_year(Books(spark, data_dir)["closing_entries"], year)
    return entries.entry_lines(prepared_entries).drop("fiscal_year")


def closing_entry_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every prepared closing entry under its heading, with its postings and their total."""
    return entries.entry_listing(Books(spark, data_dir)["closing_entries"])


def accrual_entries(
    spark: SparkSession, data_dir: str, deferral_account: str = DEFERRAL_ACCOUNT
) -> DataFrame:
    """Generate the entries that allocate amounts evenly over their service periods."""
    return accruals.accrual_postings(
        Books(spark, data_dir)["journal_lines"], deferral_account
    )
