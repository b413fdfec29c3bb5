"""Group report entry points that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import CLOSING_YEAR, YEAR_END, YEAR_START
from ledgerclose.operators.group import consolidation, intercompany
from ledgerclose.operators.ledger.balances import filter_by_year
from ledgerclose.sources.books import Books


def intercompany_balances(
    spark: SparkSession,
    data_dir: str,
    date_from: date = YEAR_START,
    date_to: date = YEAR_END,
) -> DataFrame:
    """Report each company's open positions with its partners, largest first."""
    books = Books(spark, data_dir)
    positions = intercompany.open_positions(
        books["journal_lines"], books["journal_headers"], date_from, date_to
    )
    return positions.orderBy(
        F.abs("net_balance").desc(), "company", "partner", "account"
    )


def intercompany_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Reconcile the intercompany balances of each company pair and report any differences."""
    books = Books(spark, data_dir)
    return intercompany.reconcile_positions(
        books["journal_lines"], books["journal_headers"], books.master(), as_of
    )


def intercompany_document_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match intercompany invoices to the buyers' documents to explain balance differences."""
    books = Books(spark, data_dir)
    return intercompany.match_documents(
        books["journal_lines"], books["journal_headers"]
    )


def consolidated_trial_balance(
    spark: SparkSession, data_dir: str, year: int = CLOSING_YEAR
) -> DataFrame:
    """Consolidate a year's postings across companies that share a currency."""
    books = Books(spark, data_dir)
    return consolidation.consolidate_by_currency(
        filter_by_year(books["journal_lines"], year), books["companies"]
    )


def subgroup_consolidation(
    spark: SparkSession, data_dir: str, year: int = CLOSING_YEAR
) -> DataFrame:
    """Consolidate a year's postings at every level of the ownership hierarchy."""
    books = Books(spark, data_dir)
    return consolidation.consolidate_by_subgroup(
        filter_by_year(books["journal_lines"], year), books["companies"]
    )
