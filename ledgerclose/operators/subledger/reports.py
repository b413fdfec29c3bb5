"""Customer and supplier reports that read their tables from a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerclose.defaults import CLOSING_YEAR, YEAR_END
from ledgerclose.functions.fiscal import LAST_PERIOD, period_end
from ledgerclose.operators.subledger import (
    aging,
    balances,
    clearing,
    duplicates,
    matching,
)
from ledgerclose.operators.subledger.items import CUSTOMER, SUPPLIER
from ledgerclose.sources.books import Books


def receivables_aging(
    spark: SparkSession,
    data_dir: str,
    company: str | None = None,
    as_of: date | None = None,
    bounds: Sequence[int] = aging.AGING_BOUNDS,
) -> DataFrame:
    """List open customer items by due date, aged as of the given date (today by default)."""
    return _build_aging_list(
        Books(spark, data_dir, company), CUSTOMER, as_of or date.today(), bounds
    )


def year_end_receivables_aging(
    spark: SparkSession,
    data_dir: str,
    company: str | None = None,
    year: int = CLOSING_YEAR,
) -> DataFrame:
    """List open customer items by due date, aged as of the last day of a fiscal year."""
    return receivables_aging(spark, data_dir, company, period_end(year))


def payables_aging(
    spark: SparkSession,
    data_dir: str,
    company: str | None = None,
    as_of: date = YEAR_END,
    bounds: Sequence[int] = aging.AGING_BOUNDS,
) -> DataFrame:
    """List open supplier items by due date, aged as of the given date."""
    return _build_aging_list(Books(spark, data_dir, company), SUPPLIER, as_of, bounds)


def aging_history(
    spark: SparkSession, data_dir: str, year: int = CLOSING_YEAR
) -> DataFrame:
    """Rebuild the aging of receivables and payables at each month end of a year."""
    month_ends = [period_end(year, period) for period in range(1, LAST_PERIOD + 1)]
    return aging.summarize_aging_as_of(
        Books(spark, data_dir)["subledger_items"], month_ends
    )


def top_overdue_customers(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END, count: int = 20
) -> DataFrame:
    """Rank each company's customers by overdue balance, as a collections worklist."""
    books = Books(spark, data_dir)
    return aging.get_top_overdue_customers(
        books["subledger_items"], books["parties"], as_of, count
    )


def party_balances(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Report every customer and supplier balance as of the given date."""
    books = Books(spark, data_dir)
    return balances.compute_balances_as_of(
        books["subledger_items"], books["parties"], as_of
    )


def party_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry customer and supplier balances forward by year, including years with no activity."""
    return balances.compute_yearly_balances(Books(spark, data_dir)["subledger_items"])


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each party's open payments to its open invoices, FIFO by due date."""
    return clearing.allocate_oldest_first(Books(spark, data_dir)["subledger_items"])


def match_unreferenced_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose matching invoices for each payment that has no invoice reference."""
    books = Books(spark, data_dir)
    return matching.propose_clearing_groups(
        books["subledger_items"], books["companies"]
    )


def match_statement_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match lump-sum payments to individual invoices for parties that pay by statement."""
    books = Books(spark, data_dir)
    items = books["statement_items"].selectExpr("*", "date(null) as due_date")
    return matching.propose_clearing_groups(items, books["companies"])


def open_item_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace open payments and returned payments to their invoice, with the outstanding balance."""
    return clearing.trace_reference_chains(Books(spark, data_dir)["subledger_items"])


def duplicate_party_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer and supplier records by firm and count each firm's open items."""
    books = Books(spark, data_dir)
    return duplicates.group_duplicate_parties(
        books["parties"], books["subledger_items"]
    )


def _build_aging_list(
    books: Books, party_type: str, as_of: date, bounds: Sequence[int]
) -> DataFrame:
    items = books["subledger_items"]
    parties = books["parties"]
    aged_items = aging.age_open_items(items, parties, party_type, as_of, bounds)
    role = "customer" if party_type == CUSTOMER else "supplier"
    renamed = aged_items.withColumnsRenamed(
        {"party": role, "party_name": f"{role}_name"}
    )
    return renamed.orderBy("due_date", "item_id")
