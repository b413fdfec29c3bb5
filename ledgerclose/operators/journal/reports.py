"""Journal reports that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerclose.defaults import CLOSING_YEAR, FIRST_JOURNAL_YEAR, YEAR_END, YEAR_START
from ledgerclose.functions.fiscal import START_MONTH, period_end
from ledgerclose.functions.selection import SELECT_ALL, Selection
from ledgerclose.operators.journal import (
    cash,
    chart_balance,
    general_ledger,
    periods,
    tax,
)
from ledgerclose.sources.books import Books


def trial_balance_by_chart(
    spark: SparkSession,
    data_dir: str,
    year: int = CLOSING_YEAR,
    company: str | None = None,
) -> DataFrame:
    """Return gross debits and credits through a year for every account in each chart."""
    books = Books(spark, data_dir, company)
    gross_totals = chart_balance.account_totals(books["journal_lines"], year)
    return chart_balance.build_chart_trial_balance(gross_totals, books.master())


def trial_balance_statement(
    spark: SparkSession,
    data_dir: str,
    year: int = CLOSING_YEAR,
    report_date: date | None = None,
    company: str | None = None,
) -> DataFrame:
    """Format the pre-close trial balance for printing. ``report_date`` defaults to today."""
    statement = chart_balance.format_trial_balance(
        trial_balance_by_chart(spark, data_dir, year, company),
        Books(spark, data_dir, company)["companies"],
        report_date or date.today(),
    )
    return statement.orderBy("company", "is_total", "account")


def year_end_trial_balance_statement(
    spark: SparkSession, data_dir: str, year: int = CLOSING_YEAR
) -> DataFrame:
    """Format the pre-close trial balance for printing, dated the last day of the fiscal year."""
    return trial_balance_statement(spark, data_dir, year, period_end(year))


def close_summary(
    spark: SparkSession, data_dir: str, year: int = CLOSING_YEAR
) -> DataFrame:
    """Summarize each company's trial balance in four lines without writing a close package."""
    trial_balance = trial_balance_by_chart(spark, data_dir, year)
    return chart_balance.summary(trial_balance, Books(spark, data_dir)["companies"])


def assign_fiscal_period(
    spark: SparkSession, data_dir: str, start_month: int = START_MONTH
) -> DataFrame:
    """Derive each document's fiscal year and period from its posting date."""
    return periods.fiscal_periods(
        Books(spark, data_dir)["journal_headers"], start_month
    )


def apply_period_lock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document's period was open when the document was entered."""
    books = Books(spark, data_dir)
    return periods.lock_decisions(books["journal_headers"], books["companies"])


def close_status_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each period's lock status and its unbalanced and late documents."""
    books = Books(spark, data_dir)
    return periods.period_status(
        books["journal_headers"], books["journal_lines"], books["companies"]
    )


def ledger_line_items(
    spark: SparkSession,
    data_dir: str,
    company: str | None = None,
    date_from: date = YEAR_START,
    date_to: date = YEAR_END,
    accounts: Selection = SELECT_ALL,
) -> DataFrame:
    """List postings to the selected accounts in a date range, with running balances."""
    books = Books(spark, data_dir, company)
    lines = books["journal_lines"].filter(accounts.passes("account"))
    return general_ledger.line_items(
        lines, books["journal_headers"], date_from, date_to
    )


def tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute input tax, output tax and the net payable per company and period."""
    books = Books(spark, data_dir)
    return tax.tax_by_period(books["journal_lines"], books["journal_headers"])


def cash_flow(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_JOURNAL_YEAR
) -> DataFrame:
    """Compute cash flows per company and period."""
    books = Books(spark, data_dir)
    return cash.cash_flows_by_period(
        books["journal_lines"],
        books["journal_headers"],
        books["period_balances"],
        books.master(),
        first_year,
    )


def cash_flow_by_counter_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down cash inflows and outflows by counter account."""
    books = Books(spark, data_dir)
    return cash.cash_flows_by_counter_account(books["journal_lines"], books.master())
