"""General ledger reports that read their input tables from a data directory."""

import warnings
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import CLOSING_YEAR, LANGUAGE, RETAINED_EARNINGS_ACCOUNT
from ledgerclose.functions.fiscal import LAST_PERIOD, validate_period, period_end
from ledgerclose.functions.money import CENT
from ledgerclose.functions.selection import SELECT_ALL, Selection, Term
from ledgerclose.operators.closing.entries import entry_lines
from ledgerclose.operators.ledger import carry_forward, statements, trial_balance
from ledgerclose.operators.ledger.balances import (
    ACTUAL,
    closing_balances,
    get_period_details,
    filter_by_year,
)
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import materialize

# Default filters for the mid-year report: working capital, purchased services and other charges.
MID_YEAR_ACCOUNTS = Selection(
    include=(
        Term("between", "110000", "299999"),
        Term("like", "61%"),
        Term("gt", "690000"),
    ),
    exclude=(Term("eq", "121020"),),
)
EXCLUDE_MATERIALS = Selection(exclude=(Term("eq", "M"),))


def trial_balance_annual(
    spark: SparkSession,
    data_dir: str,
    company: str | None = None,
    year: int = CLOSING_YEAR,
    record_type: str = ACTUAL,
    language: str = LANGUAGE,
) -> DataFrame:
    """Extract every ledger row's balance for the year, ordered by account type and account."""
    books = Books(spark, data_dir, company)
    balances = trial_balance.annual_trial_balance(
        books["period_balances"], books.master(language), year, record_type
    )
    return balances.orderBy(trial_balance.REPORT_ORDER)


def trial_balance_as_of(
    spark: SparkSession,
    data_dir: str,
    company: str | None = None,
    year: int = CLOSING_YEAR - 1,
    period: int = LAST_PERIOD,
    language: str = LANGUAGE,
    accounts: Selection = SELECT_ALL,
    account_types: Selection = SELECT_ALL,
    record_type: str | None = None,
) -> DataFrame:
    """Report each account's balance through a period, with its company's debit and credit totals.

    Raises ``ValueError`` if the company is unknown or the year or period is out of range. An empty
    result only emits a warning.
    """
    books = Books(spark, data_dir, company).checked()
    master = books.master(language)
    balances = materialize(
        trial_balance.as_of(
            books["period_balances"],
            master,
            year,
            period,
            accounts,
            account_types,
            record_type,
        )
    )
    if balances.isEmpty():
        warnings.warn(
            f"No balances of fiscal year {year} match the selection", stacklevel=2
        )
    return trial_balance.with_company_totals(balances).orderBy(
        trial_balance.REPORT_ORDER
    )


def trial_balance_selection(
    spark: SparkSession,
    data_dir: str,
    year: int = CLOSING_YEAR,
    period: int = 6,
    accounts: Selection = MID_YEAR_ACCOUNTS,
    account_types: Selection = EXCLUDE_MATERIALS,
    company: str | None = None,
) -> DataFrame:
    """Report mid-year balances for selected accounts. Debit and credit totals may differ."""
    books = Books(spark, data_dir, company).checked()
    balances = trial_balance.as_of(
        books["period_balances"], books.master(), year, period, accounts, account_types
    )
    report_rows = balances.drop("account_name", "currency", "fiscal_year", "period")
    return trial_balance.with_company_totals(report_rows)


def trial_balance_totals(
    spark: SparkSession,
    data_dir: str,
    year: int = CLOSING_YEAR - 1,
    period: int = LAST_PERIOD,
    accounts: Selection = SELECT_ALL,
    account_types: Selection = SELECT_ALL,
    company: str | None = None,
) -> DataFrame:
    """Return only the trial balance report header: total debits and credits per company."""
    books = Books(spark, data_dir, company).checked()
    balances = trial_balance.as_of(
        books["period_balances"], books.master(), year, period, accounts, account_types
    )
    company_totals = trial_balance.check_balance(
        balances, ["company", "fiscal_year", "period"]
    )
    return company_totals.drop("difference", "balanced")


def trial_balance_subtotals(
    spark: SparkSession,
    data_dir: str,
    year: int = CLOSING_YEAR - 1,
    period: int = LAST_PERIOD,
    company: str | None = None,
    accounts: Selection = SELECT_ALL,
    account_types: Selection = SELECT_ALL,
) -> DataFrame:
    """Return the trial balance with a subtotal after each account type and a total per company."""
    books = Books(spark, data_dir, company).checked()
    balances = trial_balance.as_of(
        books["period_balances"], books.master(), year, period, accounts, account_types
    )
    return trial_balance.with_subtotals(balances).orderBy(
        "company", F.asc_nulls_last("account_type"), F.asc_nulls_last("account")
    )


def balance_check(
    spark: SparkSession, data_dir: str, tolerance: Decimal = CENT
) -> DataFrame:
    """Check that every company's debits equal its credits at the end of every period."""
    return trial_balance.check_every_period(
        Books(spark, data_dir)["period_balances"], tolerance
    )


def account_drilldown(
    spark: SparkSession,
    data_dir: str,
    company: str | None = None,
    account: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return per-period details for an account, or by default all accounts in closing entries."""
    books = Books(spark, data_dir, company).checked()
    ledger = filter_by_year(books["period_balances"], year)
    if account is None:
        return get_period_details(ledger, entry_lines(books["closing_entries"]))
    return get_period_details(ledger.filter(F.col("account") == account))


def adjusted_trial_balance(
    spark: SparkSession, data_dir: str, year: int = CLOSING_YEAR
) -> DataFrame:
    """Preview the trial balance with all of the year's closing entries applied, valid or not."""
    books = Books(spark, data_dir)
    postings = entry_lines(filter_by_year(books["closing_entries"], year))
    return trial_balance.build_adjusted_trial_balance(
        closing_balances(books["period_balances"], year), postings
    )


def close_to_retained_earnings(
    spark: SparkSession,
    data_dir: str,
    year: int = CLOSING_YEAR,
    retained_earnings: str = RETAINED_EARNINGS_ACCOUNT,
) -> DataFrame:
    """Build the year-end entries that close revenue and expenses to retained earnings."""
    books = Books(spark, data_dir)
    balances = closing_balances(books["period_balances"], year)
    return carry_forward.build_closing_entry(
        balances, books.master(), period_end(year), retained_earnings
    )


def financial_statements(
    spark: SparkSession,
    data_dir: str,
    year: int = CLOSING_YEAR,
    period: int = LAST_PERIOD,
    company: str | None = None,
) -> DataFrame:
    """Build each company's balance sheet and income statement."""
    validate_period(period)
    books = Books(spark, data_dir, company)
    balances = closing_balances(books["period_balances"], year, period)
    return statements.build_statement_lines(balances, books.master())


def account_hierarchy_rollup(
    spark: SparkSession, data_dir: str, year: int = CLOSING_YEAR
) -> DataFrame:
    """Roll up closing balances through each chart's account hierarchy."""
    books = Books(spark, data_dir)
    return statements.roll_up_balances(
        closing_balances(books["period_balances"], year), books.master()
    )
