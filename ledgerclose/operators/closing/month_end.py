"""Entries generated by the month-end close.

Each function returns balanced postings, aggregated by company and account, with ``debit`` and
``credit`` columns.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose import defaults
from ledgerclose.functions.money import TOTAL, totals
from ledgerclose.operators.assets.depreciation import BOOK_AREA, charges_for_month
from ledgerclose.operators.closing.entries import to_double_entry
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.operators.subledger.items import is_customer_item


@dataclass(frozen=True)
class ClosingAccounts:
    """The accounts that the generated entries are posted to."""

    deferrals: str = defaults.DEFERRAL_ACCOUNT
    deferral_differences: str = defaults.DEFERRAL_DIFFERENCES_ACCOUNT
    depreciation_expense: str = defaults.DEPRECIATION_EXPENSE_ACCOUNT
    depreciation_reserve: str = defaults.DEPRECIATION_RESERVE_ACCOUNT
    receivables_revaluation: str = defaults.RECEIVABLES_REVALUATION_ACCOUNT
    payables_revaluation: str = defaults.PAYABLES_REVALUATION_ACCOUNT
    exchange_differences: str = defaults.EXCHANGE_DIFFERENCES_ACCOUNT
    purchases: str = defaults.PURCHASES_ACCOUNT
    receipt_clearing: str = defaults.RECEIPT_CLEARING_ACCOUNT
    retained_earnings: str = defaults.RETAINED_EARNINGS_ACCOUNT


def accruals(
    deferrals: DataFrame, balances: DataFrame, accounts: ClosingAccounts
) -> DataFrame:
    """Adjust the deferral account from its ledger balance to the current ``deferred`` amount.

    The ledger stores a single deferral balance per company. It is allocated to accounts pro rata,
    up to each account's previously deferred amount (``before``). Any unallocated balance is
    released to the deferral differences account.
    """
    ledger_balances = balances.filter(F.col("account") == accounts.deferrals).select(
        "company", F.lit(accounts.deferral_differences).alias("account"), "net_balance"
    )
    company_window = Window.partitionBy("company")
    coverage_ratio = F.try_divide(
        F.sum("net_balance").over(company_window), F.sum("before").over(company_window)
    )
    clamped_ratio = F.least(F.greatest(coverage_ratio, F.lit(0)), F.lit(1)).cast(
        "decimal(7,6)"
    )
    unallocated = F.col("net_balance") - F.sum("held").over(company_window)
    is_differences_account = F.col("account") == accounts.deferral_differences
    adjustment = (
        F.col("deferred")
        - F.col("held")
        - F.when(is_differences_account, unallocated).otherwise(0)
    )
    account_adjustments = (
        union_tables(
            deferrals.filter(F.col("account") != accounts.deferrals), ledger_balances
        )
        .groupBy("company", "account")
        .agg(*totals("deferred", "before", "net_balance"))
        .withColumn("held", (F.col("before") * clamped_ratio).cast(TOTAL))
        .select("company", "account", adjustment.cast(TOTAL).alias("amount"))
    )
    return to_double_entry(
        account_adjustments, "amount", accounts.deferrals, F.col("account")
    )


def depreciation(
    assets: DataFrame, month_end: date, accounts: ClosingAccounts
) -> DataFrame:
    """Build the month's depreciation postings for the book area."""
    charges = charges_for_month(assets.filter(F.col("area") == BOOK_AREA), month_end)
    return to_double_entry(
        charges.groupBy("company").agg(*totals("charge")),
        "charge",
        accounts.depreciation_expense,
        accounts.depreciation_reserve,
    )


def revaluation(revalued_items: DataFrame, accounts: ClosingAccounts) -> DataFrame:
    """Build postings for the unrealised gain or loss on open foreign-currency items."""
    account = F.when(is_customer_item(), accounts.receivables_revaluation)
    gain_loss_totals = (
        revalued_items.withColumn(
            "account", account.otherwise(accounts.payables_revaluation)
        )
        .groupBy("company", "account")
        .agg(*totals("gain_loss"))
    )
    return to_double_entry(
        gain_loss_totals, "gain_loss", F.col("account"), accounts.exchange_differences
    )


def receipt_clearing(order_lines: DataFrame, accounts: ClosingAccounts) -> DataFrame:
    """Build accrual postings for goods received but not invoiced, or invoiced but not received."""
    unmatched_by_company = order_lines.filter("status != 'matched'").groupBy("company")
    return to_double_entry(
        unmatched_by_company.agg(*totals("amount_to_clear")),
        "amount_to_clear",
        accounts.purchases,
        accounts.receipt_clearing,
    )


def reversals(postings: DataFrame) -> DataFrame:
    """Build reversing postings by swapping debit and credit and adding a day to ``entry_date``."""
    return postings.withColumns(
        {
            "debit": F.col("credit"),
            "credit": F.col("debit"),
            "entry_date": F.date_add("entry_date", 1),
        }
    )
