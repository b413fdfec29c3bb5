"""Trial balances computed from the ledger's period balances. Zero balances are always included."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.functions.fiscal import LAST_PERIOD, validate_period, validate_year
from ledgerclose.functions.money import (
    CENT,
    TOTAL,
    split_debit_credit,
    is_balanced,
    subtract_amounts,
    total,
    totals,
)
from ledgerclose.functions.selection import SELECT_ALL, Selection
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.operators.ledger.balances import (
    ACCOUNT_KEY,
    ACTUAL,
    account_balances,
    aggregate_by_account_year,
    actuals,
    balance_through,
    unpivot_periods,
    filter_by_year,
)
from ledgerclose.sources.master_data import MasterData

REPORT_ORDER = ["account_type", "account", "company"]


def annual_trial_balance(
    period_balances: DataFrame, master: MasterData, year: int, record_type: str = ACTUAL
) -> DataFrame:
    """Return each ledger row's full-year balance as a debit or credit, with account name and type.

    This is a row-level extract, so rows for the same account are not aggregated. Unknown companies
    are dropped, and unknown accounts have a null name and type.
    """
    ledger = filter_by_year(period_balances, year).filter(
        F.col("record_type") == record_type
    )
    balances = ledger.select(
        *ACCOUNT_KEY, "fiscal_year", balance_through().alias("net_balance")
    )
    enriched = master.with_account(balances, "account_name", "account_type")
    return (
        master.with_company(enriched, "currency")
        .withColumns(split_debit_credit("net_balance"))
        .select(
            *ACCOUNT_KEY,
            "account_name",
            "account_type",
            "fiscal_year",
            "net_balance",
            "debit",
            "credit",
            "currency",
        )
    )


def as_of(
    period_balances: DataFrame,
    master: MasterData,
    year: int,
    period: int = LAST_PERIOD,
    accounts: Selection = SELECT_ALL,
    account_types: Selection = SELECT_ALL,
    record_type: str | None = None,
) -> DataFrame:
    """Return each selected account's balance through a period as a debit or credit.

    All record types are summed unless ``record_type`` is given. Null account names and types are
    replaced with empty strings before the ``account_types`` filter is applied.
    """
    validate_year(year)
    validate_period(period)
    ledger = filter_by_year(period_balances, year).filter(accounts.passes("account"))
    if record_type is not None:
        ledger = ledger.filter(F.col("record_type") == record_type)
    enriched = master.with_account(
        account_balances(ledger, period), "account_name", "account_type"
    )
    return (
        master.with_company(enriched, "currency")
        .fillna("", ["account_name", "account_type"])
        .filter(account_types.passes("account_type"))
        .withColumns(split_debit_credit("net_balance"))
        .select(
            *ACCOUNT_KEY,
            "account_name",
            "account_type",
            "debit",
            "credit",
            "net_balance",
            "currency",
            F.lit(year).alias("fiscal_year"),
            F.lit(period).alias("period"),
        )
    )


def with_company_totals(trial_balance: DataFrame) -> DataFrame:
    """Add company-level ``total_debit`` and ``total_credit`` columns to every account row."""
    window = Window.partitionBy("company")
    return trial_balance.withColumns(
        {
            f"total_{side}": F.sum(side).over(window).cast(TOTAL)
            for side in ("debit", "credit")
        }
    )


def check_balance(
    trial_balance: DataFrame, group_cols: Sequence[str] = (), tolerance: Decimal = CENT
) -> DataFrame:
    """Sum ``debit`` and ``credit`` per group and flag whether they match within the tolerance."""
    return (
        trial_balance.groupBy(*group_cols)
        .agg(total("debit").alias("total_debit"), total("credit").alias("total_credit"))
        .withColumn("difference", subtract_amounts("total_debit", "total_credit"))
        .withColumn("balanced", is_balanced("difference", tolerance))
    )


def check_every_period(
    period_balances: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Run :func:`check_balance` on each company's actual balances at the end of every period."""
    balances = unpivot_periods(
        aggregate_by_account_year(actuals(period_balances))
    ).filter("period > 0")
    trial_balance = balances.withColumns(split_debit_credit("running_balance"))
    return check_balance(trial_balance, ["company", "fiscal_year", "period"], tolerance)


def with_subtotals(
    trial_balance: DataFrame, subtotal_col: str = "account_type"
) -> DataFrame:
    """Return account rows, subtotals by ``subtotal_col`` and a total per company.

    ``row_level`` identifies the aggregation level. Totals sum debits and credits separately rather
    than netting them and splitting the result.
    """
    group_cols = ["company", subtotal_col, "account"]
    level = F.when(F.grouping(subtotal_col) == 1, "total").when(
        F.grouping("account") == 1, "subtotal"
    )
    return (
        trial_balance.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            level.otherwise("account").alias("row_level"),
            *totals("debit", "credit", "net_balance"),
        )
        .select(
            "company",
            "row_level",
            subtotal_col,
            "account",
            "debit",
            "credit",
            "net_balance",
        )
    )


def build_adjusted_trial_balance(balances: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each account's balance before and after applying ``debit`` and ``credit`` postings."""
    return (
        union_tables(
            balances.select(*ACCOUNT_KEY, "net_balance"),
            postings.select(*ACCOUNT_KEY, "debit", "credit"),
        )
        .groupBy(ACCOUNT_KEY)
        .agg(
            total("net_balance").alias("unadjusted"),
            total("debit").alias("adjustment_debit"),
            total("credit").alias("adjustment_credit"),
        )
        .withColumn(
            "net_balance",
            F.expr("unadjusted + adjustment_debit - adjustment_credit").cast(TOTAL),
        )
        .withColumns(split_debit_credit("net_balance"))
    )
