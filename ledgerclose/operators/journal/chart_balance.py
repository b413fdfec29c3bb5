"""Trial balance by chart of accounts, with gross debits and credits from the journal."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.functions.money import (
    TOTAL,
    format_amount,
    is_balanced,
    subtract_amounts,
    or_zero,
    debit_credit_totals,
    totals,
)
from ledgerclose.functions.text import DISPLAY_DATE_FORMAT
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.operators.journal.postings import deduplicate_lines
from ledgerclose.operators.ledger.balances import ACCOUNT_KEY
from ledgerclose.operators.ledger.trial_balance import check_balance
from ledgerclose.sources.master_data import MasterData

# Balance status messages shown in the printed report.
BALANCED_MESSAGE = "Trial Balance is BALANCED"
OUT_OF_BALANCE_MESSAGE = "Trial Balance is OUT OF BALANCE"

AMOUNT_COLUMNS = ["debit", "credit", "net_balance"]


def account_totals(lines: DataFrame, through_year: int) -> DataFrame:
    """Sum gross ``debit`` and ``credit`` per company and account, for years <= ``through_year``."""
    lines_in_range = lines.filter(F.col("fiscal_year") <= through_year)
    deduplicated = deduplicate_lines(lines_in_range, "account", "side", "local_amount")
    return deduplicated.groupBy(ACCOUNT_KEY).agg(*debit_credit_totals())


def build_chart_trial_balance(gross_totals: DataFrame, master: MasterData) -> DataFrame:
    """Return every account in each company's chart with its :func:`account_totals`.

    An account without postings has zero amounts and a null currency. Totals for accounts outside
    the chart are dropped.
    """
    attribute_cols = ["account_name", "account_type", "statement_group"]
    return (
        master.companies.select("company", "chart", "currency")
        .join(master.charts(*attribute_cols), "chart")
        .join(gross_totals.withColumn("posted", F.lit(True)), ACCOUNT_KEY, "left")
        .select(
            *ACCOUNT_KEY,
            *attribute_cols,
            or_zero("debit").alias("debit"),
            or_zero("credit").alias("credit"),
            F.when(F.col("posted"), F.col("currency")).alias("currency"),
        )
        .withColumn("net_balance", subtract_amounts("debit", "credit"))
    )


def format_trial_balance(
    trial_balance: DataFrame, companies: DataFrame, report_date: date
) -> DataFrame:
    """Format :func:`build_chart_trial_balance` for printing, with company totals and a status.

    Totals are summed before rounding. A company with an empty chart gets only its total row.
    """
    account_cols = ["account", "account_name", "statement_group"]
    group_cols = ["company", "currency", *account_cols]
    is_total = F.col("is_total")
    report_rows = (
        companies.select("company", "currency")
        .join(trial_balance.drop("currency"), "company", "left")
        .groupingSets([group_cols, group_cols[:2]], *group_cols)
        .agg((F.grouping("account") == 1).alias("is_total"), *totals(*AMOUNT_COLUMNS))
        .filter(is_total | F.isnotnull("account"))
    )
    difference = F.max(F.when(is_total, F.col("net_balance"))).over(
        Window.partitionBy("company")
    )
    return report_rows.withColumn("difference", difference).select(
        "company",
        "is_total",
        *(
            F.when(is_total, label).otherwise(F.col(name)).alias(name)
            for name, label in zip(account_cols, ("TOTAL", "", ""))
        ),
        *(
            format_amount(F.col(name), F.col("currency")).alias(name)
            for name in AMOUNT_COLUMNS
        ),
        F.when(is_balanced("difference"), BALANCED_MESSAGE)
        .otherwise(OUT_OF_BALANCE_MESSAGE)
        .alias("verdict"),
        F.date_format(F.lit(report_date), DISPLAY_DATE_FORMAT).alias("report_date"),
    )


def summary(trial_balance: DataFrame, companies: DataFrame) -> DataFrame:
    """Return debits, credits, difference and status as four rows per company, active or not."""

    def build_item(
        name: str, amount: Column | None = None, text: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(name).alias("item"),
            F.lit(amount).cast(TOTAL).alias("amount"),
            F.lit(text).cast("string").alias("text_value"),
        )

    items = F.array(
        build_item("Total Debits", F.col("total_debit")),
        build_item("Total Credits", F.col("total_credit")),
        build_item("Difference", F.col("difference")),
        build_item("Balanced?", text=F.when(F.col("balanced"), "YES").otherwise("NO")),
    )
    amounts = union_tables(
        trial_balance.select("company", "debit", "credit"), companies.select("company")
    )
    return check_balance(amounts, ["company"]).select("company", F.inline(items))
