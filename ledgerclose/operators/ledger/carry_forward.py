"""Year-end close: transfer net income to retained earnings and carry other balances forward."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.defaults import RETAINED_EARNINGS_ACCOUNT
from ledgerclose.functions.money import TOTAL, split_debit_credit, add_amounts, total
from ledgerclose.operators.ledger.balances import ACCOUNT_KEY, balance_through
from ledgerclose.sources.master_data import RESULT_GROUPS, MasterData


def build_closing_entry(
    balances: DataFrame,
    master: MasterData,
    entry_date: date,
    retained_earnings: str = RETAINED_EARNINGS_ACCOUNT,
) -> DataFrame:
    """Build a balanced entry per company that zeroes out its revenue and expense accounts.

    Each ``close`` line reverses one account's balance, and the ``result`` line posts the profit or
    loss to retained earnings. Zero-amount lines are dropped.
    """
    is_result_line = F.isnull("account")
    return (
        master.in_groups(balances, *RESULT_GROUPS)
        .groupingSets([ACCOUNT_KEY, ["company"]], *ACCOUNT_KEY)
        .agg(total("net_balance").alias("balance"))
        .filter("balance != 0")
        .select(
            "company",
            F.when(is_result_line, "result").otherwise("close").alias("line_kind"),
            F.coalesce("account", F.lit(retained_earnings)).alias("account"),
            F.lit(entry_date).alias("entry_date"),
            F.when(is_result_line, F.col("balance"))
            .otherwise(-F.col("balance"))
            .alias("amount"),
        )
        .withColumns(split_debit_credit("amount"))
        .drop("amount")
    )


def build_closing_worksheet(
    balances: DataFrame,
    master: MasterData,
    retained_earnings: str = RETAINED_EARNINGS_ACCOUNT,
) -> DataFrame:
    """Return each account's pre-close balance, closing posting and next opening balance.

    Only companies in the master data are included. The retained earnings account always gets a row
    and is never closed itself.
    """
    target_accounts = F.array_distinct(F.array("account", F.lit(retained_earnings)))
    with_retained_earnings = (
        master.with_company(balances)
        .withColumn("target", F.explode(target_accounts))
        .groupBy("company", "target")
        .agg(
            total(F.expr("if(target = account, net_balance, null)")).alias("pre_close")
        )
        .withColumnRenamed("target", "account")
    )
    is_retained_earnings = F.col("account") == retained_earnings
    is_pnl_account = (
        F.col("statement_group").isin(*RESULT_GROUPS) & ~is_retained_earnings
    )
    pnl_balance = F.when(is_pnl_account, F.col("pre_close")).otherwise(0)
    company_pnl_balance = F.sum(pnl_balance).over(Window.partitionBy("company"))
    posting = F.when(is_retained_earnings, company_pnl_balance).otherwise(-pnl_balance)
    return (
        master.with_account(with_retained_earnings, "statement_group")
        .select(*ACCOUNT_KEY, "pre_close", posting.cast(TOTAL).alias("closing_posting"))
        .withColumn("next_opening", add_amounts("pre_close", "closing_posting"))
    )


def compute_carry_forward(
    ledger: DataFrame,
    master: MasterData,
    retained_earnings: str = RETAINED_EARNINGS_ACCOUNT,
) -> DataFrame:
    """Compute the carry-forward amount and target account for each ledger row.

    The output ``fiscal_year`` is the year being opened.
    """
    is_pnl_account = F.col("statement_group").isin(*RESULT_GROUPS)
    return master.with_account(ledger, "statement_group").select(
        "company",
        F.when(is_pnl_account, retained_earnings)
        .otherwise(F.col("account"))
        .alias("account"),
        "cost_center",
        (F.col("fiscal_year") + 1).alias("fiscal_year"),
        balance_through().alias("carried"),
    )
