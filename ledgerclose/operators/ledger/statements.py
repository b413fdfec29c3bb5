"""Balance sheet, income statement and account hierarchy rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import credit_part, debit_part, is_balanced, total
from ledgerclose.operators.generic.graphs import find_ancestors
from ledgerclose.operators.ledger.balances import ACCOUNT_KEY
from ledgerclose.sources.master_data import (
    ASSETS,
    EQUITY,
    LIABILITIES,
    RESULT_GROUPS,
    REVENUE,
    UNASSIGNED,
    MasterData,
)


def compute_company_results(balances: DataFrame, master: MasterData) -> DataFrame:
    """Compute debit and credit totals, net income and a ``balanced`` flag per company.

    Every company in the master data gets a row, with zero amounts if it has no balances.
    """
    income = F.when(
        F.col("statement_group").isin(*RESULT_GROUPS), -F.col("net_balance")
    )
    return (
        master.companies.select("company")
        .join(master.with_account(balances, "statement_group"), "company", "left")
        .groupBy("company")
        .agg(
            total(debit_part("net_balance")).alias("total_debit"),
            total(credit_part("net_balance")).alias("total_credit"),
            total(income).alias("net_income"),
            is_balanced(total("net_balance")).alias("balanced"),
        )
    )


def build_statement_lines(balances: DataFrame, master: MasterData) -> DataFrame:
    """Build financial statement lines for each company in the master data."""
    return statements_by(
        master.with_account(master.with_company(balances), "statement_group"), "company"
    )


def statements_by(balances: DataFrame, *keys: str) -> DataFrame:
    """Aggregate balances by ``keys`` at the account, group and statement levels.

    ``balances`` must have a ``statement_group`` column. Account and group rows use natural signs,
    so liabilities, equity and revenue are positive. The balance sheet total is assets minus
    liabilities and equity, and the income statement total is revenue minus expenses. In a balanced
    ledger, the two differ only by accounts with no known group, which are reported as a third
    statement, ``unassigned``.
    """
    group = F.col("statement_group")
    statement = F.col("statement")
    classified = balances.withColumn(
        "statement",
        F.when(group.isin(ASSETS, LIABILITIES, EQUITY), "balance_sheet")
        .when(group.isin(*RESULT_GROUPS), "income_statement")
        .otherwise("unassigned"),
    ).withColumn(
        "statement_group",
        F.when(statement == "unassigned", UNASSIGNED).otherwise(group),
    )
    group_cols = [*keys, "statement", "statement_group", "account"]
    row_level = (
        F.when(F.grouping("statement_group") == 1, "statement")
        .when(F.grouping("account") == 1, "group")
        .otherwise("account")
    )
    is_credit_group = group.isin(LIABILITIES, EQUITY, REVENUE)
    is_credit = F.coalesce(is_credit_group, statement == "income_statement")
    balance = F.col("net_balance")
    return (
        classified.groupingSets(
            [group_cols, group_cols[:-1], group_cols[:-2]], *group_cols
        )
        .agg(row_level.alias("row_level"), total(balance).alias("net_balance"))
        .withColumn("amount", F.when(is_credit, -balance).otherwise(balance))
        .select(*keys, "row_level", *group_cols[-3:], "amount")
    )


def roll_up_balances(balances: DataFrame, master: MasterData) -> DataFrame:
    """Compute the direct balance and subtree total for every account in each company's chart."""
    ancestors = find_ancestors(
        master.charts("parent_account"), "account", "parent_account", ["chart"]
    )
    is_self = F.col("account") == F.col("ancestor")
    return (
        master.companies.select("company", "chart")
        .join(ancestors, "chart")
        .join(balances, ACCOUNT_KEY, "left")
        .groupBy("company", "ancestor")
        .agg(
            total(F.when(is_self, F.col("net_balance"))).alias("own_balance"),
            total("net_balance").alias("rolled_balance"),
            F.count("*").alias("subtree_accounts"),
        )
        .withColumnRenamed("ancestor", "account")
    )
