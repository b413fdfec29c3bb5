"""Reconciliations that union two sources, aggregate them once and return the mismatches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.functions.money import subtract_amounts, signed, total, totals
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.operators.journal.general_ledger import monthly_postings
from ledgerclose.operators.journal.postings import deduplicate_lines
from ledgerclose.operators.ledger.balances import ACCOUNT_YEAR_KEY, actuals
from ledgerclose.operators.ledger.carry_forward import compute_carry_forward
from ledgerclose.operators.subledger.items import CUSTOMER, SUPPLIER
from ledgerclose.sources.master_data import MasterData
from ledgerclose.sources.schemas import DOCUMENT_KEY, PERIOD_COLUMNS


def reconcile_ledger_to_journal(
    period_balances: DataFrame, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the accounts and periods whose ledger movement differs from the journal total."""
    ledger_movements = (
        actuals(period_balances)
        .select(
            *ACCOUNT_YEAR_KEY,
            F.posexplode(F.array(PERIOD_COLUMNS)).alias("index", "movement")
        )
        .filter("movement != 0")
        .selectExpr(
            *ACCOUNT_YEAR_KEY, "index + 1 as period", "movement as ledger_amount"
        )
    )
    journal_movements = monthly_postings(lines, headers).withColumnRenamed(
        "amount", "journal_amount"
    )
    return (
        union_tables(ledger_movements, journal_movements)
        .groupBy(*ACCOUNT_YEAR_KEY, "period")
        .agg(*totals("ledger_amount", "journal_amount"))
        .withColumn("difference", subtract_amounts("ledger_amount", "journal_amount"))
        .filter("difference != 0")
    )


def reconcile_subledger_to_journal(
    items: DataFrame, lines: DataFrame, master: MasterData
) -> DataFrame:
    """Return documents whose customer or supplier items differ from their control account lines."""
    control_lines = deduplicate_lines(
        master.with_account(lines, "account_type").filter(
            F.col("account_type").isin(CUSTOMER, SUPPLIER)
        ),
        F.col("account_type").alias("party_type"),
        signed().alias("journal_amount"),
    )
    status = (
        F.when(F.count("subledger_amount") == 0, "journal_only")
        .when(F.count("journal_amount") == 0, "subledger_only")
        .otherwise("different")
    )
    key_cols = [*DOCUMENT_KEY, "party_type"]
    amount_cols = ["subledger_amount", "journal_amount"]
    return (
        union_tables(
            items.select(*key_cols, signed().alias("subledger_amount")), control_lines
        )
        .groupBy(key_cols)
        .agg(*totals(*amount_cols), status.alias("status"))
        .select(
            *key_cols,
            *amount_cols,
            subtract_amounts(*amount_cols).alias("difference"),
            "status"
        )
        .filter("difference != 0")
    )


def reconcile_opening_balances(
    period_balances: DataFrame, master: MasterData, through_year: int
) -> DataFrame:
    """Return the stored opening balances that differ from the prior year's carry-forward.

    A year is checked only if the company has actuals for the prior year.
    """
    actual_balances = actuals(period_balances)
    company_year_window = Window.partitionBy("company", "fiscal_year")
    return (
        union_tables(
            compute_carry_forward(actual_balances, master),
            actual_balances.select(*ACCOUNT_YEAR_KEY, "opening"),
        )
        .filter(F.col("fiscal_year") <= through_year)
        .groupBy(ACCOUNT_YEAR_KEY)
        .agg(
            total("carried").alias("expected_opening"),
            total("opening").alias("stored_opening"),
            F.count("carried").alias("rows_carried"),
        )
        .withColumn("rows_carried", F.sum("rows_carried").over(company_year_window))
        .withColumn(
            "difference", subtract_amounts("stored_opening", "expected_opening")
        )
        .filter("rows_carried > 0 and difference != 0")
        .drop("rows_carried")
    )
