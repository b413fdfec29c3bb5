"""Receivable and payable balances per customer and supplier."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import add_amounts, debit_credit_totals, signed, total
from ledgerclose.operators.generic.years import with_opening_balances
from ledgerclose.operators.subledger.items import PARTY_KEY, open_on


def compute_balances_as_of(
    items: DataFrame, parties: DataFrame, as_of: date
) -> DataFrame:
    """Compute debits, credits, net balance and open item count per party account as of a date."""
    return (
        items.filter(F.col("posting_date") <= as_of)
        .groupBy(PARTY_KEY)
        .agg(
            *debit_credit_totals(),
            total(signed()).alias("net_balance"),
            F.count_if(open_on(as_of)).alias("open_items"),
        )
        .join(parties.select("party", "party_name"), "party", "left")
        .select(
            *PARTY_KEY, "party_name", "debit", "credit", "net_balance", "open_items"
        )
    )


def compute_yearly_balances(items: DataFrame) -> DataFrame:
    """Compute the opening balance, movement and closing balance per party account and fiscal year.

    Years with no items and a zero opening balance are dropped.
    """
    yearly_totals = items.groupBy(*PARTY_KEY, "fiscal_year").agg(
        total(signed()).alias("movement"), F.count("*").alias("item_count")
    )
    return (
        with_opening_balances(yearly_totals, PARTY_KEY, F.col("movement"), years=items)
        .filter("item_count > 0 or opening != 0")
        .withColumn("closing", add_amounts("opening", "movement"))
        .select(
            *PARTY_KEY, "fiscal_year", "opening", "movement", "closing", "item_count"
        )
    )


def compute_opening_balances(items: DataFrame, year: int) -> DataFrame:
    """Compute each party account's ``opening`` balance for a fiscal year, omitting zeros."""
    return (
        items.filter(F.col("fiscal_year") < year)
        .groupBy(PARTY_KEY)
        .agg(F.lit(year).alias("fiscal_year"), total(signed()).alias("opening"))
        .filter("opening != 0")
    )
