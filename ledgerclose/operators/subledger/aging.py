"""Aging analysis of open receivables and payables."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import signed, total
from ledgerclose.operators.generic.running import top_n_per_group
from ledgerclose.operators.subledger.items import (
    is_customer_item,
    open_on,
    filter_uncleared,
)

# Inclusive upper bound, in days overdue, of each aging bucket except the last.
AGING_BOUNDS = (0, 30, 60, 90)


def aging_bucket(days_overdue: Column, bounds: Sequence[int] = AGING_BOUNDS) -> Column:
    """Map days overdue to a bucket label: ``Not Due``, ``1-30 Days``, ..., ``Over 90 Days``.

    Nulls fall into the last bucket.
    """
    if not bounds or any(lower >= upper for lower, upper in pairwise(bounds)):
        raise ValueError(f"Aging bounds must be given in rising order, not as {bounds}")
    bucket = F.when(days_overdue <= bounds[0], "Not Due")
    for lower, upper in pairwise(bounds):
        bucket = bucket.when(days_overdue <= upper, f"{lower + 1}-{upper} Days")
    return bucket.otherwise(f"Over {bounds[-1]} Days")


def age_open_items(
    items: DataFrame,
    parties: DataFrame,
    party_type: str,
    as_of: date,
    bounds: Sequence[int] = AGING_BOUNDS,
) -> DataFrame:
    """Return uncleared items for known parties of one type, with days overdue and aging bucket.

    This is a worklist of currently open items: ``as_of`` affects only the age, not which items are
    included. Amounts are unsigned, as stored.
    """
    days_overdue = F.datediff(F.lit(as_of), "due_date")
    return (
        filter_uncleared(items)
        .filter(F.col("party_type") == party_type)
        .join(parties.select("party", "party_name"), "party")
        .select(
            "item_id",
            "company",
            "party",
            "party_name",
            "document",
            "posting_date",
            "due_date",
            "doc_amount",
            "doc_currency",
            "local_amount",
            days_overdue.alias("days_overdue"),
            aging_bucket(days_overdue, bounds).alias("aging_bucket"),
        )
    )


def summarize_aging_as_of(items: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    """Aggregate counts and signed amounts by aging bucket as of each date in ``month_ends``."""
    open_month_ends = F.filter(F.lit(list(month_ends)), open_on)
    min_date = min(month_ends)
    max_date = max(month_ends)
    return (
        items.filter(F.col("posting_date") <= max_date)
        .filter(F.isnull("cleared_on") | (F.col("cleared_on") > min_date))
        .withColumn("month_end", F.explode(open_month_ends))
        .withColumn("aging_bucket", aging_bucket(F.datediff("month_end", "due_date")))
        .groupBy("month_end", "company", "party_type", "aging_bucket")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("party").alias("party_count"),
            total(signed()).alias("amount"),
        )
    )


def get_top_overdue_customers(
    items: DataFrame, parties: DataFrame, as_of: date, n: int
) -> DataFrame:
    """Return each company's top ``n`` customers by overdue balance, with their share of its total.

    Items with a null due date are treated as overdue. Customers whose overdue items net to zero or
    a credit are excluded from both the ranking and the company total.
    """
    overdue = (
        items.filter(is_customer_item() & open_on(as_of))
        .filter(F.isnull("due_date") | (F.col("due_date") < as_of))
        .groupBy("company", "party")
        .agg(
            total(signed()).alias("overdue_amount"),
            F.min("due_date").alias("oldest_due_date"),
        )
        .filter("overdue_amount > 0")
    )
    company_totals = overdue.groupBy("company").agg(
        total("overdue_amount").alias("all_overdue")
    )
    order_by = [F.desc("overdue_amount"), "party"]
    return (
        top_n_per_group(overdue, ["company"], order_by, n, "overdue_rank")
        .join(company_totals, "company")
        .join(parties.select("party", "party_name"), "party", "left")
        .selectExpr(
            "company",
            "overdue_rank",
            "party",
            "party_name",
            "overdue_amount",
            "double(overdue_amount) / double(all_overdue) as share",
            "oldest_due_date",
        )
    )
