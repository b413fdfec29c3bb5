"""Clear open claims against open payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import MONEY, TOTAL, or_zero, signed, total
from ledgerclose.operators.generic.graphs import with_roots
from ledgerclose.operators.generic.joins import join_aggregated, union_tables
from ledgerclose.operators.generic.running import with_running_aggregates
from ledgerclose.operators.subledger.items import (
    PARTY_KEY,
    is_claim,
    is_payment,
    filter_uncleared,
    with_tolerance,
)


def join_claims_to_payments(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Join each open claim to the total of its open payments and add the unpaid ``difference``."""
    payment_totals = (
        filter_uncleared(items)
        .filter(is_payment())
        .groupBy(F.col("cites_item").alias("item_id"))
        .agg(
            F.count("*").alias("payments"),
            total("local_amount").alias("paid"),
            F.max("posting_date").alias("last_paid_on"),
        )
    )
    return (
        with_tolerance(filter_uncleared(items).filter(is_claim()), companies)
        .join(payment_totals, "item_id", "left")
        .withColumns({"payments": or_zero("payments"), "paid": or_zero("paid")})
        .withColumn("difference", (or_zero("local_amount") - F.col("paid")).cast(TOTAL))
    )


def compute_clearing_status(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Classify each open claim as ``unpaid``, ``cleared``, ``overpaid`` or ``partial``.

    A claim clears when the payments that reference it match its amount within the company's
    tolerance. That difference is written off; for other claims it is reported as the ``remainder``.
    """
    difference = F.col("difference")
    is_cleared = F.col("status") == "cleared"
    status = (
        F.when(F.col("payments") == 0, "unpaid")
        .when(F.abs(difference) <= F.col("payment_tolerance"), "cleared")
        .when(difference < 0, "overpaid")
        .otherwise("partial")
    )
    return (
        join_claims_to_payments(items, companies)
        .withColumn("status", status)
        .select(
            "item_id",
            "company",
            "party",
            "payments",
            "paid",
            "status",
            F.when(is_cleared, difference).otherwise(0).alias("written_off"),
            F.when(is_cleared, 0).otherwise(difference).alias("remainder"),
            F.when(is_cleared, F.col("last_paid_on")).alias("clearing_date"),
        )
    )


def apply_clearing(items: DataFrame, clearing_status: DataFrame) -> DataFrame:
    """Return all items, with ``cleared_on`` set on newly cleared claims and their payments."""
    cleared_claims = clearing_status.filter("clearing_date is not null").selectExpr(
        "item_id as claim", "clearing_date"
    )
    # Items that pay no claim join on their own ID, which avoids skew from null join keys.
    join_key = F.coalesce(F.when(is_payment(), F.col("cites_item")), "item_id")
    updated = (
        filter_uncleared(items)
        .withColumn("claim", join_key)
        .join(cleared_claims, "claim", "left")
        .withColumn("cleared_on", F.col("clearing_date"))
    )
    return items.filter("cleared_on is not null").unionByName(
        updated.select(items.columns)
    )


def allocate_oldest_first(items: DataFrame) -> DataFrame:
    """Allocate each party account's open payments to its open claims, FIFO by due date.

    Running totals, computed separately for claims and payments, map each item to an interval. The
    amount allocated from a payment to a claim is the overlap of their intervals. Every overlap
    begins at the start of some interval, so a single sweep over the start points finds them all
    without joining claims to payments.
    """
    open_items = (
        filter_uncleared(items)
        .filter((F.col("local_amount") > 0) & (is_claim() | is_payment()))
        .withColumn("is_claim", is_claim())
        .selectExpr(
            *PARTY_KEY,
            "is_claim",
            "item_id",
            "local_amount",
            "if(is_claim, due_date, posting_date) as queued_on",
        )
    )
    intervals = with_running_aggregates(
        open_items,
        [*PARTY_KEY, "is_claim"],
        [F.asc_nulls_last("queued_on"), "item_id"],
        {"ends": F.col("local_amount")},
    ).selectExpr(
        *PARTY_KEY, "is_claim", "item_id", "ends - local_amount as begins", "ends"
    )
    overlaps = with_running_aggregates(
        intervals,
        PARTY_KEY,
        ["begins", "is_claim"],
        {
            "claim": F.expr("if(is_claim, struct(ends, item_id), null)"),
            "payment": F.expr("if(is_claim, null, struct(ends, item_id))"),
        },
        aggregate=F.max,
    )
    return overlaps.filter("claim.ends > begins and payment.ends > begins").selectExpr(
        *PARTY_KEY,
        "payment.item_id as payment_item",
        "claim.item_id as claim_item",
        f"cast(least(claim.ends, payment.ends) - begins as {MONEY}) as allocated",
        f"cast(greatest(claim.ends - payment.ends, 0) as {MONEY}) as claim_left",
    )


def trace_reference_chains(items: DataFrame) -> DataFrame:
    """Trace each open item's references to the root item and aggregate the whole chain.

    Chain totals include cleared items. An item whose references lead into a cycle has no chain.
    """
    nodes = items.select(
        "item_id",
        "cites_item",
        F.isnull("cleared_on").alias("is_open"),
        signed().alias("amount"),
    )
    traced = with_roots(nodes, "item_id", "cites_item")
    chain_totals = traced.groupBy("root").agg(
        F.count("*").alias("chain_items"), total("amount").alias("chain_balance")
    )
    chained_items = join_aggregated(traced.filter("is_open"), chain_totals, ["root"])
    return union_tables(
        chained_items, traced.filter("is_open and root is null")
    ).selectExpr(
        "item_id",
        "root as root_item",
        "int(depth) as depth",
        "chain_items",
        "chain_balance",
    )
