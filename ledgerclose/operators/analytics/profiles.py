"""Profiling of posting activity: amount percentiles, active parties and frequent account pairs."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import CREDIT, DEBIT, MONEY, SIDES, amount_on_side
from ledgerclose.operators.journal.postings import deduplicate_lines
from ledgerclose.operators.ledger.balances import ACCOUNT_KEY
from ledgerclose.sources.folders import materialize
from ledgerclose.sources.schemas import DOCUMENT_KEY

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# A quantile's rank error is at most the line count divided by this value.
QUANTILE_ACCURACY = 2000
# Amounts of this magnitude or larger can lose precision when cast to double.
DOUBLE_PRECISION_LIMIT = 10**13

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8 percent.
SKETCH_BITS = 14


def amount_percentiles(lines: DataFrame) -> DataFrame:
    """Estimate the ``QUANTILES`` of each account's posted amounts using mergeable sketches.

    Every estimate is an actual posted amount. The sketch operates on doubles, so the rare amounts
    that exceed double precision are recovered by joining back to the lines.
    """
    valid_lines = lines.filter("account is not null and local_amount is not null")
    amount = F.col("local_amount")
    approx_quantiles = F.percentile_approx(
        amount.cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    account_stats = (
        deduplicate_lines(valid_lines, "account", "local_amount")
        .groupBy(ACCOUNT_KEY)
        .agg(
            F.count("*").alias("line_count"),
            approx_quantiles.alias("estimates"),
            F.max(amount).alias("max_amount"),
        )
    )
    large_amounts = valid_lines.filter(
        (amount >= DOUBLE_PRECISION_LIMIT) | (amount <= -DOUBLE_PRECISION_LIMIT)
    )
    decimal_quantiles = [
        F.coalesce(
            F.max(F.when(amount.cast("double") == F.col("estimates")[index], amount)),
            F.max(F.col("estimates")[index]).try_cast(MONEY),
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        account_stats.join(
            large_amounts.select(*ACCOUNT_KEY, "local_amount"), ACCOUNT_KEY, "left"
        )
        .groupBy(*ACCOUNT_KEY, "line_count")
        .agg(*decimal_quantiles, F.max("max_amount").alias("max_amount"))
    )


def party_activity(items: DataFrame) -> DataFrame:
    """Count items and estimate distinct parties per party type, cubed over company and year.

    The items are scanned once to build a HyperLogLog sketch per party type, company and year.
    Coarser grouping sets merge those sketches.
    """
    group_cols = ["party_type", "company", "fiscal_year"]
    grouping_sets = [
        group_cols,
        group_cols[:2],
        ["party_type", "fiscal_year"],
        ["party_type"],
    ]
    # Hash first, because the sketch would skip an empty party code.
    party_sketch = F.hll_sketch_agg(F.xxhash64("party"), SKETCH_BITS)
    sketches = items.groupBy(group_cols).agg(
        F.count("*").alias("items"), party_sketch.alias("parties")
    )
    return sketches.groupingSets(grouping_sets, *group_cols).agg(
        F.sum("items").alias("item_count"),
        F.hll_sketch_estimate(F.hll_union_agg("parties")).alias("party_estimate"),
    )


def routine_account_pairs(lines: DataFrame, min_support: Decimal) -> DataFrame:
    """Find debit/credit account pairs occurring in at least a ``min_support`` share of documents.

    Uses Apriori pruning (Agrawal and Srikant, 1994): a pair can only be frequent if both of its
    accounts are. Candidate pairs are generated from frequent accounts only, once per distinct
    combination of accounts rather than once per document. The counts are exact.
    """
    min_count = (
        lines.select(DOCUMENT_KEY)
        .distinct()
        .agg(F.count("*") * F.lit(min_support))
        .scalar()
    )
    valid_lines = lines.filter(F.col("side").isin(*SIDES) & F.isnotnull("account"))
    frequent_accounts = materialize(
        valid_lines.groupBy("side", "account")
        .agg(F.count_distinct(*DOCUMENT_KEY).alias("documents"))
        .withColumn("needed", min_count)
        .filter("documents >= needed")
    )
    itemset_counts = (
        valid_lines.join(frequent_accounts, ["side", "account"])
        .groupBy(*DOCUMENT_KEY, "needed")
        .agg(
            F.sort_array(F.collect_set(amount_on_side(DEBIT, "account"))).alias(
                "debited"
            ),
            F.sort_array(F.collect_set(amount_on_side(CREDIT, "account"))).alias(
                "credited"
            ),
        )
        .groupBy("debited", "credited", "needed")
        .count()
    )
    return (
        itemset_counts.withColumn("debit_account", F.explode("debited"))
        .withColumn("credit_account", F.explode("credited"))
        .groupBy("debit_account", "credit_account", "needed")
        .agg(F.sum("count").alias("document_estimate"))
        .filter("document_estimate >= needed")
        .drop("needed")
    )
