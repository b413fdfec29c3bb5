"""Audit sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import DEBIT, TOTAL, integer_divide, total
from ledgerclose.operators.generic.running import with_running_aggregates
from ledgerclose.operators.journal.postings import deduplicate_lines
from ledgerclose.operators.ledger.balances import filter_by_year
from ledgerclose.sources.folders import materialize


def monetary_unit_sample(lines: DataFrame, year: int, num_points: int) -> DataFrame:
    """Sample debit lines at evenly spaced points along each company's cumulative debit amount.

    Larger lines are more likely to be selected, and a line at least as large as the sampling
    interval is always selected. Lines are ordered by document and the arithmetic is exact, so the
    sample is deterministic.
    """
    if num_points < 1:
        raise ValueError("A sample needs at least one point")
    debit_lines = filter_by_year(lines, year).filter(
        (F.col("side") == DEBIT) & (F.col("local_amount") > 0)
    )
    population = with_running_aggregates(
        deduplicate_lines(debit_lines, "local_amount"),
        ["company"],
        ["document", "line_no"],
        {"cumulative_amount": F.col("local_amount")},
    )
    # Materialize so Spark knows the totals are small and joins without shuffling the population.
    company_totals = materialize(
        population.groupBy("company").agg(total("local_amount").alias("whole"))
    )

    def count_points_up_to(amount: Column) -> Column:
        return integer_divide(amount * F.lit(num_points), F.col("whole")).cast("int")

    cumulative_amount = F.col("cumulative_amount").cast(TOTAL)
    hits = count_points_up_to(cumulative_amount) - count_points_up_to(
        cumulative_amount - F.col("local_amount")
    )
    return (
        population.join(company_totals, "company")
        .select(
            "company",
            "document",
            "line_no",
            "local_amount",
            cumulative_amount,
            hits.alias("hits"),
        )
        .filter("hits > 0")
    )
