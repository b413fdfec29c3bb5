"""Variance analysis against plan and account history, plus a P&L cube for dashboards."""

from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.fiscal import LAST_PERIOD
from ledgerclose.functions.money import subtract_amounts, total, totals
from ledgerclose.operators.generic.running import top_n_per_group
from ledgerclose.operators.journal.general_ledger import monthly_postings
from ledgerclose.operators.journal.postings import signed_lines
from ledgerclose.operators.ledger.balances import (
    ACCOUNT_KEY,
    compare_actual_to_plan,
    build_monthly_series,
    filter_by_year,
)
from ledgerclose.sources.master_data import EXPENSES, RESULT_GROUPS, REVENUE, MasterData

# A variance triggers an alert when it exceeds both this amount and this fraction of the plan.
AMOUNT_LIMIT = Decimal(10_000)
SHARE_LIMIT = Decimal("0.1")

CUBE_DIMENSIONS = ["period", "business_area", "cost_center"]


def plan_variance(
    period_balances: DataFrame,
    master: MasterData,
    year: int,
    amount_limit: Decimal = AMOUNT_LIMIT,
    share_limit: Decimal = SHARE_LIMIT,
) -> DataFrame:
    """Return actual minus planned movement for each revenue and expense account and period."""
    actual_vs_plan = compare_actual_to_plan(
        master.in_groups(filter_by_year(period_balances, year), *RESULT_GROUPS)
    )
    threshold = F.greatest(F.lit(amount_limit), F.abs("plan") * F.lit(share_limit))
    return (
        actual_vs_plan.select(*ACCOUNT_KEY, "period", "actual", "plan")
        .withColumn("variance", subtract_amounts("actual", "plan"))
        .withColumn(
            "variance_pct",
            F.expr("try_divide(100 * double(variance), abs(double(plan)))"),
        )
        .withColumn("alert", F.abs("variance") > threshold)
    )


def detect_movement_outliers(
    period_balances: DataFrame,
    first_year: int,
    last_year: int,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return months more than ``z_threshold`` standard deviations from the trailing 12-month mean.

    A trailing window with zero variance never triggers an alert.
    """
    n = LAST_PERIOD
    # Work in cents relative to the first month of the window, and compare squared values.
    # This is exact for ordinary amounts and numerically stable for very large ones.
    trailing_stats_expr = f"""
        transform(sequence({n}, size(cents) - 1), i -> aggregate(
            transform(slice(cents, i - {n - 1}, {n}), x -> double(x - cents[i - {n}])),
            struct(0d as sum, 0d as squares),
            (so_far, x) -> struct(so_far.sum + x as sum, so_far.squares + x * x as squares),
            sums -> struct(
                i as month,
                series[i] as movement,
                (double(cents[i - {n}] * {n}) + sums.sum) / {100 * n} as trailing_mean,
                {n} * double(cents[i] - cents[i - {n}]) - sums.sum as distance,
                {n} * sums.squares - sums.sum * sums.sum as spread)))
    """
    return (
        build_monthly_series(period_balances, first_year - 1, last_year)
        .selectExpr(
            "*", "transform(series, x -> cast(x * 100 as decimal(30,0))) as cents"
        )
        .select(*ACCOUNT_KEY, F.inline(F.expr(trailing_stats_expr)))
        .filter(
            f"spread > 0 and {n - 1} * distance * distance > {n * z_threshold**2}d * spread"
        )
        .withColumn("trailing_sd", F.sqrt(F.col("spread") / (n * (n - 1))) / 100)
        .selectExpr(
            *ACCOUNT_KEY,
            f"int({first_year - 1} + month div {n}) as fiscal_year",
            f"month % {n} + 1 as period",
            "movement",
            "trailing_mean",
            "trailing_sd",
            f"distance / {100 * n} / trailing_sd as z_score",
        )
    )


def largest_changes(
    lines: DataFrame, master: MasterData, year: int, account_count: int, line_count: int
) -> DataFrame:
    """Return the P&L accounts that changed most year over year, with their largest postings."""
    pnl_lines = master.in_groups(lines, *RESULT_GROUPS)
    is_current_year = F.col("fiscal_year") == year
    amount = F.col("amount")
    yoy_changes = (
        signed_lines(pnl_lines.filter(F.col("fiscal_year").isin(year - 1, year)))
        .groupBy(ACCOUNT_KEY)
        .agg(
            total(F.when(is_current_year, amount).otherwise(-amount)).alias(
                "year_change"
            ),
            F.some(is_current_year).alias("is_active"),
        )
        .filter("is_active")
    )
    account_order = [F.abs("year_change").desc(), "account"]
    top_accounts = top_n_per_group(
        yoy_changes, ["company"], account_order, account_count, "account_rank"
    )
    postings = signed_lines(pnl_lines.filter(is_current_year), "line_text")
    line_order = [F.abs(amount).desc(), "document", "line_no"]
    top_lines = top_n_per_group(
        postings, ACCOUNT_KEY, line_order, line_count, "line_rank"
    )
    return top_lines.join(top_accounts, ACCOUNT_KEY).select(
        "company",
        "account_rank",
        "line_rank",
        "account",
        "year_change",
        "document",
        "line_no",
        "amount",
        "line_text",
    )


def result_cube(lines: DataFrame, headers: DataFrame, master: MasterData) -> DataFrame:
    """Aggregate revenue, expenses and net income per company and year over ``CUBE_DIMENSIONS``.

    ``rolled_up`` is the grouping ID, with one bit per rolled-up dimension (4, 2, 1), which
    distinguishes subtotals from nulls in the data. Postings are pre-aggregated to the finest grain
    before being expanded into a grouping set for each subset of the dimensions.
    """

    def sum_for_group(statement_group: str, amount: Column) -> Column:
        return total(F.when(F.col("statement_group") == statement_group, amount))

    key_cols = ["company", "fiscal_year"]
    postings = monthly_postings(
        master.in_groups(lines, *RESULT_GROUPS),
        headers,
        "statement_group",
        "business_area",
        "cost_center",
    )
    base_totals = postings.groupBy(*key_cols, *CUBE_DIMENSIONS).agg(
        sum_for_group(REVENUE, -F.col("amount")).alias("revenue"),
        sum_for_group(EXPENSES, F.col("amount")).alias("expenses"),
    )
    grouping_sets = [
        [*key_cols, *dimensions]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dimensions in combinations(CUBE_DIMENSIONS, size)
    ]
    return (
        base_totals.groupingSets(grouping_sets, *key_cols, *CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *totals("revenue", "expenses"),
        )
        .select(*key_cols, "rolled_up", *CUBE_DIMENSIONS, "revenue", "expenses")
        .withColumn("net_income", subtract_amounts("revenue", "expenses"))
    )
