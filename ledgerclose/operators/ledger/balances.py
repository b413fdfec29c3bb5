"""Balance calculations on the ledger, where each row has an opening balance and twelve movements.

An account may have any number of rows. All of them are summed, with null amounts treated as zero.
Jobs aggregate by account first, so downstream steps process data the size of the charts of
accounts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.functions.fiscal import LAST_PERIOD
from ledgerclose.functions.money import TOTAL, total, totals
from ledgerclose.sources.schemas import AMOUNT_COLUMNS, PERIOD_COLUMNS

# Values of the ``record_type`` column.
ACTUAL = "0"
PLAN = "1"

ACCOUNT_KEY = ["company", "account"]
ACCOUNT_YEAR_KEY = [*ACCOUNT_KEY, "fiscal_year"]


def filter_by_year(df: DataFrame, year: int | None) -> DataFrame:
    """Filter to one fiscal year, or return all rows if ``year`` is None."""
    return df if year is None else df.filter(F.col("fiscal_year") == year)


def actuals(period_balances: DataFrame, year: int | None = None) -> DataFrame:
    return filter_by_year(period_balances, year).filter(F.col("record_type") == ACTUAL)


def row_sum(columns: Sequence[str]) -> Column:
    return F.expr(" + ".join(f"coalesce({name}, 0)" for name in columns)).cast(TOTAL)


def balance_through(period: int = LAST_PERIOD) -> Column:
    """Sum a row's opening balance and movements through a period. Special periods add nothing."""
    return row_sum(AMOUNT_COLUMNS[: period + 1])


def account_balances(ledger: DataFrame, period: int = LAST_PERIOD) -> DataFrame:
    """Compute ``net_balance`` per company and account through a period."""
    return ledger.groupBy(ACCOUNT_KEY).agg(
        total(balance_through(period)).alias("net_balance")
    )


def closing_balances(
    period_balances: DataFrame, year: int, period: int = LAST_PERIOD
) -> DataFrame:
    """Compute the actual ``net_balance`` per company and account at the end of a period."""
    return account_balances(actuals(period_balances, year), period)


def aggregate_by_account_year(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger to one row per company, account and fiscal year."""
    return ledger.groupBy(ACCOUNT_YEAR_KEY).agg(*totals(*AMOUNT_COLUMNS))


def unpivot_periods(yearly_totals: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`aggregate_by_account_year` to one row per period, 0 to 12.

    Each row has a ``movement`` and a ``running_balance``. Period 0 is the opening balance.
    """
    movements = yearly_totals.select(
        *ACCOUNT_YEAR_KEY,
        F.posexplode(F.array(AMOUNT_COLUMNS)).alias("period", "movement"),
    )
    return movements.withColumn(
        "running_balance", _running_total("movement").cast(TOTAL)
    )


def compare_actual_to_plan(period_balances: DataFrame) -> DataFrame:
    """Return ``actual`` and ``plan`` movements and actual ``closing_balance`` by account period."""

    def sum_movements(record_type: str) -> Column:
        sums = (
            f"sum(if(record_type = '{record_type}', {name}, null))"
            for name in PERIOD_COLUMNS
        )
        return F.expr(
            f"array({', '.join(f'coalesce({sum_expr}, 0)' for sum_expr in sums)})"
        )

    return (
        period_balances.filter(F.col("record_type").isin(ACTUAL, PLAN))
        .groupBy(ACCOUNT_YEAR_KEY)
        .agg(
            total(F.when(F.col("record_type") == ACTUAL, F.col("opening"))).alias(
                "opening"
            ),
            sum_movements(ACTUAL).alias("actuals"),
            sum_movements(PLAN).alias("plans"),
        )
        .select("*", F.posexplode("actuals").alias("index", "actual"))
        .selectExpr(
            *ACCOUNT_YEAR_KEY,
            "index + 1 as period",
            "actual",
            "plans[index] as plan",
            "opening",
        )
        .withColumn(
            "closing_balance", (F.col("opening") + _running_total("actual")).cast(TOTAL)
        )
        .drop("opening")
    )


def build_monthly_series(
    period_balances: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Collect each account's actual movements over full years in a zero-filled ``series`` array."""
    zero_year = F.array_repeat(F.lit(0).cast(TOTAL), LAST_PERIOD)
    yearly_arrays = [
        F.coalesce(
            F.max(F.when(F.col("fiscal_year") == year, F.col("months"))), zero_year
        )
        for year in range(first_year, last_year + 1)
    ]
    in_range = actuals(period_balances).filter(
        F.col("fiscal_year").between(first_year, last_year)
    )
    return (
        aggregate_by_account_year(in_range)
        .withColumn("months", F.array(PERIOD_COLUMNS))
        .groupBy(ACCOUNT_KEY)
        .agg(F.concat(*yearly_arrays).alias("series"))
    )


def get_period_details(
    period_balances: DataFrame, filter_keys: DataFrame | None = None
) -> DataFrame:
    """Return the actual movement and running balance per company, account, year and period.

    If ``filter_keys`` is given, keep only its company, account and year combinations.
    """
    yearly_totals = aggregate_by_account_year(actuals(period_balances))
    if filter_keys is not None:
        distinct_keys = filter_keys.select(ACCOUNT_YEAR_KEY).distinct()
        yearly_totals = yearly_totals.join(distinct_keys, ACCOUNT_YEAR_KEY, "left_semi")
    return unpivot_periods(yearly_totals)


def _running_total(amount_col: str) -> Column:
    return F.sum(amount_col).over(
        Window.partitionBy(ACCOUNT_YEAR_KEY).orderBy("period")
    )
