"""Balance carry-forward between fiscal years."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.functions.money import TOTAL


def with_opening_balances(
    yearly_totals: DataFrame, keys: Sequence[str], movement: Column, years: DataFrame
) -> DataFrame:
    """Add the ``opening`` balance to rows that are unique by ``keys`` and ``fiscal_year``.

    The opening balance is the sum of ``movement`` over the key's earlier years. From its first year
    on, a key also gets a zero-filled row for each ``fiscal_year`` in ``years`` without activity.
    Each row is exploded into the inactive years that follow it, avoiding a cross join with years.
    """
    measures = [
        name for name in yearly_totals.columns if name not in (*keys, "fiscal_year")
    ]
    year_window = Window.partitionBy(*keys).orderBy("fiscal_year")
    all_years = years.agg(F.collect_set("fiscal_year")).scalar()
    year_ranges = yearly_totals.select(
        *keys,
        *measures,
        F.col("fiscal_year").alias("active_year"),
        F.lead("fiscal_year").over(year_window).alias("next_active_year"),
        F.sum(movement).over(year_window).alias("closing"),
        all_years.alias("all_years"),
    )
    years_in_range = "filter(all_years, y -> y >= active_year and (y < next_active_year) is not false)"
    is_active = F.col("fiscal_year") == F.col("active_year")
    opening = F.col("closing") - F.when(is_active, movement).otherwise(0)
    return year_ranges.withColumn(
        "fiscal_year", F.explode(F.expr(years_in_range))
    ).select(
        *keys,
        "fiscal_year",
        opening.cast(TOTAL).alias("opening"),
        *(F.when(is_active, F.col(name)).otherwise(0).alias(name) for name in measures),
    )
