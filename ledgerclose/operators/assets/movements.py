"""Roll-forwards of fixed asset cost and book value over a date range."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import total
from ledgerclose.operators.assets.depreciation import with_book_values

CLASS_KEY = ["company", "area", "asset_class"]


def cost_roll_forward(assets: DataFrame, date_from: date, date_to: date) -> DataFrame:
    """Return opening cost, acquisitions, retirements and closing cost per area and asset class.

    Assets that cannot be depreciated are included, and a null cost is treated as zero.
    """
    is_new = F.col("is_new")
    is_retired = F.col("is_retired")
    cost = F.col("cost")
    return (
        _filter_held_between(assets, date_from, date_to)
        .groupBy(CLASS_KEY)
        .agg(
            total(F.when(~is_new, cost)).alias("opening_cost"),
            total(F.when(is_new, cost)).alias("acquisitions"),
            total(F.when(is_retired, cost)).alias("retirements"),
            total(F.when(~is_retired, cost)).alias("closing_cost"),
            F.count_if(~is_retired).alias("closing_assets"),
        )
    )


def value_roll_forward(assets: DataFrame, date_from: date, date_to: date) -> DataFrame:
    """Roll book value forward from opening to closing per area and asset class, over whole months.

    Acquisitions are added at cost. Depreciation runs through the month of retirement, after which
    the remaining book value is removed. Assets that cannot be depreciated are excluded.
    """
    is_new = F.col("is_new")
    is_retired = F.col("is_retired")
    start_value = F.col("first_value")
    end_value = F.col("last_value")
    valued_assets = with_book_values(
        _filter_held_between(assets, date_from, date_to),
        first_value=F.lit(date_from - timedelta(days=1)),
        last_value=F.least("retired_on", F.lit(date_to)),
    )
    return valued_assets.groupBy(CLASS_KEY).agg(
        total(F.when(~is_new, start_value)).alias("opening_value"),
        total(F.when(is_new, start_value)).alias("acquisitions"),
        total(start_value - end_value).alias("depreciation"),
        total(F.when(is_retired, end_value)).alias("retirements"),
        total(F.when(~is_retired, end_value)).alias("closing_value"),
    )


def _filter_held_between(
    assets: DataFrame, date_from: date, date_to: date
) -> DataFrame:
    """Return the assets held at any time in the date range, with ``is_new`` and ``is_retired``.

    Assets retired before their start date are excluded.
    """
    start_date = F.col("start_date")
    retired_on = F.col("retired_on")
    return (
        assets.filter(start_date <= date_to)
        .filter(
            retired_on.isNull()
            | ((retired_on >= start_date) & (retired_on >= date_from))
        )
        .withColumn("is_new", start_date >= date_from)
        .withColumn("is_retired", (retired_on <= date_to).eqNullSafe(True))
    )
