"""Straight-line and declining-balance depreciation.

Month 1 is the month of ``start_date``. Each charge is rounded down to a cent, and the remaining
book value is charged in the last month of the asset's life. Calculations use integer cents,
because under the declining-balance method each rounding affects the next month's charge.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.fiscal import end_of_month_number, month_number
from ledgerclose.functions.money import from_cents, integer_divide, to_cents, total
from ledgerclose.functions.rules import first_failed_rule
from ledgerclose.operators.generic.joins import spread

# Depreciation areas and methods.
BOOK_AREA = "01"
TAX_AREA = "15"
STRAIGHT_LINE = "LINR"
DECLINING_BALANCE = "DEGR"

ASSET_KEY = ["company", "asset", "area"]
MAX_LIFE_MONTHS = 1200
BASIS_POINTS = 10_000

ASSET_VALIDATION_RULES = {
    "no_start_date": "start_date is null",
    "bad_cost": "(cost >= 0) is not true",
    "bad_life": f"(life_months between 1 and {MAX_LIFE_MONTHS}) is not true",
    "unknown_method": f"(dep_method in ('{STRAIGHT_LINE}', '{DECLINING_BALANCE}')) is not true",
    "bad_rate": f"""dep_method = '{DECLINING_BALANCE}'
        and (monthly_rate_bp between 0 and {BASIS_POINTS}) is not true""",
}


def unusable(assets: DataFrame) -> DataFrame:
    """Return the assets that cannot be depreciated, with the first failed rule as ``reason``."""
    return assets.withColumn(
        "reason", first_failed_rule(ASSET_VALIDATION_RULES)
    ).filter("reason is not null")


def build_schedule(assets: DataFrame) -> DataFrame:
    """Return each asset's monthly ``charge`` and ``book_value`` until end of life or retirement."""
    schedule_months = F.least("life_months", month_number("retired_on", "start_date"))
    declining_values = F.aggregate(
        F.array_repeat(F.lit(0), F.col("months") - 1),
        F.array("cost_cents"),
        lambda acc, _: F.array_append(
            acc, _apply_declining_step(F.element_at(acc, -1))
        ),
    )
    # Straight-line values have a closed form, so they are computed after the explode.
    null_placeholders = F.array_repeat(F.lit(None), "months")
    opening_values = F.when(_is_declining(), declining_values).otherwise(
        null_placeholders
    )
    elapsed_months = F.col("elapsed")
    scheduled_assets = (
        _filter_valid_assets(assets)
        .withColumn("months", schedule_months)
        .filter("months >= 1")
    )
    asset_months = (
        spread(scheduled_assets, *ASSET_KEY)
        .select("*", F.posexplode(opening_values).alias("elapsed", "value"))
        .withColumn(
            "opening_cents", F.coalesce("value", _straight_line_value(elapsed_months))
        )
        .withColumn("month_no", elapsed_months + 1)
    )
    return _with_charge(asset_months).select(
        *ASSET_KEY,
        "month_no",
        end_of_month_number(F.col("month_no"), "start_date").alias("month_end"),
        "charge",
        "book_value",
    )


def charges_for_month(assets: DataFrame, month_end: date) -> DataFrame:
    """Return the ``charge`` and ``book_value`` of each asset row in service in the given month."""
    in_service_assets = (
        _filter_valid_assets(assets)
        .filter(F.col("start_date") <= month_end)
        .filter(
            F.isnull("retired_on") | (F.col("retired_on") >= month_end.replace(day=1))
        )
        .withColumn("month_no", month_number(F.lit(month_end), "start_date"))
        .withColumn("opening_cents", _book_value_after(F.col("month_no") - 1))
    )
    return _with_charge(in_service_assets).select(
        *ASSET_KEY, "cost_center", "charge", "book_value"
    )


def with_book_values(assets: DataFrame, **as_of_dates: Column) -> DataFrame:
    """Return the valid assets with a month-end book value column for each named date."""
    elapsed_months = {
        name: F.greatest(month_number(as_of, "start_date"), F.lit(0))
        for name, as_of in as_of_dates.items()
    }
    book_values = {
        name: from_cents(_book_value_after(months))
        for name, months in elapsed_months.items()
    }
    return _filter_valid_assets(assets).withColumns(book_values)


def charges_by_cost_center(charges: DataFrame) -> DataFrame:
    """Aggregate :func:`charges_for_month` by cost centre, pivoting the book and tax areas."""

    def sum_for_area(area: str, amount_col: str) -> Column:
        return total(F.when(F.col("area") == area, F.col(amount_col)))

    return (
        charges.filter(F.col("area").isin(BOOK_AREA, TAX_AREA))
        .groupBy("company", "cost_center")
        .agg(
            F.count_distinct("asset").alias("assets"),
            sum_for_area(BOOK_AREA, "charge").alias("book_charge"),
            sum_for_area(TAX_AREA, "charge").alias("tax_charge"),
            sum_for_area(BOOK_AREA, "book_value").alias("book_value"),
            sum_for_area(TAX_AREA, "book_value").alias("tax_value"),
        )
    )


def _filter_valid_assets(assets: DataFrame) -> DataFrame:
    valid_assets = assets.filter(first_failed_rule(ASSET_VALIDATION_RULES).isNull())
    return valid_assets.withColumn("cost_cents", to_cents(F.col("cost")))


def _is_declining() -> Column:
    return F.col("dep_method") == DECLINING_BALANCE


def _book_value_after(months: Column) -> Column:
    """Return the book value in cents after ``months``, computed per row without a schedule."""
    declining_value = F.aggregate(
        F.array_repeat(F.lit(0), months),
        "cost_cents",
        lambda acc, _: _apply_declining_step(acc),
    )
    return (
        F.when(months >= F.col("life_months"), 0)
        .when(_is_declining(), declining_value)
        .otherwise(_straight_line_value(months))
    )


def _straight_line_value(elapsed_months: Column) -> Column:
    cost = F.col("cost_cents")
    return cost - elapsed_months * integer_divide(cost, F.col("life_months"))


def _apply_declining_step(book_value: Column) -> Column:
    """Return the book value after one month of declining-balance depreciation.

    The value is split into quotient and remainder before multiplying to avoid overflow.
    """
    rate = F.col("monthly_rate_bp")
    quotient = integer_divide(book_value, BASIS_POINTS)
    remainder = book_value % BASIS_POINTS
    return book_value - quotient * rate - integer_divide(remainder * rate, BASIS_POINTS)


def _with_charge(asset_months: DataFrame) -> DataFrame:
    """Add the ``charge`` and closing ``book_value`` for ``month_no``, given ``opening_cents``."""
    opening_cents = F.col("opening_cents")
    month_no = F.col("month_no")
    closing_cents = (
        F.when(month_no >= F.col("life_months"), 0)
        .when(_is_declining(), _apply_declining_step(opening_cents))
        .otherwise(_straight_line_value(month_no))
    )
    return asset_months.withColumn("closing_cents", closing_cents).withColumns(
        {
            "charge": from_cents(opening_cents - F.col("closing_cents")),
            "book_value": from_cents(F.col("closing_cents")),
        }
    )
