"""Fixed asset reports that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerclose.defaults import CLOSING_YEAR
from ledgerclose.functions.fiscal import period_end, period_start
from ledgerclose.operators.assets import depreciation, movements
from ledgerclose.sources.books import Books


def depreciation_schedule(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Build the monthly depreciation schedule for each asset and depreciation area."""
    return depreciation.build_schedule(Books(spark, data_dir, company)["fixed_assets"])


def asset_movements(
    spark: SparkSession, data_dir: str, year: int = CLOSING_YEAR
) -> DataFrame:
    """Build the fixed asset cost roll-forward for a year."""
    assets = Books(spark, data_dir)["fixed_assets"]
    return movements.cost_roll_forward(assets, period_start(year), period_end(year))


def asset_book_values(
    spark: SparkSession, data_dir: str, year: int = CLOSING_YEAR
) -> DataFrame:
    """Build a year's fixed asset book value roll-forward for the financial statement notes."""
    assets = Books(spark, data_dir)["fixed_assets"]
    return movements.value_roll_forward(assets, period_start(year), period_end(year))
