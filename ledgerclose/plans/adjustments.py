"""Jobs that prepare closing adjustments: entry validation and depreciation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerclose.defaults import (
    CLOSING_YEAR,
    DEPRECIATION_EXPENSE_ACCOUNT,
    DEPRECIATION_RESERVE_ACCOUNT,
)
from ledgerclose.functions.fiscal import LAST_PERIOD, validate_period, period_end
from ledgerclose.functions.text import parse_display_date
from ledgerclose.operators.assets import depreciation
from ledgerclose.operators.closing.entries import to_double_entry, validate_entries
from ledgerclose.session import run_concurrently
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import materialize, resolve_output_folder


def closing_entry_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the prepared closing entries and quarantine the invalid ones.

    Writes ``valid_entries``, still nested and with a parsed date, and ``quarantine``, which holds
    the invalid entries unchanged with all their ``faults``. Returns every entry's validation result.
    """
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "closing_entry_validation")
    entries = books["closing_entries"]
    validated = materialize(validate_entries(entries, books.master()))
    valid_entries = validated.filter("valid").withColumn(
        "entry_date", parse_display_date("entry_date")
    )
    invalid_entries = validated.filter("not valid")
    run_concurrently(
        spark,
        partial(folder.write, "valid_entries", valid_entries.select(entries.columns)),
        partial(
            folder.write,
            "quarantine",
            invalid_entries.select(*entries.columns, "faults"),
        ),
    )
    return validated.drop(
        "fiscal_year", "step", "description", "entry_date", "postings", "faults"
    )


def depreciation_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CLOSING_YEAR,
    period: int = LAST_PERIOD,
    expense_account: str = DEPRECIATION_EXPENSE_ACCOUNT,
    reserve_account: str = DEPRECIATION_RESERVE_ACCOUNT,
) -> DataFrame:
    """Run one month's depreciation and return total charges and remaining values per cost center.

    Writes those ``totals``, the book charges as balanced ``entries``, and ``unusable_assets`` with
    a reason. Each dataset is partitioned by month, and a run overwrites only its own partition.
    """
    validate_period(period, last=LAST_PERIOD)
    assets = Books(spark, data_dir)["fixed_assets"]
    folder = resolve_output_folder(spark, output, "depreciation_run")
    month_end = period_end(year, period)

    def write_partition(name: str, df: DataFrame) -> DataFrame:
        return folder.write(f"{name}/month_end={month_end}", df)

    charges = depreciation.charges_for_month(assets, month_end)
    cost_center_totals, _ = run_concurrently(
        spark,
        partial(
            write_partition, "totals", depreciation.charges_by_cost_center(charges)
        ),
        partial(write_partition, "unusable_assets", depreciation.unusable(assets)),
    )
    book_charges = cost_center_totals.select("company", "cost_center", "book_charge")
    write_partition(
        "entries",
        to_double_entry(book_charges, "book_charge", expense_account, reserve_account),
    )
    return cost_center_totals
