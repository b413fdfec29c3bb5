"""Foreign-currency reports that read their input tables from a data directory."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerclose.defaults import CLOSING_YEAR, GROUP_CURRENCY, YEAR_END
from ledgerclose.operators.currency import valuation
from ledgerclose.sources.books import Books


def fx_revaluation(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Revalue open foreign-currency items using the exchange rates as of a date."""
    books = Books(spark, data_dir)
    return valuation.revalue_open_items(
        books["subledger_items"], books["companies"], books["exchange_rates"], as_of
    ).drop("party_type")


def posting_rate_check(
    spark: SparkSession, data_dir: str, tolerance: Decimal = valuation.RATE_TOLERANCE
) -> DataFrame:
    """Find invoice postings whose local amount does not match the posting date's exchange rate."""
    books = Books(spark, data_dir)
    return valuation.find_rate_exceptions(
        books["journal_lines"],
        books["journal_headers"],
        books["companies"],
        books["exchange_rates"],
        tolerance,
    )


def group_currency_translation(
    spark: SparkSession,
    data_dir: str,
    year: int = CLOSING_YEAR,
    group_currency: str = GROUP_CURRENCY,
) -> DataFrame:
    """Translate every company's closing balances into the group currency."""
    books = Books(spark, data_dir)
    return valuation.translate_balances(
        books["period_balances"],
        books.master(),
        books["exchange_rates"],
        year,
        group_currency,
    )
