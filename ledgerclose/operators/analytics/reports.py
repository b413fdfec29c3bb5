"""Entry points that run the analytics reports on a directory of tables."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerclose.defaults import CLOSING_YEAR, YEAR_END, YEAR_START
from ledgerclose.operators.analytics import (
    anomalies,
    forecasts,
    profiles,
    suggestions,
    variance,
)
from ledgerclose.sources.books import Books


def variance_report(
    spark: SparkSession,
    data_dir: str,
    year: int = CLOSING_YEAR,
    amount_limit: Decimal = variance.AMOUNT_LIMIT,
    share_limit: Decimal = variance.SHARE_LIMIT,
) -> DataFrame:
    """Compare actual with planned revenue and expenses, flagging variances above both limits."""
    books = Books(spark, data_dir)
    return variance.plan_variance(
        books["period_balances"], books.master(), year, amount_limit, share_limit
    )


def balance_deviation_alerts(
    spark: SparkSession,
    data_dir: str,
    first_year: int = CLOSING_YEAR - 1,
    last_year: int = CLOSING_YEAR,
    deviations: float = 3.0,
) -> DataFrame:
    """Flag monthly movements that are outliers against the account's trailing twelve months."""
    period_balances = Books(spark, data_dir)["period_balances"]
    return variance.detect_movement_outliers(
        period_balances, first_year, last_year, deviations
    )


def variance_top_postings(
    spark: SparkSession,
    data_dir: str,
    year: int = CLOSING_YEAR,
    account_count: int = 5,
    line_count: int = 3,
) -> DataFrame:
    """List the accounts with the largest year-over-year change and their largest postings."""
    books = Books(spark, data_dir)
    return variance.largest_changes(
        books["journal_lines"], books.master(), year, account_count, line_count
    )


def profit_and_loss_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profit and loss by every combination of period, business area and cost centre."""
    books = Books(spark, data_dir)
    return variance.result_cube(
        books["journal_lines"], books["journal_headers"], books.master()
    )


def posting_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting amount percentiles per account, as a basis for alert thresholds."""
    return profiles.amount_percentiles(Books(spark, data_dir)["journal_lines"])


def active_party_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active parties by company and year, with subtotals."""
    return profiles.party_activity(Books(spark, data_dir)["subledger_items"])


def frequent_account_pairs(
    spark: SparkSession, data_dir: str, min_share: Decimal = Decimal("0.005")
) -> DataFrame:
    """Find debit and credit account pairs that frequently occur in the same document."""
    return profiles.routine_account_pairs(
        Books(spark, data_dir)["journal_lines"], min_share
    )


def movement_forecast(
    spark: SparkSession,
    data_dir: str,
    first_year: int = CLOSING_YEAR - 2,
    last_year: int = CLOSING_YEAR,
) -> DataFrame:
    """Forecast next year's revenue and expense movements from per-account trend and seasonality."""
    books = Books(spark, data_dir)
    return forecasts.forecast_movements(
        books["period_balances"], books.master(), first_year, last_year
    )


def cash_receipts_forecast(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Forecast weekly receipts from open invoices and each customer's median payment delay."""
    return forecasts.forecast_weekly_receipts(
        Books(spark, data_dir)["subledger_items"], as_of
    )


def late_payment_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Train on invoices before ``cutoff`` and predict late-payment probabilities for later ones."""
    books = Books(spark, data_dir)
    return forecasts.predict_late_probabilities(
        books["subledger_items"], books["parties"], cutoff
    )


def account_suggestion(
    spark: SparkSession, data_dir: str, first_year: int = CLOSING_YEAR
) -> DataFrame:
    """Predict each line's account from its text, trained on earlier years, and flag mismatches."""
    return suggestions.suggest_accounts(
        Books(spark, data_dir)["journal_lines"], first_year
    )


def journal_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's journal documents by anomaly score."""
    books = Books(spark, data_dir)
    return anomalies.score_documents(books["journal_lines"], books["journal_headers"])
