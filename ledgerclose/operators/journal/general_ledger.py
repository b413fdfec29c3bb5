"""Build the general ledger and its line items from the journal."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.fiscal import monthly_period
from ledgerclose.functions.money import MONEY, TOTAL, debit_credit_totals, signed, total
from ledgerclose.operators.generic.running import with_running_aggregates
from ledgerclose.operators.generic.years import with_opening_balances
from ledgerclose.operators.journal.postings import (
    get_document_lines,
    signed_lines,
    with_header,
)
from ledgerclose.operators.ledger.balances import (
    ACCOUNT_KEY,
    ACCOUNT_YEAR_KEY,
    ACTUAL,
    row_sum,
)
from ledgerclose.sources.folders import materialize
from ledgerclose.sources.schemas import AMOUNT_COLUMNS, DOCUMENT_KEY, PERIOD_COLUMNS


def monthly_postings(lines: DataFrame, headers: DataFrame, *columns: str) -> DataFrame:
    """Return signed lines that have a header, with the monthly ``period`` of their posting date."""
    return with_header(
        signed_lines(lines, *columns), headers, monthly_period().alias("period")
    )


def postings_entered_since(
    lines: DataFrame, headers: DataFrame, since: datetime
) -> DataFrame:
    """Return account postings entered at or after ``since``, regardless of posting date."""
    recent_headers = headers.filter(
        f"entered_at >= timestamp_ntz '{since.isoformat()}'"
    ).select(*DOCUMENT_KEY, monthly_period().alias("period"), "entered_at")
    return get_document_lines(
        recent_headers,
        lines.filter("account is not null"),
        "account",
        signed().alias("amount"),
    )


def period_movements() -> list[Column]:
    """Return aggregate expressions that pivot the signed ``amount`` into ``p01`` to ``p12``."""
    return [
        total(F.expr(f"if(period = {period}, amount, null)")).alias(name)
        for period, name in enumerate(PERIOD_COLUMNS, start=1)
    ]


def period_totals(postings: DataFrame) -> DataFrame:
    """Return line count, debits, credits and signed ``movement`` per account, year and period."""
    return postings.groupBy(*ACCOUNT_YEAR_KEY, "period").agg(
        F.count("*").alias("line_count"),
        *debit_credit_totals(),
        total(signed()).alias("movement"),
    )


def build_ledger(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Build the opening balance and twelve period movements per company, account and fiscal year.

    Special periods are included in period 12. Every account is carried forward, including revenue
    and expenses, because only a closing entry in the journal resets those to zero.
    """
    postings = monthly_postings(lines.filter("account is not null"), headers)
    # Materialize because this is read twice: for the rows and for the list of fiscal years.
    yearly_totals = materialize(
        postings.groupBy(ACCOUNT_YEAR_KEY).agg(*period_movements())
    )
    return with_opening_balances(
        yearly_totals, ACCOUNT_KEY, row_sum(PERIOD_COLUMNS), years=yearly_totals
    ).select(*ACCOUNT_YEAR_KEY, F.lit(ACTUAL).alias("record_type"), *AMOUNT_COLUMNS)


def line_items(
    lines: DataFrame, headers: DataFrame, date_from: date, date_to: date
) -> DataFrame:
    """Return each account's postings in a date range, with a running balance.

    The balance includes earlier postings. These are aggregated into one row per account, which has
    a null date and therefore sorts first.
    """
    order_by = ["posting_date", "fiscal_year", "document", "line_no"]
    detail_cols = [*order_by, "doc_type", "line_text"]
    posting_date = F.col("posting_date")
    deduplicated = signed_lines(lines.filter("account is not null"), "line_text")
    items = (
        with_header(
            deduplicated,
            headers.filter(posting_date <= date_to),
            "posting_date",
            "doc_type",
        )
        .withColumns(
            {
                name: F.when(posting_date >= date_from, F.col(name))
                for name in detail_cols
            }
        )
        .groupBy(*ACCOUNT_KEY, *detail_cols)
        .agg(total("amount").alias("amount"))
    )
    return (
        with_running_aggregates(
            items, ACCOUNT_KEY, order_by, {"running_balance": F.col("amount")}
        )
        .filter("posting_date is not null")
        .select(
            *ACCOUNT_KEY,
            *detail_cols,
            F.col("amount").cast(MONEY),
            F.col("running_balance").cast(TOTAL),
        )
    )
