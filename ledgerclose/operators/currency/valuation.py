"""Foreign-currency valuation. Each converted amount is rounded to cents, half away from zero."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.fiscal import LAST_PERIOD, period_end
from ledgerclose.functions.money import CENT, TOTAL, at_rate, subtract_amounts, signed
from ledgerclose.operators.currency.rates import (
    CURRENCY_PAIR_KEY,
    latest_rates,
    rate_as_of,
    with_rate,
)
from ledgerclose.operators.journal.postings import (
    CUSTOMER_INVOICE,
    SUPPLIER_INVOICE,
    get_document_lines,
)
from ledgerclose.operators.ledger.balances import (
    ACCOUNT_KEY,
    aggregate_by_account_year,
    actuals,
    balance_through,
)
from ledgerclose.operators.subledger.items import open_on
from ledgerclose.sources.master_data import RESULT_GROUPS, MasterData
from ledgerclose.sources.schemas import AMOUNT_COLUMNS, DOCUMENT_KEY, LINE_KEY

RATE_TOLERANCE = Decimal("0.02")


def revalue_open_items(
    items: DataFrame, companies: DataFrame, rates: DataFrame, as_of: date
) -> DataFrame:
    """Compute the gain (positive) or loss on each foreign-currency item open as of a date.

    Items with no exchange rate are kept and flagged as ``rate_missing``.
    """
    return (
        _filter_foreign_currency(items.filter(open_on(as_of)), companies)
        .join(latest_rates(rates, as_of), CURRENCY_PAIR_KEY, "left")
        .select(
            "item_id",
            "company",
            "party_type",
            "doc_currency",
            signed("doc_amount").alias("foreign_amount"),
            signed().alias("booked"),
            "rate_date",
            "rate",
        )
        .withColumn("revalued", at_rate(F.col("foreign_amount"), F.col("rate")))
        .withColumns(
            {
                "gain_loss": subtract_amounts("revalued", "booked"),
                "rate_missing": F.isnull("rate"),
            }
        )
    )


def find_rate_exceptions(
    lines: DataFrame,
    headers: DataFrame,
    companies: DataFrame,
    rates: DataFrame,
    tolerance: Decimal = RATE_TOLERANCE,
) -> DataFrame:
    """Find foreign-currency invoice lines that have no rate or deviate from the posting date's.

    A line is flagged if its deviation from the expected amount exceeds both one cent and the
    relative ``tolerance``.
    """
    invoices = headers.filter(
        F.col("doc_type").isin(CUSTOMER_INVOICE, SUPPLIER_INVOICE)
    )
    foreign_invoices = _filter_foreign_currency(invoices, companies).select(
        *DOCUMENT_KEY, "posting_date", *CURRENCY_PAIR_KEY
    )
    amount_cols = ["doc_amount", "local_amount"]
    max_deviation = F.greatest(F.lit(CENT), F.abs("expected") * F.lit(tolerance))
    return (
        with_rate(
            get_document_lines(
                foreign_invoices, lines.dropna(subset=amount_cols), *amount_cols
            ),
            rates,
            "posting_date",
        )
        .selectExpr(
            *LINE_KEY,
            "posting_date",
            "from_currency as doc_currency",
            *amount_cols,
            "rate"
        )
        .withColumn("expected", at_rate(F.col("doc_amount"), F.col("rate")))
        .withColumn("deviation", subtract_amounts("local_amount", "expected"))
        .filter(F.isnull("rate") | (F.abs("deviation") > max_deviation))
    )


def translate_balances(
    period_balances: DataFrame,
    master: MasterData,
    rates: DataFrame,
    year: int,
    group_currency: str,
) -> DataFrame:
    """Translate each known company's closing balances into the group currency.

    Revenue and expense movements are translated at each month-end rate, and their opening balances
    at the prior year-end rate. Other accounts use the closing rate. Amounts that depend on a
    missing rate are null.
    """
    month_ends = [period_end(year, period) for period in range(LAST_PERIOD + 1)]
    month_end_rates = (
        rates.filter(F.col("to_currency") == group_currency)
        .groupBy(F.col("from_currency").alias("currency"))
        .agg(
            F.array([rate_as_of(month_end) for month_end in month_ends]).alias("rates")
        )
    )
    account_balances = master.with_account(
        aggregate_by_account_year(actuals(period_balances, year)), "statement_group"
    )
    at_monthly_rates = F.aggregate(
        F.zip_with(F.array(AMOUNT_COLUMNS), "rates", at_rate),
        F.lit(0).cast(TOTAL),
        lambda acc, amount: (acc + amount).cast(TOTAL),
    )
    is_foreign = F.col("currency") != group_currency
    local_balance = F.col("local_balance")
    at_closing_rate = at_rate(local_balance, F.col("rates")[LAST_PERIOD])
    is_pnl_account = F.col("statement_group").isin(*RESULT_GROUPS)
    return (
        master.with_company(account_balances, "currency")
        .join(month_end_rates, "currency", "left")
        .withColumn("local_balance", balance_through())
        .withColumn(
            "closing_rate_amount",
            F.when(is_foreign, at_closing_rate).otherwise(local_balance),
        )
        .withColumn(
            "group_amount",
            F.when(is_foreign & is_pnl_account, at_monthly_rates).otherwise(
                F.col("closing_rate_amount")
            ),
        )
        .select(*ACCOUNT_KEY, "local_balance", "closing_rate_amount", "group_amount")
        .withColumn(
            "translation_difference",
            subtract_amounts("closing_rate_amount", "group_amount"),
        )
    )


def _filter_foreign_currency(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_currency`` is not the company currency, and add the currency pair."""
    return (
        df.join(companies.select("company", "currency"), "company")
        .filter("doc_currency != currency")
        .selectExpr("*", "doc_currency as from_currency", "currency as to_currency")
    )
