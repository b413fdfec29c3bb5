"""Tests for accruals, depreciation and foreign currency valuation."""

from ledgerclose.operators.assets.reports import depreciation_schedule
from ledgerclose.operators.closing.reports import accrual_entries
from ledgerclose.operators.currency import reports as currency
from tests.support.books import (
    CASH,
    SALES,
    asset,
    balance,
    company,
    header,
    item,
    line,
    rate,
)
from tests.support.results import rows


def test_last_instalment_absorbs_rounding_remainder(spark, books):
    accrual_line = line(
        1, 1, SALES, "H", 100, service_start="2024-01-31", service_months=3
    )
    entries = accrual_entries(spark, books(journal_lines=[accrual_line, accrual_line]))
    assert rows(
        entries.filter("leg = 'charge'"), "instalment", "entry_date", "amount"
    ) == [
        (0, "2024-01-31", 100),
        (1, "2024-01-31", -33.33),
        (2, "2024-02-29", -33.33),
        (3, "2024-03-31", -33.34),
    ]
    assert rows(entries.groupBy("instalment").sum("amount")) == [
        (number, 0) for number in range(4)
    ]


def test_straight_line_and_declining_balance_depreciate_exact_cost(spark, books):
    assets = [
        asset("declining", 100.01, 3, dep_method="DEGR", monthly_rate_bp=2500),
        asset("retired", 100, 3, retired_on="2026-02-01"),
        asset("straight", 100, 3),
        asset("unusable", 100, 0),
    ]
    schedule = depreciation_schedule(spark, books(fixed_assets=assets))
    assert rows(schedule, "asset", "month_no", "charge", "book_value") == [
        ("declining", 1, 25.00, 75.01),
        ("declining", 2, 18.75, 56.26),
        ("declining", 3, 56.26, 0),
        ("retired", 1, 33.33, 66.67),
        ("retired", 2, 33.33, 33.34),
        ("straight", 1, 33.33, 66.67),
        ("straight", 2, 33.33, 33.34),
        ("straight", 3, 33.34, 0),
    ]


def test_rate_increase_yields_gain_on_receivables_and_loss_on_payables(spark, books):
    usd_fields = {"doc_currency": "USD", "doc_amount": 10}
    data = books(
        exchange_rates=[
            rate("2020-01-01", 85),
            rate("2026-04-01", 99),
            rate("2026-01-01", 1, "INR", "EUR"),
        ],
        subledger_items=[
            item(1, "S", 800, **usd_fields),
            item(2, "H", 800, party_type="K", **usd_fields),
            item(3, "S", 800, doc_currency="EUR"),
            item(4, "S", 800, cleared_on="2026-03-31", **usd_fields),
        ],
    )
    assert rows(
        currency.fx_revaluation(spark, data), "item_id", "gain_loss", "rate_missing"
    ) == [
        (1, 50, False),
        (2, -50, False),
        (3, None, True),
    ]


def test_posting_rate_check_uses_as_of_rate_with_unbounded_lookback(spark, books):
    days = [
        "2025-04-09",
        "2025-04-10",
        "2025-06-15",
        "2025-08-19",
        "2025-08-20",
        "2031-01-01",
    ]
    data = books(
        exchange_rates=[rate("2025-04-10", 80), rate("2025-08-20", 90)],
        journal_headers=[
            header(n, day, doc_type="DR", doc_currency="USD")
            for n, day in enumerate(days)
        ],
        journal_lines=[line(n, 1, SALES, "H", 1) for n in range(len(days))],
    )
    actual = rows(currency.posting_rate_check(spark, data), "posting_date", "rate")
    assert actual == list(zip(days, [None, 80, 80, 80, 90, 90]))


def test_translation_uses_monthly_rates_for_pnl_and_closing_rate_otherwise(
    spark, books
):
    data = books(
        companies=[company(currency="USD")],
        exchange_rates=[rate("2025-03-01", 80), rate("2026-03-31", 90)],
        period_balances=[balance(CASH, p01=10, p12=1), balance(SALES, p01=-10, p12=-1)],
    )
    translated = currency.group_currency_translation(spark, data)
    assert rows(translated, "account", "group_amount", "translation_difference") == [
        (CASH, 990, 0),
        (SALES, -890, -100),
    ]
