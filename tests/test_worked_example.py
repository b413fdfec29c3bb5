"""Check a small manufacturer's year-end close against hand-calculated results."""

from datetime import date

import pytest

from ledgerclose.operators.closing import reports as closing
from ledgerclose.operators.journal import reports as journal
from ledgerclose.operators.ledger import reports as ledger
from tests.support.books import account, balance, entry, line, write_books
from tests.support.results import rows, rows_in_order

# Year-end balances by statement group and account; debits are positive.
BALANCES = {
    "Assets": {
        "100000": 4_500_000,
        "100100": 8_750_000,
        "100200": 3_200_000,
        "100300": 250_000,
        "110000": 15_000_000,
        "110100": -4_500_000,
    },
    "Liabilities": {
        "200000": -5_200_000,
        "200100": -3_000_000,
        "200200": -750_000,
        "200300": -450_000,
    },
    "Equity": {"300000": -10_000_000, "300100": -3_800_000},
    "Revenue": {"400000": -22_000_000, "400100": -500_000},
    "Expenses": {
        "500000": 13_200_000,
        "500100": 2_800_000,
        "500200": 800_000,
        "500300": 900_000,
        "500400": 350_000,
        "500500": 450_000,
    },
}
ADJUSTMENTS = [
    entry(
        1, ("500300", 900_000, 0), ("110100", 0, 900_000), description="Depreciation"
    ),
    entry(
        2,
        ("500100", 250_000, 0),
        ("200200", 0, 250_000),
        description="Salaries",
        step=2,
    ),
    entry(
        3, ("400000", 0, 500_000), ("200200", 500_000, 0), description="Income", step=3
    ),
]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    amounts = {
        code: amount for group in BALANCES.values() for code, amount in group.items()
    }
    return write_books(
        tmp_path_factory.mktemp("example"),
        accounts=[
            account(code, group) for group, codes in BALANCES.items() for code in codes
        ],
        period_balances=[balance(code, p12=amount) for code, amount in amounts.items()],
        journal_lines=[
            line(1, line_no, code, "S" if amount > 0 else "H", abs(amount))
            for line_no, (code, amount) in enumerate(amounts.items())
        ],
        closing_entries=ADJUSTMENTS,
    )


def test_close_summary_reports_balanced_totals(spark, example):
    assert rows(
        journal.close_summary(spark, example), "item", "amount", "text_value"
    ) == [
        ("Balanced?", None, "YES"),
        ("Difference", 0, None),
        ("Total Credits", 50_200_000, None),
        ("Total Debits", 50_200_000, None),
    ]


def test_trial_balance_statement_ends_with_total_row(spark, example):
    statement = journal.trial_balance_statement(spark, example)
    formatted_rows = rows_in_order(
        statement, "account", "debit", "credit", "net_balance"
    )
    assert len(formatted_rows) == 21
    assert formatted_rows[5] == ("110100", "-", "₹ 4,500,000", "₹ -4,500,000")
    assert formatted_rows[-1] == ("TOTAL", "₹ 50,200,000", "₹ 50,200,000", "-")
    assert set(rows(statement, "verdict", "report_date")) == {
        ("Trial Balance is BALANCED", f"{date.today():%d-%b-%Y}")
    }


def test_balance_sheet_total_equals_net_profit(spark, example):
    statements = ledger.financial_statements(spark, example).filter("account is null")
    assert rows(statements, "statement", "statement_group", "amount") == [
        ("balance_sheet", None, 4_000_000),
        ("balance_sheet", "Assets", 27_200_000),
        ("balance_sheet", "Equity", 13_800_000),
        ("balance_sheet", "Liabilities", 9_400_000),
        ("income_statement", None, 4_000_000),
        ("income_statement", "Expenses", 18_500_000),
        ("income_statement", "Revenue", 22_500_000),
    ]


def test_closing_entry_transfers_profit_to_retained_earnings(spark, example):
    closing_entry = ledger.close_to_retained_earnings(
        spark, example, retained_earnings="300100"
    )
    assert rows(closing_entry, "account", "debit", "credit") == [
        ("300100", 0, 4_000_000),
        *((code, -amount, 0) for code, amount in BALANCES["Revenue"].items()),
        *((code, 0, amount) for code, amount in BALANCES["Expenses"].items()),
    ]


def test_adjustments_reduce_profit(spark, example):
    pnl_df = ledger.adjusted_trial_balance(spark, example).filter("account >= '400000'")
    assert rows(pnl_df.selectExpr("-sum(net_balance)")) == [(3_350_000,)]


def test_entry_listing_preserves_line_order_and_appends_total(spark, example):
    listing = closing.closing_entry_totals(spark, example).filter("entry_id = 3")
    assert rows(listing, "line_no", "heading", "account", "debit", "credit") == [
        (1, "Step 3: Income — 31-Mar-2026", "400000", 0, 500_000),
        (2, "Step 3: Income — 31-Mar-2026", "200200", 500_000, 0),
        (3, "Step 3: Income — 31-Mar-2026", "", 500_000, 500_000),
    ]
