"""Test the closing jobs' outputs, failure recovery and idempotency."""

import pytest

from ledgerclose.operators.closing.month_end import ClosingAccounts
from ledgerclose.plans.adjustments import closing_entry_validation, depreciation_run
from ledgerclose.plans.close import period_close_run, year_end_close
from ledgerclose.plans.month_end import month_end_close
from tests.support.books import (
    CASH,
    RETAINED,
    SALES,
    SERVICES,
    asset,
    balance,
    company,
    entry,
    header,
    invoice,
    item,
    line,
    movement,
    balanced_lines,
    rate,
)
from tests.support.results import rows

# Company 1000 balances with a profit of 100; company 2000 is out of balance by one cent.
TWO_COMPANIES = {
    "companies": [company(), company("2000")],
    "period_balances": [
        balance(CASH, p01=100),
        balance(SALES, p01=-100),
        balance(CASH, p01=0.01, company="2000"),
    ],
}


def locks(period_control_df):
    """Return the lock status of each period from period 12 of 2025 onward."""
    recent_df = period_control_df.filter("fiscal_year = 2026 or period = 12")
    return rows(
        recent_df.selectExpr(
            "company", "fiscal_year", "period", "locked_at is not null"
        )
    )


def test_invalid_entries_are_quarantined_with_all_validation_errors(
    spark, books, output, written
):
    entries = [
        entry(1, (SERVICES, 5, None), (CASH, 0, 5), entry_date=" 31-MAR-2026 "),
        entry(2, ("999", 5, 0), entry_date="31-Feb-2026"),
        entry(3, company="9990"),
    ]
    closing_entry_validation(spark, books(closing_entries=entries), output)
    assert rows(
        written("valid_entries"), "entry_id", "entry_date", "postings.account"
    ) == [(1, "2026-03-31", [SERVICES, CASH])]
    assert rows(written("quarantine"), "entry_id", "entry_date", "faults") == [
        (2, "31-Feb-2026", ["unbalanced", "unknown_account", "bad_date"]),
        (3, "31-Mar-2026", ["no_postings", "unknown_company"]),
    ]


def test_depreciation_run_overwrites_only_target_month(spark, books, output, written):
    data_dir = books(
        fixed_assets=[
            asset("1", 100, 3),
            asset("1", 100, 2, area="15"),
            asset("2", None, 3),
        ]
    )
    for period in (11, 12, 12):
        depreciation_run(
            spark,
            data_dir,
            output,
            period=period,
            expense_account="E",
            reserve_account="R",
        )
    assert rows(written("entries"), "month_end", "account", "debit", "credit") == [
        ("2026-02-28", "E", 33.33, 0),
        ("2026-02-28", "R", 0, 33.33),
        ("2026-03-31", "E", 33.34, 0),
        ("2026-03-31", "R", 0, 33.34),
    ]
    assert set(rows(written("unusable_assets"), "asset", "reason")) == {
        ("2", "bad_cost")
    }


def test_period_close_posts_valid_entries_once_and_locks_balanced_companies(
    spark, books, output, written, stop_at
):
    entries = [
        entry(1, (SERVICES, 30, 0), (CASH, 0, 30), entry_date=None),
        entry(2, (CASH, 1, 0)),
    ]
    data_dir = books(closing_entries=entries, **TWO_COMPANIES)
    with stop_at("statements"):
        period_close_run(spark, data_dir, output)

    assert rows(period_close_run(spark, data_dir, output)) == [
        ("1000", 1, 1, 100, 100, 70, True),
        ("2000", 0, 0, 0.01, 0, 0, False),
    ]
    assert rows(written("quarantine"), "entry_id", "faults") == [(2, ["unbalanced"])]
    totals_df = written("statements").filter(
        "company = '1000' and row_level = 'statement'"
    )
    assert rows(totals_df, "statement", "amount") == [
        ("balance_sheet", 70),
        ("income_statement", 70),
    ]
    assert locks(written("period_control")) == [
        ("1000", 2025, 12, True),
        ("1000", 2026, 1, False),
        ("2000", 2025, 12, False),
    ]
    attempts_df = (
        spark.read.json(f"{output}/steps")
        .filter("status = 'started'")
        .groupBy("step")
        .count()
    )
    assert rows(attempts_df.filter("count > 1")) == [("statements", 2)]


def test_year_end_close_opens_next_year_once(spark, books, output, written, stop_at):
    items = [
        item(1, "S", 40),
        item(2, "H", 15, fiscal_year=2024),
        item(3, "S", 7, fiscal_year=2026),
    ]
    data_dir = books(subledger_items=items, **TWO_COMPANIES)
    with stop_at("ledger_openings"):
        year_end_close(spark, data_dir, output)
    year_end_close(spark, data_dir, output)

    assert rows(written("closing_entries"), "account", "debit", "credit") == [
        (RETAINED, 0, 100),
        (SALES, 100, 0),
    ]
    openings_df = written("ledger_openings").filter(
        "company = '1000' and fiscal_year = 2026"
    )
    assert rows(openings_df, "account", "opening") == [
        (CASH, 100),
        (RETAINED, -100),
        (SALES, 0),
    ]
    assert rows(written("party_openings"), "party", "fiscal_year", "opening") == [
        ("C1", 2026, 25)
    ]
    assert rows(written("unbalanced_companies"), "company", "difference") == [
        ("2000", 0.01)
    ]
    yearly_counts_df = (
        written("period_control")
        .groupBy("fiscal_year")
        .agg({"*": "count", "locked_at": "count"})
    )
    assert rows(yearly_counts_df, "fiscal_year", "count(1)", "count(locked_at)") == [
        (2025, 32, 32),
        (2026, 2, 0),
    ]


def test_month_end_close_posts_each_entry_type_once(
    spark, books, output, written, stop_at
):
    data_dir = books(
        journal_headers=[header(2, "2026-03-30", entered_at="2026-04-05 09:00")],
        journal_lines=[
            line(
                1, 1, SERVICES, "S", 12, service_start="2026-01-01", service_months=12
            ),
            *balanced_lines(2, CASH, SALES, 1000, partner="2000"),
        ],
        fixed_assets=[asset("1", 20, 10), asset("2", 20, None)],
        exchange_rates=[rate("2026-03-31", 84)],
        subledger_items=[
            item(1, "S", 80, doc_currency="USD", doc_amount=1),
            item(2, "S", 5, doc_currency="THB"),
        ],
        goods_movements=[movement(20)],
        supplier_invoices=[invoice("1", 12)],
        **TWO_COMPANIES,
    )
    accounts = ClosingAccounts(
        depreciation_expense=SERVICES, exchange_differences=SALES, purchases=SERVICES
    )
    with stop_at("trial_balance"):
        month_end_close(spark, data_dir, output, accounts=accounts)
    summary_df = month_end_close(spark, data_dir, output, accounts=accounts)

    assert summary_df.filter("company = '1000'").first().asDict() == {
        "company": "1000",
        "accruals": 9,
        "depreciation": 2,
        "revaluation": 4,
        "receipt_clearing": 8,
        "exceptions": 2,
        "intercompany_differences": 1,
        "total_debit": 1114,
        "total_credit": 1114,
        "net_income": 100 + 1000 + 9 - 2 + 4 - 8,
        "locked": True,
    }
    assert rows(written("reversals"), "entry_date", "account", "debit", "credit") == [
        ("2026-04-01", accounts.receivables_revaluation, 0, 4),
        ("2026-04-01", accounts.receipt_clearing, 8, 0),
        ("2026-04-01", SALES, 4, 0),
        ("2026-04-01", SERVICES, 0, 8),
    ]
    services_df = written("extract").filter(f"account = '{SERVICES}'")
    assert rows(services_df, "statement_group", "period", "net_balance") == [
        ("Expenses", 12, 1)
    ]
    assert locks(written("period_control")) == [
        ("1000", 2025, 12, True),
        ("1000", 2026, 1, False),
        ("2000", 2025, 12, False),
    ]


def test_generated_entries_balance_on_edge_case_data(
    spark, awkward_books, output, written
):
    summary_df = month_end_close(spark, awkward_books, output)
    assert summary_df.filter("locked != (total_debit = total_credit)").isEmpty()
    totals = rows(
        written("entries").groupBy("source", "company").sum("debit", "credit")
    )
    assert len({source for source, *_ in totals}) == 4
    assert all(debit == credit for *_, debit, credit in totals)


@pytest.mark.parametrize("job", [depreciation_run, month_end_close, period_close_run])
def test_rejects_invalid_period(spark, empty_books, output, job):
    with pytest.raises(ValueError, match="Period 17"):
        job(spark, empty_books, output, period=17)
