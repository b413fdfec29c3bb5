"""Tests for state carried between successive closes, and for year-end checks and statements."""

from datetime import date, datetime
from pathlib import Path

import pytest

from ledgerclose.operators.closing.month_end import ClosingAccounts
from ledgerclose.plans import group_close
from ledgerclose.plans.close import period_close_run
from ledgerclose.plans.control_totals import ControlTotalError
from ledgerclose.plans.cycle import LedgerStore, posting_and_close_cycle
from ledgerclose.plans.month_end import month_end_close
from ledgerclose.plans.posting import journal_posting_run
from ledgerclose.plans.readiness import year_end_readiness
from ledgerclose.sources.folders import Folder
from tests.support.books import (
    CASH,
    CHART_OF_ACCOUNTS,
    PAYABLES,
    RECEIVABLES,
    RETAINED,
    SALES,
    SERVICES,
    account,
    asset,
    balance,
    company,
    append_rows,
    entry,
    header,
    item,
    movement,
    balanced_lines,
    rate,
)
from tests.support.results import rows

ACCOUNTS = ClosingAccounts(
    deferral_differences="differences",
    depreciation_expense=SERVICES,
    purchases=SERVICES,
)


def make_annual_prepayment(company_code="1000"):
    """Build journal lines for a 12-month service starting in January, expensed in full."""
    debit, credit = balanced_lines(1, SERVICES, CASH, 12, company=company_code)
    return [debit | {"service_start": "2026-01-01", "service_months": 12}, credit]


def locked(*periods):
    return [
        {"fiscal_year": 2025, "period": n, "locked_at": "2026-04-05 12:00"}
        for n in periods
    ]


def test_deferral_is_adjusted_to_target_regardless_of_existing_balance(
    spark, books, output, written
):
    deferrals = {
        "never deferred": 0,
        "deferred monthly": 10,
        "in part": 5,
        "too much": 11,
    }
    data = books(
        companies=[company(code) for code in deferrals],
        journal_headers=[header(1, "2026-01-05", company=code) for code in deferrals],
        journal_lines=[
            row for code in deferrals for row in make_annual_prepayment(code)
        ],
        period_balances=[
            balance(account_code, p10=amount, company=code)
            for code, deferred in deferrals.items()
            for account_code, amount in (
                (SERVICES, 12 - deferred),
                (ACCOUNTS.deferrals, deferred),
            )
        ],
    )
    month_end_close(spark, data, output, accounts=ACCOUNTS)
    balances_df = (
        written("trial_balance").groupBy("company").pivot("account").sum("net_balance")
    )
    assert rows(
        balances_df, "company", ACCOUNTS.deferrals, SERVICES, "differences"
    ) == [
        ("deferred monthly", 9, 3, None),
        ("in part", 9, 3, None),
        ("never deferred", 9, 3, None),
        ("too much", 9, 2, 1),
    ]


def test_entries_reversals_and_locks_carry_into_the_next_close_and_posting(
    spark, books, tmp_path
):
    data = books(
        journal_headers=[header(1, "2026-01-05")],
        journal_lines=make_annual_prepayment(),
        period_balances=[balance(SERVICES, p10=12), balance(CASH, p10=-12)],
        fixed_assets=[asset("1", 1000, 10)],
        goods_movements=[movement(20)],
    )
    february = str(tmp_path / "11")
    march = str(tmp_path / "12")
    month_end_close(spark, data, february, period=11, accounts=ACCOUNTS)
    for _ in range(2):
        month_end_close(
            spark, data, march, period=12, accounts=ACCOUNTS, last_close=february
        )
    assert rows(
        spark.read.parquet(f"{march}/trial_balance"), "account", "net_balance"
    ) == [
        (ACCOUNTS.depreciation_reserve, -200),
        (CASH, -12),
        (ACCOUNTS.deferrals, 9),
        (ACCOUNTS.receipt_clearing, -20),
        (SERVICES, 3 + 200 + 20),
    ]
    assert (RETAINED, 191) in rows(
        spark.read.parquet(f"{march}/carried"), "account", "net_balance"
    )

    append_rows(
        data,
        journal_headers=[header(2, "2026-02-20", entered_at="2999-01-01 00:00")],
        journal_lines=balanced_lines(2, CASH, SALES, 5),
    )
    decisions = journal_posting_run(spark, data, last_close=march)
    assert [status for _, status in rows(decisions, "document", "status")] == [
        "posted",
        "period_closed",
    ]
    with pytest.raises(ValueError, match="not the month-end close before"):
        month_end_close(spark, data, period=12, last_close=march)


def test_closing_earlier_period_warns_that_next_period_is_reopened(
    spark, books, output, written
):
    data = books(companies=[company(period_control=locked(7))])
    with pytest.warns(UserWarning, match="reopened"):
        period_close_run(spark, data, output, period=6)
    reopened = written("period_control").filter("lifted_lock is not null")
    assert rows(reopened.drop("company", "fiscal_year")) == [
        (7, None, "2026-04-05 12:00:00")
    ]


def test_cycle_posts_reverses_and_locks_exactly_once_despite_restarts_and_late_data(
    spark, books, output, written, stop_at
):
    data = books(
        journal_headers=[
            header(1, "2026-01-31", entered_at="2026-02-09 23:59"),
            header(2, "2026-01-31", entered_at="2026-02-10 00:00"),
        ],
        journal_lines=[
            *balanced_lines(1, CASH, SALES, 100) * 2,
            *balanced_lines(2, CASH, SALES, 7),
        ],
        closing_entries=[
            entry(1, (CASH, 30, 0), (SALES, 0, 30), entry_date=" 31-JAN-2026", step=2),
            entry(2, (CASH, 5, 0), (SALES, 0, 5), entry_date="31-Jan-2026"),
            entry(3, (CASH, 1, 0), entry_date="31-Jan-2026"),
        ],
    )

    def run_cycle_and_get_cash(*months):
        close_times = [datetime(2026, month + 1, 10) for month in months]
        month_starts = [date(2026, month, 1) for month in months]
        result_df = posting_and_close_cycle(
            spark, data, output, month_starts, close_times
        )
        return rows(result_df.filter(f"account = '{CASH}'").drop("company", "account"))

    with stop_at("trial_balances/month_end=2026-01-31"):
        run_cycle_and_get_cash(1)
    assert run_cycle_and_get_cash(1) == [
        ("2026-01-31", 100, 7, 35, 0, 135),
        ("2026-02-28", 0, 0, 0, -30, 105),
    ]
    january_files = sorted(Path(output).glob("trial_balances/*/*"))

    append_rows(
        data,
        journal_headers=[header(3, "2026-01-02"), header(4, "2026-02-02")],
        journal_lines=[
            *balanced_lines(3, CASH, SALES, 1),
            *balanced_lines(4, CASH, SALES, 2),
        ],
    )
    assert run_cycle_and_get_cash(1, 2) == [
        ("2026-01-31", 100, 8, 35, 0, 135),
        ("2026-02-28", 2, 0, 0, -30, 107),
        ("2026-03-31", 0, 0, 0, 0, 107),
    ]
    assert set(january_files) < set(Path(output).glob("trial_balances/*/*"))
    cash_balances = written("trial_balances").filter(f"account = '{CASH}'")
    assert rows(cash_balances, "month_end", "debit") == [
        ("2026-01-31", 135),
        ("2026-02-28", 107),
    ]
    store = LedgerStore(Folder(spark, output))
    assert store.journal().count() == 2 * 5
    assert rows(store.quarantine().groupBy("reason").count()) == [
        ("period_locked", 4),
        ("unbalanced", 1),
    ]


def test_year_end_readiness_lists_outstanding_tasks_per_company(
    spark, books, output, written
):
    data = books(
        companies=[
            company(period_control=locked(*range(1, 12))),
            company("2000", period_control=locked(*range(1, 13))),
        ],
        accounts=[*CHART_OF_ACCOUNTS, account("011010", "Assets", account_type="A")],
        subledger_items=[
            item(1, "S", 10, "2026-03-31"),
            item(2, "S", 99, "2026-04-01"),
        ],
        fixed_assets=[asset("1", 500, 10, "2025-04-01", retired_on="2026-03-31")],
        journal_headers=[header(1, doc_type="AA"), header(2)],
        journal_lines=[
            *balanced_lines(1, "011010", CASH, 500) * 2,
            *balanced_lines(2, CASH, "011010", 500),
        ],
    )
    checks = year_end_readiness(spark, data, output)
    assert rows(checks.filter("not ready").drop("ready")) == [
        ("1000", "acquisitions", 0, 0),
        ("1000", "customer_items", 1, 10),
        ("1000", "periods", 1, 0),
        ("1000", "retirements", 1, 500),
        ("1000", "supplier_items", 0, 0),
    ]
    assert rows(written("worklist/periods"), "period") == [(12,)]
    assert rows(written("worklist/open_items"), "item_id") == [(1,)]
    assert rows(written("worklist/asset_differences"), "registered", "posted") == [
        (500, 0)
    ]
    assert (
        rows(year_end_readiness(spark, data, company="2000"), "ready") == [(True,)] * 5
    )


def test_group_close_eliminates_across_currencies_and_publishes_only_if_controls_pass(
    spark, books, output, monkeypatch
):
    data = books(
        companies=[
            company(),
            company("2000", currency="USD"),
            company("3000", currency="THB"),
        ],
        exchange_rates=[
            rate("2025-03-31", 80),
            rate("2026-03-31", 90),
            rate("2025-04-01", 2, "THB"),
        ],
        journal_headers=[header(1), header(1, company="2000")],
        journal_lines=[
            *balanced_lines(1, RECEIVABLES, SALES, 80, partner="2000"),
            *balanced_lines(1, SERVICES, PAYABLES, 1, company="2000", partner="1000"),
        ],
        period_balances=[
            *(
                balance(RECEIVABLES, p03=80),
                balance(SALES, p03=-100),
                balance(CASH, p03=20.01),
            ),
            *(
                balance(SERVICES, p03=1, company="2000"),
                balance(PAYABLES, p03=-1, company="2000"),
            ),
            balance(CASH, p01=5, company="3000"),
        ],
    )
    assert rows(group_close.group_close_run(spark, data, output)) == [
        ("Assets", CASH, 20.01, 0, 20.01),
        ("Assets", RECEIVABLES, 80, -80, 0),
        ("Expenses", SERVICES, 80, -80, 0),
        ("Liabilities", PAYABLES, -90, 90, 0),
        ("Revenue", SALES, -100, 80, -20),
        ("Translation", None, 10, -10, 0),
    ]

    statements_by = group_close.statements_by
    monkeypatch.setattr(
        group_close, "statements_by", lambda df: statements_by(df).limit(0)
    )
    with pytest.raises(ControlTotalError):
        group_close.group_close_run(spark, data, output)

    def read_published(name):
        return spark.read.parquet(
            f"{group_close.get_latest_published_folder(spark, output)}/{name}"
        )

    totals = read_published("statements").filter("row_level = 'statement'")
    assert rows(totals, "statement", "amount") == [
        ("balance_sheet", 20.01),
        ("income_statement", 20),
    ]
    assert rows(read_published("companies_left_out")) == [("3000", "THB")]
    assert rows(read_published("unbalanced_members")) == [("1000", 0.01)]
    assert rows(read_published("elimination_imbalance")) == [(0,)]
    assert rows(
        read_published("elimination_entries").groupBy().sum("debit", "credit")
    ) == [(170, 170)]
