import pytest

from ledgerclose.functions.selection import Selection, Term
from ledgerclose.operators.ledger import reports
from ledgerclose.operators.ledger.trial_balance import check_balance
from tests.support.books import (
    CASH,
    PAYABLES,
    RECEIVABLES,
    SALES,
    account,
    balance,
    company,
    entry,
)
from tests.support.results import rows, rows_in_order


def test_extract_preserves_rows_while_report_aggregates_all_record_types(spark, books):
    data_dir = books(
        period_balances=[
            balance(CASH, p01=10),
            balance(CASH, p01=-4),
            balance(CASH, p01=5, record_type="1"),
        ]
    )
    assert rows(reports.trial_balance_annual(spark, data_dir), "debit", "credit") == [
        (0, 4),
        (10, 0),
    ]
    assert rows(
        reports.trial_balance_annual(spark, data_dir, record_type="1"), "debit"
    ) == [(5,)]
    assert rows(
        reports.trial_balance_as_of(spark, data_dir, year=2025), "net_balance"
    ) == [(11,)]
    actuals_df = reports.trial_balance_as_of(
        spark, data_dir, year=2025, record_type="0"
    )
    assert rows(actuals_df, "net_balance") == [(6,)]


@pytest.mark.parametrize(
    ("period", "expected"), [(1, 70), (2, 70), (3, -20), (12, -19), (16, -19)]
)
def test_balance_is_cumulative_through_requested_period(spark, books, period, expected):
    data_dir = books(
        period_balances=[balance(CASH, opening=100, p01=-30, p02=None, p03=-90, p12=1)]
    )
    report_df = reports.trial_balance_as_of(spark, data_dir, year=2025, period=period)
    assert rows(report_df, "period", "net_balance") == [(period, expected)]


def test_missing_names_are_null_in_extract_and_empty_in_report(spark, books):
    german_account = account(
        CASH, "Assets", texts=[{"language": "D", "account_name": "Kasse"}]
    )
    data_dir = books(
        accounts=[german_account], period_balances=[balance(CASH), balance("999")]
    )
    account_cols = ("account", "account_name", "account_type")
    assert rows(reports.trial_balance_annual(spark, data_dir), *account_cols) == [
        (CASH, None, "S"),
        ("999", None, None),
    ]
    report_df = reports.trial_balance_as_of(spark, data_dir, year=2025, language="D")
    assert rows(report_df, *account_cols) == [(CASH, "Kasse", "S"), ("999", "", "")]


def test_single_company_report_is_sorted_by_type_and_account(spark, books):
    balances = [balance(code) for code in (SALES, CASH, PAYABLES, RECEIVABLES)]
    data_dir = books(
        companies=[company(), company("2000")],
        period_balances=[*balances, balance(CASH, company="2000")],
    )
    for report in (reports.trial_balance_annual, reports.trial_balance_as_of):
        accounts = rows_in_order(
            report(spark, data_dir, company="1000", year=2025), "account"
        )
        assert accounts == [(RECEIVABLES,), (PAYABLES,), (CASH,), (SALES,)]


def test_totals_include_only_selected_accounts(spark, books):
    data_dir = books(
        period_balances=[
            balance(CASH, p01=7),
            balance(RECEIVABLES, p01=3),
            balance(SALES, p01=-10),
        ]
    )
    selections = {
        "accounts": Selection([Term("like", "1%")]),
        "account_types": Selection(exclude=[Term("eq", "D")]),
    }
    for report in (reports.trial_balance_as_of, reports.trial_balance_totals):
        totals = rows(
            report(spark, data_dir, year=2025, **selections),
            "total_debit",
            "total_credit",
        )
        assert totals == [(7, 0)]


@pytest.mark.parametrize(
    "parameters",
    [{"year": 1899}, {"year": 3000}, {"period": 0}, {"period": 17}, {"company": "9"}],
)
def test_rejects_invalid_parameters(spark, empty_books, parameters):
    with pytest.raises(ValueError):
        reports.trial_balance_as_of(spark, empty_books, **parameters)


def test_empty_report_warns_without_failing(spark, empty_books):
    with pytest.warns(UserWarning, match="No balances"):
        report_df = reports.trial_balance_as_of(spark, empty_books, company="1000")
    assert rows(check_balance(report_df)) == [(0, 0, 0, True)]


def test_one_cent_difference_fails_balance_check(spark, books):
    data_dir = books(
        period_balances=[balance(CASH, p01=100, p02=0.01), balance(SALES, p01=-100)]
    )
    result_df = reports.balance_check(spark, data_dir).filter("period <= 2")
    assert rows(result_df, "period", "difference", "balanced") == [
        (1, 0, True),
        (2, 0.01, False),
    ]


def test_drilldown_starts_with_opening_balance(spark, books):
    data_dir = books(
        period_balances=[balance(CASH, opening=5, p02=2), balance(SALES, p01=-7)],
        closing_entries=[entry(1, (CASH, 1, 0), (CASH, 0, 1))],
    )
    periods = rows(
        reports.account_drilldown(spark, data_dir),
        "period",
        "movement",
        "running_balance",
    )
    assert periods == [
        (0, 5, 5),
        (1, 0, 5),
        (2, 2, 7),
        *((period, 0, 7) for period in range(3, 13)),
    ]
