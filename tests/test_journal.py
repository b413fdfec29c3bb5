from datetime import date

from ledgerclose.operators.controls import reports as controls
from ledgerclose.operators.journal import postings, reports
from tests.support.books import (
    CASH,
    SALES,
    SERVICES,
    company,
    header,
    line,
    balanced_lines,
)
from tests.support.results import assert_matches_sql, rows


def test_special_periods_apply_only_in_last_fiscal_month(spark, books):
    data_dir = books(
        journal_headers=[
            header(1, "2025-03-31"),
            header(2, "2025-04-01", special_period=13),
            header(3, "2026-03-01", special_period=16),
        ]
    )
    period_cols = ("derived_year", "period", "special_ignored", "year_matches")
    assert rows(reports.assign_fiscal_period(spark, data_dir), *period_cols) == [
        (2024, 12, False, False),
        (2025, 1, True, True),
        (2025, 16, False, True),
    ]
    calendar_year_df = reports.assign_fiscal_period(spark, data_dir, start_month=1)
    assert rows(calendar_year_df, "derived_year", "period") == [
        (2025, 3),
        (2025, 4),
        (2026, 3),
    ]


def test_period_lock_timestamp_is_inclusive(spark, books):
    period_control = [
        {"fiscal_year": 2025, "period": 3, "locked_at": "2025-07-05 18:00"}
    ]
    data_dir = books(
        companies=[company(period_control=period_control)],
        journal_headers=[
            header(1, entered_at="2025-07-05 17:59:59.999999"),
            header(2, entered_at="2025-07-05 18:00"),
            header(3, entered_at="2025-07-06 00:00"),
            header(4, "2025-07-01"),
        ],
    )
    assert rows(
        reports.apply_period_lock(spark, data_dir), "status", "days_after_lock"
    ) == [
        ("accepted", None),
        ("locked", 0),
        ("locked", 1),
        ("no_period", None),
    ]


def test_gross_trial_balance_lists_accounts_from_chart_of_accounts(spark, books):
    lines = [
        *balanced_lines(1, CASH, CASH, 5),
        line(2, 1, "999", "S", 1),
        line(2, 2, SALES, None, 1),
    ]
    result_df = reports.trial_balance_by_chart(spark, books(journal_lines=lines * 2))
    filtered_df = result_df.filter(result_df.account.isin(CASH, SALES, SERVICES, "999"))
    assert rows(filtered_df, "account", "debit", "credit", "currency") == [
        (CASH, 5, 5, "INR"),
        (SALES, 0, 0, "INR"),
        (SERVICES, 0, 0, None),
    ]


def test_trial_balance_statement_filters_by_company(spark, books):
    data_dir = books(
        companies=[company(), company("2000", currency="EUR")],
        journal_lines=[
            *balanced_lines(1, CASH, SALES, 1),
            line(1, 1, CASH, "S", 1234.5, company="2000"),
        ],
    )
    totals_df = reports.trial_balance_statement(spark, data_dir, company="2000").filter(
        "is_total"
    )
    assert rows(totals_df, "debit", "verdict") == [
        ("EUR 1,234", "Trial Balance is OUT OF BALANCE")
    ]


def test_line_item_running_balance_includes_prior_postings(spark, books):
    posting_dates = ["2025-05-31", "2025-06-30", "2025-06-01", "2025-07-01"]
    data_dir = books(
        journal_headers=[
            header(number, day) for number, day in enumerate(posting_dates)
        ],
        journal_lines=[line(number, 1, CASH, "S", 10**number) for number in range(4)],
    )
    june_df = reports.ledger_line_items(
        spark, data_dir, "1000", date(2025, 6, 1), date(2025, 6, 30)
    )
    assert rows(june_df, "posting_date", "running_balance") == [
        ("2025-06-01", 101),
        ("2025-06-30", 111),
    ]


def test_tax_is_rounded_per_line(spark, books):
    lines = [
        line(1, 1, SERVICES, "S", 0.10, tax_code="V5"),
        line(1, 2, SERVICES, "S", 0.10, tax_code="V5"),
        line(1, 3, SALES, "H", 100, tax_code="A1"),
        line(1, 4, SALES, "H", 100, tax_code="a1"),
    ]
    summary_df = reports.tax_summary(
        spark, books(journal_headers=[header(1)], journal_lines=lines)
    )
    assert rows(summary_df) == [("1000", 2025, 3, 0.20, 0.02, 100, 18, 17.98, 1)]


def test_detects_document_number_gaps_within_and_across_blocks(spark, books):
    data_dir = books(
        journal_headers=[header(number) for number in (5, 5, 7, 9_999, 10_000, 35_000)]
    )
    assert rows(
        controls.document_number_gaps(spark, data_dir), "first_missing", "missing_count"
    ) == [
        ("0100000006", 1),
        ("0100000008", 9_991),
        ("0100010001", 24_999),
    ]


def test_high_value_line_covers_multiple_sampling_points(spark, books):
    debits = [
        line(number, 1, CASH, "S", amount)
        for number, amount in enumerate([10, 15, 70, 5])
    ]
    sample_df = controls.audit_sample(spark, books(journal_lines=debits), points=4)
    assert rows(sample_df, "cumulative_amount", "hits") == [(25, 1), (95, 2), (100, 1)]


def test_results_match_sql_when_documents_exceed_broadcast_threshold(
    spark, awkward_books, as_if_large, monkeypatch
):
    monkeypatch.setattr(postings, "BROADCAST_DOCUMENTS", 0)
    job = reports.cash_flow_by_counter_account
    assert_matches_sql(job(spark, awkward_books).toArrow(), job, awkward_books)
