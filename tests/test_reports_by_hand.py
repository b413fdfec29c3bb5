"""Boundary-case tests for reports, using small inputs and hand-calculated expected values."""

import pytest

from ledgerclose.jobs import discover_jobs
from tests.support.books import (
    CASH,
    PAYABLES,
    RECEIVABLES,
    RETAINED,
    SALES,
    SERVICES,
    account,
    asset,
    balance,
    company,
    header,
    item,
    line,
    balanced_lines,
)
from tests.support.results import rows, rows_in_order


@pytest.fixture
def report(spark, books):
    return lambda name, **tables: discover_jobs()[name](spark, books(**tables))


def party(code, **overrides):
    return {"party": code, "party_type": "D", "party_name": f"Firm {code}"} | overrides


def test_subtotals_follow_their_accounts_and_are_not_netted(spark, books):
    balances = [
        balance(CASH, p01=70),
        balance(SALES, p12=-100),
        balance(RECEIVABLES, opening=30),
    ]
    data_dir = books(
        companies=[company(), company("2000")],
        period_balances=[*balances, balance(CASH, p01=1, company="2000")],
    )
    subtotals_df = discover_jobs()["trial_balance_subtotals"](
        spark, data_dir, 2025, company="1000"
    )
    assert rows_in_order(subtotals_df.drop("company")) == [
        ("account", "D", RECEIVABLES, 30, 0, 30),
        ("subtotal", "D", None, 30, 0, 30),
        ("account", "S", CASH, 70, 0, 70),
        ("account", "S", SALES, 0, 100, -100),
        ("subtotal", "S", None, 70, 100, -30),
        ("total", None, None, 100, 100, 0),
    ]


@pytest.mark.parametrize("name", ["trial_balance_totals", "trial_balance_selection"])
def test_trial_balance_filters_by_company_and_rejects_unknown_company(
    spark, books, name
):
    data_dir = books(
        companies=[company(), company("2000")],
        period_balances=[balance(CASH, p01=5), balance(CASH, p01=1, company="2000")],
    )
    filtered_df = discover_jobs()[name](spark, data_dir, 2025, company="2000")
    assert rows(filtered_df, "company", "total_debit") == [("2000", 1)]
    with pytest.raises(ValueError, match="Unknown company"):
        discover_jobs()[name](spark, data_dir, company="3000")


def test_drilldown_returns_running_balance_for_selected_account(spark, books):
    excluded_balances = [
        balance(CASH, p01=9, fiscal_year=2024),
        balance(CASH, company="2000"),
        balance(SALES),
    ]
    data_dir = books(
        period_balances=[balance(CASH, opening=10, p12=-4), *excluded_balances]
    )
    drilldown_df = discover_jobs()["account_drilldown"](
        spark, data_dir, "1000", CASH, 2025
    )
    assert rows(drilldown_df, "period", "running_balance") == [
        *((n, 10) for n in range(12)),
        (12, 6),
    ]


def test_hierarchy_rollup_counts_each_account_in_a_cycle_once(report):
    parents = {"1": "2", "2": "1", "3": "2", "4": "unknown"}
    rollup_df = report(
        "account_hierarchy_rollup",
        accounts=[
            account(code, "Assets", parent_account=parents[code]) for code in parents
        ],
        period_balances=[
            balance("1", p01=1),
            balance("3", opening=10, p12=20),
            balance("9", p01=5),
        ],
    )
    assert rows(rollup_df.drop("company")) == [
        ("1", 1, 31, 3),
        ("2", 0, 31, 3),
        ("3", 30, 30, 1),
        ("4", 0, 0, 1),
    ]


def test_document_entered_at_period_lock_time_is_late(report):
    period_control = [
        {"fiscal_year": 2025, "period": 3, "locked_at": "2025-07-05 12:00"}
    ]
    status_df = report(
        "close_status_tracker",
        companies=[company(period_control=period_control)],
        journal_headers=[
            header(1, entered_at="2025-07-05 11:59"),
            header(2, entered_at="2025-07-05 12:00"),
            header(3, "2026-03-31", special_period=13),
        ],
        journal_lines=[*balanced_lines(1, CASH, SALES, 5), line(2, 1, CASH, "S", 0.01)],
    )
    assert rows(status_df.drop("company", "fiscal_year")) == [
        (3, "locked", 2, 1, 1, "2025-07-05"),
        (13, "no_period", 1, 0, 0, "2026-03-31"),
    ]


def test_cash_flow_starts_from_earliest_opening_and_treats_negative_debit_as_outflow(
    report,
):
    cash_flow_df = report(
        "cash_flow",
        period_balances=[
            balance(CASH, opening=100, fiscal_year=2023),
            balance(CASH, opening=999),
        ],
        journal_headers=[
            header(1, "2025-04-30"),
            header(2, "2025-04-01"),
            header(3, "2025-05-01"),
        ],
        journal_lines=[
            *balanced_lines(1, CASH, SALES, 50) * 2,
            *balanced_lines(2, SERVICES, CASH, 20),
            *balanced_lines(3, CASH, SALES, -5),
        ],
    )
    assert rows(cash_flow_df.drop("company", "fiscal_year")) == [
        (1, 50, 20, 30, 130),
        (2, 0, 5, -5, 125),
    ]


ASSET_REGISTER = [
    asset("old", 2400, 24, "2025-03-31"),
    asset("new", 120, 24, "2025-04-01"),
    asset("sold", 1000, 10, "2025-01-15", retired_on="2025-04-01"),
    asset("sold at year end", 60, 6, "2026-02-01", retired_on="2026-03-31"),
    asset("gone", 7, 10, "2024-01-01", retired_on="2025-03-31"),
    asset("to come", 9, 10, "2026-04-01"),
]


def test_asset_movements_include_first_and_last_day_of_fiscal_year(report):
    movements_df = report("asset_movements", fixed_assets=ASSET_REGISTER)
    assert rows(movements_df.drop("company", "area", "asset_class")) == [
        (3400, 180, 1060, 2520, 2)
    ]


def test_book_values_are_depreciated_through_retirement_month(report):
    book_values_df = report(
        "asset_book_values", fixed_assets=[*ASSET_REGISTER, asset("no life", 5, 0)]
    )
    assert rows(book_values_df.drop("company", "area", "asset_class")) == [
        (2300 + 700, 120 + 60, 1200 + 60 + 100 + 20, 600 + 40, 1100 + 60)
    ]


def test_payables_change_aging_bucket_after_thirty_days(report):
    dates = ["2026-03-31", "2026-03-01", "2026-02-28"]
    open_payables = [
        item(item_id, "H", 5, item_date, party_type="K")
        for item_id, item_date in enumerate(dates)
    ]
    excluded_items = [
        item(8, "S", 5),
        item(9, "H", 5, party_type="K", cleared_on="2026-01-01"),
    ]
    aging_df = report(
        "payables_aging",
        parties=[party("C1")],
        subledger_items=open_payables + excluded_items,
    )
    assert rows(
        aging_df, "item_id", "supplier_name", "days_overdue", "aging_bucket"
    ) == [
        (0, "Firm C1", 0, "Not Due"),
        (1, "Firm C1", 30, "1-30 Days"),
        (2, "Firm C1", 31, "31-60 Days"),
    ]


def test_aging_history_excludes_items_cleared_by_month_end(report):
    items = [
        item(1, "S", 100, "2025-04-30", cleared_on="2025-06-30"),
        item(2, "H", 40, "2025-05-31", due_date="2025-04-01", cleared_on="2025-06-01"),
    ]
    assert rows(
        report("aging_history", subledger_items=items).drop("company", "party_type")
    ) == [
        ("2025-04-30", "Not Due", 1, 1, 100),
        ("2025-05-31", "31-60 Days", 2, 1, 60),
    ]


def test_overdue_ranking_breaks_ties_by_code_and_excludes_items_due_on_report_date(
    report,
):
    items = [
        item(1, "S", 50, party="B"),
        item(2, "S", 60, party="A"),
        item(3, "H", 10, "2025-01-01", party="A"),
        item(4, "S", 999, "2026-03-31", party="B"),
        item(5, "H", 5, party="in credit"),
    ]
    ranked_df = report(
        "top_overdue_customers", parties=[party("A")], subledger_items=items
    )
    assert rows(ranked_df.drop("company")) == [
        (1, "A", "Firm A", 50, 0.5, "2025-01-01"),
        (2, "B", None, 50, 0.5, "2025-06-15"),
    ]


def test_party_balances_treat_invalid_side_as_negative_but_not_as_credit(report):
    items = [
        item(1, "S", 100, cleared_on="2026-03-31"),
        item(2, "H", 30, "2026-03-31", cleared_on="2026-04-01"),
        item(3, "s", 1),
        item(4, "S", 999, "2026-04-01"),
    ]
    balances_df = report("party_balances", subledger_items=items)
    assert rows(balances_df, "debit", "credit", "net_balance", "open_items") == [
        (100, 30, 69, 2)
    ]


def test_party_carry_forward_fills_inactive_years_unless_settled(report):
    items = [
        item(1, "S", 10, fiscal_year=2023),
        item(2, "H", 4),
        *(
            item(n, side, 7, party="C2", fiscal_year=2024)
            for n, side in enumerate("SH", 3)
        ),
    ]
    carry_forward_df = report("party_carry_forward", subledger_items=items)
    assert rows(carry_forward_df.drop("company", "party_type")) == [
        ("C1", 2023, 0, 10, 10, 1),
        ("C1", 2024, 10, 0, 10, 0),
        ("C1", 2025, 10, -4, 6, 1),
        ("C2", 2024, 0, 0, 0, 2),
    ]


def test_duplicate_parties_match_on_either_identifier_but_not_across_types(report):
    # The tax numbers and bank accounts are synthetic test data.
    parties = [
        party("C3", tax_number="ab-1"),
        party("C2", tax_number="AB 1", bank_account="99"),
        party("C1", bank_account="9.9", tax_number="--"),
        party("C0", tax_number="99"),
        party("C9", tax_number=""),
    ]
    items = [
        item(1, "S", 1),
        item(2, "S", 1, party="C3"),
        item(3, "S", 1, cleared_on="2026-01-01"),
    ]
    groups_df = report("duplicate_party_groups", parties=parties, subledger_items=items)
    assert rows(groups_df) == [(code, "C1", 3, 2) for code in ("C1", "C2", "C3")]


def test_intercompany_documents_match_on_normalized_reference_and_exact_amount(report):
    seller_documents = {1: ("ic-1", 100), 2: ("IC2", 50), 3: ("IC3", 5), 4: (None, 1)}
    buyer_documents = {1: (" IC 1", 100), 2: ("ic/2", 50.01)}
    headers, lines = [], []
    counterparties = [
        ("1000", "2000", "DR", seller_documents),
        ("2000", "1000", "KR", buyer_documents),
    ]
    for company_code, partner, doc_type, documents in counterparties:
        for number, (reference, amount) in documents.items():
            headers.append(
                header(
                    number,
                    company=company_code,
                    doc_type=doc_type,
                    external_ref=reference,
                )
            )
            lines += balanced_lines(
                number,
                SERVICES,
                PAYABLES,
                amount,
                company=company_code,
                partner=partner,
            )
    matches_df = report(
        "intercompany_document_matching", journal_headers=headers, journal_lines=lines
    )
    assert rows(
        matches_df, "clean_ref", "seller", "seller_amount", "buyer_amount", "status"
    ) == [
        ("", "1000", 1, 0, "no_reference"),
        ("IC1", "1000", 100, 100, "matched"),
        ("IC2", "1000", 50, 50.01, "different"),
        ("IC3", "1000", 5, 0, "seller_only"),
    ]


def test_consolidation_eliminates_only_same_currency_intercompany_transactions(report):
    sales_by_partner = {"2000": 1, "3000": 10, "1000": 100, None: 1000}
    consolidated_df = report(
        "consolidated_trial_balance",
        companies=[company(), company("2000"), company("3000", currency="USD")],
        journal_lines=[
            *(
                line(amount, 1, SALES, "H", amount, partner=code)
                for code, amount in sales_by_partner.items()
            ),
            line(1, 1, SALES, "S", 3, company="2000", partner="1000"),
        ],
    )
    assert rows(consolidated_df) == [("INR", SALES, 2, -1108, -2, -1110)]


def test_each_data_quality_rule_flags_its_violation(report):
    out_of_range_number = 100_000_000
    violations_df = report(
        "ledger_quality_checks",
        journal_headers=[
            header(1),
            header(1),
            header(out_of_range_number, doc_type="sa"),
            header(out_of_range_number - 1),
        ],
        journal_lines=[
            *balanced_lines(1, CASH, SALES, 5),
            line(1, 1, CASH, "S", 5),
            line(2, 1, "999", "s", 0.01),
            line(2, 2, None, "H", 0),
            *balanced_lines(out_of_range_number - 1, CASH, SALES, 5),
        ],
    )
    assert rows(violations_df, "document", "line_no", "rule") == [
        ("0100000001", None, "duplicate_header"),
        ("0100000001", 1, "duplicate_line"),
        ("0100000002", None, "no_header"),
        ("0100000002", None, "unbalanced"),
        ("0100000002", 1, "bad_side"),
        ("0100000002", 1, "unknown_account"),
        ("0100000002", 2, "missing_field"),
        ("0200000000", None, "bad_doc_type"),
        ("0200000000", None, "bad_number"),
        ("0200000000", None, "no_lines"),
    ]


def test_ledger_journal_reconciliation_flags_one_cent_differences_per_period(report):
    differences_df = report(
        "ledger_journal_reconciliation",
        period_balances=[
            balance(CASH, opening=9, p03=10),
            balance(SALES, p03=-9.99, p04=-0.01),
        ],
        journal_headers=[header(1)],
        journal_lines=[*balanced_lines(1, CASH, SALES, 10), line(2, 1, CASH, "S", 7)],
    )
    assert rows(differences_df.drop("company", "fiscal_year")) == [
        (SALES, 3, -9.99, -10, 0.01),
        (SALES, 4, -0.01, 0, -0.01),
    ]


def test_subledger_reconciles_to_control_accounts_per_document(report):
    differences_df = report(
        "subledger_reconciliation",
        subledger_items=[item(1, "S", 10), item(2, "S", 10.01), item(3, "H", 4)],
        journal_lines=[
            row for n in (1, 2, 4) for row in balanced_lines(n, RECEIVABLES, SALES, 10)
        ],
    )
    assert rows(differences_df, "document", "difference", "status") == [
        ("0100000002", 0.01, "different"),
        ("0100000003", -4, "subledger_only"),
        ("0100000004", -10, "journal_only"),
    ]


def test_opening_balance_check_flags_income_not_closed_to_retained_earnings(report):
    balances = [
        balance(CASH, opening=5, p12=10, fiscal_year=2024),
        balance(SALES, p01=-10, fiscal_year=2024),
        balance(CASH, opening=15),
        balance(SALES, opening=-10),
    ]
    assert rows(
        report("opening_balance_check", period_balances=balances).drop("company")
    ) == [
        (RETAINED, 2025, -10, 0, 10),
        (SALES, 2025, 0, -10, -10),
    ]


def test_variance_alerts_only_when_both_thresholds_are_exceeded(report):
    balances = [
        balance(SERVICES, p01=60_000, p02=220_000, p03=-225_000, p04=10_000.01),
        balance(SERVICES, record_type="1", p01=50_000, p02=200_000, p03=-200_000),
        balance(CASH, p01=99_999),
    ]
    variances_df = report("variance_report", period_balances=balances).filter(
        "period <= 5"
    )
    assert rows(variances_df, "period", "variance", "variance_pct", "alert") == [
        (1, 10_000, 20, False),
        (2, 20_000, 10, False),
        (3, -25_000, -12.5, True),
        (4, 10_000.01, None, True),
        (5, 0, None, False),
    ]


def test_top_variance_accounts_list_their_three_largest_postings(report):
    lines = [
        *(
            line(number, 1, SALES, "H", amount)
            for number, amount in enumerate([5, 9, 5, 5])
        ),
        line(9, 1, SERVICES, "S", 100),
        line(9, 1, SERVICES, "S", 77, fiscal_year=2024),
    ]
    top_postings_df = report("variance_top_postings", journal_lines=lines)
    assert rows(
        top_postings_df,
        "account_rank",
        "line_rank",
        "year_change",
        "document",
        "amount",
    ) == [
        (1, 1, -24, "0100000001", -9),
        (1, 2, -24, "0100000000", -5),
        (1, 3, -24, "0100000002", -5),
        (2, 1, 23, "0100000009", 100),
    ]


def test_cube_distinguishes_null_cost_center_from_grand_total(report):
    cube_df = report(
        "profit_and_loss_cube",
        journal_headers=[header(1)],
        journal_lines=[
            *balanced_lines(1, CASH, SALES, 10),
            line(1, 3, SERVICES, "S", 4, cost_center="CC"),
        ],
    )
    assert cube_df.count() == 4 * 2 + 4
    columns = ("rolled_up", "cost_center", "revenue", "expenses", "net_income")
    assert rows(cube_df.filter("rolled_up >= 6"), *columns) == [
        (6, None, 10, 0, 10),
        (6, "CC", 0, 4, -4),
        (7, None, 10, 4, 6),
    ]


def test_account_pair_at_minimum_support_is_frequent(report):
    debit_accounts = [CASH] * 397 + [SERVICES] * 2 + [RECEIVABLES]
    lines = [
        row
        for number, code in enumerate(debit_accounts)
        for row in balanced_lines(number, code, SALES, 1)
    ]
    pairs_df = report(
        "frequent_account_pairs", journal_lines=[*lines, line(0, 3, CASH, "S", 1)]
    )
    assert rows(pairs_df) == [(CASH, SALES, 397), (SERVICES, SALES, 2)]


def test_customer_specific_payment_delay_requires_five_paid_invoices(report):
    payments = (
        [("slow", "2025-06-29")] * 5
        + [("new", "2025-07-30")] * 4
        + [("C1", "2025-06-16")] * 9
    )
    cleared_items = [
        item(n, "S", 1, party=customer, cleared_on=paid_on)
        for n, (customer, paid_on) in enumerate(payments)
    ]
    open_items = [
        item(100, "S", 10, "2026-03-30", party="slow"),
        item(101, "S", 20, "2026-03-30", party="new"),
        item(102, "S", 40, "2026-03-31", party="new"),
    ]
    forecast_df = report(
        "cash_receipts_forecast", subledger_items=cleared_items + open_items
    )
    assert rows(forecast_df.drop("company")) == [
        (None, 1, 20),
        ("2026-03-30", 1, 40),
        ("2026-04-13", 1, 10),
    ]
