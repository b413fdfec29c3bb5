from datetime import date
from decimal import Decimal

from ledgerclose.operators.generic import joins
from ledgerclose.operators.group import reports as group
from ledgerclose.operators.purchasing import reports as purchasing
from tests.support.books import (
    PAYABLES,
    RECEIVABLES,
    SALES,
    company,
    header,
    invoice,
    line,
    movement,
)
from tests.support.results import assert_matches_sql, rows, rows_in_order


def test_differences_above_tolerance_are_sorted_largest_first(spark, books):
    invoiced_by_po = {"same": 100, "cent": 99.99, "two cents": 99.98, "over": 120}
    data_dir = books(
        goods_movements=[
            *(movement(100, po=po) for po in [*invoiced_by_po, "unbilled"]),
            movement(7, po="returned", side="H"),
        ],
        supplier_invoices=[
            *(invoice(po, amount, po=po) for po, amount in invoiced_by_po.items()),
            invoice("no receipt", 9),
        ],
    )
    differences_df = purchasing.receipt_invoice_differences(spark, data_dir)
    assert rows_in_order(differences_df, "po", "difference") == [
        ("unbilled", 100),
        ("over", -20),
        ("two cents", 0.02),
    ]
    high_tolerance_df = purchasing.receipt_invoice_differences(
        spark, data_dir, "1000", tolerance=Decimal(20)
    )
    assert rows(high_tolerance_df, "po") == [("unbilled",)]


def test_split_invoices_differ_per_row_but_match_in_total(spark, books):
    data_dir = books(
        goods_movements=[movement(100)],
        supplier_invoices=[invoice("1", 60), invoice("2", 40)],
    )
    assert rows(
        purchasing.receipt_invoice_differences(spark, data_dir), "difference"
    ) == [(40,), (60,)]
    assert rows(purchasing.receipt_invoice_clearing(spark, data_dir), "status") == [
        ("matched",)
    ]


def test_skewed_purchase_order_avoids_pairwise_comparison(spark, books):
    # This join key has ten billion matching pairs; comparing them all would take minutes.
    data_dir = books(
        goods_movements=[movement(100)] * 100_000,
        supplier_invoices=[invoice(str(number), *[100] * 1000) for number in range(100)]
        + [invoice("short", 90)],
    )
    differences_df = purchasing.receipt_invoice_differences(spark, data_dir)
    assert rows(differences_df.groupBy("invoice", "difference").count()) == [
        ("short", 10, 100_000)
    ]


def test_skew_handling_by_amount_matches_reference_sql(
    spark, awkward_books, monkeypatch
):
    monkeypatch.setattr(joins, "SLICE_ROWS", 3)
    job = purchasing.receipt_invoice_differences
    assert_matches_sql(job(spark, awkward_books).toArrow(), job, awkward_books)


def test_invoices_and_returns_consume_receipts_in_fifo_order(spark, books):
    data_dir = books(
        goods_movements=[
            movement(20, 2, "2026-03-01"),
            movement(100, 3, "2026-03-21"),
            movement(50, 5, "2026-03-31"),
            movement(10, 1, "2026-03-31", side="H"),
        ],
        supplier_invoices=[invoice("1", 20, quantity=2)],
    )
    uninvoiced_df = purchasing.uninvoiced_receipts_aging(spark, data_dir)
    assert rows(uninvoiced_df, "age_days", "open_quantity", "open_amount") == [
        (0, 5, 50),
        (10, 2, 66.67),
    ]


def test_duplicate_invoices_reference_the_earliest_invoice(spark, books):
    invoices = [
        invoice("3", 60, 40, external_ref="INV-7", posting_date="2025-06-01"),
        invoice("2", 100, external_ref=" inv 7"),
        invoice("1", 100, external_ref="inv/7"),
        invoice("4", 101, external_ref="INV-7"),
    ]
    duplicates_df = purchasing.duplicate_supplier_invoices(
        spark, books(supplier_invoices=invoices)
    )
    assert rows(duplicates_df, "invoice", "original_invoice", "days_apart") == [
        ("1", "3", 19),
        ("2", "3", 19),
    ]


def test_intercompany_balances_use_inclusive_date_range_and_any_non_null_partner(
    spark, books
):
    posting_dates = ["2025-05-31", "2025-06-01", "2025-06-30", "2025-07-01"]
    data_dir = books(
        journal_headers=[
            header(number, posting_date)
            for number, posting_date in enumerate(posting_dates)
        ],
        journal_lines=[
            *(
                line(number, 1, SALES, "H", 10**number, partner="")
                for number in range(4)
            ),
            line(1, 2, SALES, "S", 100, partner="odd side"),
            line(1, 3, SALES, None, 30, partner="odd side"),
            line(1, 4, SALES, "S", 5, partner="settled"),
            line(1, 5, SALES, "H", 5, partner="settled"),
            line(1, 6, SALES, "S", 999),
        ],
    )
    june_balances_df = group.intercompany_balances(
        spark, data_dir, date(2025, 6, 1), date(2025, 6, 30)
    )
    assert rows_in_order(
        june_balances_df, "partner", "debit", "credit", "net_balance"
    ) == [
        ("", 0, 110, -110),
        ("odd side", 100, 0, 70),
    ]


def test_intercompany_reconciliation_uses_document_currency(spark, books):
    data_dir = books(
        companies=[company(), company("2000", currency="USD")],
        journal_headers=[header(1), header(1, company="2000")],
        journal_lines=[
            line(1, 1, RECEIVABLES, "S", 800, partner="2000"),
            line(
                1, 1, PAYABLES, "H", 10, doc_amount=800, company="2000", partner="1000"
            ),
            line(1, 2, RECEIVABLES, "S", 5, partner="3000"),
        ],
    )
    assert rows(
        group.intercompany_reconciliation(spark, data_dir), "company_b", "status"
    ) == [
        ("2000", "matched"),
        ("3000", "one_sided"),
    ]


def test_sales_between_subsidiaries_are_eliminated_only_at_common_parent(spark, books):
    data_dir = books(
        companies=[
            company("top"),
            *(company(code, parent_company="top") for code in ("1000", "2000")),
        ],
        journal_lines=[
            line(1, 1, SALES, "H", 70, partner="2000"),
            line(1, 2, SALES, "H", 30),
        ],
    )
    assert rows(
        group.subgroup_consolidation(spark, data_dir), "head_company", "consolidated"
    ) == [
        ("1000", -100),
        ("top", -30),
    ]
