"""Tests for the output, failure recovery and idempotency of the posting and load jobs."""

from datetime import date, datetime

import pytest

from ledgerclose import session
from ledgerclose.plans import posting
from ledgerclose.plans.open_items import (
    OpenItemStore,
    clear_open_items,
    subledger_update,
)
from ledgerclose.sources.folders import Folder
from ledgerclose.sources.keyed_table import KeyedTable
from tests.support.books import (
    CASH,
    RETAINED,
    SALES,
    balance,
    company,
    append_rows,
    header,
    item,
    line,
    balanced_lines,
)
from tests.support.results import rows


def test_documents_are_posted_in_full_exactly_once_or_quarantined(
    spark, books, output, written, stop_at
):
    data_dir = books(
        journal_headers=[header(1), header(1), header(2), header(3)],
        journal_lines=[
            *balanced_lines(1, CASH, SALES, 10) * 2,
            *balanced_lines(2, CASH, "999", 5),
            line(4, 1, CASH, "S", 1),
        ],
    )
    with stop_at("lines"):
        posting.journal_posting_run(spark, data_dir, output)
    posting.journal_posting_run(spark, data_dir, output)

    journal_df = written("lines/dataset=journal")
    assert rows(journal_df, "document", "line_no") == [
        ("0100000001", 1),
        ("0100000001", 2),
    ]
    assert rows(written("balances"), "account", "period", "movement") == [
        (CASH, 3, 10),
        (SALES, 3, -10),
    ]
    assert rows(
        written("lines/dataset=quarantine"), "document", "line_no", "reason"
    ) == [
        ("0100000002", 1, "bad_line"),
        ("0100000002", 2, "bad_line"),
        ("0100000003", None, "no_lines"),
        ("0100000004", 1, "no_header"),
    ]


def test_posting_scales_partition_count_with_journal_size(
    spark, books, output, written, monkeypatch
):
    data_dir = books(
        journal_headers=[header(number) for number in range(1000)],
        journal_lines=[
            row
            for number in range(1000)
            for row in balanced_lines(number, CASH, SALES, number)
        ],
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", 250)
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    with session.temporary_settings(spark, single_partition_conf):
        original_conf = spark.conf.getAll
        posting.journal_posting_run(spark, data_dir, output)
        assert spark.conf.getAll == original_conf

    for dataset, expected_count in (("documents", 1000), ("lines", 2000)):
        rows_per_file_df = written(dataset).groupBy("_metadata.file_path").count()
        row_counts = [count for (count,) in rows(rows_per_file_df, "count")]
        assert sum(row_counts) == expected_count and max(row_counts) <= 500


def test_ledger_rebuild_overwrites_all_year_partitions(spark, books, output, written):
    for year in (2024, 2025):
        journal_tables = {
            "journal_headers": [header(1, fiscal_year=year)],
            "journal_lines": balanced_lines(1, CASH, SALES, 10, fiscal_year=year),
        }
        posting.post_to_ledger(spark, books(**journal_tables), output)
    assert rows(written("ledger"), "fiscal_year", "account", "p03") == [
        (2025, CASH, 10),
        (2025, SALES, -10),
    ]
    assert written("ledger/fiscal_year=2025").count() == 2


def test_incremental_merge_applies_out_of_order_postings_exactly_once(
    spark, books, output, stop_at
):
    data_dir = books(
        period_balances=[balance(CASH, opening=1, p03=100)],
        journal_headers=[header(1), header(2, entered_at="2026-04-09 12:00")],
        journal_lines=[
            *balanced_lines(1, CASH, SALES, 100),
            *balanced_lines(2, CASH, SALES, 10),
        ],
    )

    def run_merge():
        ledger_df = posting.ledger_incremental_merge(spark, data_dir, output)
        return rows(
            ledger_df, "account", "merge_action", "added_lines", "opening", "p03"
        )

    with stop_at("changes/version=1"):
        run_merge()
    assert (
        run_merge()
        == run_merge()
        == [(CASH, "updated", 1, 1, 110), (SALES, "inserted", 1, 0, -10)]
    )

    append_rows(
        data_dir,
        journal_headers=[header(3, entered_at="2026-04-03 00:00")],
        journal_lines=balanced_lines(3, CASH, SALES, 5),
    )
    assert run_merge() == [(CASH, "updated", 2, 1, 115), (SALES, "inserted", 2, 0, -15)]
    commits = KeyedTable.open(spark, f"{output}/ledger").commits
    assert commits[-1]["merged_until"] == "2026-04-09 12:00:00"
    with pytest.raises(ValueError, match="copied at"):
        posting.ledger_incremental_merge(
            spark, data_dir, output, copied_at=datetime(2025, 1, 1)
        )


def test_carry_forward_rerun_applies_only_late_postings(spark, books, output):
    data_dir = books(
        period_balances=[
            balance(CASH, p01=10),
            balance(SALES, p01=-10),
            balance(CASH, fiscal_year=2026, opening=999, p01=3),
        ]
    )

    def run_carry_forward():
        return rows(
            posting.ledger_carry_forward(spark, data_dir, output),
            "account",
            "opening",
            "movement",
            "inserted",
        )

    assert (
        run_carry_forward()
        == run_carry_forward()
        == [(CASH, 10, 3, False), (RETAINED, -10, 0, True)]
    )
    append_rows(
        data_dir, period_balances=[balance(CASH, p12=-10), balance(SALES, p12=10)]
    )
    assert run_carry_forward() == [(CASH, 0, 3, False)]


def test_clearing_rerun_clears_only_items_settled_by_new_payments(
    spark, books, output, written
):
    data_dir = books(
        companies=[company(payment_tolerance=0.50)],
        subledger_items=[
            item(1, "S", 100),
            item(2, "H", 60, "2025-07-01", cites_item=1),
            item(3, "H", 39.50, "2025-07-09", cites_item=1),
            item(4, "S", 100, cites_item=1),
            item(5, "H", 99.49, cites_item=4),
            item(6, "S", 1, cleared_on="2025-06-30"),
        ],
    )
    decisions_df = clear_open_items(spark, data_dir, output)
    assert rows(decisions_df, "item_id", "status", "written_off", "remainder") == [
        (1, "cleared", 0.50, 0),
        (4, "partial", 0, 0.51),
    ]
    assert rows(clear_open_items(spark, data_dir, output), "item_id", "status") == [
        (4, "partial")
    ]

    append_rows(
        data_dir, subledger_items=[item(7, "H", 0.01, "2025-08-01", cites_item=4)]
    )
    assert rows(clear_open_items(spark, data_dir, output), "item_id", "status") == [
        (4, "cleared")
    ]
    items_table = KeyedTable.open(spark, f"{output}/items")
    clearing_dates = [
        cleared_on
        for _, cleared_on in rows(items_table.read(), "item_id", "cleared_on")
    ]
    assert clearing_dates == ["2025-07-09"] * 3 + ["2025-08-01"] * 2 + [
        "2025-06-30",
        "2025-08-01",
    ]
    write_offs_df = written("decisions").filter("written_off != 0")
    assert rows(write_offs_df, "run", "item_id", "written_off") == [
        (0, 1, 0.50),
        (2, 4, 0.50),
    ]


def test_subledger_update_archives_cleared_items_and_resumes_after_failure(
    spark, books, output, stop_at
):
    data_dir = books(
        subledger_items=[
            item(1, "S", 1, "2024-01-01", cleared_on="2024-03-31"),
            item(2, "S", 10, "2024-03-31", cleared_on="2024-04-01"),
            item(3, "S", 100, "2024-04-01"),
        ]
    )
    cutoffs = [date(2024, 3, 31), date(2025, 3, 31)]
    with stop_at("cleared_items/removed_by=1"):
        subledger_update(spark, data_dir, output, cutoffs)
    assert rows(OpenItemStore(Folder(spark, output)).cleared_items(), "item_id") == [
        (1,)
    ]

    for _ in range(2):
        history_df = subledger_update(spark, data_dir, output, cutoffs)
        assert rows(
            history_df, "cutoff", "added", "removed", "open_items", "open_amount"
        ) == [
            ("2024-03-31", 2, 1, 1, 10),
            ("2025-03-31", 1, 1, 1, 100),
        ]
    store = OpenItemStore(Folder(spark, output))
    assert rows(store.open_items.read(), "item_id") == [(3,)]
    assert rows(store.cleared_items(), "item_id") == [(1,), (2,)]
    with pytest.raises(ValueError, match="Cannot load"):
        subledger_update(spark, data_dir, output, [date(2024, 12, 31)])


def test_next_load_picks_up_backdated_items_and_clearings(spark, books, output):
    first_cutoff = date(2024, 3, 31)
    second_cutoff = date(2025, 3, 31)
    items = [
        item(1, "S", 1, "2024-01-01"),
        item(2, "S", 10, "2024-01-01"),
        item(3, "S", 5, "2024-01-01", cleared_on="2024-01-02"),
    ]

    def run_update(*cutoffs):
        history_df = subledger_update(
            spark, books(subledger_items=items), output, cutoffs
        )
        return rows(history_df.drop("company", "party_type"))

    assert run_update(first_cutoff) == [("2024-03-31", 3, 1, 2, 11)]
    items[1]["cleared_on"] = "2024-02-01"
    items.append(item(4, "S", 100, "2024-03-20"))
    assert run_update(first_cutoff, second_cutoff) == [
        ("2024-03-31", 3, 1, 2, 11),
        ("2025-03-31", 1, 1, 2, 101),
    ]
    items.append(item(5, "S", 1000, "2023-01-01"))
    assert run_update(second_cutoff) == [("2025-03-31", 2, 1, 3, 1101)]
    store = OpenItemStore(Folder(spark, output))
    assert rows(store.open_items.read(), "item_id") == [(1,), (4,), (5,)]
    assert rows(store.cleared_items(), "item_id") == [(2,), (3,)]
