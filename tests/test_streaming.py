"""Streaming monitors must produce the same table regardless of input order or batching."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerclose.session import temporary_settings
from ledgerclose.sources.folders import resolve_output_folder
from ledgerclose.sources.keyed_table import KeyedTable
from ledgerclose.sources.record_log import RecordLog
from ledgerclose.streaming import balances, documents, settlement
from ledgerclose.streaming.runner import IngestOptions
from tests.support.awkward import generate_edge_case_tables
from tests.support.books import (
    CASH,
    SALES,
    SERVICES,
    balance,
    append_rows,
    header,
    item,
    line,
    balanced_lines,
)
from tests.support.results import assert_matches_sql, rows

# (monitor, output table, streaming source tables)
MONITORS = [
    (balances.stream_balances, "balances", ["journal_lines"]),
    (balances.stream_ledger_upsert, "ledger", ["journal_lines", "journal_headers"]),
    (balances.stream_variance_alerts, "alerts", ["journal_lines"]),
    (
        documents.stream_document_completeness,
        "exceptions",
        ["journal_lines", "journal_headers"],
    ),
    (documents.stream_posting_activity, "days", ["journal_headers"]),
    (settlement.stream_open_items, "open_cases", ["subledger_items"]),
    (
        settlement.stream_receipt_invoice_balance,
        "differences",
        ["goods_movements", "supplier_invoices"],
    ),
]


@pytest.mark.parametrize(("monitor", "table", "streams"), MONITORS)
def test_output_is_independent_of_arrival_order_batching_and_crashes(
    spark, books, output, stop_at, monitor, table, streams
):
    tables = generate_edge_case_tables(seed=2)
    first, second, third = (
        {name: tables[name][part::3] for name in streams} for part in range(3)
    )
    data = books(**(tables | first))
    append_rows(data, **second)
    with stop_at(f"/{table}/changes/version=1"):
        monitor(spark, data, output, IngestOptions(files_per_batch=1))
    append_rows(data, **third)
    assert_matches_sql(monitor(spark, data, output).toArrow(), monitor, data)


def test_upsert_is_idempotent_when_committed_batch_is_replayed(
    spark, books, output, monkeypatch
):
    data = books(
        journal_headers=[header(1)], journal_lines=balanced_lines(1, CASH, SALES, 10)
    )
    original_append = RecordLog.append

    def commit_then_fail(log, **record):
        original_append(log, **record)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(RecordLog, "append", commit_then_fail)
        balances.stream_ledger_upsert(spark, data, output)
    append_rows(
        data,
        journal_lines=[*balanced_lines(1, CASH, SALES, 10), line(1, 3, CASH, "S", 1)],
    )
    ledger = balances.stream_ledger_upsert(spark, data, output)
    assert rows(ledger, "account", "line_count", "movement") == [
        (CASH, 2, 11),
        (SALES, 1, -10),
    ]


def test_skewed_duplicates_are_spread_across_partitions_by_default(
    spark, books, output
):
    data = books()
    for _ in range(16):
        append_rows(data, journal_lines=[line(1, 1, CASH, "S", 10)] * 1000)
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "16"}):
        assert rows(balances.stream_balances(spark, data, output), "balance") == [(10,)]
    # Operator IDs are assigned from the sink, so operator 2 is the one that receives all duplicates.
    state = spark.read.format("statestore").load(f"{output}/checkpoint", operatorId=2)
    rows_per_partition = [
        count for _, count in rows(state.groupBy("partition_id").count())
    ]
    assert max(rows_per_partition) <= sum(rows_per_partition) / 2


def test_only_lines_without_a_header_are_buffered(spark, books, output):
    data = books(
        journal_headers=[header(1)], journal_lines=balanced_lines(2, CASH, SALES, 5)
    )

    def ingest(**new_rows):
        append_rows(data, **new_rows)
        ledger = balances.stream_ledger_upsert(spark, data, output)
        pending_lines = KeyedTable.open(spark, f"{output}/waiting").read()
        return rows(ledger.filter("debit > 0"), "debit"), pending_lines.count()

    assert ingest(journal_lines=balanced_lines(1, CASH, SALES, 10)) == ([(10,)], 2)
    assert ingest(journal_headers=[header(2)]) == ([(15,)], 0)


def test_completed_document_is_removed_from_exceptions(spark, books, output):
    debit, credit = balanced_lines(1, CASH, SALES, 10)
    data = books()

    def ingest_and_get_status(**new_rows):
        append_rows(data, **new_rows)
        return rows(
            documents.stream_document_completeness(spark, data, output), "status"
        )

    assert ingest_and_get_status(journal_lines=[credit]) == [("no_header",)]
    assert ingest_and_get_status(journal_headers=[header(1)]) == [("line_gap",)]
    assert ingest_and_get_status(journal_lines=[debit, credit]) == []


def test_headers_and_leading_lines_bypass_deduplication_operators(spark, books, output):
    lines = [*balanced_lines(1, CASH, SALES, 10), line(1, 3, CASH, "S", 1)]
    data = books(journal_headers=[header(1)] * 2, journal_lines=lines * 2)
    exceptions = documents.stream_document_completeness(spark, data, output)
    assert rows(exceptions, "line_count", "imbalance", "status") == [
        (3, 1, "unbalanced")
    ]
    # Operators 1 and 2 deduplicate, and each requires its own shuffle.
    for operator_id in (1, 2):
        state = spark.read.format("statestore").load(
            f"{output}/checkpoint", operatorId=operator_id
        )
        assert rows(state, "key.line_no") == [(3,)]


def test_malformed_and_duplicate_lines_keep_first_seen_values(spark, books, output):
    data = books(
        journal_headers=[
            header(1),
            header(2),
            header(3),
            header(4),
            header(5, document=None),
        ],
        journal_lines=[
            *(line(1, line_no, CASH, "S", 1) for line_no in (1, 2, 3)),
            *(line(2, line_no, CASH, None, None) for line_no in (0, 2)),
            line(3, 1, CASH, "S", None),
            line(5, 1, CASH, "s", 4, document=None),
            line(6, None, CASH, "S", 8),
        ],
    )
    documents.stream_document_completeness(spark, data, output)
    changed = [
        line(1, line_no, CASH, side, 50) for line_no in (None, 1, 2, 3) for side in "SH"
    ]
    append_rows(data, journal_headers=[header(1), header(6)], journal_lines=changed)
    exceptions = documents.stream_document_completeness(spark, data, output)
    assert rows(exceptions, "document", "line_count", "imbalance", "status") == [
        (None, 1, -4, "unbalanced"),
        ("0100000001", 3, 3, "unbalanced"),
        ("0100000002", 2, 0, "line_gap"),
        ("0100000004", 0, 0, "no_lines"),
        ("0100000006", 0, 8, "no_lines"),
    ]


def test_credit_clears_variance_alert(spark, books, output):
    data = books(
        period_balances=[balance(SERVICES, record_type="1", cost_center="CC", p01=100)]
    )

    def ingest_and_get_alert(journal_line):
        append_rows(data, journal_lines=[journal_line | {"cost_center": "CC"}])
        return rows(
            balances.stream_variance_alerts(spark, data, output), "overrun", "alert"
        )

    assert ingest_and_get_alert(line(1, 1, SERVICES, "S", 110.01)) == [(10.01, True)]
    assert ingest_and_get_alert(line(2, 1, SERVICES, "H", 0.01)) == [(10, False)]


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, books, output):
    data = books(subledger_items=[item(2, "H", 30, cites_item=1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            settlement.stream_open_items, spark, data, output, IngestOptions("1 second")
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            append_rows(data, subledger_items=[item(1, "S", 100)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows(future.result(), "case_item", "remaining") == [(1, 70)]


def test_resuming_table_without_checkpoint_raises(spark, books, output):
    folder = resolve_output_folder(spark, output, "stream_open_items")
    RecordLog(folder / "open_cases/commits").append(version=0, is_snapshot=True)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        settlement.stream_open_items(
            spark, books(subledger_items=[item(1, "S", 1)]), output
        )
