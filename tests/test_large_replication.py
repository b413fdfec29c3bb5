"""Test journal replication when the document count exceeds the broadcast threshold."""

import pytest
from pyspark.sql import functions as F

from ledgerclose.operators.journal import postings
from ledgerclose.plans.replication import JournalReplica, journal_replication
from ledgerclose.sources.folders import Folder
from tests.support.books import CASH, SALES, append_rows, header, line, balanced_lines
from tests.support.results import executed_plan, rows


@pytest.fixture(autouse=True)
def many_documents(monkeypatch, as_if_large):
    monkeypatch.setattr(postings, "BROADCAST_DOCUMENTS", -1)


def test_lines_and_documents_are_each_shuffled_once(spark, books, output, monkeypatch):
    captured_dfs, original_write = {}, Folder.write

    def spy_write(folder, name, df, *args, **kwargs):
        captured_dfs[name] = df
        return original_write(folder, name, df, *args, **kwargs)

    monkeypatch.setattr(Folder, "write", spy_write)
    data_dir = books(
        journal_headers=[header(1)],
        journal_lines=balanced_lines(1, CASH, SALES, 10) * 2,
    )
    journal_replication(spark, data_dir, output, borders=[])
    plan = executed_plan(captured_dfs["lines/run=1"])
    assert plan.count("Exchange ") == plan.count("Sort [") == 2


def test_handles_duplicate_and_malformed_rows(spark, books, output, written):
    null_key = {"document": None}
    headers = [
        header(1),
        header(1),
        header(2),
        header(3, **null_key),
        header(4, entered_at=None),
    ]
    lines = [
        *balanced_lines(1, CASH, SALES, 1),
        line(1, 1, CASH, "S", 2, line_text=""),
        line(1, 1, CASH, "S", 2),
        line(1, None, CASH, "S", 4),
        line(1, -1, None, None, None),
        line(1, 2**31 - 1, CASH, "H", 8),
        line(3, 1, CASH, "S", 16, **null_key),
        line(4, 1, CASH, "S", 32),
        line(5, 1, CASH, "S", 64),
    ]
    data_dir = books(journal_headers=headers, journal_lines=lines * 2)
    append_rows(data_dir, journal_lines=lines)
    documents_df = journal_replication(spark, data_dir, output, borders=[])
    assert rows(documents_df, "document", "line_count", "debit", "credit") == [
        (None, 0, 0, 0),
        ("0100000001", 7, 9, 9),
        ("0100000002", 0, 0, 0),
    ]
    [commit] = JournalReplica(Folder(spark, output)).headers.commits
    assert (commit["header_rows"], commit["line_rows"]) == (3, 4)
    assert rows(written("orphan_lines"), "local_amount") == [(32,), (64,)]


def test_empty_journal_returns_no_rows(spark, empty_books, output):
    assert rows(journal_replication(spark, empty_books, output, borders=[])) == []


def test_large_document_is_split_across_tasks_and_replicated_once(
    spark, books, output, written
):
    large_doc_lines = [line(1, number, CASH, "S", 1) for number in range(1, 12_001)]
    duplicates = balanced_lines(2, CASH, SALES, 5) * 6000
    data_dir = books(
        journal_headers=[header(1), header(2)],
        journal_lines=[*large_doc_lines, *duplicates],
    )
    journal_replication(spark, data_dir, output, borders=[])
    by_file = (
        written("lines/run=1").select(F.input_file_name().alias("file")).groupBy("file")
    )
    assert max(count for _, count in rows(by_file.count())) < len(large_doc_lines) / 4

    append_rows(
        data_dir,
        journal_headers=[header(3)],
        journal_lines=balanced_lines(3, CASH, SALES, 7),
    )
    documents_df = journal_replication(spark, data_dir, output, borders=[])
    assert rows(documents_df, "last_load", "line_count", "debit") == [
        (1, 2, 5),
        (1, 12_000, 12_000),
        (2, 2, 7),
    ]
    assert written("lines/run=2").count() == 2
