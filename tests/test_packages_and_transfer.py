"""Tests that exports, extract loads and replication preserve data completeness and values."""

from pathlib import Path

import pytest

from ledgerclose.operators.closing.reports import closing_entry_lines
from ledgerclose.operators.journal.reports import close_summary
from ledgerclose.plans import extracts, packages, replication
from ledgerclose.plans.control_totals import ControlTotalError
from ledgerclose.sources.books import Books
from ledgerclose.sources.extracts import EXTRACT_FORMATS
from ledgerclose.sources.folders import Folder
from tests.support.books import (
    CASH,
    SALES,
    balance,
    append_rows,
    header,
    line,
    balanced_lines,
)
from tests.support.results import rows, rows_scanned


@pytest.fixture
def lose_rows_of(monkeypatch):
    """Simulate data loss by patching Folder.write to drop all rows of the given dataset."""

    def patch_write(dataset):
        original_write = Folder.write

        def lossy_write(folder, name, df, *args):
            return original_write(
                folder, name, df.limit(0) if name == dataset else df, *args
            )

        monkeypatch.setattr(Folder, "write", lossy_write)

    return patch_write


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_close_package_round_trips_in_each_format(
    spark, awkward_books, output, file_format
):
    summary_df = packages.write_close_package(
        spark, awkward_books, output, 2024, file_format
    )
    assert rows(summary_df) == rows(close_summary(spark, awkward_books, 2024))
    expected_df = closing_entry_lines(spark, awkward_books, 2024)
    actual_df = Folder(spark, output).read(
        "closing_entries", expected_df.schema, file_format
    )
    assert rows(actual_df.drop("entry_date")) == rows(expected_df.drop("entry_date"))


def test_close_package_rerun_overwrites_output(spark, books, output, written):
    for amount in (1, 2):
        packages.write_close_package(
            spark, books(journal_lines=balanced_lines(1, CASH, SALES, amount)), output
        )
    cash_df = written("trial_balance").filter(f"account = '{CASH}'")
    assert rows(cash_df) == [
        ("1000", CASH, f"Account {CASH}", "Assets", 2, 0, 2, "INR")
    ]
    assert written("summary").count() == 4


def test_year_end_package_leaves_manifest_empty_on_row_loss(
    spark, books, output, written, lose_rows_of
):
    data_dir = books(
        journal_lines=balanced_lines(1, CASH, SALES, 10, company="0480") * 2
    )
    assert rows(packages.year_end_package(spark, data_dir, output)) == [
        ("journal_lines", "0480", 2, 20)
    ]
    assert Path(output, "journal_lines", "company=0480").is_dir()

    lose_rows_of("journal_lines")
    with pytest.raises(ControlTotalError, match="0480"):
        packages.year_end_package(spark, data_dir, output)
    assert written("manifest").isEmpty()


def test_single_year_refresh_preserves_other_partitions(
    spark, books, output, written, lose_rows_of
):
    data_dir = books(
        period_balances=[
            balance(CASH, fiscal_year=year, p01=1) for year in (2024, 2025)
        ]
    )
    packages.reporting_model_refresh(spark, data_dir, output)
    prior_year_files = sorted(Path(output).glob("*/fiscal_year=2024/*"))

    append_rows(
        data_dir,
        period_balances=[
            balance(CASH, fiscal_year=year, p02=5) for year in (2024, 2025)
        ],
    )
    packages.reporting_model_refresh(spark, data_dir, output, year=2025)
    assert sorted(Path(output).glob("*/fiscal_year=2024/*")) == prior_year_files
    for table in ("balances", "summary"):
        closing_balances = rows(
            written(table).filter("period = 12"), "fiscal_year", "closing_balance"
        )
        assert closing_balances == [(2024, 1), (2025, 6)]
    assert (CASH, f"Account {CASH}") in rows(
        written("accounts"), "account", "account_name"
    )
    assert rows(written("companies"), "company", "currency") == [("1000", "INR")]

    lose_rows_of("balances")
    with pytest.raises(ControlTotalError):
        packages.reporting_model_refresh(spark, data_dir, output)
    assert rows(written("balances").filter("period = 12"), "closing_balance") == [
        (1,),
        (6,),
    ]


def test_replication_upserts_reloaded_documents(spark, books, output, written, stop_at):
    headers = [
        header(1, "2025-01-10"),
        header(2, "2025-03-28"),
        header(3, "2026-04-10"),
    ]
    unchanged_lines = [*balanced_lines(1, CASH, SALES, 1), line(9, 1, CASH, "S", 9)]
    initial_dir = books(
        journal_headers=headers,
        journal_lines=[*unchanged_lines, *balanced_lines(2, CASH, SALES, 2)],
    )
    updated_dir = books(
        journal_headers=headers,
        journal_lines=[*unchanged_lines, line(2, 1, CASH, "S", 20)],
    )
    with stop_at("headers/changes/version=2"):
        replication.journal_replication(spark, initial_dir, output)

    documents_df = replication.journal_replication(spark, updated_dir, output)
    assert rows(documents_df, "first_load", "last_load", "line_count", "debit") == [
        (1, 1, 2, 1),
        (1, 2, 1, 20),
        (3, 3, 0, 0),
    ]
    replica = replication.JournalReplica(Folder(spark, output))
    assert rows(replica.lines(), "local_amount") == [(1,), (1,), (20,)]
    row_counts = [
        (commit["header_rows"], commit["line_rows"])
        for commit in replica.headers.commits
    ]
    assert row_counts == [(2, 4), (1, 1), (1, 0)]
    assert rows(written("orphan_lines"), "document") == [("0100000009",)]


def test_replication_reruns_last_load_only_when_journal_changes(spark, books, output):
    data_dir = books(journal_headers=[header(1)])

    def replicate():
        documents_df = replication.journal_replication(
            spark, data_dir, output, borders=[]
        )
        return rows(documents_df, "first_load", "last_load")

    assert replicate() == replicate() == [(1, 1)]
    append_rows(data_dir, journal_headers=[header(2)])
    assert replicate() == [(1, 1), (2, 2)]


def test_replication_loads_late_arriving_lines_and_headers_of_old_documents(
    spark, books, output, written, stop_at
):
    debit_line, credit_line = balanced_lines(1, CASH, SALES, 1)
    data_dir = books(
        journal_headers=[header(1, "2024-01-10")],
        journal_lines=[
            debit_line,
            *balanced_lines(2, CASH, SALES, 2),
            line(9, 1, CASH, "S", 9),
        ],
    )
    replication.journal_replication(spark, data_dir, output)
    append_rows(
        data_dir,
        journal_headers=[header(2, "2024-01-11")],
        journal_lines=[credit_line, debit_line],
    )
    with stop_at("headers/changes/version=4"):
        replication.journal_replication(spark, data_dir, output)
    assert rows(written("orphan_lines"), "local_amount") == [(2,), (2,), (9,)]

    documents_df = replication.journal_replication(spark, data_dir, output)
    assert rows(documents_df, "first_load", "last_load", "line_count") == [
        (1, 4, 2),
        (4, 4, 2),
    ]
    replica = replication.JournalReplica(Folder(spark, output))
    assert rows(replica.lines(), "local_amount") == [(1,), (1,), (2,), (2,)]
    assert rows(written("orphan_lines"), "local_amount") == [(9,)]


@pytest.mark.parametrize("file_format", EXTRACT_FORMATS)
def test_extract_round_trip_preserves_types_and_values(
    spark, awkward_books, tmp_path, output, written, file_format
):
    extract_dir = str(tmp_path / "extracts")
    extracts.export_journal(spark, awkward_books, extract_dir, file_format)
    extracts.load_journal_extract(spark, extract_dir, output, file_format)

    lines_df = Books(spark, awkward_books)["journal_lines"]
    valid_df = lines_df.filter(
        "account is not null and local_amount is not null and side in ('S', 'H')"
    )
    loaded_df = written("journal_lines").drop("file_format")
    assert loaded_df.dtypes == lines_df.dtypes
    assert sorted(loaded_df.collect(), key=repr) == sorted(valid_df.collect(), key=repr)
    assert written("quarantine").count() == lines_df.count() - valid_df.count()


@pytest.mark.parametrize("file_format", EXTRACT_FORMATS)
def test_valid_and_quarantine_writes_scan_only_their_own_records(
    spark, books, tmp_path, output, monkeypatch, file_format
):
    data_dir = books(
        journal_lines=[*balanced_lines(1, CASH, SALES, 10), line(1, 3, None, "S", 1)]
    )
    extract_dir = str(tmp_path / "extracts")
    extracts.export_journal(spark, data_dir, extract_dir, file_format)
    captured_dfs, original_write = {}, Folder.write

    def spy_write(folder, name, df, *args):
        captured_dfs[name] = df
        return original_write(folder, name, df, *args)

    monkeypatch.setattr(Folder, "write", spy_write)
    extracts.load_journal_extract(spark, extract_dir, output, file_format)
    assert [
        rows_scanned(captured_dfs[name]) for name in ("journal_lines", "quarantine")
    ] == [2, 1]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    ("lines", "figures"),
    [
        ([], []),
        ([line(1, 1, CASH, "S", 1, line_text="")] * 2, [("1000", 2, 0)]),
        ([line(1, 1, CASH, "S", 1, company=None)] * 2, [(None, 0, 2)]),
    ],
)
def test_valid_and_quarantine_tables_are_written_even_when_empty(
    spark, books, tmp_path, output, written, lines, figures
):
    extract_dir = str(tmp_path / "extracts")
    records_df = extracts.export_journal(spark, books(journal_lines=lines), extract_dir)
    result_df = extracts.load_journal_extract(spark, extract_dir, output)
    assert rows(result_df, "company", "loaded_rows", "rejected_rows") == figures
    assert written("quarantine").dtypes == records_df.dtypes
    assert (
        written("journal_lines").columns
        == records_df.drop("raw_record", "reason").columns
    )


# Synthetic test records. In each format, all but the first record are deliberately malformed.
MALFORMED_EXTRACTS = {
    "csv": [
        "company,document,fiscal_year,line_no,account,partner,side,local_amount,doc_amount,"
        "business_area,cost_center,tax_code,service_start,service_months,line_text",
        "1000,1,2025,1,113010,,S,5.00,,,,,00000000,,",
        "1000,1,2025,2,113010,,S,five,,,,,00000000,,",
        "1000,1,2025,3,113010,,S,5.00,,,,,20250231,,",
        "1000,1,2025,,113010,,S,5.00,,,,,00000000,,",
        "1000,1,20",
    ],
    "json": [
        *(
            '{"company": "1000", "document": "1", "fiscal_year": 2025, "account": "113010", '
            f'"side": "S", {extra_fields}}}'
            for extra_fields in (
                '"line_no": 1, "local_amount": 5',
                '"line_no": 2, "local_amount": "five"',
                '"line_no": 3, "local_amount": 5, "service_start": "20250231"',
                '"local_amount": 5',
            )
        ),
        '{"company": "10',
    ],
}


@pytest.mark.parametrize("file_format", EXTRACT_FORMATS)
def test_malformed_records_are_quarantined(
    spark, tmp_path, output, written, file_format
):
    records = MALFORMED_EXTRACTS[file_format]
    (tmp_path / file_format).mkdir()
    (tmp_path / file_format / "part").write_text("\n".join(records) + "\n")
    extracts.load_journal_extract(spark, str(tmp_path), output, file_format)

    assert rows(written("journal_lines"), "line_no") == [(1,)]
    quarantined_rows = rows(written("quarantine"), "reason", "raw_record")
    assert [reason for reason, _ in quarantined_rows] == [
        "missing_key",
        "unreadable_date",
        "unreadable_record",
        "unreadable_record",
    ]
    assert {raw_record.strip() for _, raw_record in quarantined_rows if raw_record} == {
        records[-4],
        records[-1],
    }


def test_extract_load_rejects_mismatched_csv_header(spark, tmp_path, output):
    csv_header, record = MALFORMED_EXTRACTS["csv"][:2]
    swapped_header = csv_header.replace("account,partner", "partner,account")
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "part").write_text(f"{swapped_header}\n{record}\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        extracts.load_journal_extract(spark, str(tmp_path), output)
