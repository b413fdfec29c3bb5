from datetime import date

import pytest

from ledgerclose.cli import build_parser, main
from ledgerclose.jobs import discover_jobs
from tests.support.books import CASH, RECEIVABLES, SALES, balance, item
from tests.support.results import rows


def test_runs_report_with_options_and_saves_output(spark, books, output):
    data_dir = books(
        period_balances=[
            balance(code, p01=1, p02=1) for code in (CASH, RECEIVABLES, SALES)
        ]
    )
    options = (
        f"--year 2025 --period 1 --accounts between 1 2 --exclude-accounts eq {CASH}"
    )
    main(["trial_balance_as_of", data_dir, *options.split(), "--save", output])
    assert rows(spark.read.parquet(output), "account", "debit") == [(RECEIVABLES, 1)]


def test_runs_streaming_job_and_prints_result(books, output, capsys):
    data_dir = books(subledger_items=[item(4711, "S", 1)])
    main(["stream_open_items", data_dir, "--output", output, "--files-per-batch", "1"])
    assert "4711" in capsys.readouterr().out


def test_parses_date_lists():
    args = build_parser().parse_args(
        "subledger_update books --cutoffs 2025-01-31 2025-02-28".split()
    )
    assert args.cutoffs == [date(2025, 1, 31), date(2025, 2, 28)]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ("--period 17", "Period 17"),
        ("--accounts 113010", "Expected a test"),
        ("--company 9", "Unknown"),
    ],
)
def test_invalid_options_exit_with_error_message(empty_books, capsys, options, message):
    with pytest.raises(SystemExit, match="2"):
        main(["trial_balance_as_of", empty_books, *options.split()])
    assert message in capsys.readouterr().err


def test_help_shows_docstring_summary_for_every_job(capsys):
    parser = build_parser()
    for name, job in discover_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out
