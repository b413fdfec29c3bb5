"""Test approximate aggregates against exact results, and models against held-out data."""

from bisect import bisect_left, bisect_right
from math import log2
from random import Random
from statistics import fmean

import numpy as np
import pytest

from ledgerclose.operators.analytics import reports
from tests.support.books import (
    CASH,
    RECEIVABLES,
    SALES,
    SERVICES,
    balance,
    header,
    item,
    line,
    balanced_lines,
)
from tests.support.results import rows, run_sql

CUSTOMER_INVOICES_SQL = """
    SELECT *, (cleared_on IS NULL OR cleared_on > due_date)::INT AS late FROM subledger_items
    WHERE party_type = 'D' AND side = 'S' AND cites_item IS NULL AND due_date IS NOT NULL
"""


@pytest.fixture(params=["sample_books", "awkward_books", "empty_books"])
def any_books(request):
    return request.getfixturevalue(request.param)


def assert_percentiles_are_close(spark, data_dir):
    exact = run_sql(
        """SELECT company, account, list(local_amount ORDER BY local_amount) AS amounts
        FROM (SELECT DISTINCT * FROM journal_lines)
        WHERE account IS NOT NULL AND local_amount IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    amounts_by_key = {
        (row["company"], row["account"]): row["amounts"] for row in exact.to_pylist()
    }
    for row in reports.posting_amount_percentiles(spark, data_dir).collect():
        amounts = amounts_by_key.pop((row.company, row.account))
        assert (row.line_count, row.max_amount) == (len(amounts), amounts[-1])
        tolerance = 0.002 * len(amounts) + 1
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )
    assert not amounts_by_key


def test_percentiles_are_posted_amounts_within_rank_tolerance(spark, any_books):
    assert_percentiles_are_close(spark, any_books)


def test_percentiles_handle_large_accounts_and_18_digit_amounts(spark, books):
    rng = Random(7)
    many_lines = [
        line(n, 1, SALES, "H", rng.randrange(10**8) / 100) for n in range(20_000)
    ]
    high_value_lines = [
        line(n, 2, CASH, "S", f"999999999999999{n}.99") for n in range(10)
    ]
    assert_percentiles_are_close(
        spark, books(journal_lines=many_lines + high_value_lines)
    )


def test_approx_party_counts_are_within_five_percent(spark, any_books):
    exact = run_sql(
        """SELECT party_type, company, fiscal_year,
            count(*) AS items, count(DISTINCT party) AS parties
        FROM subledger_items GROUP BY party_type, CUBE (company, fiscal_year)""",
        any_books,
    )
    estimated = {
        row[:3]: row[3:]
        for row in reports.active_party_counts(spark, any_books).collect()
    }
    assert estimated == {
        (row["party_type"], row["company"], row["fiscal_year"]): (
            row["items"],
            pytest.approx(row["parties"], rel=0.05),
        )
        for row in exact.to_pylist()
    }


@pytest.mark.parametrize("first_year", [2022, 2023])
def test_forecast_matches_least_squares_fit(spark, books, first_year):
    years = range(first_year, 2026)
    series = np.random.default_rng(8).integers(-1000, 1000, (len(years), 12))
    balances = [
        balance(
            SALES,
            fiscal_year=year,
            **{f"p{n + 1:02d}": amount for n, amount in enumerate(months)},
        )
        for year, months in zip(years, series)
    ]
    data_dir = books(
        period_balances=[*balances, balance(SALES, fiscal_year=2026, p01=10**9)]
    )

    months = np.arange(series.size + 12)
    design_matrix = np.column_stack([np.eye(12)[months % 12], months])
    weights = np.linalg.lstsq(design_matrix[:-12], series.ravel())[0]
    forecast = rows(
        reports.movement_forecast(spark, data_dir, first_year), "period", "forecast"
    )
    assert [amount for _, amount in forecast] == pytest.approx(
        design_matrix[-12:] @ weights
    )


def test_z_score_of_exactly_three_does_not_trigger_alert(spark, books):
    # These twelve months have a mean of 0 and a standard deviation of exactly 0.20.
    history = {
        "fiscal_year": 2023,
        "p01": 0.3,
        "p02": -0.3,
        "p03": 0.3,
        "p04": -0.3,
        "p05": 0.2,
        "p06": -0.2,
    }
    data_dir = books(
        period_balances=[
            balance(CASH, **history),
            balance(CASH, fiscal_year=2024, p01=0.60),
            balance(SALES, **history),
            balance(SALES, fiscal_year=2024, p01=0.61),
        ]
    )
    alerts = rows(
        reports.balance_deviation_alerts(spark, data_dir), "account", "z_score"
    )
    assert alerts == [(SALES, pytest.approx(3.05))]


def test_late_payment_model_outperforms_base_rate(spark, sample_books):
    predictions = dict(
        rows(
            reports.late_payment_prediction(spark, sample_books),
            "item_id",
            "late_probability",
        )
    )
    train_set = run_sql(
        f"{CUSTOMER_INVOICES_SQL} AND greatest(posting_date, due_date) < '2025-04-01'",
        sample_books,
    )
    test_set = run_sql(
        f"{CUSTOMER_INVOICES_SQL} AND posting_date >= '2025-04-01' AND due_date <= '2026-02-28'",
        sample_books,
    ).to_pylist()
    base_rate = fmean(train_set["late"].to_pylist())
    brier_score = fmean(
        (row["late"] - predictions[row["item_id"]]) ** 2 for row in test_set
    )
    assert brier_score < 0.8 * fmean((row["late"] - base_rate) ** 2 for row in test_set)


def test_every_new_invoice_gets_a_probability(spark, any_books):
    predictions = rows(
        reports.late_payment_prediction(spark, any_books), "item_id", "late_probability"
    )
    new_invoices = run_sql(
        f"{CUSTOMER_INVOICES_SQL} AND posting_date >= '2025-04-01' ORDER BY item_id",
        any_books,
    )
    assert [item_id for item_id, _ in predictions] == new_invoices[
        "item_id"
    ].to_pylist()
    assert all(0 <= probability <= 1 for _, probability in predictions)


def test_future_clearings_do_not_leak_into_predictions(spark, books):
    def predict(cleared_on):
        items = [
            *(
                item(n, "S", 1, "2025-01-10", party="prompt", cleared_on="2025-01-10")
                for n in range(5)
            ),
            *(
                item(n, "S", 1, "2025-01-10", party="slow", cleared_on=cleared_on)
                for n in range(5, 10)
            ),
            item(
                10,
                "S",
                1,
                "2025-03-20",
                party="slow",
                due_date="2025-04-20",
                cleared_on=cleared_on,
            ),
            *(
                item(n, "S", 1, party=party, cleared_on=cleared_on)
                for n, party in enumerate(["prompt", "new", "slow"], 20)
            ),
        ]
        predictions_df = reports.late_payment_prediction(
            spark, books(subledger_items=items)
        )
        return rows(predictions_df, "late_probability", "party")

    unpaid_predictions = predict(None)
    assert [party for _, party in unpaid_predictions] == ["prompt", "new", "slow"]
    assert predict("2025-04-01") == unpaid_predictions


def test_models_return_neutral_defaults_without_training_data(spark, books):
    data_dir = books(
        subledger_items=[item(1, "S", 1)],
        journal_lines=[line(1, 1, SALES, "H", 1, line_text="rent")],
    )
    assert rows(
        reports.late_payment_prediction(spark, data_dir), "late_probability"
    ) == [(0.5,)]
    suggestions_df = reports.account_suggestion(spark, data_dir)
    assert rows(suggestions_df, "suggested_account", "differs") == [(None, False)]


def test_most_suggested_accounts_match_posted_accounts(spark, sample_books):
    mismatch_flags = rows(reports.account_suggestion(spark, sample_books), "differs")
    assert fmean(flag for (flag,) in mismatch_flags) < 0.3


def test_account_suggestion_uses_most_predictive_token_ignoring_case(spark, books):
    train_examples = [(SALES, "goods fee")] * 3 + [(SERVICES, "rent fee")] * 2
    test_texts = [
        "Rent fee",
        " RENT FEE ",
        "goods",
        "unheard of",
        "?!",
        "fee " * 5000 + "rent",
    ]
    lines = [
        line(n, 1, code, "S", 1, line_text=text, fiscal_year=2024)
        for n, (code, text) in enumerate(train_examples)
    ]
    lines += [
        line(1, n, SALES, "S", 1, line_text=text) for n, text in enumerate(test_texts)
    ] * 2
    suggestions = rows(
        reports.account_suggestion(spark, books(journal_lines=lines)),
        "line_no",
        "suggested_account",
    )
    assert suggestions == list(
        enumerate([SERVICES, SERVICES, SALES, SALES, SALES, SERVICES])
    )


def test_anomalous_documents_are_ranked_first(spark, books):
    def make_document(number, amount=100, debit_account=RECEIVABLES, **overrides):
        defaults = {"posting_date": "2025-06-11", "entered_by": "clerk"}
        return header(number, **(defaults | overrides)), balanced_lines(
            number, debit_account, SALES, amount
        )

    anomalies = [
        make_document(0, amount=1_000_000, entered_by="visitor"),
        make_document(1, amount=0.01),
        make_document(2, debit_account=CASH),
        make_document(3, entered_by=None),
        make_document(4, entered_at="2025-06-11 03:00"),
        make_document(5, entered_at="2025-12-10 10:00"),
    ]
    documents = anomalies + [make_document(number) for number in range(10, 60)]
    data_dir = books(
        journal_headers=[doc_header for doc_header, _ in documents] * 2,
        journal_lines=[doc_line for _, lines in documents for doc_line in lines],
    )
    scores = rows(
        reports.journal_anomaly_scores(spark, data_dir),
        "review_rank",
        "reason",
        "score",
    )
    # The most common value covers 54 of 56 documents for amount and user, 55 for other features.
    assert scores == [
        (1, "amount", pytest.approx(2 * log2(54))),
        (2, "accounts", pytest.approx(log2(55))),
        (3, "entry_time", pytest.approx(log2(55))),
        (4, "entry_delay", pytest.approx(log2(55))),
        (5, "amount", pytest.approx(log2(54))),
        (6, "user", pytest.approx(log2(54))),
        *((rank, None, 0) for rank in range(7, 57)),
    ]


def test_every_document_is_scored_and_ranked_once(spark, any_books):
    expected = run_sql(
        """SELECT company, row_number() OVER (PARTITION BY company) AS place FROM (
            SELECT company, document, fiscal_year FROM journal_headers
            UNION SELECT company, document, fiscal_year FROM journal_lines)""",
        any_books,
    )
    ranked = rows(
        reports.journal_anomaly_scores(spark, any_books),
        "company",
        "review_rank",
        "score",
    )
    assert [row[:2] for row in ranked] == sorted(
        tuple(row.values()) for row in expected.to_pylist()
    )
    assert ranked == sorted(ranked, key=lambda row: (row[0], -row[2]))
