from datetime import date, timedelta
from itertools import combinations
from random import Random
from threading import Timer

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerclose.operators.subledger import reports
from ledgerclose.operators.subledger.aging import aging_bucket
from ledgerclose.sources.schemas import SCHEMAS
from tests.support.books import company, item
from tests.support.results import rows, rows_in_order, run_sql

CUSTOMER = {"party": "C1", "party_type": "D", "party_name": "First"}


def test_aging_uses_current_date_and_inclusive_bounds_and_sorts_oldest_first(
    spark, books
):
    ages = [91, 90, 61, 60, 31, 30, 1, 0, -1]
    aged_items = [
        item(200 + age, "S", 1, due_date=date.today() - timedelta(age)) for age in ages
    ]
    other_items = [
        item(1, "H", 1, due_date=None),
        item(2, "S", 1, party="unknown"),
        item(3, "S", 1, company="2000"),
    ]
    data = books(parties=[CUSTOMER], subledger_items=aged_items + other_items)
    aging_df = reports.receivables_aging(spark, data, company="1000")
    buckets = ["Over 90 Days", "61-90 Days", "31-60 Days", "1-30 Days", "Not Due"]
    assert rows_in_order(aging_df, "days_overdue", "aging_bucket") == [
        (age, buckets[position // 2]) for position, age in enumerate([None, *ages])
    ]


def test_custom_aging_bounds_determine_bucket_labels(spark):
    buckets = spark.range(7, 16, 4).select("id", aging_bucket(F.col("id"), (0, 7, 14)))
    assert rows(buckets) == [(7, "1-7 Days"), (11, "8-14 Days"), (15, "Over 14 Days")]
    with pytest.raises(ValueError):
        aging_bucket(F.col("id"), (30, 0))


@pytest.mark.usefixtures("as_if_large")
def test_payment_allocation_matches_sequential_fifo(spark, books):
    rng = Random(6)
    claims = {item_id: rng.randint(1, 9) for item_id in range(400)}
    payments = {item_id: rng.randint(1, 20) for item_id in range(1000, 1150)}
    data = books(
        subledger_items=[
            item(item_id, "S", amount) for item_id, amount in claims.items()
        ]
        + [item(item_id, "H", amount) for item_id, amount in payments.items()]
    )

    expected = []
    for payment, available in payments.items():
        for claim in claims:
            if allocated := min(available, claims[claim]):
                available -= allocated
                claims[claim] -= allocated
                expected.append((payment, claim, allocated, claims[claim]))
    allocations = reports.payment_allocation(spark, data)
    assert (
        rows(allocations, "payment_item", "claim_item", "allocated", "claim_left")
        == expected
    )


def test_returned_payment_leaves_invoice_outstanding(spark, books):
    chain = [
        item(1, "S", 100, cleared_on="2025-07-01"),
        item(2, "H", 100, cites_item=1, cleared_on="2025-07-01"),
        item(3, "S", 100, cites_item=2),
        item(4, "H", 30, cites_item=3),
        item(5, "H", 1, cites_item=5),
    ]
    assert rows(reports.open_item_chains(spark, books(subledger_items=chain))) == [
        (3, 1, 2, 4, 70),
        (4, 1, 3, 4, 70),
        (5, None, None, None, None),
    ]


def test_matches_unreferenced_payments_to_invoices(spark, books):
    def make_party_items(party, first_id, invoices, payments):
        """Build monthly invoices with IDs from ``first_id`` and payments from ``first_id + 10``."""
        return [
            *(
                item(first_id + n, "S", amount, f"2025-0{n + 1}-10", party=party)
                for n, amount in enumerate(invoices)
            ),
            *(
                item(first_id + 10 + n, "H", amount, "2025-12-01", party=party)
                for n, amount in enumerate(payments)
            ),
        ]

    same_month_invoices = [
        item(700 + day, "S", day, f"2025-05-{day:02d}", party="monthly")
        for day in range(1, 31)
    ]
    data = books(
        companies=[company(payment_tolerance=0.50)],
        subledger_items=[
            *make_party_items("equal", 100, [50, 50], [50, 50, 50]),
            *make_party_items("short", 200, [80, 80, 300], [79.50, 79.50, 299.49]),
            *make_party_items("combined", 300, [100, 250, 400], [500.25]),
            *make_party_items("rivals", 400, [10, 20, 40], [30, 50.10]),
            *make_party_items("part paid", 500, [100], [40]),
            item(520, "H", 60, party="part paid", cites_item=500),
            *make_party_items("stranger", 600, [], [400, None]),
            *same_month_invoices,
            item(798, "H", 100, party="monthly"),
            item(799, "H", 465, party="monthly"),
        ],
    )
    proposals = reports.match_unreferenced_payments(spark, data)
    assert rows(proposals, "payment_item", "invoice_item", "basis", "difference") == [
        (110, 100, "one_invoice", 0),
        (111, 101, "one_invoice", 0),
        (112, None, "unmatched", None),
        (210, 200, "one_invoice", -0.50),
        (211, 201, "one_invoice", -0.50),
        (212, None, "unmatched", None),
        (310, 300, "combination", 0.25),
        (310, 302, "combination", 0.25),
        (410, 400, "combination", 0),
        (410, 401, "combination", 0),
        (411, None, "unmatched", None),
        (510, 500, "one_invoice", 0),
        (610, None, "unmatched", None),
        (611, None, "unmatched", None),
        (798, None, "unmatched", None),
        *((799, 700 + day, "same_month", 0) for day in range(1, 31)),
    ]


def test_single_payment_matches_smallest_combination_when_unique(spark, books):
    rng, items, expected = Random(10), [], []
    for payment_id in range(0, 1200, 20):
        invoice_amounts = [rng.randint(1, 200) for _ in range(rng.randint(1, 14))]
        payment_amount = rng.randint(1, 500)
        items += make_open_items(str(payment_id), payment_id + 1, invoice_amounts, [])
        items.append(item(payment_id, "H", payment_amount, party=str(payment_id)))
        candidates = {
            group
            for size in range(1, len(invoice_amounts) + 1)
            for group in combinations(sorted(invoice_amounts), size)
            if abs(payment_amount - sum(group)) <= 2
        }
        min_size = min(map(len, candidates), default=0)
        diffs = [
            abs(payment_amount - sum(group))
            for group in candidates
            if len(group) == min_size
        ]
        if min_size == 1 or len(diffs) == 1:
            expected.append((payment_id, min(diffs), min_size, False))
        else:
            expected.append((payment_id, None, None, bool(candidates)))

    data = books(companies=[company(payment_tolerance=2)], subledger_items=items)
    groups = reports.match_unreferenced_payments(spark, data).selectExpr(
        "payment_item", "abs(difference)", "group_invoices", "basis = 'ambiguous'"
    )
    assert rows(groups.distinct()) == expected


def make_open_items(party, first_id, invoices, payments):
    """Build a party's invoices, each in a different month, followed by its payments."""
    postings = [
        *(("S", amount) for amount in invoices),
        *(("H", amount) for amount in payments),
    ]
    return [
        item(
            first_id + n,
            side,
            amount,
            date(2000, 1, 1) + timedelta(31 * n),
            party=party,
        )
        for n, (side, amount) in enumerate(postings)
    ]


def test_combination_search_handles_many_invoices_and_retries_after_conflicts(
    spark, books
):
    data = books(
        subledger_items=[
            *make_open_items("rivals", 0, [10, 20, 40, 23, 27], [30, 50]),
            *make_open_items("loser", 10, [10, 20, 45, 16, 18, 21], [30, 55]),
            *make_open_items("eleven", 100, [2**n for n in range(11)], [1025]),
            *make_open_items(
                "large", 1000, [0.01, *range(100, 30_100, 100)], [30_000.01]
            ),
        ]
    )
    proposals = reports.match_unreferenced_payments(spark, data)
    assert rows(proposals, "payment_item", "invoice_item") == [
        *((5, 0), (5, 1), (6, 3), (6, 4)),
        *((16, 10), (16, 11), (17, 13), (17, 14), (17, 15)),
        *((111, 100), (111, 110)),
        *((1301, 1000), (1301, 1300)),
    ]


def test_searches_hundreds_of_invoices_without_enumerating_all_combinations(
    spark, books
):
    cents = sorted(Random(3).sample(range(100_000, 10_000_000), 300))
    amounts = [x / 100 for x in cents]
    data = books(
        companies=[company(payment_tolerance=0)],
        subledger_items=[
            *make_open_items("forty largest", 0, amounts, [sum(cents[-40:]) / 100]),
            *make_open_items("many fits", 1000, amounts, [654_321.09]),
            *make_open_items(
                "whole amounts", 2000, [round(x) for x in amounts], [654_321.09]
            ),
            *make_open_items("equal amounts", 3000, [7] * 1200, [7 * 1100]),
        ],
    )
    timeout_timer = Timer(120, spark.sparkContext.cancelAllJobs)
    timeout_timer.start()
    try:
        proposals = reports.match_unreferenced_payments(spark, data)
    finally:
        timeout_timer.cancel()
    assert rows(proposals, "payment_item", "invoice_item", "basis") == [
        *((300, invoice, "combination") for invoice in range(260, 300)),
        (1300, None, "ambiguous"),
        (2300, None, "unmatched"),
        *((4200, invoice, "combination") for invoice in range(3000, 4100)),
    ]


def test_payment_is_ambiguous_while_multiple_candidates_remain(spark, books):
    data = books(
        subledger_items=[
            *make_open_items("one left", 0, [10, 40, 20, 30, 101], [50, 111]),
            *make_open_items("two left", 10, [10, 40, 20, 30, 24, 26, 101], [50, 111]),
            *make_open_items(
                "none left", 20, [10, 40, 20, 30, 101, 1003], [50, 111, 1023]
            ),
            # The 700 payment only loses a candidate in the second search pass, to the 310 payment.
            *make_open_items(
                "later", 30, [10, 300, 110, 200, 400, 250, 450, 1001], [310, 700, 1111]
            ),
        ]
    )
    proposals = reports.match_unreferenced_payments(spark, data)
    outcomes = proposals.selectExpr("payment_item", "nvl(string(invoice_item), basis)")
    assert rows(outcomes) == [
        *((5, "2"), (5, "3"), (6, "0"), (6, "4")),
        *((17, "ambiguous"), (18, "10"), (18, "16")),
        *((26, "unmatched"), (27, "20"), (27, "24"), (28, "22"), (28, "25")),
        *((38, "30"), (38, "31"), (39, "35"), (39, "36"), (40, "32"), (40, "37")),
    ]


def test_proposed_matches_satisfy_invariants_on_edge_case_data(spark, awkward_books):
    proposals = reports.match_unreferenced_payments(spark, awkward_books).collect()
    open_items = run_sql(
        """SELECT *, party_type || side IN ('DH', 'KS') AND cites_item IS NULL AS is_unreferenced
        FROM subledger_items LEFT JOIN companies USING (company) WHERE cleared_on IS NULL""",
        awkward_books,
    )
    items_by_id = {row["item_id"]: row for row in open_items.to_pylist()}
    assert {row.payment_item for row in proposals} == {
        item_id for item_id, row in items_by_id.items() if row["is_unreferenced"]
    }

    matched = [row for row in proposals if row.invoice_item is not None]
    assert 0 < len(matched) == len({row.invoice_item for row in matched})
    for row in matched:
        payment, invoice = items_by_id[row.payment_item], items_by_id[row.invoice_item]
        invoice_amounts = [
            m.invoice_amount for m in matched if m.payment_item == row.payment_item
        ]
        assert all(
            payment[key] == invoice[key] for key in ("company", "party_type", "party")
        )
        assert (row.group_invoices, row.difference) == (
            len(invoice_amounts),
            payment["local_amount"] - sum(invoice_amounts),
        )
        assert abs(row.difference) <= max(payment["payment_tolerance"] or 0, 0)


def test_statement_payment_matches_all_invoices_one_month_or_a_combination(
    spark, books
):
    items = [
        *make_open_items("whole", 100, [2**n for n in range(20)], [2**20 - 1.25]),
        *make_open_items("choice", 200, [2**n for n in range(20)], [2**19 + 2**7 + 1]),
        *make_open_items("equal sums", 300, [10, 40, 20, 30], [50]),
        *(
            item(400 + n, "S", 7 + n, f"2025-0{5 + n // 2}-01", party="month")
            for n in range(4)
        ),
        item(404, "H", 15, party="month"),
    ]
    columns = StructType.fromDDL(SCHEMAS["statement_items"]).names
    data = books(
        companies=[company(payment_tolerance=0.25)],
        statement_items=[{name: row.get(name) for name in columns} for row in items],
    )
    groups = reports.match_statement_payments(spark, data).groupBy(
        "party", "basis", "difference"
    )
    assert rows(groups.agg(F.count("invoice_item"))) == [
        ("choice", "combination", 0, 3),
        ("equal sums", "ambiguous", None, 0),
        ("month", "same_month", 0, 2),
        ("whole", "all_remaining", -0.25, 20),
    ]
