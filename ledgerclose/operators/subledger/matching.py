"""Propose invoice matches for payments that have no invoice reference."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.functions.money import CENT, TOTAL, subtract_amounts, totals
from ledgerclose.operators.generic.joins import join_aggregated, union_tables
from ledgerclose.operators.generic.running import (
    top_n_per_group,
    with_running_aggregates,
)
from ledgerclose.operators.subledger import combinations
from ledgerclose.operators.subledger.clearing import join_claims_to_payments
from ledgerclose.operators.subledger.items import (
    PARTY_KEY,
    is_payment,
    filter_uncleared,
    with_tolerance,
)
from ledgerclose.sources.folders import materialize

ONE_INVOICE = "one_invoice"

# Common ways payers bundle invoices, each mapped to a SQL expression for its numeric grouping key.
BUNDLE_EXPRESSIONS = {
    ONE_INVOICE: "item_id",
    "same_due_date": "unix_date(due_date)",
    "same_month": "unix_date(trunc(posting_date, 'month'))",
    "all_remaining": "0",
}

BUNDLE_KEY = [*PARTY_KEY, "basis", "bundle"]
INVOICE_COLUMNS = ["item_id", "posting_date", "due_date", "amount", "tolerance"]
GROUP_COLUMNS = [
    "basis",
    "group_invoices",
    "invoice_item",
    "invoice_amount",
    "difference",
]


def propose_clearing_groups(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Match open, unreferenced payments to open invoices of the same party account.

    Invoice amounts are net of the payments that reference them. Every party goes through the same
    three passes, each on the items that the previous pass left unmatched:

    1. Pair payments and invoices of equal amount, oldest first.
    2. Match each payment to the closest bundle defined by ``BUNDLE_EXPRESSIONS``, within its
       company's tolerance.
    3. Match each payment to the smallest ``combination`` of invoices, if it is the only match of
       that size. This pass repeats until it finds no new matches.

    No item is used twice: when two payments compete for an invoice, the closer match wins and the
    other payment is retried. The result has one row per payment and matched invoice, where
    ``basis`` is the matching rule and ``difference`` is the payment minus the group total. Every
    other payment has one row, marked ``ambiguous`` if several groups match and else ``unmatched``.
    """
    open_items = materialize(_pair_equal_amounts(_get_open_amounts(items, companies)))
    exact_matches = open_items.filter(
        "is_payment and paired_with is not null"
    ).selectExpr(
        "item_id as payment_item",
        f"'{ONE_INVOICE}' as basis",
        "1L as group_invoices",
        "paired_with as invoice_item",
        "amount as invoice_amount",
        f"cast(0 as {TOTAL}) as difference",
    )
    unpaired = open_items.filter("paired_with is null and amount > 0")
    payments = unpaired.filter("is_payment")
    invoices = materialize(
        _filter_candidate_invoices(unpaired.filter("not is_payment"), payments)
    )
    bundle_matches = _resolve_conflicts(
        _select_best_bundles(payments, _build_invoice_bundles(invoices))
    )
    results = union_tables(
        exact_matches,
        bundle_matches,
        *_match_combinations(*_exclude_matched(bundle_matches, payments, invoices)),
    )
    return (
        open_items.filter("is_payment")
        .selectExpr(*PARTY_KEY, "item_id as payment_item", "amount as payment_amount")
        .join(results.select("payment_item", *GROUP_COLUMNS), "payment_item", "left")
        .fillna("unmatched", ["basis"])
    )


def _match_combinations(
    payments: DataFrame, invoices: DataFrame
) -> Iterator[DataFrame]:
    """Yield the matches accepted in each iteration, then the payments that remain ambiguous."""
    payments = materialize(payments)
    ranked_invoices = materialize(
        combinations.with_rank(_filter_candidate_invoices(invoices, payments)).drop(
            "tolerance"
        )
    )
    amounts = combinations.get_candidate_amounts(ranked_invoices)
    pending_payments = payments.withColumnsRenamed(
        {"item_id": "payment_item", "posting_date": "paid_on", "amount": "paid"}
    )
    ambiguous = pending_payments.select(combinations.PAYMENT_COLUMNS).limit(0)
    while not pending_payments.isEmpty():
        amounts = materialize(amounts)
        matches = combinations.find_smallest_matches(pending_payments, amounts)
        accepted = _resolve_conflicts(
            _get_unambiguous_matches(matches, ranked_invoices)
        )
        yield accepted
        unresolved = union_tables(ambiguous, matches).join(
            accepted, "payment_item", "left_anti"
        )
        ambiguous, pending_payments = combinations.revalidate_matches(
            unresolved, used=accepted
        )
        amounts = combinations.exclude_used_invoices(amounts, used=accepted)
    yield ambiguous.selectExpr("payment_item", "'ambiguous' as basis").distinct()


def _get_unambiguous_matches(
    matches: DataFrame, ranked_invoices: DataFrame
) -> DataFrame:
    """Return the matched invoices of each payment that has exactly one match."""
    return (
        matches.withColumn(
            "fits", F.count("*").over(Window.partitionBy("payment_item"))
        )
        .filter("fits = 1")
        .withColumn("rank", F.explode("taken"))
        .join(ranked_invoices, combinations.RANK_KEY)
        .selectExpr(
            *combinations.RANK_KEY,
            "amount",
            "payment_item",
            "paid_on",
            f"if(size(taken) = 1, '{ONE_INVOICE}', 'combination') as basis",
            "bigint(size(taken)) as group_invoices",
            "item_id as invoice_item",
            "amount as invoice_amount",
            "rest as difference",
        )
    )


def _exclude_matched(
    matches: DataFrame, payments: DataFrame, invoices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    matched_ids = matches.selectExpr(
        "explode(array(payment_item, invoice_item)) as item_id"
    ).distinct()
    return payments.join(matched_ids, "item_id", "left_anti"), invoices.join(
        matched_ids, "item_id", "left_anti"
    )


def _get_open_amounts(items: DataFrame, companies: DataFrame) -> DataFrame:
    payments = with_tolerance(filter_uncleared(items).filter(is_payment()), companies)
    invoices = join_claims_to_payments(items, companies).filter(
        "difference > 0 and (payments = 0 or difference > payment_tolerance)"
    )
    return union_tables(payments.filter("cites_item is null"), invoices).selectExpr(
        *PARTY_KEY,
        "difference is null as is_payment",
        "item_id",
        "posting_date",
        "due_date",
        "coalesce(difference, local_amount) as amount",
        "greatest(payment_tolerance, 0) as tolerance",
    )


def _with_row_number(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Number rows per party and amount, separately for payments and for invoices or bundles."""
    return with_running_aggregates(
        df, [*PARTY_KEY, "is_payment", "amount"], order_by, {"place": F.lit(1)}
    )


def _pair_equal_amounts(df: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy(*PARTY_KEY, "amount", "place").orderBy(
        "is_payment"
    )
    paired_item_id = F.coalesce(
        F.lag("item_id").over(pair_window), F.lead("item_id").over(pair_window)
    )
    numbered = _with_row_number(df, ["posting_date", "item_id"])
    return numbered.withColumn("paired_with", paired_item_id).drop("place")


def _filter_candidate_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Keep the invoices that do not exceed their party's largest payment plus the tolerance."""
    max_payments = payments.groupBy(PARTY_KEY).agg(F.max("amount").alias("largest"))
    candidates = join_aggregated(invoices, max_payments, PARTY_KEY).filter(
        "amount <= largest + tolerance"
    )
    return candidates.select(*PARTY_KEY, *INVOICE_COLUMNS)


def _build_invoice_bundles(invoices: DataFrame) -> DataFrame:
    """Return one row per invoice and ``basis``, with the invoice's ``bundle`` key on that basis."""
    stack_args = ", ".join(
        f"'{basis}', bigint({key_expr})"
        for basis, key_expr in BUNDLE_EXPRESSIONS.items()
    )
    bundle_members = invoices.selectExpr(
        "*", f"stack({len(BUNDLE_EXPRESSIONS)}, {stack_args}) as (basis, bundle)"
    )
    return bundle_members.filter("bundle is not null")


def _match_priority_order() -> list[Column | str]:
    return [F.abs("difference"), "group_invoices", "paid_on", "payment_item"]


def _select_best_bundles(payments: DataFrame, bundle_members: DataFrame) -> DataFrame:
    """Return the invoices in each payment's best-matching bundle."""
    order_by = [*_match_priority_order(), F.desc("basis"), "bundle"]
    best_bundles = top_n_per_group(
        _find_candidate_matches(payments, bundle_members),
        ["payment_item"],
        order_by,
        1,
        "choice",
    )
    invoices = bundle_members.withColumnsRenamed(
        {"item_id": "invoice_item", "amount": "invoice_amount"}
    )
    return invoices.join(best_bundles, BUNDLE_KEY)


def _resolve_conflicts(proposed_matches: DataFrame) -> DataFrame:
    """Keep only the proposed groups that have the highest priority for all of their invoices."""
    best_per_invoice = top_n_per_group(
        proposed_matches, ["invoice_item"], _match_priority_order(), 1, "priority"
    )
    with_counts = best_per_invoice.withColumn(
        "won", F.count("*").over(Window.partitionBy("payment_item"))
    )
    return materialize(with_counts.filter("won = group_invoices"))


def _find_candidate_matches(
    payments: DataFrame, bundle_members: DataFrame
) -> DataFrame:
    """Return the payment-bundle pairs whose amounts agree within the tolerance.

    Rows with equal amounts are numbered, and the n-th payment of one amount joins only the n-th
    bundle of another, or the last if there are fewer. Amounts are binned into tolerance-wide bands
    and compared only within the same or adjacent bands. The number of pairs per payment is thus
    bounded by the tolerance in cents, not by the size of the party.
    """
    bundles = (
        bundle_members.groupBy(*BUNDLE_KEY, "tolerance")
        .agg(
            *totals("amount"),
            F.count("*").alias("group_invoices"),
            F.max("posting_date").alias("posting_date"),
            F.lit(False).alias("is_payment"),
        )
        .filter((F.col("basis") == ONE_INVOICE) | (F.col("group_invoices") > 1))
    )
    order_by = ["group_invoices", "posting_date", "item_id", F.desc("basis"), "bundle"]
    band = F.floor(F.col("amount") / (F.col("tolerance") + F.lit(CENT)))
    numbered = _with_row_number(union_tables(payments, bundles), order_by).withColumn(
        "band", band
    )
    banded_bundles = numbered.filter("not is_payment")
    banded_payments = numbered.filter("is_payment").selectExpr(
        *PARTY_KEY,
        "explode(array(band - 1, band, band + 1)) as band",
        "item_id as payment_item",
        "posting_date as paid_on",
        "amount as paid",
        "tolerance",
        "place",
    )
    join_keys = [*PARTY_KEY, "amount", "place"]
    return (
        banded_payments.join(
            banded_bundles.groupBy(*PARTY_KEY, "band", "amount").count(),
            [*PARTY_KEY, "band"],
        )
        .withColumns(
            {
                "difference": subtract_amounts("paid", "amount"),
                "place": F.least("place", "count"),
            }
        )
        .filter("abs(difference) <= tolerance")
        .join(
            banded_bundles.select(*join_keys, "basis", "bundle", "group_invoices"),
            join_keys,
        )
        .select(*BUNDLE_KEY, "group_invoices", "payment_item", "paid_on", "difference")
    )
