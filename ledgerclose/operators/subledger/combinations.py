"""Subset-sum search for the smallest set of a party's invoices that adds up to a payment.

A few hundred invoices yield billions of small subsets, but two matches are enough to detect
ambiguity, so subsets are never enumerated as rows. Payments are distributed across tasks together
with their party's candidate amounts, and the search for a payment stops at its second match.

Invoices are ranked once, by amount within their party, and their ``rank`` stays stable when other
invoices are removed.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ledgerclose.functions.money import TOTAL, from_cents, to_cents
from ledgerclose.operators.generic.joins import spread
from ledgerclose.operators.generic.running import with_running_aggregates
from ledgerclose.operators.subledger.items import PARTY_KEY
from ledgerclose.sources.folders import materialize

PAYMENT_COLUMNS = [*PARTY_KEY, "payment_item", "paid_on", "paid", "tolerance"]
RANK_KEY = [*PARTY_KEY, "rank"]

# A match holds a payment, its invoices' ranks (``taken``) and the remaining difference (``rest``).
MATCH_COLUMNS = [*PAYMENT_COLUMNS, "taken", "rest"]

# Number of hash buckets for each party's payments. Bucketing spreads a large party across tasks
# while replicating its candidate amounts once per bucket rather than once per payment.
NUM_SEARCH_BUCKETS = 32

# Caps the failure cache at tens of megabytes. Clearing it costs time but never loses a match.
MAX_MEMOIZED_FAILURES = 500_000

_MATCHES_IN_CENTS_TYPE = ArrayType(
    StructType()
    .add("cents", "long")
    .add("taken", ArrayType(LongType()))
    .add("rest", "long")
)


def with_rank(invoices: DataFrame) -> DataFrame:
    """Rank each party's invoices by amount; on ties, the oldest gets the highest ``rank``."""
    order_by = ["amount", F.desc("posting_date"), F.desc("item_id")]
    return with_running_aggregates(invoices, PARTY_KEY, order_by, {"rank": F.lit(1)})


def get_candidate_amounts(ranked_invoices: DataFrame) -> DataFrame:
    """Return each party's distinct invoice amounts with their lowest and highest ``rank``."""
    return ranked_invoices.groupBy(*PARTY_KEY, "amount").agg(
        F.min("rank").alias("lowest"), F.max("rank").alias("highest")
    )


def exclude_used_invoices(amounts: DataFrame, used: DataFrame) -> DataFrame:
    """Remove ``used`` invoices from the candidates; they always rank highest for their amount."""
    max_unused_ranks = used.groupBy(*PARTY_KEY, "amount").agg(
        (F.min("rank") - 1).alias("below")
    )
    return (
        amounts.join(max_unused_ranks, [*PARTY_KEY, "amount"], "left")
        .withColumn("highest", F.coalesce("below", "highest"))
        .filter("highest >= lowest")
        .drop("below")
    )


def find_smallest_matches(payments: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return each payment's match with the fewest invoices, or two matches if there is a tie.

    Invoices of equal amount are interchangeable and used oldest first, so swapping them does not
    count as a second match.
    """
    payments = payments.withColumn("cents", to_cents(F.col("paid")))
    bucket = F.pmod(F.xxhash64("cents"), F.lit(NUM_SEARCH_BUCKETS)).alias("lot")
    buckets = payments.groupBy(*PARTY_KEY, "tolerance", bucket).agg(
        F.collect_set("cents").alias("sought")
    )
    candidates = amounts.groupBy(PARTY_KEY).agg(
        F.collect_list(F.array(to_cents(F.col("amount")), "lowest", "highest")).alias(
            "offer"
        )
    )
    matches = spread(buckets.join(candidates, PARTY_KEY), *PARTY_KEY, "lot").select(
        *PARTY_KEY,
        "tolerance",
        F.inline(_search_subset_sums("sought", "offer", to_cents(F.col("tolerance")))),
    )
    return materialize(
        payments.join(matches, [*PARTY_KEY, "tolerance", "cents"])
        .withColumn("rest", from_cents(F.col("rest")).cast(TOTAL))
        .select(MATCH_COLUMNS)
    )


def revalidate_matches(
    matches: DataFrame, used: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the matches still ambiguous without the ``used`` invoices, and the payments to retry.

    Removing invoices cannot produce a smaller match, so a payment that still has two valid matches
    remains ambiguous.
    """
    validated = materialize(
        matches.withColumn("rank", F.explode("taken"))
        .join(used.select(*RANK_KEY, F.lit(True).alias("gone")), RANK_KEY, "left")
        .groupBy(MATCH_COLUMNS)
        .agg((F.count("gone") == 0).alias("stands"))
        .withColumn(
            "standing", F.count_if("stands").over(Window.partitionBy("payment_item"))
        )
    )
    return (
        validated.filter("stands and standing > 1").select(MATCH_COLUMNS),
        validated.filter("standing <= 1").select(PAYMENT_COLUMNS).distinct(),
    )


@F.udf(returnType=_MATCHES_IN_CENTS_TYPE, useArrow=False)
def _search_subset_sums(
    sought: list[int], offer: list[list[int]], tolerance: int
) -> list[tuple]:
    """Find up to two smallest matches for each target sum in ``sought``.

    Each subset size is searched depth first, largest invoices first. The helpers are nested so that
    they are serialized with the UDF and executors do not need this package installed.
    """
    max_total = max(sought) + tolerance
    amounts, ranks = [], []
    for amount, min_rank, max_rank in sorted(offer):
        usable_ranks = range(
            max(min_rank, max_rank + 1 - max_total // amount), max_rank + 1
        )
        amounts += [amount] * len(usable_ranks)
        ranks += usable_ranks
    prefix_sums = [0, *accumulate(amounts)]
    prefix_gcds = [*accumulate(amounts, gcd)]
    failure_cache = {}

    def iter_candidates(
        count: int, remainder: int, end: int, matches: list
    ) -> Iterator[tuple[int, int]]:
        """Yield (index, new remainder) for each choice of the largest of ``count`` more invoices.

        Only indexes below ``end`` are considered. A candidate is pruned if it overshoots the
        remainder even with the smallest invoices, falls short even with the next smaller ones, or
        no multiple of the GCD of the amounts up to it is within tolerance of the remainder.
        """
        initial_match_count = len(matches)
        min_index = failure_cache.get((count, remainder), count - 1)
        index = (
            bisect_right(
                amounts, remainder + tolerance - prefix_sums[count - 1], 0, end
            )
            - 1
        )
        while (
            index >= min_index
            and prefix_sums[index + 1] - prefix_sums[index + 1 - count]
            >= remainder - tolerance
            and (remainder + tolerance) % prefix_gcds[index] <= 2 * tolerance
        ):
            yield index, remainder - amounts[index]
            index = bisect_left(amounts, amounts[index], 0, index) - 1
        if count > 1 and end > min_index and len(matches) == initial_match_count:
            if len(failure_cache) >= MAX_MEMOIZED_FAILURES:
                failure_cache.clear()
            failure_cache[count, remainder] = end

    def find_matches_of_size(target: int, size: int) -> list[tuple]:
        matches, selected_ranks = [], []
        stack = [iter_candidates(size, target, len(amounts), matches)]
        while stack and len(matches) < 2:
            index, remainder = next(stack[-1], (None, None))
            if index is None:
                stack.pop()
                continue
            selected_ranks[len(stack) - 1 :] = [ranks[index]]
            if len(selected_ranks) == size:
                matches.append((target, [*selected_ranks], remainder))
            else:
                stack.append(
                    iter_candidates(
                        size - len(selected_ranks), remainder, index, matches
                    )
                )
        return matches

    def find_smallest_subsets(target: int) -> list[tuple]:
        sizes = range(1, bisect_right(prefix_sums, target + tolerance))
        return next(
            filter(None, (find_matches_of_size(target, size) for size in sizes)), []
        )

    return [match for target in sought for match in find_smallest_subsets(target)]
