"""Deduplicate and join journal headers and lines, which may be delivered more than once.

Deduplication runs after selecting the columns a job needs, as a hash aggregation on the line key.
Duplicates thus collapse before the shuffle, and a huge document is distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.functions.money import signed, total
from ledgerclose.operators.generic.joins import (
    broadcast_if_small,
    join_aggregated,
    union_tables,
)
from ledgerclose.sources.schemas import DOCUMENT_KEY, LINE_KEY

# The values of ``doc_type``: ledger, supplier invoice, customer invoice and asset documents.
SUPPLIER_INVOICE = "KR"
CUSTOMER_INVOICE = "DR"
ASSET_DOCUMENT = "AA"
DOCUMENT_TYPES = ("SA", SUPPLIER_INVOICE, CUSTOMER_INVOICE, ASSET_DOCUMENT)

# Document numbers run from 0100000000 to 0199999999 and restart for each company and year.
DOCUMENT_NUMBER_PATTERN = r"\A01[0-9]{8}\z"

# Broadcast limit: this many document keys, with a few dates and codes each, take tens of megabytes.
BROADCAST_DOCUMENTS = 500_000

# A document with more lines than this, including duplicates, would cause a straggler task.
SKEW_THRESHOLD_LINES = 10_000


def has_valid_number() -> Column:
    return F.col("document").rlike(DOCUMENT_NUMBER_PATTERN)


def deduplicate_headers(headers: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct headers with the document key and the given columns."""
    return headers.select(*DOCUMENT_KEY, *columns).distinct()


def deduplicate_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct lines with the line key and the given columns."""
    return lines.select(*LINE_KEY, *columns).distinct()


def signed_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct lines with the line key, account, signed ``amount`` and the given columns."""
    return deduplicate_lines(lines, "account", signed().alias("amount"), *columns)


def with_header(
    lines: DataFrame, headers: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join lines to their deduplicated headers, adding the given header columns."""
    return lines.join(deduplicate_headers(headers, *columns), DOCUMENT_KEY)


def get_document_lines(
    documents: DataFrame,
    lines: DataFrame,
    *columns: Column | str,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct lines of ``documents``, with ``columns`` and the documents' own columns.

    If ``documents`` has few enough rows, it is broadcast to filter the lines during the scan.
    Otherwise the lines are shuffled twice: once to deduplicate and once to join. ``crowded`` may
    supply a precomputed table of all skewed documents (over ``SKEW_THRESHOLD_LINES`` lines),
    selected or not. Only their lines then need both shuffles, and the rest are shuffled once.
    """
    projected_lines = lines.select(*LINE_KEY, *columns)
    if documents.count() <= BROADCAST_DOCUMENTS:
        return projected_lines.join(
            F.broadcast(documents.distinct()), DOCUMENT_KEY
        ).distinct()
    if crowded is None:
        return join_aggregated(
            projected_lines.distinct(), documents.distinct(), DOCUMENT_KEY
        )

    crowded = broadcast_if_small(crowded.select(DOCUMENT_KEY))
    regular_lines = projected_lines.join(crowded, DOCUMENT_KEY, "left_anti")
    skewed_lines = projected_lines.join(crowded, DOCUMENT_KEY, "left_semi")
    skewed_documents = documents.join(crowded, DOCUMENT_KEY, "left_semi")
    return union_tables(
        _deduplicate_by_document(regular_lines).join(
            _deduplicate_by_document(documents), DOCUMENT_KEY
        ),
        join_aggregated(
            skewed_lines.distinct(), skewed_documents.distinct(), DOCUMENT_KEY
        ),
    )


def document_imbalances(lines: DataFrame) -> DataFrame:
    """Return the ``imbalance`` (sum of signed amounts) of every document that has lines."""
    amounts = deduplicate_lines(lines, signed().alias("amount"))
    return amounts.groupBy(DOCUMENT_KEY).agg(total("amount").alias("imbalance"))


def _deduplicate_by_document(df: DataFrame) -> DataFrame:
    """Deduplicate rows, reusing the shuffle and sort that a join on the document key requires."""
    dedup_window = Window.partitionBy(
        *DOCUMENT_KEY, *df.drop(*DOCUMENT_KEY).columns
    ).orderBy(F.lit(1))
    flagged = df.repartition(*DOCUMENT_KEY).withColumn(
        "_repeat", F.lag(F.lit(True)).over(dedup_window)
    )
    return flagged.filter("_repeat is null").drop("_repeat")
