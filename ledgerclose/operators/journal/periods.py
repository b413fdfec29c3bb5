"""Fiscal period assignment and period lock checks for journal documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.fiscal import (
    LAST_PERIOD,
    START_MONTH,
    fiscal_year_of,
    next_period,
    posting_period,
)
from ledgerclose.operators.journal.postings import (
    deduplicate_headers,
    document_imbalances,
)
from ledgerclose.sources.schemas import DOCUMENT_KEY

PERIOD_KEY = ["company", "fiscal_year", "period"]


def fiscal_periods(headers: DataFrame, start_month: int = START_MONTH) -> DataFrame:
    """Derive each document's year and period from its posting date, and flag header mismatches."""
    return (
        deduplicate_headers(headers, "posting_date", "special_period")
        .withColumn("derived_year", fiscal_year_of(start_month=start_month))
        .withColumn("period", posting_period(start_month))
        .withColumn(
            "special_ignored",
            F.isnotnull("special_period") & (F.col("period") <= LAST_PERIOD),
        )
        .withColumn("year_matches", F.col("derived_year") == F.col("fiscal_year"))
        .drop("special_period")
    )


def period_control(companies: DataFrame) -> DataFrame:
    """Return one row per period in each company's period control list.

    A period may be listed twice. ``locked_at`` is the lock time of its first entry, and
    ``all_locked_at`` the time from which all its entries are locked; null means open.
    ``controlled`` is always true, so a null identifies an unmatched row after an outer join.
    """
    entries = companies.select(
        "company", F.posexplode("period_control").alias("position", "entry")
    )
    return (
        entries.select("company", "position", "entry.*")
        .groupBy(PERIOD_KEY)
        .agg(
            F.min_by("locked_at", "position").alias("locked_at"),
            F.when(F.every(F.isnotnull("locked_at")), F.max("locked_at")).alias(
                "all_locked_at"
            ),
            F.lit(True).alias("controlled"),
        )
    )


def with_period_control(headers: DataFrame, companies: DataFrame) -> DataFrame:
    """Return deduplicated headers with their dates, ``period`` and :func:`period_control`."""
    documents = deduplicate_headers(
        headers, "posting_date", "entered_at", posting_period().alias("period")
    )
    return documents.join(period_control(companies), PERIOD_KEY, "left")


def lock_decisions(headers: DataFrame, companies: DataFrame) -> DataFrame:
    """Classify each document as ``accepted``, ``locked`` (entered too late) or ``no_period``."""
    is_late = F.col("entered_at") >= F.col("locked_at")
    status = F.when(F.isnull("controlled"), "no_period").when(is_late, "locked")
    return with_period_control(headers, companies).select(
        *DOCUMENT_KEY,
        "period",
        status.otherwise("accepted").alias("status"),
        F.when(is_late, F.datediff("entered_at", "locked_at")).alias("days_after_lock"),
    )


def period_status(
    headers: DataFrame, lines: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each period's lock status and its total, unbalanced and late document counts."""
    status = (
        F.when(F.count("controlled") == 0, "no_period")
        .when(F.count("locked_at") == 0, "open")
        .otherwise("locked")
    )
    return (
        with_period_control(headers, companies)
        .join(document_imbalances(lines).filter("imbalance != 0"), DOCUMENT_KEY, "left")
        .groupBy(PERIOD_KEY)
        .agg(
            status.alias("status"),
            F.count("*").alias("documents"),
            F.count("imbalance").alias("unbalanced_documents"),
            F.count_if(F.col("entered_at") >= F.col("locked_at")).alias(
                "late_documents"
            ),
            F.max("entered_at").cast("date").alias("last_entry_date"),
        )
    )


def lock_periods(
    companies: DataFrame,
    closing_companies: DataFrame,
    year: int,
    periods: Sequence[int],
) -> DataFrame:
    """Return the period control after ``closing_companies`` lock ``periods`` and open the next.

    New locks use the current time in the session time zone; existing locks keep their timestamp.
    If the next period was locked, ``lifted_lock`` records the time of that lock. Other companies'
    periods are unchanged.
    """
    changes = [(year, period, True) for period in periods]
    changes.append((*next_period(year, max(periods)), False))
    entries = F.array(
        [F.struct([F.lit(value) for value in change]) for change in changes]
    )
    updates = closing_companies.select(
        "company", F.inline(entries).alias("fiscal_year", "period", "lock")
    )
    return (
        period_control(companies)
        .join(updates, PERIOD_KEY, "full")
        .select(
            *PERIOD_KEY,
            F.when(F.isnull("lock"), F.col("locked_at"))
            .when(F.col("lock"), F.coalesce("locked_at", F.localtimestamp()))
            .alias("locked_at"),
            F.when(~F.col("lock"), F.col("locked_at")).alias("lifted_lock"),
        )
    )
