"""Multi-month posting and close cycle on a persistent ledger store."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import CLOSING_YEAR
from ledgerclose.functions.fiscal import month_end_of, period_end
from ledgerclose.functions.money import (
    TOTAL,
    array_total,
    split_debit_credit,
    or_zero,
    signed,
    total,
    totals,
)
from ledgerclose.operators.closing.entries import entry_lines
from ledgerclose.operators.generic.joins import union_tables, null_safe_semi_join
from ledgerclose.operators.journal.postings import get_document_lines
from ledgerclose.operators.ledger.balances import ACCOUNT_KEY
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import Folder, resolve_output_folder
from ledgerclose.sources.keyed_table import KeyedTable
from ledgerclose.sources.schemas import DOCUMENT_KEY, LINE_KEY

LAST_QUARTER_MONTH_ENDS = tuple(
    period_end(CLOSING_YEAR, period) for period in (10, 11, 12)
)

# By default, a month closes at 00:00 on this day of the following month.
CLOSING_DAY = 10

# Closing step that posts accruals, which are reversed in the following month.
ACCRUAL_STEP = 2

MONTH_KEY = [*ACCOUNT_KEY, "month_end"]
MEASURE_COLUMNS = ("posted", "rejected", "adjustments", "reversals")
_BOOKED_AMOUNT_EXPR = "posted + adjustments + reversals"


def posting_and_close_cycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: Sequence[date] = LAST_QUARTER_MONTH_ENDS,
    closing_times: Sequence[datetime] = (),
    reversed_steps: Sequence[int] = (ACCRUAL_STEP,),
) -> DataFrame:
    """Post and close each month in order, applying each period lock to subsequent postings.

    State is persisted in ``output``, and later calls resume from it. Documents entered before each
    month's closing time are posted, or rejected if their month is locked. The close then posts the
    month's balanced entries, reverses those of ``reversed_steps`` in the next month, writes the
    trial balance and locks that month and all earlier ones. A final run posts the remaining
    documents. Returns the measures per account for ``months`` and the following month, omitting
    all-zero rows.
    """
    month_ends = [month_end_of(day) for day in months]
    close_timestamps = list(closing_times) or [
        datetime.combine(day + timedelta(CLOSING_DAY), datetime.min.time())
        for day in month_ends
    ]
    is_ascending = month_ends == sorted(set(month_ends)) and close_timestamps == sorted(
        close_timestamps
    )
    if not month_ends or len(close_timestamps) != len(month_ends) or not is_ascending:
        raise ValueError(
            "Expected rising months, and either no closing times or one for each"
        )
    source = Books(spark, data_dir)
    store = LedgerStore(resolve_output_folder(spark, output, "posting_and_close_cycle"))

    # The first run has no lower bound on entry time, so it also picks up late-arriving rows.
    since = None
    for month_end, closed_at in zip(month_ends, close_timestamps):
        if not store.has_closed(month_end):
            store.post(source, since, closed_at)
            store.close(source["closing_entries"], month_end, closed_at, reversed_steps)
            since = closed_at
    store.post(source, since, None)
    return store.report([*month_ends, month_end_of(month_ends[-1] + timedelta(1))])


class LedgerStore:
    """Store for ``postings`` (journal and quarantine), monthly ``balances`` and ``trial_balances``.

    Each posting run or close writes its lines and then commits the balances. The lines become
    visible only after that commit, which for a close also locks the period, so an interrupted run
    is safe to retry.
    """

    _LINES = f"""
        company string, account string, month_end date, figure string, amount {TOTAL},
        reason string, document string, fiscal_year int, entry_id bigint, line_no int,
        entered_at timestamp_ntz, run int, dataset string
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        measure_fields = ", ".join(f"{name} {TOTAL}" for name in MEASURE_COLUMNS)
        schema = f"company string, account string, month_end date, {measure_fields}"
        self.balances = KeyedTable(folder / "balances", schema, MONTH_KEY)

    @property
    def closed_months(self) -> list[date]:
        return [
            date.fromisoformat(commit["locks"])
            for commit in self.balances.commits
            if "locks" in commit
        ]

    def has_closed(self, month_end: date) -> bool:
        closed = self.closed_months
        if month_end not in closed and closed and month_end < closed[-1]:
            raise ValueError(f"{month_end} was locked by the close of {closed[-1]}")
        return month_end in closed

    def journal(self) -> DataFrame:
        return self._lines().filter("dataset = 'journal'").drop("dataset", "reason")

    def quarantine(self) -> DataFrame:
        return self._lines().filter("dataset = 'quarantine'").drop("dataset", "figure")

    def post(
        self, source: Books, since: datetime | None, until: datetime | None
    ) -> None:
        """Post or reject the unprocessed lines entered in the interval ``[since, until)``."""
        run_fingerprint = [
            str(until),
            *source.fingerprint("journal_headers", "journal_lines"),
        ]
        if (
            self.balances.commits
            and self.balances.commits[-1].get("posts") == run_fingerprint
        ):
            return
        in_interval = _entered_at_filter(">=", since) & _entered_at_filter("<", until)
        headers = source["journal_headers"].filter(in_interval)
        dated_headers = headers.selectExpr(
            *DOCUMENT_KEY, "entered_at", "last_day(posting_date) as month_end"
        )
        lines = get_document_lines(
            dated_headers, source["journal_lines"], "account", signed().alias("amount")
        )
        if self.balances.commits:
            lines = lines.join(self._lines().filter(in_interval), LINE_KEY, "left_anti")
        is_locked = F.col("month_end") <= F.lit(max(self.closed_months, default=None))
        status_columns = {
            "figure": F.when(is_locked, "rejected").otherwise("posted"),
            "reason": F.when(is_locked, "period_locked"),
        }
        self._commit(
            self._write_lines(lines.withColumns(status_columns)), posts=run_fingerprint
        )

    def close(
        self,
        entries: DataFrame,
        month_end: date,
        closed_at: datetime,
        reversed_steps: Sequence[int],
    ) -> None:
        def select_lines(condition: Column) -> DataFrame:
            month_lines = entry_lines(entries.filter(condition)).filter(
                F.col("entry_date") == month_end
            )
            amount = (or_zero("debit") - or_zero("credit")).alias("amount")
            month_end_col = F.col("entry_date").alias("month_end")
            return month_lines.select(
                *ACCOUNT_KEY, month_end_col, "entry_id", "line_no", amount
            )

        is_balanced = array_total("postings.debit") == array_total("postings.credit")
        reversal_columns = {
            "figure": F.lit("reversals"),
            "amount": -F.col("amount"),
            "month_end": F.last_day(F.date_add("month_end", 1)),
        }
        deltas = self._write_lines(
            union_tables(
                select_lines(is_balanced).withColumn("figure", F.lit("adjustments")),
                select_lines(
                    is_balanced & F.col("step").isin(list(reversed_steps))
                ).withColumns(reversal_columns),
                select_lines(~is_balanced).withColumn("reason", F.lit("unbalanced")),
            )
        )
        trial_balance = (
            union_tables(self.balances.read(), deltas)
            .filter(F.col("month_end") <= month_end)
            .groupBy(ACCOUNT_KEY)
            .agg(total(F.expr(_BOOKED_AMOUNT_EXPR)).alias("net_balance"))
            .withColumns(split_debit_credit("net_balance"))
        )
        self._folder.write(f"trial_balances/month_end={month_end}", trial_balance)
        self._commit(deltas, locks=month_end, locked_at=closed_at)

    def report(self, month_ends: Sequence[date]) -> DataFrame:
        def sum_for_month(name: str) -> Column:
            return total(F.expr(f"if(month_end = shown, {name}, null)")).alias(name)

        return (
            self.balances.read()
            .withColumn("shown", F.explode(F.lit(list(month_ends))))
            .filter("month_end <= shown")
            .groupBy(*ACCOUNT_KEY, "shown")
            .agg(
                *map(sum_for_month, MEASURE_COLUMNS),
                total(F.expr(_BOOKED_AMOUNT_EXPR)).alias("balance"),
            )
            .filter(
                " or ".join(f"{name} != 0" for name in (*MEASURE_COLUMNS, "balance"))
            )
            .withColumnRenamed("shown", "month_end")
        )

    def _lines(self) -> DataFrame:
        stored_lines = self._folder.read("postings", self._LINES)
        return stored_lines.filter(F.col("run") < self.balances.next_version)

    def _write_lines(self, lines: DataFrame) -> DataFrame:
        """Write the next run's lines and return the balance deltas per account and month."""
        dataset = F.when(F.isnull("reason"), "journal").otherwise("quarantine")
        typed_lines = lines.withColumns(
            {"amount": F.col("amount").cast(TOTAL), "dataset": dataset}
        )
        run_id = self.balances.next_version
        stored_lines = self._folder.write(
            f"postings/run={run_id}", typed_lines, partition_by=["dataset"]
        )
        return stored_lines.groupBy(MONTH_KEY).agg(
            *(
                total(F.expr(f"if(figure = '{name}', amount, null)")).alias(name)
                for name in MEASURE_COLUMNS
            )
        )

    def _commit(self, deltas: DataFrame, **metadata: object) -> None:
        current_balances = null_safe_semi_join(self.balances.read(), deltas, MONTH_KEY)
        updated_balances = (
            union_tables(current_balances, deltas)
            .groupBy(MONTH_KEY)
            .agg(*totals(*MEASURE_COLUMNS))
        )
        self.balances.merge(self.balances.next_version, updated_balances, **metadata)


def _entered_at_filter(comparison: str, timestamp: datetime | None) -> Column:
    return F.expr(
        f"entered_at {comparison} timestamp_ntz '{timestamp}'" if timestamp else "true"
    )
