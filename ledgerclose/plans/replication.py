"""Incremental replication of the journal to a reporting store."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import CLOSING_YEAR
from ledgerclose.functions.fiscal import period_start
from ledgerclose.functions.money import or_zero, integer_divide, debit_credit_totals
from ledgerclose.operators.journal.postings import (
    SKEW_THRESHOLD_LINES,
    get_document_lines,
)
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import Folder, materialize, resolve_output_folder
from ledgerclose.sources.keyed_table import KeyedTable
from ledgerclose.sources.schemas import DOCUMENT_KEY, LINE_KEY, SCHEMAS

YEARLY_BOUNDARIES = (period_start(CLOSING_YEAR), period_start(CLOSING_YEAR + 1))

# Identifies the copy of a document written by a given run.
REPLICA_KEY = [*DOCUMENT_KEY, "run"]

# Count a document's line numbers in buckets of this size to keep each collect_set small.
DOCUMENT_NUMBERS_PER_BLOCK = 1000

# The entry dates covered by a load: start inclusive, end exclusive.
DateRange = tuple[date, date]


def journal_replication(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    borders: Sequence[date] = YEARLY_BOUNDARIES,
    overlap_days: int = 7,
) -> DataFrame:
    """Replicate the journal in overlapping loads, keeping one copy of each document and its lines.

    Each entry date in ``borders`` ends one load, and a final open-ended load covers the rest. Each
    load starts ``overlap_days`` early. Completed loads are skipped. Whenever the journal changes,
    an incremental load copies only the documents that are new or have new lines, regardless of
    entry date. Lines without a header stay in ``orphan_lines`` until they are replicated.
    Returns the replicated documents with their totals.
    """
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "journal_replication")
    replica = JournalReplica(folder)
    fingerprint = books.fingerprint("journal_headers", "journal_lines")
    start_dates = [
        boundary - timedelta(days=overlap_days) for boundary in sorted(borders)
    ]
    *bounded_ranges, open_range = zip(
        [date.min, *start_dates], [*sorted(borders), date.max]
    )
    pending = [
        date_range
        for date_range in bounded_ranges
        if not replica.has_loaded(date_range)
    ]
    if pending or not replica.has_loaded(open_range, fingerprint):
        replica.load(
            books["journal_headers"],
            books["journal_lines"],
            [*pending, open_range],
            fingerprint,
        )
    folder.write("orphan_lines", replica.orphans())
    return replica.documents()


class JournalReplica:
    """A journal replica stored as a ``headers`` table and ``lines`` partitioned by run.

    Each header references the latest run that loaded its document, and only that run's lines are
    current. Reloading a document therefore replaces its header and lines in a single commit.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        metadata_fields = "first_load int, last_load int, run int, line_count bigint"
        self.headers = KeyedTable(
            folder / "headers",
            f"{SCHEMAS['journal_headers']}, {metadata_fields}",
            DOCUMENT_KEY,
        )

    def has_loaded(
        self, date_range: DateRange, source: list[str] | None = None
    ) -> bool:
        """Return whether a date range was loaded, matching the ``source`` fingerprint if given."""
        return any(
            commit["span"] == [str(day) for day in date_range]
            and source in (None, commit["source"])
            for commit in self.headers.commits
        )

    def load(
        self,
        headers: DataFrame,
        lines: DataFrame,
        date_ranges: Sequence[DateRange],
        source: list[str],
    ) -> None:
        """Commit one load per date range with its row counts, copying lines once for all loads."""
        run_id = len(self.headers.commits) + 1
        loads = dict(enumerate(date_ranges, run_id))
        candidates = materialize(self._due_documents(headers, lines, loads))
        pending = candidates.filter("size(loads) > 0")
        skewed = candidates.filter("crowded")
        pending_keys = pending.select(
            *DOCUMENT_KEY, F.isnull("entered_at").cast("int").alias("orphaned")
        )
        pending_lines = get_document_lines(
            pending_keys, lines, *lines.drop(*LINE_KEY).columns, crowded=skewed
        )
        self._folder.write(
            f"lines/run={run_id}", pending_lines, partition_by=["orphaned"]
        )

        pending_headers = pending.filter("entered_at is not null").withColumn(
            "run", F.lit(run_id)
        )
        for load_id, date_range in loads.items():
            batch = pending_headers.filter(F.array_contains("loads", load_id))
            counts = batch.agg(
                F.count("*").alias("header_rows"),
                or_zero(F.sum("line_count")).alias("line_rows"),
            )
            metadata = {
                "run": run_id,
                "span": date_range,
                "source": source,
                **counts.first().asDict(),
            }
            self.headers.merge(
                load_id, batch.withColumn("last_load", F.lit(load_id)), **metadata
            )

    def lines(self) -> DataFrame:
        current_lines = self._all_copies().join(
            self.headers.read(), REPLICA_KEY, "left_semi"
        )
        return current_lines.drop("run", "orphaned")

    def orphans(self) -> DataFrame:
        """Return the lines that had no header in the latest run."""
        latest_lines = self._all_copies().filter(
            F.col("run") == self.headers.commits[-1]["run"]
        )
        return latest_lines.filter("orphaned = 1").drop("run", "orphaned")

    def documents(self) -> DataFrame:
        grouped_lines = self._all_copies().groupBy(REPLICA_KEY)
        return (
            self.headers.read()
            .drop("line_count")
            .join(
                grouped_lines.agg(
                    F.count("*").alias("line_count"), *debit_credit_totals()
                ),
                REPLICA_KEY,
                "left",
            )
            .select(
                *DOCUMENT_KEY,
                "posting_date",
                "first_load",
                "last_load",
                *(
                    or_zero(name).alias(name)
                    for name in ("line_count", "debit", "credit")
                ),
            )
        )

    def _due_documents(
        self, headers: DataFrame, lines: DataFrame, loads: dict[int, DateRange]
    ) -> DataFrame:
        """Return the documents to copy and their ``loads``, reading only the keys of the lines.

        A new date range loads all its documents. The last load also includes any other document
        that is missing from the replica or whose line count differs. Skewed (``crowded``) documents
        are returned even if no load includes them, so their lines are never sent to a single task.
        """
        replicated = self.headers.read().selectExpr(
            *DOCUMENT_KEY, "first_load", "line_count as held"
        )
        range_load_ids = [
            F.when(
                _entered_between(*date_range) & F.lit(not self.has_loaded(date_range)),
                load_id,
            )
            for load_id, date_range in loads.items()
        ]
        is_stale = F.coalesce(*range_load_ids).isNull() & ~F.col("held").eqNullSafe(
            F.col("line_count")
        )
        return (
            headers.distinct()
            .join(_count_distinct_lines(lines), DOCUMENT_KEY, "full")
            .fillna(0, ["line_count"])
            .join(replicated, DOCUMENT_KEY, "left")
            .withColumn(
                "loads",
                F.array_compact(F.array(*range_load_ids, F.when(is_stale, max(loads)))),
            )
            .filter("size(loads) > 0 or crowded")
            .withColumn("first_load", F.coalesce("first_load", F.get("loads", 0)))
        )

    def _all_copies(self) -> DataFrame:
        return self._folder.read(
            "lines", f"{SCHEMAS['journal_lines']}, run int, orphaned int"
        )


def _count_distinct_lines(lines: DataFrame) -> DataFrame:
    """Count distinct line numbers per document and flag skewed documents as ``crowded``."""
    return (
        lines.groupBy(
            *DOCUMENT_KEY, integer_divide(F.col("line_no"), DOCUMENT_NUMBERS_PER_BLOCK)
        )
        .agg(
            F.size(F.collect_set("line_no")).alias("numbers"),
            F.count("*").alias("deliveries"),
        )
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.sum("numbers").alias("line_count"),
            (F.sum("deliveries") > SKEW_THRESHOLD_LINES).alias("crowded"),
        )
    )


def _entered_between(start: date, end: date) -> Column:
    return F.expr(
        f"date(entered_at) >= date '{start}' and date(entered_at) < date '{end}'"
    )
