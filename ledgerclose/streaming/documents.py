"""Streaming completeness checks and posting activity metrics for journal documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.functions.money import TOTAL, or_zero, signed, total
from ledgerclose.functions.rules import first_failed_rule
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import resolve_output_folder
from ledgerclose.sources.keyed_table import KeyedTable
from ledgerclose.sources.schemas import DOCUMENT_KEY, LINE_KEY
from ledgerclose.streaming.runner import (
    CATCH_UP,
    IngestOptions,
    drain_batch,
    deduplicate_stream,
    upsert_stream,
)

EXCEPTIONS_SCHEMA = f"""
    company string, document string, fiscal_year int, line_count bigint, imbalance {TOTAL},
    status string
"""
INCOMPLETE_CONDITIONS = {
    "no_header": "not has_header",
    "no_lines": "line_count = 0",
    "line_gap": "last_line != line_count",
    "unbalanced": "imbalance != 0",
}

# In double-entry bookkeeping, every document has at least these lines.
LEADING_LINES = (1, 2)

# Storing the leading lines' amounts grows per-document state by up to this factor, so the state is
# spread across more tasks.
STATE_TASK_FACTOR = 1.25

DAY_KEY = ["company", "entry_day"]
_ACTIVITY_FIELDS_DDL = """
    company string, entry_day date, documents bigint, backdated_documents bigint, max_lag_days int
"""
USER_ACTIVITY_SCHEMA = f"{_ACTIVITY_FIELDS_DDL}, entered_by string"
DAILY_ACTIVITY_SCHEMA = f"{_ACTIVITY_FIELDS_DDL}, user_count bigint"


def stream_document_completeness(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    intake: IngestOptions = CATCH_UP,
) -> DataFrame:
    """Maintain the ``exceptions`` table of documents that are currently incomplete or unbalanced.

    Headers are unioned with lines as rows with a null ``line_no``, so both streams share one
    aggregation state and need no join. The state tracks the header and each of the
    ``LEADING_LINES`` separately, so their duplicates have no effect and they are shuffled only
    once. Only the remaining lines need to be deduplicated before the aggregation.
    """
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "stream_document_completeness")
    lines = books.stream("journal_lines", intake.files_per_batch)
    headers = books.stream("journal_headers", intake.files_per_batch)
    amounts = lines.select(*LINE_KEY, signed().alias("amount"))
    records = union_tables(amounts, headers.select(DOCUMENT_KEY))

    line_no = F.col("line_no")
    is_extra_line = line_no.isNotNull() & ~line_no.isin(*LEADING_LINES)
    header, *leading = map(_first_amount, (None, *LEADING_LINES))
    line_count = F.count_if(is_extra_line) + sum(
        amount.isNotNull().cast("int") for amount in leading
    )
    imbalance = total(F.when(is_extra_line, F.col("amount"))) + sum(
        map(or_zero, (header, *leading))
    )
    documents = (
        union_tables(
            records.filter(~is_extra_line),
            deduplicate_stream(amounts.filter(is_extra_line), LINE_KEY),
        )
        .groupBy(DOCUMENT_KEY)
        .agg(
            header.isNotNull().alias("has_header"),
            line_count.alias("line_count"),
            # Treat a line number below 1 as a gap, regardless of the line count.
            F.max(F.when(line_no < 1, float("inf")).otherwise(line_no)).alias(
                "last_line"
            ),
            imbalance.cast(TOTAL).alias("imbalance"),
        )
        .withColumn("status", first_failed_rule(INCOMPLETE_CONDITIONS))
    )
    table = KeyedTable(folder / "exceptions", EXCEPTIONS_SCHEMA, DOCUMENT_KEY)
    return upsert_stream(
        documents,
        table,
        folder,
        intake,
        delete_where=F.isnull("status"),
        task_factor=STATE_TASK_FACTOR,
    )


def stream_posting_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    intake: IngestOptions = CATCH_UP,
) -> DataFrame:
    """Maintain the ``days`` table of total and backdated document counts per company and entry day.

    The stream aggregates per user into ``user_days``, then rolls up the days affected by each
    micro-batch. This gives exact distinct user counts without a growing set of users in the state.
    """
    folder = resolve_output_folder(spark, output, "stream_posting_activity")
    user_days = KeyedTable(
        folder / "user_days", USER_ACTIVITY_SCHEMA, [*DAY_KEY, "entered_by"]
    )
    headers = (
        Books(spark, data_dir)
        .stream("journal_headers", intake.files_per_batch)
        .selectExpr(
            *DOCUMENT_KEY, "posting_date", "date(entered_at) as entry_day", "entered_by"
        )
    )
    user_activity = (
        deduplicate_stream(headers, DOCUMENT_KEY)
        .groupBy(*DAY_KEY, "entered_by")
        .agg(
            F.count("*").alias("documents"),
            F.expr(
                "count_if(posting_date < trunc(entry_day, 'month')) as backdated_documents"
            ),
            F.max(F.datediff("entry_day", "posting_date")).alias("max_lag_days"),
        )
    )

    def roll_up_affected_days(batch: DataFrame, batch_id: int) -> DataFrame:
        if user_days.has(batch_id):
            drain_batch(batch)
        user_days.merge(batch_id, batch)
        return (
            user_days.read()
            .join(user_days.merged_rows(batch_id), DAY_KEY, "left_semi")
            .groupBy(DAY_KEY)
            .agg(
                F.sum("documents").alias("documents"),
                F.sum("backdated_documents").alias("backdated_documents"),
                F.max("max_lag_days").alias("max_lag_days"),
                F.count("entered_by").alias("user_count"),
            )
        )

    days = KeyedTable(folder / "days", DAILY_ACTIVITY_SCHEMA, DAY_KEY)
    return upsert_stream(user_activity, days, folder, intake, roll_up_affected_days)


def _first_amount(line_no: int | None) -> Column:
    """Return an aggregate for the first amount received for a line, or null until it arrives."""
    amount = F.when(F.col("line_no").eqNullSafe(line_no), or_zero("amount"))
    return F.first(amount, ignorenulls=True)
