"""Journal posting and general ledger maintenance jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import (
    CLOSING_YEAR,
    LEDGER_COPIED_AT,
    RETAINED_EARNINGS_ACCOUNT,
)
from ledgerclose.functions.money import TOTAL, totals
from ledgerclose.operators.controls.quality import POSTED, posting_decisions
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.operators.journal import general_ledger
from ledgerclose.operators.ledger.balances import (
    ACCOUNT_KEY,
    ACCOUNT_YEAR_KEY,
    aggregate_by_account_year,
    actuals,
    row_sum,
)
from ledgerclose.operators.ledger.carry_forward import compute_carry_forward
from ledgerclose.plans.checklist import StepRunner
from ledgerclose.plans.locks import CompletedClose
from ledgerclose.session import tasks_sized_for
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import resolve_output_folder
from ledgerclose.sources.keyed_table import KeyedTable
from ledgerclose.sources.schemas import (
    AMOUNT_COLUMNS,
    DOCUMENT_KEY,
    LINE_KEY,
    PERIOD_COLUMNS,
)

_AMOUNT_FIELDS_DDL = ", ".join(f"{name} {TOTAL}" for name in AMOUNT_COLUMNS)
MERGED_LEDGER_SCHEMA = f"""
    company string, account string, fiscal_year int, merge_action string, added_lines bigint,
    {_AMOUNT_FIELDS_DDL}
"""
NEW_YEAR_LEDGER_SCHEMA = f"""
    company string, account string, cost_center string, fiscal_year int, {_AMOUNT_FIELDS_DDL},
    inserted boolean
"""


def journal_posting_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_close: str | None = None,
) -> DataFrame:
    """Validate journal documents, post the valid ones and quarantine the rest.

    Each document is posted atomically. If ``last_close`` points to the output folder of a close,
    that close's locks also apply. Writes all posting decisions to ``documents``, posted lines to
    ``lines/dataset=journal``, rejected lines and their reason to ``lines/dataset=quarantine``, and
    totals per account and period to ``balances``. Returns the posting decisions.
    """
    books = Books(spark, data_dir)
    close = CompletedClose(spark, last_close) if last_close else None
    master = close.govern(books.master()) if close else books.master()
    runner = StepRunner(
        resolve_output_folder(spark, output, "journal_posting_run"),
        last_close=close,
        tables=books.fingerprint(
            "journal_headers", "journal_lines", "companies", "accounts"
        ),
    )
    headers = books["journal_headers"]
    lines = books["journal_lines"]
    with tasks_sized_for(spark, union_tables(headers, lines).count()):
        documents = runner.step("documents", posting_decisions(headers, lines, master))
        routed_lines = _route_lines(lines, documents)
        stored_lines = runner.step(
            "lines", routed_lines, partition_by=["dataset", "fiscal_year"]
        )
    runner.step(
        "balances",
        general_ledger.period_totals(stored_lines.filter("dataset = 'journal'")),
    )
    return documents.drop("posting_date", "period")


def post_to_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the general ledger from the full journal and write ``ledger``, partitioned by year."""
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "post_to_ledger")
    ledger = general_ledger.build_ledger(
        books["journal_lines"], books["journal_headers"]
    )
    return folder.write("ledger", ledger, partition_by=["fiscal_year"])


def ledger_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copied_at: datetime = LEDGER_COPIED_AT,
) -> DataFrame:
    """Merge postings entered since ``copied_at``, including back-dated ones, into a ledger snapshot.

    The first run initializes the ``ledger`` table from the snapshot. Each merge saves its lines to
    ``merged_lines`` and records the high-water mark of entry time. Later runs anti-join against
    those lines, so out-of-order arrivals are neither missed nor double-counted. Returns the full
    ledger, with columns showing how each row differs from the snapshot.
    """
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "ledger_incremental_merge")
    ledger = KeyedTable(folder / "ledger", MERGED_LEDGER_SCHEMA, ACCOUNT_YEAR_KEY)
    if not ledger.commits:
        snapshot = aggregate_by_account_year(actuals(books["period_balances"]))
        initial_rows = snapshot.selectExpr(
            "*", "'unchanged' as merge_action", "0 as added_lines"
        )
        ledger.merge(0, initial_rows, merged_until=copied_at)
    elif ledger.commits[0]["merged_until"] != str(copied_at):
        raise ValueError(
            f"This ledger was copied at {ledger.commits[0]['merged_until']}"
        )

    version = ledger.next_version
    postings = general_ledger.postings_entered_since(
        books["journal_lines"], books["journal_headers"], copied_at
    )
    if version > 1:
        merged_lines = folder.read("merged_lines", postings.schema).filter(
            F.col("merge") < version
        )
        postings = postings.join(merged_lines, LINE_KEY, "left_anti")
    postings = folder.write(f"merged_lines/merge={version}", postings)

    max_entered_at = postings.agg(F.max("entered_at")).first()[0]
    if max_entered_at is not None:
        merged_until = max(
            max_entered_at, datetime.fromisoformat(ledger.commits[-1]["merged_until"])
        )
        ledger.merge(
            version,
            _compute_ledger_upserts(postings, ledger.read()),
            merged_until=merged_until,
        )
    return ledger.read()


def ledger_carry_forward(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CLOSING_YEAR,
    retained_earnings: str = RETAINED_EARNINGS_ACCOUNT,
) -> DataFrame:
    """Carry a year's closing balances forward into the next year's ledger, per cost centre.

    The ``ledger_<next year>`` table is initialized from the new year's existing postings. Opening
    balances are overwritten rather than accumulated, and movements are preserved, so a rerun only
    changes rows affected by late postings to the old year. Returns the new year's rows.
    """
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "ledger_carry_forward")
    keys = [*ACCOUNT_KEY, "cost_center", "fiscal_year"]
    ledger = KeyedTable(folder / f"ledger_{year + 1}", NEW_YEAR_LEDGER_SCHEMA, keys)
    balances = books["period_balances"]
    if not ledger.commits:
        initial_rows = (
            actuals(balances, year + 1).groupBy(keys).agg(*totals(*AMOUNT_COLUMNS))
        )
        ledger.merge(0, initial_rows.withColumn("inserted", F.lit(False)))

    carry_forward = compute_carry_forward(
        actuals(balances, year), books.master(), retained_earnings
    )
    changes = (
        union_tables(ledger.read(), carry_forward)
        .groupBy(keys)
        .agg(
            *totals("carried", *AMOUNT_COLUMNS),
            F.coalesce(F.max("inserted"), F.lit(True)).alias("inserted"),
        )
        .filter("opening != carried")
        .withColumn("opening", F.col("carried"))
    )
    ledger.merge(
        ledger.next_version, changes, delete_where=F.expr("inserted and opening = 0")
    )
    movement = row_sum(PERIOD_COLUMNS).alias("movement")
    return ledger.read().select(*keys, "opening", movement, "inserted")


def _route_lines(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Deduplicate lines, add a row per document with no lines, and assign each a ``dataset``."""
    reason = F.nullif("status", F.lit(POSTED)).alias("reason")
    decisions = documents.select(*DOCUMENT_KEY, "posting_date", "period", reason)
    return union_tables(
        lines.distinct().join(decisions, DOCUMENT_KEY),
        decisions.filter("reason = 'no_lines'"),
    ).withColumn(
        "dataset", F.when(F.isnull("reason"), "journal").otherwise("quarantine")
    )


def _compute_ledger_upserts(postings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that the postings update or insert, with their new totals."""
    deltas = postings.groupBy(ACCOUNT_YEAR_KEY).agg(
        F.count("*").alias("added_lines"), *general_ledger.period_movements()
    )
    in_snapshot = F.some(F.col("merge_action") != "inserted")
    return (
        union_tables(ledger.join(deltas, ACCOUNT_YEAR_KEY, "left_semi"), deltas)
        .groupBy(ACCOUNT_YEAR_KEY)
        .agg(
            F.when(in_snapshot, "updated").otherwise("inserted").alias("merge_action"),
            F.sum("added_lines").alias("added_lines"),
            *totals(*AMOUNT_COLUMNS),
        )
    )
