"""Streaming balances and alerts computed from journal lines."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import CLOSING_YEAR
from ledgerclose.functions.fiscal import monthly_period
from ledgerclose.functions.money import (
    MONEY,
    TOTAL,
    subtract_amounts,
    signed,
    total,
    totals,
)
from ledgerclose.operators.analytics.variance import SHARE_LIMIT
from ledgerclose.operators.generic.joins import (
    join_aggregated,
    union_tables,
    null_safe_semi_join,
)
from ledgerclose.operators.journal.general_ledger import period_totals
from ledgerclose.operators.ledger.balances import (
    ACCOUNT_KEY,
    ACCOUNT_YEAR_KEY,
    PLAN,
    filter_by_year,
    row_sum,
)
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import resolve_output_folder
from ledgerclose.sources.keyed_table import KeyedTable
from ledgerclose.sources.master_data import EXPENSES
from ledgerclose.sources.schemas import DOCUMENT_KEY, LINE_KEY, PERIOD_COLUMNS
from ledgerclose.streaming.runner import (
    CATCH_UP,
    IngestOptions,
    deduplicate_stream,
    upsert_stream,
)

BALANCES_SCHEMA = f"""
    company string, account string, line_count bigint, balance {TOTAL}, balance_limit {MONEY},
    breached boolean
"""
LEDGER_SCHEMA = f"""
    company string, account string, fiscal_year int, period int, line_count bigint,
    debit {TOTAL}, credit {TOTAL}, movement {TOTAL}
"""
PERIODS_SCHEMA = "company string, document string, fiscal_year int, period int"
PENDING_LINES_SCHEMA = f"""
    company string, document string, fiscal_year int, line_no int, account string, side string,
    local_amount {MONEY}
"""
ALERTS_SCHEMA = f"""
    company string, cost_center string, actual {TOTAL}, plan {TOTAL}, overrun {TOTAL}, alert boolean
"""


def stream_balances(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    intake: IngestOptions = CATCH_UP,
) -> DataFrame:
    """Maintain the ``balances`` table and flag accounts that exceed their balance limit."""
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "stream_balances")
    lines = books.stream("journal_lines", intake.files_per_batch)
    amounts = lines.select(*LINE_KEY, "account", signed().alias("amount"))
    balances = (
        deduplicate_stream(amounts, LINE_KEY)
        .groupBy(ACCOUNT_KEY)
        .agg(F.count("*").alias("line_count"), total("amount").alias("balance"))
    )
    with_limits = books.master().with_account(balances, "balance_limit")
    flagged = with_limits.selectExpr(
        "*", "(abs(balance) > balance_limit) is true as breached"
    )
    table = KeyedTable(folder / "balances", BALANCES_SCHEMA, ACCOUNT_KEY)
    return upsert_stream(flagged, table, folder, intake)


def stream_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    intake: IngestOptions = CATCH_UP,
) -> DataFrame:
    """Post each line to the ``ledger`` table once both the line and its header have arrived.

    The ``periods`` table stores each header's period, and ``waiting`` buffers only the lines that
    have no period yet. Each micro-batch is added to the affected period totals.
    """
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "stream_ledger_upsert")
    keys = [*ACCOUNT_YEAR_KEY, "period"]
    ledger = KeyedTable(folder / "ledger", LEDGER_SCHEMA, keys)
    periods = KeyedTable(folder / "periods", PERIODS_SCHEMA, DOCUMENT_KEY)
    pending_lines = KeyedTable(folder / "waiting", PENDING_LINES_SCHEMA, LINE_KEY)
    lines = books.stream("journal_lines", intake.files_per_batch)
    headers = books.stream("journal_headers", intake.files_per_batch)
    # In the combined stream, headers are the rows with a null line_no.
    records = union_tables(
        lines.select(*LINE_KEY, "account", "side", "local_amount"),
        headers.select(*DOCUMENT_KEY, monthly_period().alias("period")),
    )

    def compute_updated_totals(batch: DataFrame, batch_id: int) -> DataFrame:
        incoming = folder.write("batch/arrived", batch)
        periods.merge(batch_id, incoming.filter("line_no is null"))
        unposted = union_tables(
            incoming.filter("line_no is not null").drop("period"),
            pending_lines.read(batch_id - 1)
            .join(incoming.filter("line_no is null"), DOCUMENT_KEY, "left_semi")
            .withColumn("waited", F.lit(True)),
        )
        enriched = folder.write("batch/placed", _with_period(unposted, periods.read()))
        pending_lines.merge(
            batch_id, enriched.filter("waited or period is null"), F.col("waited")
        )

        batch_totals = period_totals(enriched.filter("period is not null"))
        return (
            union_tables(
                null_safe_semi_join(ledger.read(), batch_totals, keys), batch_totals
            )
            .groupBy(keys)
            .agg(
                F.sum("line_count").alias("line_count"),
                *totals("debit", "credit", "movement"),
            )
        )

    deduplicated = deduplicate_stream(records, LINE_KEY)
    return upsert_stream(
        deduplicated,
        ledger,
        folder,
        intake,
        compute_updated_totals,
        output_mode="append",
    )


def stream_variance_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    intake: IngestOptions = CATCH_UP,
    year: int = CLOSING_YEAR,
    share_limit: Decimal = SHARE_LIMIT,
) -> DataFrame:
    """Maintain the ``alerts`` table, flagging cost centers whose expenses exceed the annual plan.

    An alert is raised when the overrun exceeds ``share_limit`` of the plan, and cleared if credits
    bring it back within the limit. The ``plans`` dataset is aggregated once per job start.
    """
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "stream_variance_alerts")
    keys = ["company", "cost_center"]

    def filter_expenses(df: DataFrame) -> DataFrame:
        cost_center_rows = filter_by_year(df, year).filter("cost_center is not null")
        return books.master().in_groups(cost_center_rows, EXPENSES)

    plans = folder.write(
        "plans",
        filter_expenses(books["period_balances"].filter(F.col("record_type") == PLAN))
        .groupBy(keys)
        .agg(total(row_sum(PERIOD_COLUMNS)).alias("plan")),
    )
    lines = filter_expenses(books.stream("journal_lines", intake.files_per_batch))
    amounts = lines.select(*LINE_KEY, "cost_center", signed().alias("amount"))
    actuals = (
        deduplicate_stream(amounts, LINE_KEY)
        .groupBy(keys)
        .agg(total("amount").alias("actual"))
    )

    def flag_overruns(batch: DataFrame, _: int) -> DataFrame:
        exceeds_limit = F.col("overrun") > F.abs("plan") * F.lit(share_limit)
        return (
            batch.join(plans, keys, "left")
            .withColumn("overrun", subtract_amounts("actual", "plan"))
            .withColumn("alert", exceeds_limit.eqNullSafe(True))
        )

    table = KeyedTable(folder / "alerts", ALERTS_SCHEMA, keys)
    return upsert_stream(actuals, table, folder, intake, flag_overruns)


def _with_period(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``period`` to each line, pruning the lookup by fiscal year and document number range."""
    range_columns = ("fiscal_year", "document")
    bounds = lines.agg(
        *(F.array(F.min(name), F.max(name)) for name in range_columns)
    ).first()
    for name, (lower, upper) in zip(range_columns, bounds):
        periods = periods.filter(F.col(name).between(lower, upper))
    matched_periods = periods.join(
        lines.select(DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "left_semi"
    )
    return join_aggregated(lines, matched_periods, DOCUMENT_KEY, "left")
