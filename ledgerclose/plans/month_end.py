"""End-to-end month-end close job."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import CLOSING_YEAR, LEDGER_COPIED_AT
from ledgerclose.functions.fiscal import (
    LAST_PERIOD,
    validate_period,
    validate_year,
    next_period,
    period_end,
)
from ledgerclose.functions.money import TOTAL, subtract_amounts, total, totals
from ledgerclose.operators.assets.depreciation import unusable
from ledgerclose.operators.closing import month_end as entries
from ledgerclose.operators.closing.accruals import deferred_balances
from ledgerclose.operators.closing.month_end import ClosingAccounts
from ledgerclose.operators.currency.valuation import revalue_open_items
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.operators.group.intercompany import reconcile_positions
from ledgerclose.operators.journal.general_ledger import postings_entered_since
from ledgerclose.operators.ledger import trial_balance
from ledgerclose.operators.ledger.balances import (
    ACCOUNT_KEY,
    closing_balances,
    filter_by_year,
)
from ledgerclose.operators.ledger.statements import (
    compute_company_results,
    build_statement_lines,
)
from ledgerclose.operators.purchasing.receipts import net_by_order_line
from ledgerclose.plans.checklist import StepRunner
from ledgerclose.plans.locks import CompletedClose, write_period_locks
from ledgerclose.session import run_concurrently
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import resolve_output_folder
from ledgerclose.sources.master_data import RESULT_GROUPS, MasterData
from ledgerclose.sources.schemas import SCHEMAS

INPUT_TABLES = [
    table
    for table in SCHEMAS
    if table not in ("parties", "closing_entries", "statement_items")
]

# Sources of generated entries. Valuations are recomputed each month, so they are reversed.
VALUATION_SOURCES = ("revaluation", "receipt_clearing")
POSTING_SOURCES = ("accruals", "depreciation", *VALUATION_SOURCES)

_CUMULATIVE_ADJUSTMENTS_SCHEMA = f"company string, account string, net_balance {TOTAL}"


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CLOSING_YEAR,
    period: int = LAST_PERIOD,
    copied_at: datetime = LEDGER_COPIED_AT,
    accounts: ClosingAccounts = ClosingAccounts(),
    last_close: str | None = None,
) -> DataFrame:
    """Run the month-end close, from generating the month's entries to locking the period.

    The close starts from the ledger snapshot plus the postings entered since ``copied_at``. If the
    snapshot excludes earlier closes, set ``last_close`` to the previous month's output folder to
    apply their entries, reversals and locks. Outputs are written in this order:

    1. ``unadjusted`` balances and target ``deferrals``; ``entries`` for accruals, depreciation,
       revaluation and receipt clearing; ``exceptions`` for assets and items that could not be
       valued; and the ``intercompany`` reconciliation;
    2. the ``trial_balance`` before and after the entries;
    3. ``statements``, the reporting ``extract``, the ``summary`` per company, next-day
       ``reversals`` of the valuations, and the adjustments ``carried`` forward to the next close;
    4. ``period_control``, with the period locked for every company that balances.

    Returns the summary. Exceptions and intercompany differences are counted in it but do not block
    the lock.
    """
    validate_year(year)
    validate_period(period, last=LAST_PERIOD)
    books = Books(spark, data_dir)
    previous_close = _load_previous_close(spark, last_close, output, year, period)
    runner = StepRunner(
        resolve_output_folder(spark, output, "month_end_close"),
        year=year,
        period=period,
        copied_at=copied_at,
        accounts=accounts,
        last_close=previous_close,
        tables=books.fingerprint(*INPUT_TABLES),
    )
    master = previous_close.govern(books.master()) if previous_close else books.master()
    lines = books["journal_lines"]
    headers = books["journal_headers"]
    month_end = period_end(year, period)

    prior_adjustments = (
        [previous_close.folder.read("carried", _CUMULATIVE_ADJUSTMENTS_SCHEMA)]
        if previous_close
        else []
    )
    late_postings = postings_entered_since(
        filter_by_year(lines, year), headers, copied_at
    )
    booked_amounts = union_tables(
        closing_balances(books["period_balances"], year, period),
        late_postings.filter(F.col("period") <= period).withColumnRenamed(
            "amount", "net_balance"
        ),
        *prior_adjustments,
    )
    revalued_items = revalue_open_items(
        books["subledger_items"], master.companies, books["exchange_rates"], month_end
    )
    order_lines = net_by_order_line(
        books["goods_movements"], books["supplier_invoices"], month_end
    )
    entries_by_source = {
        "depreciation": entries.depreciation(
            books["fixed_assets"], month_end, accounts
        ),
        "revaluation": entries.revaluation(revalued_items, accounts),
        "receipt_clearing": entries.receipt_clearing(order_lines, accounts),
    }

    def write_entries(source: str, df: DataFrame) -> DataFrame:
        dated_entries = master.with_company(df).withColumn(
            "entry_date", F.lit(month_end)
        )
        return runner.step(f"entries/source={source}", dated_entries).withColumn(
            "source", F.lit(source)
        )

    datasets = {
        "unadjusted": booked_amounts.groupBy(ACCOUNT_KEY).agg(*totals("net_balance")),
        "deferrals": _compute_deferrals(lines, headers, year, period, previous_close),
        "exceptions": _build_exceptions(books["fixed_assets"], revalued_items),
        "intercompany": reconcile_positions(lines, headers, master, month_end),
    }
    unadjusted, deferrals, exceptions, intercompany, *written_entries = (
        run_concurrently(
            spark,
            *(partial(runner.step, *step) for step in datasets.items()),
            *(partial(write_entries, *step) for step in entries_by_source.items()),
        )
    )
    accruals = write_entries(
        "accruals", entries.accruals(deferrals, unadjusted, accounts)
    )
    postings = union_tables(accruals, *written_entries)
    balances = runner.step(
        "trial_balance",
        master.with_company(
            trial_balance.build_adjusted_trial_balance(unadjusted, postings)
        ),
    )

    enriched_balances = master.with_account(
        balances, "account_name", "account_type", "statement_group"
    )
    reversals = entries.reversals(
        postings.filter(F.col("source").isin(*VALUATION_SOURCES))
    )
    retained_earnings = accounts.retained_earnings if period == LAST_PERIOD else None
    summary, *_ = runner.steps(
        summary=_build_summary(balances, postings, exceptions, intercompany, master),
        statements=build_statement_lines(balances, master),
        extract=master.with_company(enriched_balances, "currency").withColumns(
            {"fiscal_year": F.lit(year), "period": F.lit(period)}
        ),
        reversals=reversals,
        carried=_accumulate_adjustments(
            prior_adjustments,
            union_tables(postings, reversals),
            master,
            retained_earnings,
        ),
    )
    write_period_locks(runner, master, summary.filter("locked"), year, [period])
    return summary


def _load_previous_close(
    spark: SparkSession, path: str | None, output: str | None, year: int, period: int
) -> CompletedClose | None:
    if path is None:
        return None
    if path == output:
        raise ValueError("Each month's close needs an output folder of its own")
    previous_close = CompletedClose(spark, path)
    closed_period = int(previous_close.inputs["year"]), int(
        previous_close.inputs.get("period", LAST_PERIOD)
    )
    if not previous_close.folder.has("carried") or next_period(*closed_period) != (
        year,
        period,
    ):
        raise ValueError(
            f"{path} is not the month-end close before period {period} of {year}"
        )
    return previous_close


def _compute_deferrals(
    lines: DataFrame,
    headers: DataFrame,
    year: int,
    period: int,
    previous_close: CompletedClose | None,
) -> DataFrame:
    """Return each account's current (``deferred``) and prior-month (``before``) deferred balance."""
    month_ends = {
        "deferred": period_end(year, period),
        "before": period_end(year, period - 1),
    }
    deferrals = deferred_balances(
        lines.filter("account is not null"), headers, **month_ends
    )
    if previous_close is None:
        return deferrals
    prior_deferrals = previous_close.folder.read("deferrals", deferrals.schema)
    combined = union_tables(
        deferrals.drop("before"),
        prior_deferrals.selectExpr(*ACCOUNT_KEY, "deferred as before"),
    )
    return combined.groupBy(ACCOUNT_KEY).agg(*totals("deferred", "before"))


def _accumulate_adjustments(
    prior_adjustments: list[DataFrame],
    postings: DataFrame,
    master: MasterData,
    retained_earnings: str | None,
) -> DataFrame:
    """Sum the adjustments of all closes to date, moving P&L to ``retained_earnings`` at year end."""
    amounts = union_tables(
        *prior_adjustments,
        postings.withColumn("net_balance", subtract_amounts("debit", "credit")),
    )
    if retained_earnings:
        is_pnl = F.col("statement_group").isin(*RESULT_GROUPS)
        account = F.when(is_pnl, retained_earnings).otherwise(F.col("account"))
        amounts = master.with_account(amounts, "statement_group").withColumn(
            "account", account
        )
    return amounts.groupBy(ACCOUNT_KEY).agg(*totals("net_balance"))


def _build_exceptions(assets: DataFrame, revalued_items: DataFrame) -> DataFrame:
    return union_tables(
        unusable(assets).select("company", "reason", "asset", "area"),
        revalued_items.filter("rate_missing").selectExpr(
            "company", "'no_rate' as reason", "item_id"
        ),
    )


def _build_summary(
    balances: DataFrame,
    postings: DataFrame,
    exceptions: DataFrame,
    intercompany: DataFrame,
    master: MasterData,
) -> DataFrame:
    """Summarize posted amounts by source, issue counts, results and lock status per company."""
    mismatches = intercompany.filter("status != 'matched'").selectExpr(
        "explode(array(company_a, company_b)) as company", "status"
    )
    source_totals = [
        total(F.when(F.col("source") == source, F.col("debit"))).alias(source)
        for source in POSTING_SOURCES
    ]
    activity = (
        union_tables(
            master.companies.select("company"), postings, exceptions, mismatches
        )
        .groupBy("company")
        .agg(
            *source_totals,
            F.count("reason").alias("exceptions"),
            F.count("status").alias("intercompany_differences"),
        )
    )
    results = compute_company_results(balances, master).withColumnRenamed(
        "balanced", "locked"
    )
    return activity.join(results, "company")
