"""Period-end and year-end close jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import CLOSING_YEAR, RETAINED_EARNINGS_ACCOUNT
from ledgerclose.functions.fiscal import (
    LAST_PERIOD,
    LAST_SPECIAL_PERIOD,
    validate_period,
    validate_year,
    period_end,
)
from ledgerclose.functions.money import split_debit_credit
from ledgerclose.operators.closing.entries import (
    POSTING_RULES,
    entry_lines,
    validate_entries,
)
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.operators.ledger import trial_balance
from ledgerclose.operators.ledger.balances import (
    ACCOUNT_KEY,
    ACTUAL,
    closing_balances,
    filter_by_year,
)
from ledgerclose.operators.ledger.carry_forward import build_closing_worksheet
from ledgerclose.operators.ledger.statements import (
    compute_company_results,
    build_statement_lines,
)
from ledgerclose.operators.subledger.balances import compute_opening_balances
from ledgerclose.plans.checklist import StepRunner
from ledgerclose.plans.locks import write_period_locks
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import resolve_output_folder
from ledgerclose.sources.master_data import MasterData


def period_close_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CLOSING_YEAR,
    period: int = LAST_PERIOD,
) -> DataFrame:
    """Post the year's prepared entries, build statements and lock the companies that balance.

    An entry is valid if it has postings, uses only its company's chart of accounts, and balances.
    Writes all ``entries`` with their validation errors, the rejected ones as ``quarantine``, the
    adjusted ``trial_balance``, the ``statements``, the new ``period_control`` and the ``summary``
    per company. Returns the summary.
    """
    validate_year(year)
    validate_period(period)
    books = Books(spark, data_dir)
    master = books.master()
    runner = StepRunner(
        resolve_output_folder(spark, output, "period_close_run"),
        year=year,
        period=period,
        tables=books.fingerprint(
            "period_balances", "closing_entries", "companies", "accounts"
        ),
    )

    prepared_entries = filter_by_year(books["closing_entries"], year)
    validated = validate_entries(prepared_entries, master, POSTING_RULES)
    entries = runner.step(
        "entries", validated.select(*prepared_entries.columns, "faults", "valid")
    )

    unadjusted = master.with_company(
        closing_balances(books["period_balances"], year, period)
    )
    balances, _ = runner.steps(
        trial_balance=trial_balance.build_adjusted_trial_balance(
            unadjusted, entry_lines(entries.filter("valid"))
        ),
        quarantine=entries.filter("not valid").drop("valid"),
    )
    summary, _ = runner.steps(
        summary=_build_period_summary(entries, balances, master),
        statements=build_statement_lines(balances, master),
    )
    write_period_locks(runner, master, summary.filter("locked"), year, [period])
    return summary


def year_end_close(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CLOSING_YEAR,
    retained_earnings: str = RETAINED_EARNINGS_ACCOUNT,
) -> DataFrame:
    """Transfer net income to retained earnings, open the next year and lock the closed one.

    Writes the ``worksheet``, the ``closing_entries``, the next year's ``ledger_openings`` and
    ``party_openings``, and finally the new ``period_control``. Companies that do not balance are
    closed as is and reported in ``unbalanced_companies``. Returns the worksheet.
    """
    validate_year(year)
    books = Books(spark, data_dir)
    master = books.master()
    runner = StepRunner(
        resolve_output_folder(spark, output, "year_end_close"),
        year=year,
        retained_earnings=retained_earnings,
        tables=books.fingerprint(
            "period_balances", "subledger_items", "companies", "accounts"
        ),
    )

    balances = closing_balances(books["period_balances"], year)
    worksheet, _ = runner.steps(
        worksheet=build_closing_worksheet(balances, master, retained_earnings),
        party_openings=master.with_company(
            compute_opening_balances(books["subledger_items"], year + 1)
        ),
    )
    balance_checks = trial_balance.check_balance(
        worksheet.withColumns(split_debit_credit("pre_close")), ["company"]
    )
    runner.steps(
        closing_entries=worksheet.filter("closing_posting != 0")
        .withColumns(
            {
                "entry_date": F.lit(period_end(year)),
                **split_debit_credit("closing_posting"),
            }
        )
        .select(
            *ACCOUNT_KEY,
            F.lit(year).alias("fiscal_year"),
            "entry_date",
            "debit",
            "credit",
        ),
        ledger_openings=worksheet.select(
            *ACCOUNT_KEY,
            F.lit(year + 1).alias("fiscal_year"),
            F.lit(ACTUAL).alias("record_type"),
            F.col("next_opening").alias("opening"),
        ),
        unbalanced_companies=balance_checks.filter("not balanced").drop("balanced"),
    )
    write_period_locks(
        runner, master, master.companies, year, range(1, LAST_SPECIAL_PERIOD + 1)
    )
    return worksheet


def _build_period_summary(
    entries: DataFrame, balances: DataFrame, master: MasterData
) -> DataFrame:
    entry_counts = (
        union_tables(
            master.companies.select("company"), entries.select("company", "valid")
        )
        .groupBy("company")
        .agg(
            F.count_if("valid").alias("accepted_entries"),
            F.count_if(~F.col("valid")).alias("rejected_entries"),
        )
    )
    results = compute_company_results(balances, master).withColumnRenamed(
        "balanced", "locked"
    )
    return entry_counts.join(results, "company")
