"""Dataset exports for the close file, consolidation and dashboards."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import CLOSING_YEAR
from ledgerclose.functions.fiscal import LAST_PERIOD
from ledgerclose.functions.money import TOTAL, or_zero, totals
from ledgerclose.operators.closing.reports import closing_entry_lines
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.operators.journal import chart_balance
from ledgerclose.operators.journal.periods import PERIOD_KEY
from ledgerclose.operators.journal.reports import trial_balance_by_chart
from ledgerclose.operators.ledger.balances import (
    ACTUAL,
    PLAN,
    compare_actual_to_plan,
    balance_through,
    filter_by_year,
    row_sum,
)
from ledgerclose.plans.control_totals import require_equal_totals
from ledgerclose.session import run_concurrently
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)
from ledgerclose.sources.master_data import UNASSIGNED, MasterData
from ledgerclose.sources.schemas import PERIOD_COLUMNS

MANIFEST_KEY = ["dataset", "company"]


def write_close_package(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CLOSING_YEAR,
    file_format: str = "parquet",
) -> DataFrame:
    """Write a year's ``trial_balance``, ``closing_entries`` and ``summary`` for the close file.

    Closing entries are listed but not applied. The returned summary is computed from the written
    trial balance, so it reflects the output files and the journal is scanned only once.
    """
    folder = resolve_output_folder(spark, output, "write_close_package")
    write = partial(folder.write, file_format=file_format)
    chart_trial_balance = trial_balance_by_chart(spark, data_dir, year).select(
        "company",
        "account",
        "account_name",
        "statement_group",
        *chart_balance.AMOUNT_COLUMNS,
        "currency",
    )
    trial_balance, _ = run_concurrently(
        spark,
        partial(write, "trial_balance", chart_trial_balance),
        partial(write, "closing_entries", closing_entry_lines(spark, data_dir, year)),
    )
    companies = Books(spark, data_dir)["companies"]
    return write("summary", chart_balance.summary(trial_balance, companies))


def year_end_package(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CLOSING_YEAR,
) -> DataFrame:
    """Extract a fiscal year's posting data for consolidation, and return its ``manifest``.

    All four datasets are partitioned by company. The manifest holds row counts and control totals
    computed from the written files. It is written last, and only if they match the source; a
    missing or empty manifest indicates an incomplete package.
    """
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "year_end_package")
    datasets = {
        "journal_headers": filter_by_year(books["journal_headers"], year).distinct(),
        "journal_lines": filter_by_year(books["journal_lines"], year).distinct(),
        "subledger_items": filter_by_year(books["subledger_items"], year),
        "period_balances": filter_by_year(books["period_balances"], year),
    }
    expected = _build_manifest(datasets)
    if folder.has("manifest"):
        folder.write("manifest", expected.limit(0))

    def write_by_company(name: str) -> DataFrame:
        # Rebalance to avoid small files while still splitting skewed companies across tasks.
        return folder.write(
            name, datasets[name].hint("rebalance", "company"), ["company"]
        )

    written_dfs = run_concurrently(
        spark, *(partial(write_by_company, name) for name in datasets)
    )
    manifest = materialize(_build_manifest(dict(zip(datasets, written_dfs))))
    require_equal_totals(expected, manifest, MANIFEST_KEY)
    return folder.write("manifest", manifest)


def reporting_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Publish the dashboard tables for one fiscal year or for all years.

    Writes ``balances`` per account and period and their ``summary`` by statement group, both
    partitioned by year, and the dimensions ``accounts`` and ``companies``. Refreshing one year
    leaves the other partitions untouched. The data is staged first; if its totals do not match the
    ledger, the job fails and the existing model is unchanged. Returns the summary.
    """
    books = Books(spark, data_dir)
    master = books.master()
    folder = resolve_output_folder(spark, output, "reporting_model_refresh")
    ledger = master.with_company(filter_by_year(books["period_balances"], year))

    def publish(name: str, df: DataFrame) -> DataFrame:
        if year is None:
            return folder.write(name, df, ["fiscal_year"])
        written_df = folder.write(f"{name}/fiscal_year={year}", df.drop("fiscal_year"))
        return written_df.withColumn("fiscal_year", F.lit(year)).select(df.columns)

    staging = create_scratch_folder(spark)
    staged_balances = staging.write("balances", compare_actual_to_plan(ledger))
    staged_summary = staging.write(
        "summary", _aggregate_by_statement_group(staged_balances, master)
    )
    _check_against_ledger(staged_summary, ledger)

    accounts = master.charts(
        "account_name", "account_type", "statement_group", "parent_account"
    )
    companies = master.companies.drop("payment_tolerance", "period_control")
    balances, summary, _, _ = run_concurrently(
        spark,
        partial(publish, "balances", staged_balances),
        partial(publish, "summary", staged_summary),
        partial(folder.write, "accounts", accounts),
        partial(folder.write, "companies", companies),
    )
    control_columns = [*PERIOD_KEY, "actual", "plan", "closing_balance"]
    expected = union_tables(staged_balances, staged_summary)
    published = union_tables(balances, summary)
    require_equal_totals(
        expected.select(control_columns), published.select(control_columns), PERIOD_KEY
    )
    return summary


def _build_manifest(datasets: dict[str, DataFrame]) -> DataFrame:
    control_amounts = {
        "journal_headers": F.lit(None),
        "journal_lines": or_zero("local_amount"),
        "subledger_items": or_zero("local_amount"),
        "period_balances": balance_through(),
    }
    amount_dfs = [
        df.select(
            F.lit(name).alias("dataset"),
            "company",
            control_amounts[name].alias("amount"),
        )
        for name, df in datasets.items()
    ]
    return (
        union_tables(*amount_dfs)
        # An empty company code is read back as null when used as a partition value.
        .fillna("", ["company"])
        .groupBy(MANIFEST_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("amount").cast(TOTAL).alias("control_total"),
        )
    )


def _aggregate_by_statement_group(balances: DataFrame, master: MasterData) -> DataFrame:
    return (
        master.with_account(
            master.with_company(balances, "currency"), "statement_group"
        )
        .fillna(UNASSIGNED, ["statement_group"])
        .groupBy(*PERIOD_KEY, "statement_group", "currency")
        .agg(*totals("actual", "plan", "closing_balance"))
    )


def _check_against_ledger(summary: DataFrame, ledger: DataFrame) -> None:
    def when_record_type(record_type: str, amount: Column) -> Column:
        return F.when(F.col("record_type") == record_type, amount)

    keys = ["company", "fiscal_year"]
    expected = ledger.select(
        *keys,
        when_record_type(ACTUAL, row_sum(PERIOD_COLUMNS)).alias("actual"),
        when_record_type(PLAN, row_sum(PERIOD_COLUMNS)).alias("plan"),
        when_record_type(ACTUAL, balance_through()).alias("year_end"),
    )
    year_end_balance = F.when(
        F.col("period") == LAST_PERIOD, F.col("closing_balance")
    ).alias("year_end")
    require_equal_totals(
        expected, summary.select(*keys, "actual", "plan", year_end_balance), keys
    )
