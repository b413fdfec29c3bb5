"""Readiness checks for the fiscal year-end close."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerclose.defaults import CLOSING_YEAR
from ledgerclose.functions.fiscal import (
    LAST_PERIOD,
    validate_year,
    period_end,
    period_start,
)
from ledgerclose.functions.money import (
    CREDIT,
    DEBIT,
    SIDES,
    TOTAL,
    subtract_amounts,
    signed,
    totals,
)
from ledgerclose.operators.assets.depreciation import BOOK_AREA
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.operators.journal.postings import (
    ASSET_DOCUMENT,
    deduplicate_lines,
    with_header,
)
from ledgerclose.operators.subledger.items import CUSTOMER, SUPPLIER, filter_uncleared
from ledgerclose.session import run_concurrently
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import resolve_output_folder
from ledgerclose.sources.master_data import ASSET_ACCOUNT

PERIODS_CHECK = "periods"
ITEM_CHECKS = {CUSTOMER: "customer_items", SUPPLIER: "supplier_items"}
ASSET_CHECKS = {DEBIT: "acquisitions", CREDIT: "retirements"}


def year_end_readiness(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CLOSING_YEAR,
    company: str | None = None,
) -> DataFrame:
    """Check that each company's periods are locked, open items cleared and assets posted.

    Writes outstanding work under ``worklist``: unlocked ``periods``, ``open_items``, and
    ``asset_differences`` between the asset register and the journal. Writes and returns ``checks``,
    five rows per company. Any finding sets the company's ``ready`` to false; it does not raise.
    """
    validate_year(year)
    books = Books(spark, data_dir, company).checked()
    master = books.master()
    folder = resolve_output_folder(spark, output, "year_end_readiness")
    worklist = {
        "periods": _find_unlocked_periods(master.companies, year),
        "open_items": master.with_company(
            _find_open_items(books["subledger_items"], year)
        ),
        "asset_differences": master.with_company(_find_asset_differences(books, year)),
    }
    findings = run_concurrently(
        spark,
        *(
            partial((folder / "worklist").write, *dataset)
            for dataset in worklist.items()
        ),
    )
    check_names = F.lit([PERIODS_CHECK, *ITEM_CHECKS.values(), *ASSET_CHECKS.values()])
    all_checks = master.companies.select(
        "company", F.explode(check_names).alias("check_name")
    )
    checks = (
        union_tables(
            all_checks, union_tables(*findings).withColumn("finding", F.lit(True))
        )
        .groupBy("company", "check_name")
        .agg(F.count("finding").alias("findings"), *totals("amount"))
        .withColumn("ready", F.max("findings").over(Window.partitionBy("company")) == 0)
    )
    return folder.write("checks", checks)


def _check_name(column: str, check_names: dict[str, str]) -> Column:
    cases = (
        F.when(F.col(column) == value, name) for value, name in check_names.items()
    )
    return F.coalesce(*cases).alias("check_name")


def _find_unlocked_periods(companies: DataFrame, year: int) -> DataFrame:
    locked = F.filter(
        "period_control",
        lambda entry: (entry.fiscal_year == year) & entry.locked_at.isNotNull(),
    )
    all_periods = F.sequence(F.lit(1), F.lit(LAST_PERIOD))
    unlocked = F.coalesce(F.array_except(all_periods, locked["period"]), all_periods)
    return companies.select(
        "company",
        F.lit(PERIODS_CHECK).alias("check_name"),
        F.explode(unlocked).alias("period"),
    )


def _find_open_items(items: DataFrame, year: int) -> DataFrame:
    return (
        filter_uncleared(items)
        .filter(
            (F.col("posting_date") <= period_end(year))
            & F.col("party_type").isin(*ITEM_CHECKS)
        )
        .select(
            "company",
            _check_name("party_type", ITEM_CHECKS),
            "item_id",
            "party",
            "posting_date",
            "due_date",
            signed().cast(TOTAL).alias("amount"),
        )
    )


def _find_asset_differences(books: Books, year: int) -> DataFrame:
    """Return mismatches between the year's registered and posted acquisitions and retirements."""

    def filter_to_year(df: DataFrame, date_column: str) -> DataFrame:
        return df.filter(
            F.col(date_column).between(period_start(year), period_end(year))
        )

    assets = books["fixed_assets"].filter(F.col("area") == BOOK_AREA)
    registered = [
        filter_to_year(assets, date_column).selectExpr(
            "company", f"'{side}' as side", "cost as registered"
        )
        for side, date_column in ((DEBIT, "start_date"), (CREDIT, "retired_on"))
    ]
    enriched_lines = books.master().with_account(books["journal_lines"], "account_type")
    asset_lines = enriched_lines.filter(
        f"account_type = '{ASSET_ACCOUNT}' and side in {SIDES}"
    )
    headers = filter_to_year(books["journal_headers"], "posting_date")
    posted = with_header(
        deduplicate_lines(asset_lines, "side", F.col("local_amount").alias("posted")),
        headers.filter(F.col("doc_type") == ASSET_DOCUMENT),
    )
    return (
        union_tables(*registered, posted)
        .groupBy("company", _check_name("side", ASSET_CHECKS))
        .agg(*totals("registered", "posted"))
        .withColumn("amount", subtract_amounts("registered", "posted"))
        .filter("amount != 0")
    )
