"""Consolidated year-end financial statements in the group currency."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import CLOSING_YEAR, GROUP_CURRENCY, RETAINED_EARNINGS_ACCOUNT
from ledgerclose.functions.fiscal import validate_year, period_end
from ledgerclose.functions.money import split_debit_credit, add_amounts, total, totals
from ledgerclose.operators.currency.rates import latest_rates
from ledgerclose.operators.currency.valuation import translate_balances
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.operators.journal.general_ledger import (
    monthly_postings,
    period_movements,
)
from ledgerclose.operators.ledger.balances import ACCOUNT_KEY, ACTUAL
from ledgerclose.operators.ledger.statements import statements_by
from ledgerclose.plans.control_totals import require_equal_totals
from ledgerclose.session import run_concurrently
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import Folder, resolve_output_folder
from ledgerclose.sources.master_data import (
    EQUITY,
    RESULT_GROUPS,
    UNASSIGNED,
    MasterData,
)
from ledgerclose.sources.record_log import RecordLog

# Worksheet row for the difference from translating P&L at monthly rates. Reported under equity.
TRANSLATION = "Translation"


def group_close_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CLOSING_YEAR,
    group_currency: str = GROUP_CURRENCY,
    retained_earnings: str = RETAINED_EARNINGS_ACCOUNT,
) -> DataFrame:
    """Translate member ledgers, eliminate intercompany postings and publish the group statements.

    A company is a member if it uses the group currency or has an exchange rate to it as of the
    prior year end. Each run writes a new version folder under ``editions`` with the ``translated``
    ledgers, ``elimination_entries``, ``elimination_imbalance``, ``companies_left_out``,
    ``unbalanced_members``, ``worksheet`` and ``statements``. The version is published (see
    :func:`get_latest_published_folder`) only after the statements reconcile with the translated
    ledgers. Returns the worksheet.
    """
    validate_year(year)
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "group_close_run")
    publish_log = RecordLog(folder / "published")
    version_folder = folder / f"editions/{len(publish_log)}"

    companies = _with_membership(
        books["companies"], books["exchange_rates"], year, group_currency
    )
    members = MasterData(companies.filter("is_member"), books["accounts"])
    ledgers = {
        False: books["period_balances"],
        True: _build_intercompany_ledger(books, members, year, retained_earnings),
    }
    translated_ledgers = (
        translate_balances(
            ledger, members, books["exchange_rates"], year, group_currency
        ).withColumn("internal", F.lit(is_intercompany))
        for is_intercompany, ledger in ledgers.items()
    )
    enriched = members.with_account(
        union_tables(*translated_ledgers), "statement_group"
    )
    translated = version_folder.write(
        "translated", enriched.fillna(UNASSIGNED, ["statement_group"])
    )

    amounts = _compute_group_amounts(translated)
    eliminations = amounts.filter("internal and amount != 0").drop("internal")
    by_company = translated.filter("not internal").groupBy("company")
    datasets = {
        "worksheet": _build_worksheet(amounts),
        "elimination_entries": eliminations.withColumns(split_debit_credit("amount")),
        "elimination_imbalance": eliminations.agg(total("amount").alias("difference")),
        "companies_left_out": companies.filter("not is_member").select(
            "company", "currency"
        ),
        "unbalanced_members": by_company.agg(
            total("local_balance").alias("difference")
        ).filter("difference != 0"),
    }
    write_tasks = (
        partial(version_folder.write, *dataset) for dataset in datasets.items()
    )
    worksheet, *_ = run_concurrently(spark, *write_tasks)
    balances = worksheet.withColumnRenamed("consolidated", "net_balance")
    statements = statements_by(balances.replace(TRANSLATION, EQUITY, "statement_group"))
    _check_statements(version_folder.write("statements", statements), translated)
    publish_log.append(year=year, currency=group_currency)
    return worksheet


def get_latest_published_folder(spark: SparkSession, output: str) -> str:
    """Return the path of the latest group close that passed validation."""
    version_count = len(RecordLog(Folder(spark, output) / "published"))
    if not version_count:
        raise FileNotFoundError(f"{output} holds no published group close")
    return f"{output}/editions/{version_count - 1}"


def _with_membership(
    companies: DataFrame, rates: DataFrame, year: int, currency: str
) -> DataFrame:
    opening_rates = latest_rates(
        rates.filter(F.col("to_currency") == currency), period_end(year, 0)
    )
    with_rates = companies.join(
        opening_rates, F.expr("currency = from_currency"), "left"
    )
    return with_rates.withColumn(
        "is_member", (F.col("currency") == currency) | F.isnotnull("rate")
    )


def _build_intercompany_ledger(
    books: Books, members: MasterData, year: int, retained_earnings: str
) -> DataFrame:
    """Build the year's intercompany ledger, with prior-year P&L moved to retained earnings."""
    lines = books["journal_lines"].filter(
        f"partner != company and fiscal_year <= {year}"
    )
    partners = members.companies.selectExpr("company as partner")
    intercompany_lines = members.with_company(
        lines.join(partners, "partner", "left_semi")
    )
    postings = monthly_postings(intercompany_lines, books["journal_headers"])
    is_prior_year = F.col("fiscal_year") < year
    is_prior_year_pnl = is_prior_year & F.col("statement_group").isin(*RESULT_GROUPS)
    return (
        members.with_account(postings, "statement_group")
        .withColumn(
            "account",
            F.when(is_prior_year_pnl, retained_earnings).otherwise(F.col("account")),
        )
        .withColumn("period", F.when(~is_prior_year, F.col("period")))
        .groupBy(ACCOUNT_KEY)
        .agg(
            total(F.when(is_prior_year, F.col("amount"))).alias("opening"),
            *period_movements(),
        )
        .withColumns({"fiscal_year": F.lit(year), "record_type": F.lit(ACTUAL)})
    )


def _compute_group_amounts(translated: DataFrame) -> DataFrame:
    """Return account amounts and per-ledger translation differences, negating intercompany rows."""
    columns = [*ACCOUNT_KEY, "statement_group", "internal"]
    account_amounts = translated.selectExpr(*columns, "group_amount as amount")
    differences = translated.groupBy("company", "internal").agg(
        F.lit(TRANSLATION).alias("statement_group"),
        total("translation_difference").alias("amount"),
    )
    return union_tables(account_amounts, differences).withColumn(
        "amount", F.expr("if(internal, -amount, amount)")
    )


def _build_worksheet(amounts: DataFrame) -> DataFrame:
    translation_placeholder = amounts.sparkSession.sql(
        f"select '{TRANSLATION}' as statement_group"
    )
    return (
        union_tables(amounts, translation_placeholder)
        .withColumn("combined", F.expr("if(internal, null, amount)"))
        .withColumn("eliminations", F.expr("if(internal, amount, null)"))
        .groupBy("statement_group", "account")
        .agg(*totals("combined", "eliminations"))
        .withColumn("consolidated", add_amounts("combined", "eliminations"))
    )


def _check_statements(statements: DataFrame, translated: DataFrame) -> None:
    """Check that the statements match the ledgers' net income and total at the closing rate."""
    sign = F.expr("if(internal, -1, 1)")
    net_income = F.when(
        F.col("statement_group").isin(*RESULT_GROUPS), -sign * F.col("group_amount")
    )
    expected = translated.select(
        net_income.alias("net_income"),
        (sign * F.col("closing_rate_amount")).alias("all_accounts"),
    )
    actual = statements.filter("row_level = 'statement'").selectExpr(
        "if(statement = 'income_statement', amount, null) as net_income",
        "if(statement = 'income_statement', -amount, amount) as all_accounts",
    )
    require_equal_totals(expected, actual, keys=[])
