"""List and validate prepared closing entries, and build double-entry postings from amounts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import TOTAL, array_total, split_debit_credit, or_zero
from ledgerclose.functions.rules import all_failed_rules
from ledgerclose.functions.text import parse_display_date
from ledgerclose.sources.master_data import MasterData

# Entry heading used in listings: step, description and date.
HEADING_FORMAT = "Step %d: %s — %s"

# Maps each rule name to its failure condition on the columns added by ``validate_entries``.
POSTING_RULES = {
    "no_postings": "posting_count = 0",
    "unbalanced": "difference != 0",
    "unknown_company": "unknown_company",
    "unknown_account": "unknown_accounts > 0",
}
ENTRY_RULES = {**POSTING_RULES, "bad_date": "bad_date"}


def entry_lines(entries: DataFrame) -> DataFrame:
    """Explode entries into one row per posting, numbered from 1.

    ``entry_date`` is parsed to a date, or null if it is malformed.
    """
    return (
        entries.withColumn("entry_date", parse_display_date("entry_date"))
        .select("*", F.posexplode("postings").alias("index", "posting"))
        .selectExpr(
            "entry_id",
            "index + 1 as line_no",
            "company",
            "fiscal_year",
            "step",
            "description",
            "entry_date",
            "posting.*",
        )
    )


def entry_listing(entries: DataFrame) -> DataFrame:
    """List each entry's postings and a final ``TOTAL`` row under its heading, without a shuffle."""
    total_row = F.struct(
        F.lit("").alias("account"),
        F.lit("TOTAL").alias("account_name"),
        array_total("postings.debit").alias("debit"),
        array_total("postings.credit").alias("credit"),
    )
    listing_rows = F.coalesce(
        F.concat("postings", F.array(total_row)), F.array(total_row)
    )
    heading = F.format_string(HEADING_FORMAT, "step", "description", "entry_date")
    return (
        entries.fillna("", ["description", "entry_date"])
        .withColumn("heading", heading)
        .select(
            "entry_id",
            "company",
            "heading",
            F.posexplode(listing_rows).alias("index", "row"),
        )
        .select(
            "entry_id",
            (F.col("index") + 1).alias("line_no"),
            "company",
            "heading",
            "row.account",
            "row.account_name",
            or_zero("row.debit").alias("debit"),
            or_zero("row.credit").alias("credit"),
        )
    )


def validate_entries(
    entries: DataFrame, master: MasterData, rules: Mapping[str, str] = ENTRY_RULES
) -> DataFrame:
    """Add validation columns, the failed rules (``faults``) and a ``valid`` flag to each entry."""
    entry_accounts = entries.select(
        "entry_id", "company", F.explode("postings.account").alias("account")
    )
    unknown_account_counts = (
        master.with_account(entry_accounts, "in_chart")
        .filter("in_chart is null")
        .groupBy("entry_id")
        .agg(F.count("*").cast("int").alias("unknown_accounts"))
    )
    difference = array_total("postings.debit") - array_total("postings.credit")
    return (
        entries.join(master.companies.select("company", "chart"), "company", "left")
        .join(unknown_account_counts, "entry_id", "left")
        .select(
            *entries.columns,
            or_zero(F.array_size("postings")).alias("posting_count"),
            difference.cast(TOTAL).alias("difference"),
            F.isnull("chart").alias("unknown_company"),
            parse_display_date("entry_date").isNull().alias("bad_date"),
            or_zero("unknown_accounts").alias("unknown_accounts"),
        )
        .withColumn("faults", all_failed_rules(rules))
        .withColumn("valid", F.size("faults") == 0)
    )


def to_double_entry(
    df: DataFrame,
    amount_col: str,
    debit_account: Column | str,
    credit_account: Column | str,
) -> DataFrame:
    """Convert each row into two balanced postings with ``account``, ``debit`` and ``credit``.

    Accounts are given as literal codes or Column expressions. A negative amount swaps debit and
    credit, and rows with a zero amount are dropped.
    """
    amount = F.col(amount_col)
    legs = F.stack(
        F.lit(2), F.lit(debit_account), amount, F.lit(credit_account), -amount
    )
    passthrough_cols = [
        name for name in df.columns if name not in (amount_col, "account")
    ]
    return (
        df.filter(amount != 0)
        .select(*passthrough_cols, legs.alias("account", "posted"))
        .withColumns(split_debit_credit("posted"))
        .drop("posted")
    )
