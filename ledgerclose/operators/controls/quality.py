"""Data quality checks for journal documents and lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.functions.money import (
    SIDES,
    integer_divide,
    debit_credit_totals,
    signed,
    total,
)
from ledgerclose.functions.rules import all_failed_rules, first_failed_rule
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.operators.journal.periods import with_period_control
from ledgerclose.operators.journal.postings import (
    DOCUMENT_TYPES,
    deduplicate_lines,
    has_valid_number,
)
from ledgerclose.sources.master_data import MasterData
from ledgerclose.sources.schemas import DOCUMENT_KEY, LINE_KEY

LINE_RULES = {
    "duplicate_line": "deliveries > 1",
    "missing_field": "account is null or side is null or local_amount is null",
    "bad_side": f"side not in {SIDES}",
    "unknown_account": "account is not null and in_chart is null",
}
DOCUMENT_RULES = {
    "duplicate_header": "headers > 1",
    "no_header": "headers = 0",
    "no_lines": "lines_delivered is null",
    "unbalanced": "imbalance != 0",
    "bad_doc_type": "not has_known_type",
    "bad_number": "not has_valid_number",
}

# Rules that block a document from posting, in priority order (most fundamental first).
REJECTION_RULES = {
    "no_header": "posting_date is null",
    "no_lines": "line_count = 0",
    "unknown_company": "chart is null",
    "bad_line": "bad_lines > 0",
    "unbalanced": "debit != credit",
    "period_closed": "period_was_open is not true",
}
POSTED = "posted"

NUMBERS_PER_BLOCK = 10_000


def find_violations(
    headers: DataFrame, lines: DataFrame, master: MasterData
) -> DataFrame:
    """Return one row per line-level or document-level ``rule`` violation."""
    line_counts = lines.groupBy(*LINE_KEY, "account", "side", "local_amount").agg(
        F.count("*").alias("deliveries")
    )
    line_violations = master.with_account(line_counts, "in_chart").select(
        F.explode(all_failed_rules(LINE_RULES)).alias("rule"), *LINE_KEY
    )

    has_known_type = F.col("doc_type").isin(*DOCUMENT_TYPES).eqNullSafe(True)
    document_violations = (
        union_tables(
            headers.select(*DOCUMENT_KEY, has_known_type.alias("has_known_type")),
            line_counts.select(*DOCUMENT_KEY, "deliveries", signed().alias("amount")),
        )
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.count("has_known_type").alias("headers"),
            F.every("has_known_type").alias("has_known_type"),
            # Using the count here too lets line and document rules share one shuffle of the lines.
            F.sum("deliveries").alias("lines_delivered"),
            total("amount").alias("imbalance"),
        )
        .withColumn("has_valid_number", has_valid_number())
        .select(
            F.explode(all_failed_rules(DOCUMENT_RULES)).alias("rule"), *DOCUMENT_KEY
        )
    )
    return union_tables(line_violations, document_violations)


def posting_decisions(
    headers: DataFrame, lines: DataFrame, master: MasterData
) -> DataFrame:
    """Return each document's totals and posting ``status``.

    The status is the first failed rule in ``REJECTION_RULES``, or ``posted`` if none fails.
    """
    is_invalid_sql = f"(in_chart and local_amount is not null and side in {SIDES}) is not true as is_bad"
    checked_lines = deduplicate_lines(
        master.with_account(lines, "in_chart"),
        "side",
        "local_amount",
        F.expr(is_invalid_sql),
    )
    checked_headers = with_period_control(headers, master.companies).selectExpr(
        *DOCUMENT_KEY,
        "posting_date",
        "period",
        "controlled and (all_locked_at is null or all_locked_at > entered_at) as period_was_open",
    )
    return (
        union_tables(checked_headers, checked_lines)
        .groupBy(DOCUMENT_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("posting_date", "period", "period_was_open")
            ),
            F.count("line_no").alias("line_count"),
            F.count_if("is_bad").alias("bad_lines"),
            *debit_credit_totals(),
        )
        .join(master.companies.select("company", "chart"), "company", "left")
        .withColumn(
            "status", F.coalesce(first_failed_rule(REJECTION_RULES), F.lit(POSTED))
        )
        .select(
            *DOCUMENT_KEY,
            "posting_date",
            "period",
            "line_count",
            "debit",
            "credit",
            "status",
        )
    )


def find_number_gaps(headers: DataFrame) -> DataFrame:
    """Find gaps in the document number sequence of each company and year.

    Numbers are bucketed into fixed-size blocks. Gaps within a block are found from its sorted
    numbers, and gaps between blocks from each block's min and max, so no task has to hold all of
    a company's numbers for a year.
    """
    partition_cols = ["company", "fiscal_year"]
    document_number = F.col("document").cast("int")
    blocks = (
        headers.filter(has_valid_number())
        .groupBy(
            *partition_cols,
            integer_divide(document_number, NUMBERS_PER_BLOCK).alias("block"),
        )
        .agg(F.sort_array(F.collect_set(document_number)).alias("used"))
    )
    intra_block_pairs = blocks.selectExpr(
        *partition_cols,
        "inline(arrays_zip(used, slice(used, 2, size(used)))) as (below, above)",
    )
    block_window = Window.partitionBy(partition_cols).orderBy("block")
    next_block_min = F.lead(F.array_min("used")).over(block_window)
    inter_block_pairs = blocks.select(
        *partition_cols, F.array_max("used"), next_block_min
    ).toDF(*intra_block_pairs.columns)

    def format_document_number(number: Column) -> Column:
        return F.lpad(number.cast("string"), 10, "0")

    return (
        intra_block_pairs.unionByName(inter_block_pairs)
        .filter("above > below + 1")
        .select(
            *partition_cols,
            format_document_number(F.col("below") + 1).alias("first_missing"),
            format_document_number(F.col("above") - 1).alias("last_missing"),
            F.expr("bigint(above - below - 1) as missing_count"),
        )
    )
