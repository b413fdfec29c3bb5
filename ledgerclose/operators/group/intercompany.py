"""Intercompany positions, derived from journal lines that have a trading partner."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import (
    DEBIT,
    add_amounts,
    debit_credit_totals,
    signed,
    total,
)
from ledgerclose.functions.rules import first_failed_rule
from ledgerclose.functions.text import clean_identifier
from ledgerclose.operators.journal.postings import (
    CUSTOMER_INVOICE,
    SUPPLIER_INVOICE,
    deduplicate_lines,
    with_header,
)
from ledgerclose.sources.master_data import ASSETS, LIABILITIES, MasterData
from ledgerclose.sources.schemas import DOCUMENT_KEY

MISMATCH_RULES = {
    "no_reference": "clean_ref = ''",
    "seller_only": "buyer_documents = 0",
    "buyer_only": "seller_documents = 0",
    "duplicate": "seller_documents > 1 or buyer_documents > 1",
    "different": "seller_amount != buyer_amount",
}


def open_positions(
    lines: DataFrame, headers: DataFrame, date_from: date, date_to: date
) -> DataFrame:
    """Return the open position that each company has recorded per partner and account.

    A line with an invalid side is excluded from ``debit`` and ``credit``, but reduces
    ``net_balance``.
    """
    partner_lines = deduplicate_lines(
        lines.filter("partner is not null"),
        "partner",
        "account",
        "side",
        "local_amount",
    )
    headers_in_range = headers.filter(F.col("posting_date").between(date_from, date_to))
    return (
        with_header(partner_lines, headers_in_range, "posting_date")
        .groupBy("company", "partner", "account")
        .agg(*debit_credit_totals(), total(signed()).alias("net_balance"))
        .filter("net_balance != 0")
    )


def reconcile_positions(
    lines: DataFrame,
    headers: DataFrame,
    master: MasterData,
    as_of: date,
    tolerance: Decimal = Decimal(0),
) -> DataFrame:
    """Reconcile the reciprocal balances of each company pair, which should net to zero.

    Only asset and liability accounts are included. Amounts are compared in document currency,
    because the two companies may have different local currencies.
    """
    partner_lines = lines.filter("partner != '' and partner != company")
    positions = master.in_groups(partner_lines, ASSETS, LIABILITIES)
    amounts = deduplicate_lines(
        positions, "partner", signed("doc_amount").alias("value")
    )
    is_company_a = F.col("company") < F.col("partner")
    status = (
        F.when(F.col("one_sided"), "one_sided")
        .when(F.abs("difference") <= F.lit(tolerance), "matched")
        .otherwise("different")
    )
    return (
        with_header(
            amounts, headers.filter(F.col("posting_date") <= as_of), "doc_currency"
        )
        .groupBy(
            F.least("company", "partner").alias("company_a"),
            F.greatest("company", "partner").alias("company_b"),
            "doc_currency",
        )
        .agg(
            total(F.when(is_company_a, F.col("value"))).alias("net_a"),
            total(F.when(~is_company_a, F.col("value"))).alias("net_b"),
            (F.every(is_company_a) | F.every(~is_company_a)).alias("one_sided"),
        )
        .withColumn("difference", add_amounts("net_a", "net_b"))
        .withColumn("status", status)
        .drop("one_sided")
    )


def match_documents(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Match each seller's invoices to the buyer's documents by cleaned reference.

    Matching uses an aggregation instead of a join, so a frequent reference causes no fan-out.
    """
    debit_lines = lines.filter((F.col("side") == DEBIT) & (F.col("partner") != ""))
    document_totals = (
        deduplicate_lines(debit_lines, "partner", "doc_amount")
        .groupBy(*DOCUMENT_KEY, "partner")
        .agg(total("doc_amount").alias("amount"))
    )
    documents = with_header(
        document_totals,
        headers.filter(F.col("doc_type").isin(CUSTOMER_INVOICE, SUPPLIER_INVOICE)),
        (F.col("doc_type") == CUSTOMER_INVOICE).alias("is_sale"),
        "external_ref",
        "doc_currency",
    )
    is_sale = F.col("is_sale")
    return (
        documents.groupBy(
            F.expr("if(is_sale, company, partner) as seller"),
            F.expr("if(is_sale, partner, company) as buyer"),
            clean_identifier("external_ref").alias("clean_ref"),
            "doc_currency",
        )
        .agg(
            F.count_if(is_sale).alias("seller_documents"),
            F.count_if(~is_sale).alias("buyer_documents"),
            total(F.when(is_sale, F.col("amount"))).alias("seller_amount"),
            total(F.when(~is_sale, F.col("amount"))).alias("buyer_amount"),
        )
        .withColumn(
            "status", F.coalesce(first_failed_rule(MISMATCH_RULES), F.lit("matched"))
        )
    )
