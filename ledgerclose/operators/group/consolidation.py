"""Consolidation with intercompany eliminations. No currency translation is applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import add_amounts, total, totals
from ledgerclose.operators.generic.graphs import find_ancestors
from ledgerclose.operators.journal.postings import signed_lines


def consolidate_by_currency(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Consolidate, per account, all companies that share a local currency."""
    partners = companies.selectExpr(
        "company as partner", "currency as partner_currency"
    )
    return (
        _partner_totals(lines)
        .join(companies.select("company", "currency"), "company")
        .join(partners, "partner", "left")
        .groupBy("currency", "account")
        .agg(
            F.count_distinct("company").alias("company_count"),
            *_consolidation_aggregates(F.col("partner_currency") == F.col("currency")),
        )
        .withColumn("consolidated", add_amounts("combined", "eliminations"))
    )


def consolidate_by_subgroup(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Consolidate each company with its direct and indirect subsidiaries, per currency and account.

    The journal is aggregated once, and only those totals fan out to each company's ancestors.
    """
    members = find_ancestors(companies, "company", "parent_company").toDF(
        "company", "head_company"
    )
    partners = members.selectExpr(
        "company as partner", "head_company", "true as partner_is_member"
    )
    return (
        _partner_totals(lines)
        .join(companies.select("company", "currency"), "company")
        .join(members, "company")
        .join(partners, ["partner", "head_company"], "left")
        .groupBy("head_company", "currency", "account")
        .agg(*_consolidation_aggregates(F.col("partner_is_member")))
        .withColumn("consolidated", add_amounts("combined", "eliminations"))
    )


def _partner_totals(lines: DataFrame) -> DataFrame:
    deduplicated = signed_lines(lines, "partner")
    return deduplicated.groupBy("company", "partner", "account").agg(*totals("amount"))


def _consolidation_aggregates(partner_in_group: Column) -> list[Column]:
    is_intercompany = partner_in_group & (F.col("partner") != F.col("company"))
    return [
        total("amount").alias("combined"),
        total(F.when(is_intercompany, -F.col("amount"))).alias("eliminations"),
    ]
