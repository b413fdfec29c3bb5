"""Tests for the physical plan properties that keep reports fast on large datasets."""

import re

import pytest

from ledgerclose.jobs import discover_jobs
from ledgerclose.session import temporary_settings
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import Folder
from tests.support.results import assert_matches_sql, executed_plan

REPORTS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.endswith(".reports")
}


@pytest.fixture
def plan_of(spark, empty_books, as_if_large):
    def get_physical_plan(name, **params):
        report_df = REPORTS[name](spark, empty_books, **params)
        return report_df._jdf.queryExecution().executedPlan().toString()

    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield get_physical_plan


def find_table_scan(table_name, plan):
    return next(line for line in plan.splitlines() if f"/{table_name}.parquet" in line)


@pytest.mark.filterwarnings("ignore:No balances")
@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_single_partition_sorts(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_trial_balance_pushes_down_filters_and_prunes_columns(plan_of):
    scan = find_table_scan(
        "period_balances", plan_of("trial_balance_selection", period=2)
    )
    assert (
        "EqualTo(fiscal_year,2025)" in scan and "StringStartsWith(account,61)" in scan
    )
    assert "p02" in scan and "p03" not in scan and "cost_center" not in scan


def test_company_and_date_filters_are_pushed_down(plan_of):
    aging_plan = plan_of("receivables_aging", company="1000")
    assert "EqualTo(company,1000)" in find_table_scan("subledger_items", aging_plan)
    intercompany_plan = plan_of("intercompany_balances")
    assert "LessThanOrEqual(posting_date,2026-03-31)" in find_table_scan(
        "journal_headers", intercompany_plan
    )
    assert "IsNotNull(partner)" in find_table_scan("journal_lines", intercompany_plan)
    assert "line_text" not in intercompany_plan


def test_fiscal_year_filter_prunes_partitions(spark, awkward_books, output):
    for table in ("period_balances", "closing_entries"):
        source_df = Books(spark, awkward_books)[table]
        Folder(spark, output).write(
            f"{table}.parquet", source_df, partition_by=["fiscal_year"]
        )
    job = REPORTS["adjusted_trial_balance"]
    report_df = job(spark, output)
    assert re.search(
        r"PartitionFilters: \[.*fiscal_year#\d+ = 2025", executed_plan(report_df)
    )
    assert_matches_sql(report_df.toArrow(), job, awkward_books)


def test_lines_are_partially_deduplicated_before_shuffle(plan_of):
    plan = plan_of("trial_balance_by_chart")
    assert re.search(r"Exchange hashpartitioning\(.*line_no.*\n.*HashAggregate", plan)
