"""Cash flows by period and by counter account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.functions.money import (
    TOTAL,
    credit_part,
    debit_part,
    subtract_amounts,
    or_zero,
    signed,
    total,
)
from ledgerclose.operators.journal.general_ledger import monthly_postings
from ledgerclose.operators.journal.periods import PERIOD_KEY
from ledgerclose.operators.journal.postings import get_document_lines
from ledgerclose.operators.ledger.balances import actuals
from ledgerclose.sources.folders import materialize
from ledgerclose.sources.master_data import MasterData
from ledgerclose.sources.schemas import DOCUMENT_KEY


def cash_flows_by_period(
    lines: DataFrame,
    headers: DataFrame,
    period_balances: DataFrame,
    master: MasterData,
    first_year: int,
) -> DataFrame:
    """Return cash inflows, outflows and the closing cash balance per company and period.

    The cash balance starts from the ledger's opening balances for ``first_year``.
    """

    def filter_cash_accounts(df: DataFrame) -> DataFrame:
        return master.with_account(df, "is_cash").filter("is_cash")

    starting_cash = (
        filter_cash_accounts(actuals(period_balances, first_year))
        .groupBy("company")
        .agg(total("opening").alias("starting_cash"))
    )
    running_window = Window.partitionBy("company").orderBy("fiscal_year", "period")
    return (
        monthly_postings(
            filter_cash_accounts(lines.filter(F.col("fiscal_year") >= first_year)),
            headers,
        )
        .groupBy(PERIOD_KEY)
        .agg(
            total(debit_part("amount")).alias("inflow"),
            total(credit_part("amount")).alias("outflow"),
        )
        .join(starting_cash, "company", "left")
        .withColumn("net_flow", subtract_amounts("inflow", "outflow"))
        .withColumn(
            "closing_cash",
            (or_zero("starting_cash") + F.sum("net_flow").over(running_window)).cast(
                TOTAL
            ),
        )
        .drop("starting_cash")
    )


def cash_flows_by_counter_account(lines: DataFrame, master: MasterData) -> DataFrame:
    """Attribute cash flows to the non-cash accounts of documents that have a cash line.

    A credit on a counter account is an inflow, and a debit is an outflow.
    """
    flagged_lines = master.with_account(lines, "is_cash")
    # Materialize so that counting these documents does not rescan the journal.
    cash_documents = materialize(flagged_lines.filter("is_cash").select(DOCUMENT_KEY))
    non_cash_lines = flagged_lines.filter("is_cash is not true")
    keys = ["company", "fiscal_year", "account"]
    flows = (
        get_document_lines(
            cash_documents, non_cash_lines, "account", signed().alias("amount")
        )
        .groupBy(keys)
        .agg(
            F.count_distinct("document").alias("documents"),
            total(credit_part("amount")).alias("inflow"),
            total(debit_part("amount")).alias("outflow"),
        )
    )
    return (
        master.with_account(flows, "statement_group")
        .select(*keys, "statement_group", "documents", "inflow", "outflow")
        .withColumn("net_flow", subtract_amounts("inflow", "outflow"))
    )
