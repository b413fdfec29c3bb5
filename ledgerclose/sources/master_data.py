"""Master data lookups for companies and their charts of accounts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.defaults import LANGUAGE

# The values of ``statement_group``.
ASSETS = "Assets"
LIABILITIES = "Liabilities"
EQUITY = "Equity"
REVENUE = "Revenue"
EXPENSES = "Expenses"
RESULT_GROUPS = (REVENUE, EXPENSES)
UNASSIGNED = "Unassigned"

# The ``account_type`` of fixed assets.
ASSET_ACCOUNT = "A"


@dataclass(frozen=True)
class MasterData:
    """The ``companies`` and ``accounts`` tables, and the language used for account names.

    Lookups join each table separately, without a broadcast hint. Spark knows each table's size from
    its files, so it uses a broadcast join for small tables and a shuffle join for large ones.
    """

    companies: DataFrame
    accounts: DataFrame
    language: str = LANGUAGE

    def check_company(self, company: str) -> None:
        if self.companies.filter(F.col("company") == company).isEmpty():
            raise ValueError(f"Unknown company {company!r}")

    def charts(self, *attributes: str) -> DataFrame:
        """Return each chart's accounts with the requested attributes.

        Two derived attributes are also available: ``account_name``, the first text in ``language``,
        and ``in_chart``, which is always true, so null marks an unmatched row after an outer join.
        """
        accounts = self.accounts
        if "account_name" in attributes:
            texts = F.filter("texts", lambda text: text["language"] == self.language)
            accounts = accounts.withColumn(
                "account_name", F.get(texts, 0)["account_name"]
            )
        if "in_chart" in attributes:
            accounts = accounts.withColumn("in_chart", F.lit(True))
        return accounts.select("chart", "account", *attributes)

    def with_company(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Inner-join company attributes, dropping rows of unknown companies."""
        return df.join(self.companies.select("company", *attributes), "company")

    def with_account(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Left-join account attributes from the company's chart; unmatched rows get nulls."""
        return (
            df.join(self.companies.select("company", "chart"), "company", "left")
            .join(self.charts(*attributes), ["chart", "account"], "left")
            .drop("chart")
        )

    def in_groups(self, df: DataFrame, *groups: str) -> DataFrame:
        """Add ``statement_group`` and filter to accounts in the given statement groups."""
        enriched_df = self.with_account(df, "statement_group")
        return enriched_df.filter(F.col("statement_group").isin(*groups))
