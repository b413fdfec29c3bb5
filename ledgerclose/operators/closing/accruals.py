"""Straight-line allocation of journal line amounts over their service periods."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.defaults import DEFERRAL_ACCOUNT
from ledgerclose.functions.fiscal import end_of_month_number, month_number
from ledgerclose.functions.money import from_cents, integer_divide, to_cents, total
from ledgerclose.operators.journal.postings import deduplicate_headers, signed_lines
from ledgerclose.sources.schemas import DOCUMENT_KEY, LINE_KEY

# Longer service periods are treated as data entry errors.
MAX_SERVICE_MONTHS = 1200


def build_instalments(lines: DataFrame) -> DataFrame:
    """Build the instalment schedule, in signed amounts, for each line with a service period.

    Instalment 0 reverses the full amount from the line's account on the service start date. It is
    then recognised in equal month-end instalments, truncated to cents, with the remainder added to
    the last one. A line's instalments therefore sum to zero.
    """
    service_months = F.col("service_months")
    instalment_no = F.col("instalment")
    total_cents = F.col("whole")
    monthly_cents = F.col("part")
    instalment_cents = (
        F.when(instalment_no == 0, -total_cents)
        .when(instalment_no < service_months, monthly_cents)
        .otherwise(total_cents - monthly_cents * (service_months - 1))
    )
    month_end = end_of_month_number(instalment_no, "service_start")
    return (
        _with_monthly_amounts(lines)
        .withColumn("instalment", F.explode(F.sequence(F.lit(0), service_months)))
        .select(
            *LINE_KEY,
            "instalment",
            F.when(instalment_no == 0, F.col("service_start"))
            .otherwise(month_end)
            .alias("entry_date"),
            "account",
            from_cents(instalment_cents).alias("amount"),
        )
    )


def accrual_postings(
    lines: DataFrame, deferral_account: str = DEFERRAL_ACCOUNT
) -> DataFrame:
    """Expand each row of :func:`build_instalments` into a ``charge`` and an ``offset`` leg.

    The charge is posted to the line's account and the offset to the deferral account.
    """

    def build_leg(name: str, account: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(name).alias("leg"),
            "entry_date",
            account.alias("account"),
            amount.alias("amount"),
        )

    legs = F.array(
        build_leg("charge", F.col("account"), F.col("amount")),
        build_leg("offset", F.lit(deferral_account), -F.col("amount")),
    )
    return build_instalments(lines).select(*LINE_KEY, "instalment", F.inline(legs))


def deferred_balances(
    lines: DataFrame, headers: DataFrame, **month_ends: date
) -> DataFrame:
    """Return the deferred balance per company and account at each named month end.

    The balance is the amount posted by that date but not yet recognised. It equals the sum of the
    future instalments from :func:`build_instalments`, computed without exploding the schedule. A
    line without a header is treated as posted on its service start date.
    """

    def sum_deferred(month_end: date) -> Column:
        elapsed_months = F.greatest(
            month_number(F.lit(month_end), "service_start"), F.lit(0)
        )
        is_posted = F.coalesce("posting_date", "service_start") <= month_end
        remaining_amount = from_cents(F.col("whole") - F.col("part") * elapsed_months)
        return total(
            F.when(
                is_posted & (elapsed_months < F.col("service_months")), remaining_amount
            )
        )

    return (
        _with_monthly_amounts(lines)
        .join(deduplicate_headers(headers, "posting_date"), DOCUMENT_KEY, "left")
        .groupBy("company", "account")
        .agg(
            *(
                sum_deferred(month_end).alias(name)
                for name, month_end in month_ends.items()
            )
        )
    )


def _with_monthly_amounts(lines: DataFrame) -> DataFrame:
    """Return deferrable lines with total (``whole``) and monthly (``part``) amounts in cents."""
    non_null_lines = lines.filter(
        "service_start is not null and local_amount is not null"
    )
    deferrable_lines = non_null_lines.filter(
        F.col("service_months").between(1, MAX_SERVICE_MONTHS)
    )
    return (
        signed_lines(deferrable_lines, "service_start", "service_months")
        .withColumn("whole", to_cents(F.col("amount")))
        .withColumn("part", integer_divide(F.col("whole"), F.col("service_months")))
    )
