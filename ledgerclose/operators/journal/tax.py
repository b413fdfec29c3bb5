"""Input and output tax calculation for journal lines with a tax code."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import TOTAL, total
from ledgerclose.operators.journal.general_ledger import monthly_postings
from ledgerclose.operators.journal.periods import PERIOD_KEY

# Tax rates by tax code.
INPUT_RATES = {"V0": Decimal("0.00"), "V5": Decimal("0.05"), "V1": Decimal("0.18")}
OUTPUT_RATES = {"A0": Decimal("0.00"), "A5": Decimal("0.05"), "A1": Decimal("0.18")}


def tax_by_period(
    lines: DataFrame,
    headers: DataFrame,
    input_rates: Mapping[str, Decimal] = INPUT_RATES,
    output_rates: Mapping[str, Decimal] = OUTPUT_RATES,
) -> DataFrame:
    """Compute tax bases, tax amounts and the net payable per company and period.

    Tax is rounded per line, as on an invoice. Purchases are debits and sales are credits, so both
    bases are normally positive. Lines with an unknown tax code are counted but not summed.
    """
    postings = monthly_postings(
        lines.filter("tax_code != ''"), headers, "tax_code"
    ).withColumns(
        {
            "input_rate": _lookup_rate(input_rates),
            "output_rate": _lookup_rate(output_rates),
        }
    )
    input_base, input_tax = _base_and_tax(F.col("amount"), F.col("input_rate"))
    output_base, output_tax = _base_and_tax(-F.col("amount"), F.col("output_rate"))
    return postings.groupBy(PERIOD_KEY).agg(
        input_base.alias("input_base"),
        input_tax.alias("input_tax"),
        output_base.alias("output_base"),
        output_tax.alias("output_tax"),
        (output_tax - input_tax).cast(TOTAL).alias("net_payable"),
        F.count_if(F.isnull("input_rate") & F.isnull("output_rate")).alias(
            "unknown_code_lines"
        ),
    )


def _lookup_rate(rates: Mapping[str, Decimal]) -> Column:
    rate_map = F.create_map(
        [F.lit(value) for entry in rates.items() for value in entry]
    )
    return F.try_element_at(rate_map.cast("map<string, decimal(7,6)>"), "tax_code")


def _base_and_tax(base: Column, rate: Column) -> tuple[Column, Column]:
    return total(F.when(rate.isNotNull(), base)), total(F.round(base * rate, 2))
