from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerclose.functions.fiscal import next_period, period_end, period_start
from ledgerclose.functions.money import at_rate, format_amount, prorate
from ledgerclose.functions.selection import Selection, Term
from ledgerclose.functions.text import clean_identifier, parse_display_date


def evaluate(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def rounded_to_cents(value: Fraction) -> Fraction:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Fraction(cents if value >= 0 else -cents, 100)


def test_format_amount_rounds_half_even_to_whole_units(spark):
    amounts = ["0", "0.5", "1.5", "2.5", "-0.4", "-4500000", "9999999999999998.5"]
    formatted = evaluate(
        spark,
        *(format_amount(F.lit(Decimal(amount)), F.lit("INR")) for amount in amounts),
    )
    assert formatted == [
        "-",
        "₹ 0",
        "₹ 2",
        "₹ 2",
        "₹ -0",
        "₹ -4,500,000",
        "₹ 9,999,999,999,999,998",
    ]
    assert evaluate(spark, format_amount(F.lit(1234), F.lit("USD"))) == ["USD 1,234"]


def test_currency_conversion_avoids_double_rounding(spark):
    rng = Random(1)
    cases = [
        (Decimal("0.01"), Decimal("0.499999")),
        (Decimal("-0.01"), Decimal("2.5")),
    ] + [
        (
            Decimal(rng.randint(-(10**20), 10**20)) / 100,
            Decimal(rng.randrange(10**9)) / 10**6,
        )
        for _ in range(500)
    ]
    df = spark.createDataFrame(cases, "amount decimal(28,2), rate decimal(18,6)")
    for amount, rate, converted in df.select(
        "*", at_rate(df.amount, df.rate)
    ).collect():
        assert converted == rounded_to_cents(Fraction(amount) * Fraction(rate))


def test_prorate_avoids_double_rounding(spark):
    rng = Random(2)
    cases = [(1, 499_999_999, 1_000_000_000), (-1, 1, 2)] + [
        (rng.randint(-(10**18), 10**18), *sorted(rng.sample(range(1, 10**12), 2)))
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        [
            (Decimal(cents) / 100, Decimal(part) / 1000, Decimal(whole) / 1000)
            for cents, part, whole in cases
        ],
        "amount decimal(28,2), part decimal(28,3), whole decimal(28,3)",
    )
    prorated_df = df.select("*", prorate(df.amount, df.part, df.whole))
    for amount, part, whole, prorated in prorated_df.collect():
        assert prorated == rounded_to_cents(
            Fraction(amount) * Fraction(part) / Fraction(whole)
        )


def test_parses_only_valid_dates_in_display_format(spark):
    valid = ["29-Feb-2024", " 29-FEB-2024 ", "29-feb-2024"]
    invalid = [
        "29-Feb-2025",
        "9-Feb-2024",
        "29-February-2024",
        "29-Feb-24",
        "2024-02-29",
        "",
    ]
    parsed = evaluate(
        spark, *(parse_display_date(F.lit(text)) for text in valid + invalid)
    )
    assert parsed == [date(2024, 2, 29)] * len(valid) + [None] * len(invalid)


def test_identifiers_keep_only_ascii_letters_and_digits(spark):
    raw_ids = [" inv-00/7 ", "straße", None]
    assert evaluate(spark, *(clean_identifier(F.lit(text)) for text in raw_ids)) == [
        "INV007",
        "STRAE",
        "",
    ]


def test_fiscal_year_runs_from_april_to_march():
    assert period_start(2025) == date(2025, 4, 1)
    assert period_end(2025, 0) == date(2025, 3, 31)
    assert period_end(2023, 11) == date(2024, 2, 29)
    assert period_end(2025) == period_end(2025, 16) == date(2026, 3, 31)
    assert [next_period(2025, period) for period in (1, 12, 14)] == [
        (2025, 2),
        (2026, 1),
        (2026, 1),
    ]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), ["", " 2", "1", "10", "2", "3"]),
        (Selection([Term("eq", "1"), Term("ge", "3")]), ["1", "3"]),
        (Selection([Term("between", "1", "2")], [Term("like", "_0")]), ["1", "2"]),
        (Selection(exclude=[Term("lt", "1"), Term("gt", "2")]), ["1", "10", "2"]),
        (Selection([Term("le", "1")], [Term("ne", "")]), [""]),
    ],
)
def test_selection_applies_include_and_exclude_terms(spark, selection, expected):
    df = spark.range(1).select(
        F.explode(F.lit(["", " 2", "1", "10", "2", "3"])).alias("code")
    )
    assert [
        row.code for row in df.filter(selection.passes("code")).collect()
    ] == expected


@pytest.mark.parametrize("words", [("near", "1"), ("between", "1"), ("eq", "1", "2")])
def test_rejects_malformed_terms(words):
    with pytest.raises(ValueError):
        Term(*words)
