"""Exact decimal arithmetic on amounts. Debits are positive and credits negative throughout."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"
CENT = Decimal("0.01")

# Debit/credit indicator values in the ``side`` column.
DEBIT = "S"
CREDIT = "H"
SIDES = (DEBIT, CREDIT)

# Currencies not listed here fall back to their currency code.
CURRENCY_SYMBOLS = {"INR": "₹"}


def or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def signed(amount: str = "local_amount") -> Column:
    """Return the amount signed by ``side``; it is negated for any side other than debit."""
    return F.expr(f"coalesce(if(side = '{DEBIT}', {amount}, -{amount}), 0)")


def amount_on_side(side: str, amount: str = "local_amount") -> Column:
    """Return the amount for rows on the given side, and null otherwise."""
    return F.expr(f"if(side = '{side}', {amount}, null)")


def total(amount: Column | str) -> Column:
    """Return an aggregate that sums the amounts, defaulting to zero if there are none."""
    return or_zero(F.sum(amount)).cast(TOTAL)


def totals(*amount_cols: str) -> list[Column]:
    """Return a :func:`total` aggregate for each column, aliased to the column's name."""
    return [
        F.expr(f"cast(coalesce(sum({name}), 0) as {TOTAL}) as {name}")
        for name in amount_cols
    ]


def debit_credit_totals() -> list[Column]:
    """Return ``debit`` and ``credit`` sum aggregates, ignoring rows with any other side."""
    return [
        total(amount_on_side(DEBIT)).alias("debit"),
        total(amount_on_side(CREDIT)).alias("credit"),
    ]


def array_total(array_col: str) -> Column:
    """Sum an array of amounts, returning zero for a null or empty array."""
    merge_expr = f"(so_far, amount) -> cast(so_far + coalesce(amount, 0) as {TOTAL})"
    return F.expr(
        f"coalesce(aggregate({array_col}, cast(0 as {TOTAL}), {merge_expr}), 0)"
    )


def add_amounts(left: str, right: str) -> Column:
    return F.expr(f"cast({left} + {right} as {TOTAL})")


def subtract_amounts(left: str, right: str) -> Column:
    return F.expr(f"cast({left} - {right} as {TOTAL})")


def debit_part(balance: str) -> Column:
    """Return the balance if it is positive, and zero otherwise."""
    return F.expr(f"cast(greatest({balance}, 0) as {TOTAL})")


def credit_part(balance: str) -> Column:
    """Return the absolute value of the balance if it is negative, and zero otherwise."""
    return F.expr(f"cast(greatest(-{balance}, 0) as {TOTAL})")


def split_debit_credit(balance: str) -> dict[str, Column]:
    """Split a signed balance into ``debit`` and ``credit`` columns."""
    return {"debit": debit_part(balance), "credit": credit_part(balance)}


def is_balanced(difference: Column | str, tolerance: Decimal = CENT) -> Column:
    """Check that the absolute debit/credit difference is strictly less than the tolerance."""
    return F.abs(difference) < F.lit(tolerance)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents * F.lit(CENT)).cast(MONEY)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def at_rate(amount: Column, rate: Column) -> Column:
    """Multiply a ``TOTAL`` by a rate with six decimals, rounding half away from zero to cents.

    The direct product exceeds 38 digits of precision, so Spark would round it before we do.
    Multiplying by the rate's integer and fractional parts separately avoids this double rounding.
    """
    integer_part = rate.cast("bigint").cast("decimal(12,0)")
    fractional_part = (rate - integer_part).cast("decimal(6,6)")
    return (amount * integer_part + F.round(amount * fractional_part, 2)).cast(TOTAL)


def prorate(amount: Column, quantity: Column, total_quantity: Column) -> Column:
    """Compute ``amount * quantity / total_quantity``, rounding half away from zero to cents.

    Quantities must be positive. Decimal division keeps only six decimal places here, so the
    rounding is done in integer arithmetic.
    """
    integer_type = "decimal(38,0)"
    scaled_total = (total_quantity * 1000).cast(integer_type)
    numerator = (F.abs(amount) * 200).cast(integer_type) * (quantity * 1000).cast(
        integer_type
    ) + scaled_total
    magnitude = (numerator - numerator % (scaled_total * 2)) / (scaled_total * 200)
    return F.when(amount < 0, -magnitude).otherwise(magnitude).cast(TOTAL)


def format_amount(amount: Column, currency: Column) -> Column:
    """Format as a currency symbol and an integer (rounded half to even); exact zero is a dash."""
    symbol_col = currency
    for code, symbol in CURRENCY_SYMBOLS.items():
        symbol_col = F.when(currency == code, symbol).otherwise(symbol_col)
    return F.when(amount == 0, "-").otherwise(
        F.concat_ws(" ", symbol_col, F.format_number(amount, 0))
    )
