"""As-of exchange rate lookups, using the latest quote on or before a date regardless of its age.

Only direct quotes are used. Inverse and cross rates are never derived.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CURRENCY_PAIR_KEY = ["from_currency", "to_currency"]


def rate_as_of(as_of: date) -> Column:
    """Return an aggregate expression for a currency pair's rate as of a date, or null if none."""
    return F.expr(
        f"max_by(rate, rate_date) filter (where rate_date <= date '{as_of.isoformat()}')"
    )


def latest_rates(rates: DataFrame, as_of: date) -> DataFrame:
    """Return each currency pair's latest ``rate`` and ``rate_date`` as of a date."""
    return (
        rates.filter(F.col("rate_date") <= as_of)
        .groupBy(CURRENCY_PAIR_KEY)
        .agg(F.max("rate_date").alias("rate_date"), rate_as_of(as_of).alias("rate"))
    )


def with_rate(df: DataFrame, rates: DataFrame, date_col: str) -> DataFrame:
    """Add the ``rate`` for each row's currency pair as of ``date_col``, or null if there is none.

    Quotes are converted to validity intervals and exploded by the months they overlap. This turns
    the range join into an equi-join on pair and month, where each row is compared with at most 32
    intervals and matches one. Dates after the pair's last quote are clamped to that quote's date.
    """
    next_quote_date = F.lead("rate_date").over(
        Window.partitionBy(CURRENCY_PAIR_KEY).orderBy("rate_date")
    )
    month_buckets = F.expr(
        "sequence(trunc(valid_from, 'month'), valid_to, interval 1 month)"
    )
    rate_intervals = rates.select(
        F.col("from_currency").alias("quote_from"),
        F.col("to_currency").alias("quote_to"),
        F.col("rate_date").alias("valid_from"),
        F.coalesce(F.date_sub(next_quote_date, 1), "rate_date").alias("valid_to"),
        "rate",
    ).withColumn("quote_month", F.explode(month_buckets))
    last_quote_dates = rates.groupBy(CURRENCY_PAIR_KEY).agg(
        F.max("rate_date").alias("last_quote")
    )
    join_condition = F.expr("""from_currency = quote_from and to_currency = quote_to
        and trunc(lookup_date, 'month') = quote_month
        and lookup_date between valid_from and valid_to""")
    return (
        df.join(last_quote_dates, CURRENCY_PAIR_KEY, "left")
        .withColumn("lookup_date", F.least(date_col, "last_quote"))
        .join(rate_intervals, join_condition, "left")
        .select(*df.columns, "rate")
    )
