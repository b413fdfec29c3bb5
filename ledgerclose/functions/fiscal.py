"""Fiscal calendar helpers.

A fiscal year runs from April to March and is named after the calendar year it starts in. It has
twelve monthly periods, plus special periods 13 to 16 for adjustments dated in its last month.
"""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

START_MONTH = 4
LAST_PERIOD = 12
LAST_SPECIAL_PERIOD = 16
VALID_YEARS = range(1900, 3000)


def validate_year(year: int) -> None:
    if year not in VALID_YEARS:
        raise ValueError(
            f"Fiscal year {year} is outside {VALID_YEARS[0]} to {VALID_YEARS[-1]}"
        )


def validate_period(period: int, last: int = LAST_SPECIAL_PERIOD) -> None:
    if not 1 <= period <= last:
        raise ValueError(f"Period {period} is outside 1 to {last}")


def period_end(year: int, period: int = LAST_PERIOD) -> date:
    """Return a period's last day: prior year end for period 0, year end for special periods."""
    year_offset, month_index = divmod(START_MONTH + min(period, LAST_PERIOD) - 2, 12)
    return month_end_of(date(year + year_offset, month_index + 1, 1))


def month_end_of(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def period_start(year: int, period: int = 1) -> date:
    return period_end(year, period).replace(day=1)


def next_period(year: int, period: int) -> tuple[int, int]:
    """Return the fiscal year and monthly period that follow ``period``."""
    return (year, period + 1) if period < LAST_PERIOD else (year + 1, 1)


def fiscal_year_of(
    date_col: str = "posting_date", start_month: int = START_MONTH
) -> Column:
    return F.year(date_col) - (F.month(date_col) < start_month).cast("int")


def monthly_period(
    date_col: str = "posting_date", start_month: int = START_MONTH
) -> Column:
    """Return the monthly fiscal period (1 to 12) of a date."""
    return F.expr(f"pmod(month({date_col}) - {start_month}, 12) + 1")


def posting_period(start_month: int = START_MONTH) -> Column:
    """Return a header's special period if valid for its posting date, else its monthly period."""
    regular_period = monthly_period(start_month=start_month)
    special_period = F.col("special_period")
    is_special = (regular_period == LAST_PERIOD) & special_period.between(
        LAST_PERIOD + 1, LAST_SPECIAL_PERIOD
    )
    return F.when(is_special, special_period).otherwise(regular_period)


def month_number(date_col: Column | str, start_date: Column | str) -> Column:
    """Return the month number of ``date_col``, counting the month of ``start_date`` as 1."""
    return (
        (F.year(date_col) - F.year(start_date)) * 12
        + F.month(date_col)
        - F.month(start_date)
        + 1
    )


def end_of_month_number(month_num: Column, start_date: Column | str) -> Column:
    """Return the last day of month ``month_num``, counting the month of ``start_date`` as 1."""
    return F.last_day(F.add_months(start_date, month_num - 1))
