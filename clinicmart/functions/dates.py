"""Calendar arithmetic.

Months are represented as a *month index*, ``year * 12 + month - 1``, so that "18 months earlier" is a subtraction and
consecutive months form an integer range that can be used in window frames and ``sequence``.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicmart.defaults import PERIOD_DATE_FORMAT, PERIOD_LABEL


def month_index(date_col: Column | str) -> Column:
    """Return the month index of a date column."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column | str) -> Column:
    """Return the first day of the month for a month index."""
    index = F.col(index) if isinstance(index, str) else index
    return F.make_date(
        F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)
    )


def month_end(index: Column | str) -> Column:
    """Return the last day of the month for a month index."""
    return F.last_day(month_start(index))


def month_bounds(year: Column | int, month: Column | int) -> tuple[Column, Column]:
    """Return the first and last day of the month for a year and month number."""
    if isinstance(month, int) and not 1 <= month <= 12:
        raise ValueError(f"month must lie from 1 to 12, got {month}")
    start_date = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return start_date, F.last_day(start_date)


def days_in_month(year: Column | int, month: Column | int) -> Column:
    """Return the number of days in a month, from 28 to 31."""
    return F.dayofmonth(month_bounds(year, month)[1])


def explode_range(start: Column | int, end: Column | int) -> Column:
    """Explode an inclusive integer range into rows. If ``start > end``, emit none (``sequence`` would count down)."""
    start, end = F.lit(start), F.lit(end)
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def period_label(number: Column, start_date: Column, end_date: Column) -> Column:
    """Format the dashboard label of a numbered period, such as ``1. 01-Aug-2018 to 31-Jul-2019``."""
    return F.format_string(
        PERIOD_LABEL,
        number,
        *(F.date_format(day, PERIOD_DATE_FORMAT) for day in (start_date, end_date)),
    )


def date_to_month_index(value: date) -> int:
    """Return the month index of a Python date, such as a job parameter."""
    return value.year * 12 + value.month - 1


def month_start_date(index: int) -> date:
    """Return the first day of the month for a month index as a Python date, for use as a filter bound."""
    return date(index // 12, index % 12 + 1, 1)


def month_end_date(index: int) -> date:
    """Return the last day of the month for a month index as a Python date, for use as a filter bound."""
    return month_start_date(index + 1) - timedelta(days=1)
