"""Fiscal calendar fields computed with date arithmetic, valid for any year."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, least, lit, lpad, make_date, next_day

QUARTERS, DAYS_PER_QUARTER = 4, 91
PERIODS, DAYS_PER_PERIOD = 13, 28


def fiscal_year_start(year: Column) -> Column:
    """Return the first Thursday on or after 29 April of the previous calendar year."""
    return next_day(make_date(year - 1, lit(4), lit(28)), "Thursday")


def to_fiscal_year(day: Column) -> Column:
    """Return the fiscal year of a date."""
    year = F.year(day)
    return year + (day >= fiscal_year_start(year + 1)).cast("int")


def zero_pad(number: Column) -> Column:
    """Zero-pad a week or period number to two digits for use in labels."""
    return lpad(number.cast("string"), 2, "0")


def week_label(year: Column, week: Column) -> Column:
    """Format a year and two-digit week, such as 202107; null if either is null."""
    return concat(year.cast("string"), zero_pad(week))


def week_from_offset(day_offset: Column) -> Column:
    """Return the ad week (1 to 53) for a day offset from the start of the fiscal year."""
    return _block_number(day_offset, 7)


def quarter_from_offset(day_offset: Column) -> Column:
    """Return the fiscal quarter for a day offset; week 53 belongs to the last quarter."""
    return least(_block_number(day_offset, DAYS_PER_QUARTER), lit(QUARTERS))


def period_from_offset(year: Column, day_offset: Column) -> Column:
    """Return the four-week period label, such as 2020P07; week 53 belongs to the last period."""
    period = least(_block_number(day_offset, DAYS_PER_PERIOD), lit(PERIODS))
    return concat(year.cast("string"), lit("P"), zero_pad(period))


def _block_number(day_offset: Column, block_days: int) -> Column:
    return floor(day_offset / block_days).cast("int") + 1
