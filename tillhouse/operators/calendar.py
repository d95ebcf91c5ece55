"""Repair the fiscal ad-week calendar.

The feed assigns each fiscal year's first week to the previous year, and from the fix date onward
its fiscal fields are often missing or stale.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    last,
    lit,
    replace,
    unix_date,
    when,
)

from tillhouse.errors import InputError
from tillhouse.functions import fiscal
from tillhouse.functions.dates import parse_iso_date
from tillhouse.functions.keys import region_name
from tillhouse.functions.measures import line_totals, total_amount
from tillhouse.functions.ordering import min_row_by

_DAILY_MEASURES = ("line_count", "sales_amt")
_PASSTHROUGH_FIELDS = ("cal_year_no", "cal_month_no", "cal_qtr_no", "day_of_week_nm")
_SOURCE_FIELDS = (
    "fiscal_year_no",
    "ad_week_no",
    "ad_week_end_dt",
    *_PASSTHROUGH_FIELDS,
    "fiscal_qtr_no",
    "fiscal_per",
)


def ad_week_calendar(feed: DataFrame, region: str, fix_date: date) -> DataFrame:
    """Build a region's calendar with one row per date, its ad week and the previous ad week.

    Dates without an ad week are dropped. The windows run on one row per day, so their size does
    not depend on the size of the feed.
    """
    if _parse_region_dates(feed, region).isEmpty():
        raise InputError(f"the calendar has no rows for region {region!r}")
    days = repair_days(get_source_days(feed, region), fix_date).dropna(subset="year_wk")
    week_window = Window.partitionBy("region", "year_wk")
    prior_weeks_window = (
        Window.partitionBy("region")
        .orderBy("week_end")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    week_bounds = {
        "ad_week_start_date": F.min("calendar_dt").over(week_window),
        "week_end": unix_date(F.max("calendar_dt").over(week_window)),
    }
    return (
        days.repartition("region")
        .withColumns(week_bounds)
        .select(
            "calendar_dt",
            "year_wk",
            "year",
            "week",
            "quarter",
            "period",
            *_PASSTHROUGH_FIELDS,
            "ad_week_start_date",
            last("year_wk").over(prior_weeks_window).alias("year_wk_prev"),
        )
    )


def get_source_days(feed: DataFrame, region: str) -> DataFrame:
    """Deduplicate a region's feed to the minimum row per valid date and add its week label."""
    return (
        _parse_region_dates(feed, region)
        .groupBy(region_name().alias("region"), "calendar_dt")
        .agg(min_row_by(*_SOURCE_FIELDS).alias("row"))
        .select("region", "calendar_dt", *(f"row.{field}" for field in _SOURCE_FIELDS))
        .withColumn(
            "source_year_wk",
            fiscal.week_label(F.year("fiscal_year_no"), col("ad_week_no")),
        )
    )


def repair_days(days: DataFrame, fix_date: date) -> DataFrame:
    """Add fiscal fields, using source values before the fix date and computed values from then on.

    ``year_wk`` is always computed in a year's first week. Otherwise the source label is kept if
    present, even if stale. A missing label stays null before the fix date.
    """
    day = col("calendar_dt")
    year = col("true_year")
    day_offset = col("days_in")
    week = fiscal.week_from_offset(day_offset)
    label = fiscal.week_label(year, week)
    on_or_after_fix = day >= fix_date

    def repair_field(computed: Column, source: Column) -> Column:
        return when(on_or_after_fix, computed).otherwise(source)

    repairs = {
        "year_wk": coalesce(
            when(week == 1, label), "source_year_wk", when(on_or_after_fix, label)
        ),
        "year": repair_field(year, F.year("fiscal_year_no")),
        "week": fiscal.zero_pad(repair_field(week, col("ad_week_no"))),
        "quarter": repair_field(
            fiscal.quarter_from_offset(day_offset), col("fiscal_qtr_no")
        ),
        "period": repair_field(
            fiscal.period_from_offset(year, day_offset), col("fiscal_per")
        ),
    }
    return (
        days.withColumn("true_year", fiscal.to_fiscal_year(day))
        .withColumn("days_in", datediff(day, fiscal.fiscal_year_start(year)))
        .withColumns(repairs)
        .drop("true_year", "days_in")
    )


def summarize_fiscal_year_sales(lines: DataFrame) -> DataFrame:
    """Return computed date bounds, week count (52 or 53) and sales per fiscal year in ``lines``."""
    year = col("year")
    start = fiscal.fiscal_year_start(year)
    next_start = fiscal.fiscal_year_start(year + 1)
    return (
        _aggregate_daily_totals(lines)
        .groupBy(fiscal.to_fiscal_year(col("calendar_dt")).alias("year"))
        .agg(
            count("*").alias("trading_days"),
            total_amount("sales_amt").alias("sales_amt"),
        )
        .select(
            "year",
            start.alias("first_dt"),
            date_sub(next_start, 1).alias("last_dt"),
            (datediff(next_start, start) / 7).cast("int").alias("weeks"),
            "trading_days",
            "sales_amt",
        )
    )


def compute_repair_impact(
    lines: DataFrame, feed: DataFrame, region: str, fix_date: date
) -> DataFrame:
    """Return the ad-week repair outcome and sales totals for each trading date."""
    source_week = col("source_year_wk")
    repaired_week = col("year_wk")
    outcome = (
        when(isnull("region"), "missing")
        .when(repaired_week.isNull(), "dropped")
        .when(source_week.isNull(), "filled")
        .when(source_week != repaired_week, "overridden")
        .when(repaired_week != fiscal.week_label(col("year"), col("week")), "stale")
        .otherwise("unchanged")
    )
    return (
        _aggregate_daily_totals(lines)
        .join(
            repair_days(get_source_days(feed, region), fix_date), "calendar_dt", "left"
        )
        .select(
            "calendar_dt",
            source_week,
            repaired_week,
            outcome.alias("outcome"),
            *_DAILY_MEASURES,
        )
    )


def _aggregate_daily_totals(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(isnotnull("calendar_dt"))
        .groupBy("calendar_dt")
        .agg(*line_totals())
    )


def _parse_region_dates(feed: DataFrame, region: str) -> DataFrame:
    parsed_date = parse_iso_date(replace("calendar_dt", lit("D")))
    region_feed = feed.filter(region_name() == region)
    return region_feed.withColumn("calendar_dt", parsed_date).dropna(
        subset="calendar_dt"
    )
