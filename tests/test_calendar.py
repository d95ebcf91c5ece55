from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support.feeds import make_calendar_day, frame, make_line
from tests.support.results import collect_by_key, rows
from tillhouse.errors import InputError
from tillhouse.functions import fiscal
from tillhouse.operators.calendar import (
    ad_week_calendar,
    summarize_fiscal_year_sales,
    compute_repair_impact,
)

pytestmark = pytest.mark.usefixtures("spark")

FIX_DATE = date(2021, 4, 29)
NULL_FISCAL_FIELDS = dict.fromkeys(
    ["fiscal_year_no", "ad_week_no", "fiscal_qtr_no", "fiscal_per"]
)


def get_repaired_calendar(feed, *columns, fix_date=FIX_DATE):
    calendar_df = ad_week_calendar(frame("ad_calendar", feed), "atlantic", fix_date)
    return collect_by_key(calendar_df, "calendar_dt", *columns)


def test_fiscal_year_starts_on_first_thursday_on_or_after_april_29(spark):
    years_df = spark.range(1990, 2100).select(
        "id", fiscal.fiscal_year_start(col("id").cast("int"))
    )
    for year, start in rows(years_df):
        assert start.weekday() == 3
        assert date(year - 1, 4, 29) <= start <= date(year - 1, 5, 5)


def test_derives_fiscal_fields_from_fix_date_onward_with_week_53_in_last_period():
    days = [
        FIX_DATE,
        date(2021, 7, 29),
        date(2022, 5, 4),
        date(2022, 5, 5),
        date(2031, 1, 1),
    ]
    fields_by_date = get_repaired_calendar(
        [make_calendar_day(day, **NULL_FISCAL_FIELDS) for day in days],
        "year_wk",
        "quarter",
        "period",
    )
    assert [fields_by_date[day] for day in days] == [
        ("202201", 1, "2022P01"),
        ("202214", 2, "2022P04"),
        ("202253", 4, "2022P13"),
        ("202301", 1, "2023P01"),
        ("203135", 3, "2031P09"),
    ]


def test_relabels_first_week_assigned_to_previous_fiscal_year():
    day = date(2020, 4, 30)
    feed = [make_calendar_day(day, fiscal_year_no="2020-01-01", ad_week_no=53)]
    assert get_repaired_calendar(feed, "year_wk", "year", "week") == {
        day: ("202101", 2020, "53")
    }


def test_mid_year_fix_date_counts_weeks_from_fiscal_year_start():
    day = date(2020, 6, 11)
    assert get_repaired_calendar(
        [make_calendar_day(day, **NULL_FISCAL_FIELDS)], "year_wk", fix_date=day
    ) == {day: "202107"}


def test_drops_invalid_rows_and_deduplicates_dates():
    day = date(2020, 6, 11)
    feed = [
        make_calendar_day(day, "ATLANTIC", ad_week_no=None),
        make_calendar_day(day, ad_week_no=9),
        make_calendar_day(day, calendar_dt="2020-06-11", ad_week_no=8),
        make_calendar_day(day, "West", ad_week_no=2),
        make_calendar_day(day + timedelta(1), ad_week_no=None),
        *(
            make_calendar_day(day, calendar_dt=invalid_date)
            for invalid_date in ("D2020-02-30", "2020-6-1", "soon", None)
        ),
    ]
    assert get_repaired_calendar(feed, "year_wk") == {day: "202108"}


def test_previous_week_is_determined_by_latest_date_per_week():
    first_day = date(2021, 5, 7)
    second_day = date(2021, 5, 13)
    stale_day = date(2021, 5, 27)
    feed = [
        make_calendar_day(first_day),
        make_calendar_day(second_day),
        make_calendar_day(stale_day, ad_week_no=2),
    ]
    assert get_repaired_calendar(
        feed, "year_wk", "week", "ad_week_start_date", "year_wk_prev"
    ) == {
        first_day: ("202202", "02", first_day, "202203"),
        second_day: ("202203", "03", second_day, None),
        stale_day: ("202202", "05", first_day, "202203"),
    }


def test_region_without_rows_raises_input_error():
    with pytest.raises(InputError, match="atlantic"):
        get_repaired_calendar([make_calendar_day(FIX_DATE, "West")], "year_wk")


def test_repair_impact_classifies_each_outcome():
    expected = {
        date(2020, 6, 1): "missing",
        date(2020, 6, 2): "dropped",
        date(2021, 6, 1): "filled",
        date(2020, 4, 30): "overridden",
        date(2021, 6, 2): "stale",
        date(2020, 6, 3): "unchanged",
    }
    row_overrides = [
        NULL_FISCAL_FIELDS,
        NULL_FISCAL_FIELDS,
        {"ad_week_no": 53},
        {"ad_week_no": 2},
        {},
    ]
    feed = [
        make_calendar_day(day, **overrides)
        for day, overrides in zip([*expected][1:], row_overrides, strict=True)
    ]
    lines_df = frame("txn_lines", [make_line(day=day) for day in (*expected, None)])
    impact_df = compute_repair_impact(
        lines_df, frame("ad_calendar", feed), "atlantic", FIX_DATE
    )
    assert collect_by_key(impact_df, "calendar_dt", "outcome") == expected


def test_aggregates_sales_by_fiscal_year_of_sale_date():
    lines = [
        make_line(day="2021-04-28"),
        make_line(day=FIX_DATE, amount=None),
        make_line(day=None),
    ]
    assert rows(summarize_fiscal_year_sales(frame("txn_lines", lines))) == [
        (2021, date(2020, 4, 30), date(2021, 4, 28), 52, 1, Decimal(1)),
        (2022, FIX_DATE, date(2022, 5, 4), 53, 1, Decimal(0)),
    ]
