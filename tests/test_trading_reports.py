"""Test the trading reports on small inputs against hand-calculated results."""

from tests.support.feeds import days_ago, make_line, store
from tests.support.results import rows
from tillhouse.functions.keys import BANNER, OUTLET
from tillhouse.plans import trading


def test_previous_week_lookup_matches_null_banner(spark, inputs):
    null_banner_outlet = {OUTLET: "8"}
    lines = [
        make_line(1, amount=2),
        make_line(2, amount=6, item=404, card="bob"),
        make_line(3, days_ago(14), 9),
    ]
    lines += [
        make_line(4, amount=3, **null_banner_outlet),
        make_line(5, days_ago(7), 2, **null_banner_outlet),
    ]
    data_dir = inputs(
        txn_lines=lines, store_versions=[store(), store("8", 80, banner=None)]
    )
    report = trading.weekly_banner_margin(spark, data_dir).where("year_wk = '202214'")
    columns = (
        BANNER,
        "customers",
        "sales_amt",
        "margin_rate",
        "prev_sales_amt",
        "sales_ratio",
    )
    assert rows(report, *columns) == [
        ("Fresh", 2, 8, 0.25, None, None),
        (None, 1, 3, None, 2, 1.5),
    ]


def test_rollup_amounts_are_additive_but_customer_counts_are_not(spark, inputs):
    lines = [
        make_line(1, amount=1),
        make_line(2, days_ago(1), 2),
        make_line(3, days_ago(364), 4, item=404),
    ]
    report = trading.fiscal_rollup(spark, inputs(txn_lines=lines)).toPandas()
    levels = report.groupby(["time_level", "by_department"])
    assert levels.sales_amt.sum().tolist() == [7] * 8
    assert levels.customers.sum().tolist() == [3, 3, 3, 3, 1, 2, 2, 2]
    null_department_totals = report[
        (report.time_level == "total") & report.lvl2_id.isna()
    ]
    assert dict(
        zip(null_department_totals.by_department, null_department_totals.sales_amt)
    ) == {True: 4, False: 7}


def test_year_over_year_compares_only_same_fiscal_week(spark, inputs):
    lines = [
        make_line(1, amount=3),
        make_line(2, card="bob"),
        make_line(3, days_ago(7)),
        make_line(4, days_ago(378)),
    ]
    lines += [
        make_line(5, days_ago(364), 2),
        make_line(6, days_ago(364), -2, card="cy"),
    ]
    report = trading.store_year_over_year(spark, inputs(txn_lines=lines))
    assert rows(report) == [(70, "202214", 4, 0, None, 2, 2, 1)]


def test_promo_week_requires_majority_of_promoted_lines(spark, inputs):
    promo_flag = {"promo_sales_ind_cd": "y"}
    lines = [
        make_line(item_qty=4, **promo_flag),
        make_line(item_qty=4, **promo_flag),
        make_line(),
    ]
    lines += [
        make_line(day=days_ago(7), **promo_flag),
        make_line(day=days_ago(7)),
        make_line(day=days_ago(14), item_qty=4),
    ]
    lines += [
        make_line(day=days_ago(21), amount=-1),
        make_line(day=days_ago(28), item_qty=0),
    ]
    report = trading.promo_uplift(spark, inputs(txn_lines=lines))
    assert rows(report) == [("apples", 1, 2, 9, 3, 3, 4.5, 0)]
