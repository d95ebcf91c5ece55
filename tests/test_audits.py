"""Tests for the audits, using small inputs and hand-calculated expected values."""

from datetime import date
from decimal import Decimal

from tests.support.feeds import (
    days_ago,
    make_card,
    make_item_cost,
    make_line,
    make_product,
    store,
)
from tests.support.results import collect_by_key, rows
from tillhouse.functions.keys import OUTLET, RECEIPT
from tillhouse.plans import audits


def test_fanout_audit_reports_only_cards_with_multiple_holders(spark, inputs):
    holders = {
        "Cx": "Ann",
        "Dx": "Bob",
        "Ex": "ann",
        "Cy": "Ann",
        "Dy": "Ann",
        "Ey": None,
    }
    holders |= {"Cz": "Cy", "Dz": "Dee"}
    lines = [
        *[make_line(card="x", amount=2)] * 2,
        make_line(card="x", customer_sk=1),
        make_line(card="y"),
    ]
    data_dir = inputs(
        txn_lines=lines, card_map=[make_card(*pair) for pair in holders.items()] * 2
    )
    assert rows(audits.card_fanout_audit(spark, data_dir)) == [
        ("x", 3, "Ann", "ann", 2, 4, 8),
        ("z", 2, "Cy", "Dee", 0, 0, 0),
    ]


def test_cost_coverage_assigns_one_cause_per_missing_margin(spark, inputs):
    lines = [make_line(item=item) for item in (1, 2, 3, 404)] + [
        make_line(amount=-5, item_qty=None)
    ]
    data_dir = inputs(
        txn_lines=lines,
        product_master=[
            make_product(1),
            make_product(2, "uncosted"),
            make_product(3, "blank"),
        ],
        item_costs=[
            make_item_cost(),
            make_item_cost(article="blank", price=None, margin=None),
        ],
    )
    result_df = audits.cost_coverage(spark, data_dir)
    assert rows(result_df) == [("202214", "Fresh", 5, 1, 1, 2, 4, 1, 0.25)]


def test_cost_conflicts_ignore_exact_duplicates_and_count_null_values(spark, inputs):
    costs = [
        make_item_cost(price=None, margin=1),
        make_item_cost(price=2, margin=None),
        *[make_item_cost(price=2, margin=3)] * 2,
    ]
    costs += [
        *[make_item_cost(article="copied")] * 2,
        make_item_cost(week=None),
        make_item_cost(week=None, price=9),
    ]
    result_df = audits.cost_conflicts(spark, inputs(item_costs=costs))
    assert rows(result_df) == [("202214", "apples", "Fresh", 4, 3, 2, 3, 1, 3)]


def test_store_feed_gaps_are_bounded_by_trading_days(spark, inputs):
    lines = [make_line(day=days_ago(days), customer_sk=1) for days in (9, 9, 5, 4, 813)]
    lines += [
        make_line(day=days_ago(2), **{OUTLET: " 007"}),
        make_line(day=days_ago(7), **{OUTLET: "unknown"}),
    ]
    assert rows(audits.store_feed_gaps(spark, inputs(txn_lines=lines))) == [
        (70, days_ago(8), days_ago(6), 3, 2, 1),
        (70, days_ago(3), days_ago(3), 1, 1, 1),
    ]


def test_shared_card_detection_requires_five_daily_receipts_and_reports_earliest_peak(
    spark, inputs
):
    lines = [
        make_line(receipt, days_ago(days)) for receipt in range(5) for days in (1, 3)
    ]
    lines += [make_line(receipt % 4, card="bob") for receipt in range(10)]
    result_df = audits.shared_card_detection(spark, inputs(txn_lines=lines))
    assert rows(result_df) == [
        ("Ann", 2, days_ago(3), days_ago(1), 5, days_ago(3), 10, 0.5)
    ]


def test_sale_uses_banner_effective_at_sale_time(spark, inputs):
    change_time = "2021-01-01 12:00"
    stores = [
        store(banner="Old"),
        *(store(banner=name, since=change_time) for name in ("Zed", "New")),
    ]
    sale_times = ["2009-01-01", None, "2021-01-01 11:59", change_time, change_time]
    lines = [make_line(transaction_tm=time) for time in sale_times]
    result_df = audits.banner_at_sale_time(
        spark, inputs(txn_lines=lines, store_versions=stores)
    )
    assert collect_by_key(
        result_df, "banner_then", "banner_now", "line_count", "restated"
    ) == {
        "New": ("New", 2, False),
        "Old": ("New", 1, True),
        None: ("New", 2, True),
    }


def test_delivered_share_is_cumulative_within_each_month(spark, inputs):
    lines = [
        *[make_line()] * 3,
        make_line(load_dt=days_ago(-40)),
        make_line(day=days_ago(30)),
        make_line(day=None),
    ]
    result_df = audits.load_lateness(spark, inputs(txn_lines=lines))
    assert rows(result_df, "sales_month", "days_late", "share_delivered") == [
        (date(2021, 6, 1), 0, 1),
        (date(2021, 7, 1), 0, 0.75),
        (date(2021, 7, 1), 40, 1),
    ]


def test_outlier_requires_ten_lines_and_ten_times_median_price(spark, inputs, config):
    lines = [
        *[make_line(1, amount="2.01", item_qty=2)] * 8,
        make_line(2, amount="10.10"),
    ]
    lines += [
        make_line(3, amount="10.09"),
        *[make_line(4, item=2)] * 8,
        make_line(5, item=2, amount=99),
    ]
    data_dir = inputs(
        txn_lines=lines, product_master=[make_product(1), make_product(2, "rare")]
    )
    result_df = audits.line_amount_outliers(spark, data_dir, config)
    assert result_df.count() == len(lines)
    quarantine_dir = f"{config.output_root}/dev/atlantic/amount_quarantine/2021-07-30"
    quarantined_rows = rows(
        spark.read.parquet(quarantine_dir), RECEIPT, "median_price", "excess_amt"
    )
    assert quarantined_rows == [(2, Decimal("1.01"), Decimal("9.09"))]
