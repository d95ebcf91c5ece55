"""Tests for the customer reports, using small inputs and hand-calculated expected values."""

import pytest

from tests.support.feeds import (
    days_ago,
    make_card,
    make_item_cost,
    make_line,
    make_product,
    store,
)
from tests.support.results import collect_by_key, rows, values
from tillhouse.functions.keys import CUSTOMER, OUTLET
from tillhouse.operators.campaigns import compute_control_balance
from tillhouse.operators.features import compute_feature_drift
from tillhouse.plans import customers, value
from tillhouse.sources.literals import create_literal_df

STORES = [store(), store("8", 80, banner=None), store("9", 90)]


def make_outlet_line(outlet, *args, **overrides):
    return make_line(*args, **{OUTLET: outlet}, **overrides)


def test_basket_summary_reports_returns_promotions_and_missing_margins_separately(
    spark, inputs
):
    lines = [
        make_outlet_line("8", 1, amount=5, promo_sales_ind_cd="y"),
        make_line(1, days_ago(1), -2, promo_sales_ind_cd="Y"),
        make_line(1, amount=None, item=None),
        *[make_line(2, amount=3)] * 2,
    ]
    result_df = customers.basket_summary(
        spark, inputs(txn_lines=lines, store_versions=STORES)
    )
    assert rows(result_df) == [
        (1, "Ann", days_ago(1), 70, 3, 1, 3, -2, 3, 0, False),
        (2, "Ann", days_ago(0), 70, 2, 1, 6, 0, 0, 1, True),
    ]


def test_week_panel_uses_previous_calendar_week_not_last_week_with_sales(spark, inputs):
    lines = [
        make_line(1, days_ago(21), 4),
        make_line(2, days_ago(7), -1),
        make_line(3, amount=2),
        make_line(4, amount=2),
    ]
    data_dir = inputs(
        txn_lines=lines, item_costs=[make_item_cost(), make_item_cost("202211")]
    )
    result_df = customers.customer_week_panel(spark, data_dir)
    assert collect_by_key(
        result_df, "year_wk", "baskets", "sales_amt", "prev_sales_amt", "cum_margin_amt"
    ) == {
        "202211": (1, 4, 0, 0.5),
        "202213": (0, -1, 0, 0.5),
        "202214": (2, 4, -1, 1.5),
    }


def test_department_mix_groups_unknown_items_under_null_department(spark, inputs):
    lines = [
        make_line(1, amount=3),
        make_line(2, item=404),
        make_line(3, amount=-9),
        make_line(amount=4, card="bob"),
    ]
    result_df = customers.customer_department_mix(spark, inputs(txn_lines=lines))
    assert rows(result_df, CUSTOMER, "lvl2_id", "spend_share", "affinity") == [
        ("Ann", "D1", 0.75, pytest.approx(6 / 7)),
        ("Ann", None, 0.25, pytest.approx(2)),
        ("Bob", "D1", 1, pytest.approx(8 / 7)),
    ]


def test_home_store_breaks_ties_by_latest_visit_then_lowest_store_number(spark, inputs):
    lines = [
        *[make_outlet_line("7", 1, days_ago(5))] * 3,
        make_outlet_line("8", 2, days_ago(4)),
        make_outlet_line("7", 3, days_ago(364)),
    ]
    lines += [
        make_outlet_line("9", 4, card="bob"),
        make_outlet_line("7", 5, card="bob"),
        make_outlet_line("9", 6, amount=-1, card="bob"),
    ]
    result_df = customers.home_store(
        spark, inputs(txn_lines=lines, store_versions=STORES)
    )
    assert rows(result_df) == [
        ("Ann", 80, None, 1, 2, 0.5),
        ("Bob", 70, "Fresh", 1, 2, 0.5),
    ]


def test_top_articles_rank_by_baskets_then_spend_then_name_and_apply_exclusions(
    spark, inputs
):
    lines = [make_line(1, item=item, amount=1 + (item == 11)) for item in range(13)] + [
        make_line(2, item=12)
    ]
    data_dir = inputs(
        txn_lines=lines,
        product_master=[
            make_product(item, name) for item, name in enumerate("abcdefghijklm")
        ],
        excluded_articles=[
            {"item_no": "a", "region_desc": "ATLANTIC"},
            {"item_no": "b", "region_desc": "West"},
            {"item_no": None, "region_desc": "Atlantic"},
        ],
    )
    result_df = customers.customer_top_articles(spark, data_dir)
    assert rows(result_df, "article_rank", "master_article") == list(
        enumerate("mlbcdefghi", 1)
    )


def test_tied_customers_get_equal_rfm_scores(spark, inputs):
    lines = [
        make_line(day=days_ago(days), card=name)
        for name, days in zip("abcd", (9, 9, 5, 1))
    ]
    lines += [make_line(n, amount=9, card="e") for n in (5, 6)]
    lines += [make_line(7, amount=-3, card=name) for name in "df"]
    data_dir = inputs(
        txn_lines=lines, card_map=[make_card(f"C{name}", name) for name in "abcdef"]
    )
    segments = collect_by_key(value.rfm_segments(spark, data_dir), CUSTOMER, "segment")
    assert segments == {"a": "112", "b": "112", "c": "312", "d": "411", "e": "555"}


def test_value_migration_treats_year_without_rows_as_zero_margin(spark, inputs):
    lines = [
        make_line(1, days_ago(364), item_qty=4),
        make_line(2, card="bob", item_qty=2),
        make_line(3, card="cy"),
    ]
    data_dir = inputs(
        txn_lines=lines, item_costs=[make_item_cost(), make_item_cost("202114")]
    )
    assert rows(value.customer_value_migration(spark, data_dir)) == [
        (1, 4, 1, 2, 0, 1),
        (2, 1, 1, 0, 1, 0.5),
        (2, 2, 1, 0, 0.5, 0.5),
    ]


def test_control_balance_includes_customers_without_rows_and_skips_strata_without_controls(
    spark,
):
    assignments = [(name, "s", name < "c") for name in "abcd"] + [
        ("e", "no controls", False)
    ]
    schema = f"{CUSTOMER} string, stratum string, is_control boolean"
    assignments_df = create_literal_df(spark, assignments, schema)
    core_df = create_literal_df(
        spark, zip("accd", (2, 1, 2, 5)), f"{CUSTOMER} string, e2e_margin int"
    )
    assert rows(compute_control_balance(assignments_df, core_df)) == [
        ("s", 2, 2, 4, 1, 3, pytest.approx(2**0.5))
    ]


def test_feature_drift_bins_equal_values_together_and_keeps_empty_bins(spark):
    def make_features_df(*feature_values):
        feature_exprs = [
            f"n AS {name}"
            for name in ("recency_days", "baskets", "sales_amt", "margin_amt")
        ]
        df = create_literal_df(
            spark, enumerate(feature_values), f"{CUSTOMER} int, n int"
        )
        return df.selectExpr(CUSTOMER, *feature_exprs)

    drift_df = compute_feature_drift(
        make_features_df(1, 1, 1, 2), make_features_df(2, 3)
    ).filter("feature = 'baskets'")
    bin_counts = rows(
        drift_df, "bin_no", "upper_edge", "base_customers", "current_customers"
    )
    assert bin_counts == [(1, 1, 3, 0), (2, 2, 1, 1), (3, None, 0, 1)]
    assert values(drift_df, "psi") == pytest.approx([1.3313] * 3, abs=1e-4)
    assert compute_feature_drift(make_features_df(1), make_features_df()).isEmpty()
    assert compute_feature_drift(make_features_df(), make_features_df(1)).isEmpty()
