"""Test report edge cases that the sample data is unlikely to cover."""

from datetime import date
from math import log

import pytest
from pyspark.sql.functions import col

from tests.support.feeds import (
    PRIOR_DAY,
    days_ago,
    frame,
    make_line,
    make_member_lines_df,
    make_product,
)
from tests.support.results import collect_by_key, rows
from tillhouse.config import DEFAULTS
from tillhouse.errors import ConfigError
from tillhouse.functions.keys import CUSTOMER, STORE
from tillhouse.models.markov import compute_recency_state_values
from tillhouse.operators import features, promotions, value
from tillhouse.sources.literals import create_literal_df

pytestmark = pytest.mark.usefixtures("spark")


def make_core_df(lines):
    """Build member lines for a single store and category, with margin equal to sales amount."""
    extra_columns = [
        "selling_retail_amt AS e2e_margin",
        f"1 AS {STORE}",
        "'C' AS lvl3_id",
    ]
    return make_member_lines_df(lines).selectExpr("*", *extra_columns)


def make_weekly_sales_df(spark, sales):
    schema = """item_no string, lvl4_id string, year_wk int,
                price double, item_qty double, promoted boolean"""
    return (
        create_literal_df(spark, sales, schema)
        .selectExpr(
            "* EXCEPT (item_qty)",
            "CAST(item_qty AS decimal(9,3)) AS item_qty",
            "CAST(price * item_qty AS decimal(12,2)) AS selling_retail_amt",
            "if(promoted, 'y', 'N') AS promo_sales_ind_cd",
            "'UNIT' AS price_units",
            "0 AS item_weight",
            "0 AS e2e_margin",
        )
        .drop("price", "promoted")
    )


def test_elasticity_is_recovered_and_requires_price_variation_above_one_percent(spark):
    prices = {
        "elastic": [1, 2] * 5,
        "too short": [1, 2, 4] * 3,
        "one percent": [3, 3.03] * 5,
        "flat": [2] * 10,
    }
    sales = [
        (name, "S", week, price, 400 / price**2 if name == "elastic" else 7, False)
        for name in prices
        for week, price in enumerate(prices[name])
    ]
    result_rows = rows(
        promotions.estimate_price_elasticity(make_weekly_sales_df(spark, sales))
    )
    assert result_rows == [
        ("elastic", 10, 1.0, 2.0, pytest.approx(-2), pytest.approx(log(400)))
    ]


def test_known_cannibalization_is_recovered_when_promotions_fall_in_peak_weeks(spark):
    sales = []
    for week in range(12):
        promoted = week % 3 == 0
        demand_factor = 3 if promoted else 1 + week % 2
        units = {"star": 30, "rival": 42} if promoted else {"star": 10, "rival": 50}
        sales.append(("star", "S", week, 1, units["star"] * demand_factor, promoted))
        sales.append(("rival", "S", week, 1, units["rival"] * demand_factor, False))
        sales.append(("bystander", "T", week, 1, 100 * demand_factor, False))
    (result,) = promotions.estimate_promo_cannibalization(
        make_weekly_sales_df(spark, sales)
    ).collect()
    assert (result.item_no, result.promo_weeks, result.regular_weeks) == ("star", 4, 8)
    assert result.extra_sales == pytest.approx(2 * result.regular_sales)
    assert result.cannibalization_rate == pytest.approx(8 / 20)
    assert result.rival_loss_error == pytest.approx(0, abs=1e-6)


def test_alternating_promotions_do_not_produce_spurious_cannibalization(spark):
    sales = [
        (
            name,
            "S",
            week,
            1,
            30 if week % 3 == promo_offset else 10,
            week % 3 == promo_offset,
        )
        for promo_offset, name in enumerate(["one", "other"])
        for week in range(12)
    ]
    result_df = promotions.estimate_promo_cannibalization(
        make_weekly_sales_df(spark, sales)
    )
    assert rows(result_df, "extra_sales", "rival_loss") == [(20, 0), (20, 0)]


@pytest.mark.parametrize(
    ("regular_weeks", "extra", "rate"), [(4, 7.5, 1), (15, 0.625, None)]
)
def test_zero_sales_weeks_are_counted_and_rate_requires_sufficient_uplift(
    spark, regular_weeks, extra, rate
):
    sales_weeks = range(4 + regular_weeks)
    sales = [("star", "S", week, 1, 10, week < 4) for week in sales_weeks]
    sales += [
        ("rival", "S", week, 1, 100 - 10 * (week in sales_weeks), False)
        for week in range(20)
    ]
    (result,) = promotions.estimate_promo_cannibalization(
        make_weekly_sales_df(spark, sales)
    ).collect()
    assert (result.regular_weeks, result.extra_sales, result.rival_loss) == (
        16,
        extra,
        extra,
    )
    assert result.cannibalization_rate == rate


def test_median_purchase_gap_is_exact():
    visits = {
        "once": [9],
        "odd": [0, 1, 4, 14],
        "even": [0, 0, 1, 5],
        "long ago": [729],
    }
    lines = [
        make_line(day=days_ago(days), card=name)
        for name in visits
        for days in visits[name]
    ]
    lines.append(make_line(card="returner", amount=-1))
    result_df = features.build_value_features(
        make_core_df(lines), PRIOR_DAY, days_ago(728)
    )
    assert collect_by_key(result_df, CUSTOMER, "median_gap_days") == {
        "once": None,
        "odd": 3,
        "even": 2.5,
    }


def test_feature_and_label_windows_split_at_cutoff():
    amount_by_days_ago = {728: 1, 727: 2, 364: 4, 363: 8, 0: 16}
    lines_df = make_core_df(
        [
            make_line(amount, days_ago(days), amount)
            for days, amount in amount_by_days_ago.items()
        ]
    )
    examples_df = features.build_training_examples(
        lines_df, [days_ago(364)], 52, DEFAULTS.core_window
    )
    assert rows(examples_df) == [(days_ago(364), "ann", 0, 2, 6, 6, 24, 24, 1)]


@pytest.mark.parametrize(
    ("cutoff", "fault"), [(days_ago(363), "horizon"), (days_ago(450), "history")]
)
def test_cutoff_is_rejected_when_history_or_horizon_exceeds_core_window(cutoff, fault):
    with pytest.raises(ConfigError, match=fault):
        features.build_training_examples(
            make_core_df([]), [cutoff], 52, DEFAULTS.core_window
        )


def test_constant_features_and_labels_are_skipped():
    products_df = frame(
        "product_master", [make_product(n, levels=(f"S{n}", "C", "D")) for n in (1, 2)]
    )
    history_lines = [
        make_line(day=days_ago(400), card=name, amount="0.10")
        for name in ("ann", "bob", "cy")
    ]
    history_lines.append(make_line(day=days_ago(400), item=2))

    def select_features(lines):
        return rows(
            features.select_spend_features(
                make_member_lines_df(lines), products_df, days_ago(364), 100
            )
        )

    assert select_features([*history_lines, make_line()]) == [
        ("S2", 1, pytest.approx(1), 1)
    ]
    assert select_features(history_lines) == select_features([]) == []


def test_cohort_curves_include_inactive_months():
    lines = [
        make_line(day="2021-03-09", amount=-9),
        make_line(day="2021-04-01", amount=-1),
    ]
    lines += [
        make_line(day="2021-04-30", amount=5),
        make_line(day="2021-06-30", amount=2),
    ]
    curves_df = value.build_cohort_curves(make_core_df(lines), PRIOR_DAY)
    assert rows(
        curves_df.filter(col("cohort_month") == date(2021, 4, 1)).drop("cohort_month")
    ) == [
        (0, 1, 1, 1.0, 4, 4.0),
        (1, 1, 0, 0.0, 0, 4.0),
        (2, 1, 1, 1.0, 2, 6.0),
        (3, 1, 0, 0.0, 0, 6.0),
    ]


def test_empty_deciles_are_omitted_and_shares_are_null_when_total_is_zero():
    lines = [
        make_line(card="ann", amount=2),
        make_line(card="bob", amount=None),
        make_line(card="cy", amount=-2),
    ]
    deciles_df = value.compute_value_deciles(make_core_df(lines))
    result_rows = rows(deciles_df, "decile", "margin_amt", "cum_margin_share")
    assert result_rows == [(1, 2, None), (4, 0, None), (7, -2, None)]


def test_always_retained_customer_value_equals_discounted_perpetuity():
    lines_df = make_core_df(
        [make_line(day=days_ago(days), amount=3) for days in (0, 28, 56)]
    )
    assert rows(compute_recency_state_values(lines_df, DEFAULTS.core_window)) == [
        (0, 2, 1.0, 3.0, 1, pytest.approx(300)),
        *((state, 0, 0.0, 0.0, 0, 0.0) for state in range(1, 7)),
    ]
